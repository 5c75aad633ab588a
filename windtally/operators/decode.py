"""From landed deliveries to typed sales.

A delivery is one `arrival_seq`; rows sharing it are copies the landing wrote twice. A sale is
a delivery whose payload decodes (see `windtally.functions.payload`). Bad deliveries either stop
the job, as a failing deserializer would, or are set aside with a reason.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from windtally.functions.payload import SALE_FIELDS, decoded_payload, plain_payload

STRICT = "strict"
LENIENT = "lenient"

SALE_COLUMNS = ("arrival_seq", "topic_partition", "topic_offset", "id", "make", "year", "ts")
DECODED_COLUMNS = (*SALE_COLUMNS, "reason")


def deliveries(rows: DataFrame) -> DataFrame:
    """One row per delivery: drop the rows the landing wrote twice.

    Copies share `arrival_seq` and are equal in every column, so this is a plain `distinct`,
    which aggregates on the map side with hash keys only (no string buffers to sort).
    """
    return rows.distinct()


def decode_messages(messages: DataFrame, payload_col: str = "msg_value",
                    keep: tuple[str, ...] = ()) -> DataFrame:
    """Decode every delivery, valid or not, into sale columns plus `reason` (null when valid).

    The decoded struct is computed in one projection, where code generation evaluates the
    parse once for all fields, and then expanded with `inline`; a later filter on `reason`
    therefore stays above the parse instead of being pushed into the scan, where it would
    parse every payload a second time. Plain payloads are taken apart before and reach the parser
    as null. The payload text itself is only kept
    when listed in `keep`, so wide payloads (notes of several kilobytes) are not carried into
    later shuffles.
    """
    extra = [c for c in keep if c not in ("id", "make", "year", "ts", "reason")]
    cols = ["arrival_seq", "topic_partition", "topic_offset", "ts", *extra]
    plain = ["plain", *(f"plain_{name}" for name in SALE_FIELDS)]
    return (
        messages.withColumn("ts", F.col("msg_ts"))
        .select(*cols, F.inline(F.array(plain_payload(payload_col))))
        .select(*cols, *plain, decoded_payload("rest").alias("_sale"))
        .select(*cols, *plain, F.inline(F.array("_sale")))
        .select(*cols, *[F.when(F.col("plain"), F.col(f"plain_{name}")).otherwise(F.col(name))
                         .alias(name) for name in SALE_FIELDS],
                F.when(~F.col("plain"), F.col("reason")).alias("reason"))
        .select(*DECODED_COLUMNS, *extra)
    )


def fail_on_bad(decoded: DataFrame, what: str = "delivery") -> DataFrame:
    """Stop the job at the first bad record, as a failing deserializer would."""
    return decoded.withColumn(
        "reason",
        F.when(F.col("reason").isNull(), F.lit(None).cast("string")).otherwise(
            F.raise_error(F.concat(F.lit(f"bad {what} payload ("), F.col("reason"),
                                   F.lit(") at arrival_seq "),
                                   F.col("arrival_seq").cast("string")))
        ),
    )


def decode_sales(messages: DataFrame, mode: str = LENIENT) -> DataFrame:
    """Valid deliveries as typed sales: arrival_seq, topic_partition, topic_offset, id, make,
    year, ts.

    Copies are collapsed after decoding, on the narrow decoded rows, so the wide payload never
    crosses the shuffle. In strict mode the first bad delivery fails the job; in lenient mode bad
    deliveries are left out here and reported by `quarantine_bad_records`.
    """
    decoded = decode_messages(messages)
    if mode == STRICT:
        decoded = fail_on_bad(decoded)
    elif mode != LENIENT:
        raise ValueError(f"unknown decode mode {mode!r}")
    return (
        deliveries(decoded)
        .where(F.col("reason").isNull())
        .select(*SALE_COLUMNS)
    )


def quarantine_bad_records(messages: DataFrame) -> DataFrame:
    """Bad deliveries with their reason: arrival_seq, topic_partition, topic_offset, msg_value,
    msg_ts, reason."""
    decoded = decode_messages(messages, keep=("msg_value",))
    return (
        deliveries(decoded.where(F.col("reason").isNotNull()))
        .select("arrival_seq", "topic_partition", "topic_offset", "msg_value",
                F.col("ts").alias("msg_ts"), "reason")
    )
