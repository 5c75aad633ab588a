"""Audits of the landed topic: redeliveries, copies, offset gaps and repeated sale ids.

A message is a (topic_partition, topic_offset) pair. Consumer restarts deliver recent messages
again under a later `arrival_seq`; the landing sometimes wrote one delivery twice (same
`arrival_seq`). Producer retries are new messages (new offsets) that repeat a payload.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from windtally.operators.arrival import latest_before

MESSAGE = ("topic_partition", "topic_offset")


def _by_message(df: DataFrame) -> DataFrame:
    """Co-locate all rows of a message and collapse copies of a delivery, in one shuffle.

    Copies are equal in every column, so `distinct` collapses them with a hash aggregate that
    reuses the message partitioning.
    """
    return df.repartition(*MESSAGE).distinct()


def dedupe_redeliveries(messages: DataFrame) -> DataFrame:
    """One row per message, from its first delivery, with the number of deliveries."""
    cols = ["arrival_seq", "msg_key", "msg_value", "msg_ts"]
    return (
        _by_message(messages)
        .groupBy(*MESSAGE)
        .agg(F.min_by(F.struct(*cols), "arrival_seq").alias("_first"),
             F.count(F.lit(1)).alias("deliveries"))
        .select(*MESSAGE, *[F.col(f"_first.{c}").alias(c) for c in cols], "deliveries")
    )


def first_deliveries(decoded: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Decoded rows restricted to each message's first delivery (smallest arrival_seq)."""
    cols = [c for c in decoded.columns if c not in MESSAGE]
    return (
        _by_message(decoded)
        .groupBy(*MESSAGE)
        .agg(F.min_by(F.struct(*cols), "arrival_seq").alias("_first"))
        .select(*MESSAGE, *[F.col(f"_first.{c}").alias(c) for c in cols])
    )


def offset_audit(messages: DataFrame) -> DataFrame:
    """Per topic partition: rows, deliveries, messages, redelivered messages, copies, offset
    range and the number of offsets missing inside it. Reads only the position columns."""
    per_delivery = (
        messages.groupBy(*MESSAGE, "arrival_seq").agg(F.count(F.lit(1)).alias("rows"))
    )
    per_message = (
        per_delivery.groupBy(*MESSAGE)
        .agg(F.sum("rows").alias("rows"), F.count(F.lit(1)).alias("deliveries"))
    )
    return (
        per_message.groupBy("topic_partition")
        .agg(
            F.sum("rows").alias("row_count"),
            F.sum("deliveries").alias("deliveries"),
            F.count(F.lit(1)).alias("messages"),
            F.count(F.when(F.col("deliveries") > 1, 1)).alias("redelivered"),
            F.min("topic_offset").alias("min_offset"),
            F.max("topic_offset").alias("max_offset"),
        )
        .select(
            "topic_partition", "row_count", "deliveries", "messages", "redelivered",
            (F.col("row_count") - F.col("deliveries")).alias("copies"),
            "min_offset", "max_offset",
            (F.col("max_offset") - F.col("min_offset") + 1 - F.col("messages")).alias("gaps"),
        )
    )


def repeated_sale_ids(first_valid: DataFrame) -> DataFrame:
    """Sale ids carried by two or more messages, with their time span and whether all those
    messages had the same payload text. Empty and null ids are not ids."""
    return (
        first_valid.where(F.col("id").isNotNull() & (F.col("id") != ""))
        .groupBy("id")
        .agg(
            F.count(F.lit(1)).alias("messages"),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
            (F.min("msg_value") == F.max("msg_value")).alias("same_payload"),
        )
        .where(F.col("messages") >= 2)
    )


def delivery_counts(windowed: DataFrame) -> DataFrame:
    """Per (key, window): every delivery counted (`counted`) and each message once
    (`distinct_messages`). Redeliveries repeat the payload and timestamp, so a message's
    deliveries all fall in one (key, window)."""
    per_message = (
        _by_message(windowed)
        .groupBy(*MESSAGE, "key", "window_start")
        .agg(F.count(F.lit(1)).alias("_deliveries"))
    )
    return (
        per_message.groupBy("key", "window_start")
        .agg(F.sum("_deliveries").alias("counted"),
             F.count(F.lit(1)).alias("distinct_messages"))
    )


def restart_overcount(windowed: DataFrame) -> DataFrame:
    """Windows whose count includes redelivered messages, with the extra count."""
    return (
        delivery_counts(windowed)
        .where(F.col("counted") > F.col("distinct_messages"))
        .select("key", "window_start", "counted", "distinct_messages",
                (F.col("counted") - F.col("distinct_messages")).alias("extra"))
    )


def mark_repeats(decoded: DataFrame) -> DataFrame:
    """Decoded deliveries, valid or not, with `repeat`: whether the message came before.

    Copies of a delivery are collapsed.
    """
    first = F.min("arrival_seq").over(Window.partitionBy(*MESSAGE))
    return _by_message(decoded).withColumn("repeat", F.col("arrival_seq") > first)


def overcount_by_session(windowed: DataFrame, sessions: DataFrame) -> DataFrame:
    """The extra counts of each consumer session: session_id, key, window_start, extra.

    `windowed` holds sales with window and `repeat`. A repeated sale belongs to the session that
    started last in its topic partition, up to its own arrival; of several that started with the
    same delivery, to the largest session_id; before any session, to none (null).
    """
    starts = (sessions.groupBy("topic_partition", F.col("first_seq").alias("position"))
              .agg(F.max("session_id").alias("session_id")))
    repeats = (windowed.where("repeat")
               .select("topic_partition", F.col("arrival_seq").alias("position"), "key",
                       "window_start").checkpoint())
    placed = latest_before(starts.withColumn("start", F.col("position")), repeats, "start", "start",
                           by=("topic_partition",)).drop("position")
    return (placed.groupBy("topic_partition", "start", "key", "window_start")
            .agg(F.count(F.lit(1)).alias("extra"))
            .join(starts.withColumnRenamed("position", "start"), ["topic_partition", "start"],
                  "left")
            .groupBy("session_id", "key", "window_start").agg(F.sum("extra").alias("extra")))
