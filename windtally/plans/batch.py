"""Batch jobs over a folder of landed tables (`sale_messages`, `sale_upload_lines`,
`stat_requests`).

Each job is a plain function `(spark, tables_dir, **parameters) -> DataFrame`. They share a few
building steps:

* sales: valid deliveries, decoded, copies collapsed;
* windowed sales: sales with their key and 5-minute window;
* flagged sales: windowed sales with the store's expiry clock and late flag.

Defaults: W = R = 300 s; the example lookups ask for year '2024' and make 'Aurelia'.
"""

from __future__ import annotations

import logging
import uuid
from datetime import datetime, timezone

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from windtally.functions.keys import sale_key
from windtally.operators import audit, decode, encode, keyed, lateness, lookups, transform
from windtally.operators import uploads as up
from windtally.operators import windows
from windtally.operators.arrival import arrival_range, lower_median, running_over_arrival
from windtally.operators.live_answers import answer_live
from windtally.operators.tables import publish
from windtally.settings import StatsSettings, shared_work_dir
from windtally.sources.tables import read_requests, read_upload_lines
from windtally.sources.tables import read_messages as _read_landed
from windtally.sources.tables import spread

log = logging.getLogger(__name__)

DEFAULT = StatsSettings()
HOURLY = StatsSettings(window_ms=3_600_000)

# Deliveries that one task sorts or writes, on average, where a job chooses the number of tasks.
ROWS_PER_TASK = 1_000_000


def _utc(*args: int) -> datetime:
    return datetime(*args, tzinfo=timezone.utc)


# Parameters of the example lookups over the sales day of the landed tables.
FETCH_YEAR, FETCH_MAKE = "2024", "Aurelia"
FETCH_START, FETCH_END = _utc(2024, 5, 6, 6, 0, 0), _utc(2024, 5, 6, 8, 0, 0)
LATEST_AS_OF = _utc(2024, 5, 6, 12, 0, 0)
LOOKUP_YEAR, LOOKUP_MAKE = " 2024", "AURELIA"
LOOKUP_NOW = _utc(2024, 5, 7, 2, 0, 0)


# ---------------------------------------------------------------- shared building steps

def _write_observed(df: DataFrame, folder: str, what: str) -> DataFrame:
    """Write `df` as a Parquet table, log its row count observed during the write, and
    return the table read back."""
    seen = Observation(what)
    df.observe(seen, F.count(F.lit(1)).alias("rows")).write.parquet(folder)
    log.info("%s: %d rows written to %s", what, seen.get["rows"], folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def read_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The landed topic, spread over enough tasks for payload decoding."""
    return spread(_read_landed(spark, tables_dir), "arrival_seq")


def sales(spark: SparkSession, tables_dir: str, mode: str = decode.LENIENT) -> DataFrame:
    """Valid deliveries as typed sales, one row per arrival_seq."""
    return decode.decode_sales(read_messages(spark, tables_dir), mode)


def windowed_sales(spark: SparkSession, tables_dir: str,
                   settings: StatsSettings = DEFAULT) -> DataFrame:
    return windows.assign_windows(keyed.rekey(sales(spark, tables_dir)), settings)


def _sale_rows(messages: DataFrame, settings: StatsSettings) -> DataFrame:
    """Valid decoded rows with key and window, copies not yet collapsed."""
    rows = (decode.decode_messages(messages)
            .where(F.col("reason").isNull()).drop("reason"))
    return windows.assign_windows(keyed.rekey(rows), settings)


def flagged_sales(spark: SparkSession, tables_dir: str, settings: StatsSettings = DEFAULT,
                  clock_by: tuple[str, ...] = (), up_to_seq: int | None = None,
                  keep: tuple[str, ...] = ()) -> DataFrame:
    """Windowed sales (one row per delivery) with clock_start, late and the columns `keep`."""
    messages = _read_landed(spark, tables_dir)
    if up_to_seq is not None:
        messages = messages.where(F.col("arrival_seq") <= F.lit(up_to_seq))
    rng = arrival_range(messages)
    messages = spread(messages)
    # What the lateness jobs use; these rows are written to the checkpoint folder.
    rows = _sale_rows(messages, settings).select(
        "arrival_seq", "topic_partition", "key", "make", "year", "window_start", *keep)
    return lateness.flag_late(rows, rng, settings, clock_by)


def median_arrival(spark: SparkSession, tables_dir: str) -> int | None:
    """N: the median arrival_seq of the landed topic (lower median over its rows)."""
    return lower_median(_read_landed(spark, tables_dir).select("arrival_seq"), "arrival_seq")


# ---------------------------------------------------------------- decoding and keys

def decode_sales(spark: SparkSession, tables_dir: str, mode: str = decode.LENIENT) -> DataFrame:
    return sales(spark, tables_dir, mode)


def quarantine_bad_records(spark: SparkSession, tables_dir: str,
                           location: str | None = None) -> DataFrame:
    """Write every bad delivery with its reason to a quarantine table and return it.

    The number of bad deliveries is observed during the write itself (no second pass) and
    reported in the log.
    """
    bad = decode.quarantine_bad_records(read_messages(spark, tables_dir))
    return _write_observed(bad, location or shared_work_dir(spark, "quarantine"),
                           "bad deliveries")


def normalize_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    return keyed.normalize_keys(sales(spark, tables_dir))


def rekey_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    return keyed.keyed_sales(sales(spark, tables_dir))


def key_collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return keyed.key_collisions(sales(spark, tables_dir))


# ---------------------------------------------------------------- windows

def assign_windows(spark: SparkSession, tables_dir: str,
                   settings: StatsSettings = DEFAULT) -> DataFrame:
    return windowed_sales(spark, tables_dir, settings).select(
        "arrival_seq", "key", "ts", "window_start", "window_end")


def windowed_count(spark: SparkSession, tables_dir: str,
                   settings: StatsSettings = DEFAULT) -> DataFrame:
    return windows.windowed_count(windowed_sales(spark, tables_dir, settings), settings)


def windowed_stats(spark: SparkSession, tables_dir: str,
                   settings: StatsSettings = DEFAULT) -> DataFrame:
    return windows.window_statistics(windowed_sales(spark, tables_dir, settings), settings)


def hourly_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return windowed_stats(spark, tables_dir, HOURLY)


def running_stats(spark: SparkSession, tables_dir: str,
                  settings: StatsSettings = DEFAULT) -> DataFrame:
    """Per sale, its window's count just after it, without a task per hot window."""
    messages = _read_landed(spark, tables_dir)
    rows = _sale_rows(spread(messages), settings).select(
        "arrival_seq", "key", "window_start", "make", "year")
    counted = running_over_arrival(rows, arrival_range(messages), None, "count", "quantity",
                                   by=("key", "window_start"))
    return counted.select("arrival_seq", "key", "window_start", "make", "year", "quantity")


# ---------------------------------------------------------------- lateness and the store

def flag_late(spark: SparkSession, tables_dir: str, settings: StatsSettings = DEFAULT
              ) -> DataFrame:
    return flagged_sales(spark, tables_dir, settings).select(
        "arrival_seq", "key", "window_start", "clock_start", "late")


def flag_late_by_partition(spark: SparkSession, tables_dir: str,
                           settings: StatsSettings = DEFAULT) -> DataFrame:
    return flagged_sales(spark, tables_dir, settings, clock_by=("topic_partition",)).select(
        "arrival_seq", "topic_partition", "key", "window_start", "clock_start", "late")


def window_stats_late_aware(spark: SparkSession, tables_dir: str,
                            settings: StatsSettings = DEFAULT) -> DataFrame:
    return lateness.late_aware_statistics(flagged_sales(spark, tables_dir, settings), settings)


def retained_stats(spark: SparkSession, tables_dir: str, settings: StatsSettings = DEFAULT
                   ) -> DataFrame:
    return lateness.live_statistics(windowed_sales(spark, tables_dir, settings), settings)


def store_as_of_arrival(spark: SparkSession, tables_dir: str, up_to_seq: int | None = None,
                        settings: StatsSettings = DEFAULT) -> DataFrame:
    """The live store right after the deliveries up to `up_to_seq` (default: the median)."""
    if up_to_seq is None:
        up_to_seq = median_arrival(spark, tables_dir)
    sold = windowed_sales(spark, tables_dir, settings)
    return lateness.live_statistics(sold.where(F.col("arrival_seq") <= F.lit(up_to_seq)),
                                    settings)


def late_drop_summary(spark: SparkSession, tables_dir: str, settings: StatsSettings = DEFAULT
                      ) -> DataFrame:
    return lateness.late_drop_summary(flagged_sales(spark, tables_dir, settings))


# ---------------------------------------------------------------- lookups

def fetch_windows(spark: SparkSession, tables_dir: str, year: str = FETCH_YEAR,
                  make: str = FETCH_MAKE, start=FETCH_START, end=FETCH_END) -> DataFrame:
    """One key's windows as the store kept them. Other keys' sales only tell when windows expired;
    they are summed up per window and never shuffled."""
    sold = windowed_sales(spark, tables_dir)
    wanted = sold.where(F.col("key") == sale_key(F.lit(year), F.lit(make)))
    stats = windows.window_statistics(lateness.on_time(wanted, lateness.last_chances(sold)))
    return lookups.fetch_windows(stats, year, make, start, end)


def latest_per_key(spark: SparkSession, tables_dir: str, as_of=LATEST_AS_OF) -> DataFrame:
    return lookups.latest_per_key(window_stats_late_aware(spark, tables_dir), as_of)


def lookup_statistic(spark: SparkSession, tables_dir: str, year: str = LOOKUP_YEAR,
                     make: str = LOOKUP_MAKE, now=LOOKUP_NOW,
                     up_to_seq: int | None = None) -> DataFrame:
    """One lookup against the live store as it stood after the first half of the topic."""
    return lookups.lookup(store_as_of_arrival(spark, tables_dir, up_to_seq), year, make, now)


def lookup_many(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lookups.lookup_many(read_requests(spark, tables_dir),
                               window_stats_late_aware(spark, tables_dir))


def lookup_many_retained(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lookups.lookup_many(read_requests(spark, tables_dir),
                               retained_stats(spark, tables_dir))


def answer_requests_live(spark: SparkSession, tables_dir: str,
                         settings: StatsSettings = DEFAULT) -> DataFrame:
    """Every request against the live store of its own moment, while sales were coming in."""
    flagged = flagged_sales(spark, tables_dir, settings, keep=("ts",)).checkpoint()
    return answer_live(read_requests(spark, tables_dir), flagged, arrival_range(flagged), settings)


def lookup_miss_reasons(spark: SparkSession, tables_dir: str) -> DataFrame:
    history = window_stats_late_aware(spark, tables_dir)
    live = lateness.live_after(history, lateness.newest_window(history), DEFAULT)
    return lookups.miss_reasons(read_requests(spark, tables_dir), live, history)


def lookup_stored_stats(spark: SparkSession, tables_dir: str, table: str | None = None
                        ) -> DataFrame:
    """Store the window statistics as a table, then answer all requests from that table.

    With the name of a table stored earlier, only the second half runs. A missing table is an
    error, not a miss.
    """
    stats = spark.table(table) if table else materialize_stats(spark, tables_dir)
    return lookups.lookup_many(read_requests(spark, tables_dir), stats)


def lookup_responses_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lookups.response_bodies(lookup_many(spark, tables_dir))


# ---------------------------------------------------------------- topic audits

def dedupe_redeliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audit.dedupe_redeliveries(_read_landed(spark, tables_dir))


def offset_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audit.offset_audit(_read_landed(spark, tables_dir))


def first_delivered_sales(spark: SparkSession, tables_dir: str,
                          keep_payload: bool = False) -> DataFrame:
    """Valid sales from each message's first delivery only."""
    keep = ("msg_value",) if keep_payload else ()
    decoded = decode.decode_messages(read_messages(spark, tables_dir), keep=keep)
    return audit.first_deliveries(decoded).where(F.col("reason").isNull()).drop("reason")


def exactly_once_stats(spark: SparkSession, tables_dir: str,
                       settings: StatsSettings = DEFAULT) -> DataFrame:
    first = windows.assign_windows(keyed.rekey(first_delivered_sales(spark, tables_dir)),
                                   settings)
    return windows.window_statistics(first, settings)


def repeated_sale_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audit.repeated_sale_ids(first_delivered_sales(spark, tables_dir, keep_payload=True))


def restart_overcount(spark: SparkSession, tables_dir: str,
                      settings: StatsSettings = DEFAULT) -> DataFrame:
    rows = _sale_rows(read_messages(spark, tables_dir), settings)
    return audit.restart_overcount(rows)


# ---------------------------------------------------------------- records and copies

def encode_sales_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    return encode.encode_sales(keyed.keyed_sales(sales(spark, tables_dir)))


def encode_stats_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    return encode.encode_statistics(windowed_stats(spark, tables_dir))


def repartition_by_key(spark: SparkSession, tables_dir: str, partitions: int = 10,
                       location: str | None = None) -> DataFrame:
    """Write keyed sales to a durable copy in `partitions` parts by key and read it back."""
    folder = shared_work_dir(spark, "keyed-copy") if location is None else \
        f"{location.rstrip('/')}/run-{uuid.uuid4().hex[:12]}"
    landed = _read_landed(spark, tables_dir)
    slices = -(-landed.count() // (partitions * ROWS_PER_TASK)) or 1
    copy = encode.through(keyed.keyed_sales(sales(spark, tables_dir)), folder, partitions,
                          arrival_range(landed), slices)
    return copy.select("arrival_seq", "key", "id", "make", "year", "ts",
                       F.col("part").cast("int").alias("part"))


def materialize_stats(spark: SparkSession, tables_dir: str, table: str | None = None
                      ) -> DataFrame:
    """Replace the named statistics table with windowed_stats and return its contents."""
    return publish(windowed_stats(spark, tables_dir), table, ("key", "window_start"))


# ---------------------------------------------------------------- record transformers

def _sorting_tasks(landed: DataFrame) -> int:
    """The session's shuffle partitions, or more if each would get over ROWS_PER_TASK deliveries."""
    return max(int(landed.sparkSession.conf.get("spark.sql.shuffle.partitions")),
               -(-landed.count() // ROWS_PER_TASK))


def transform_records(spark: SparkSession, tables_dir: str,
                      factory: transform.TransformerFactory = transform.RecordTransformer
                      ) -> DataFrame:
    return transform.transform_records(keyed.keyed_sales(sales(spark, tables_dir)), factory)


def trace_records(spark: SparkSession, tables_dir: str, label: str = transform.PREDICTABLE
                  ) -> DataFrame:
    return transform.trace_records(keyed.keyed_sales(sales(spark, tables_dir)), label)


def transform_by_key(spark: SparkSession, tables_dir: str, tasks: int = 10,
                     factory: transform.TransformerFactory = transform.RecordTransformer
                     ) -> DataFrame:
    slices = _sorting_tasks(_read_landed(spark, tables_dir))
    decoded = decode.decode_messages(read_messages(spark, tables_dir))
    # Copies are collapsed in as many tasks as sales are sorted in, so that both fit in memory.
    rows = decode.deliveries(decoded.where(F.col("reason").isNull())
                             .repartition(slices, "arrival_seq"))
    return transform.transform_by_key(keyed.keyed_sales(rows), factory, tasks, slices=slices)


def transform_in_place(spark: SparkSession, tables_dir: str,
                       factory: transform.TransformerFactory = transform.RecordTransformer
                       ) -> DataFrame:
    """Transform in the scan tasks; copies the landing wrote twice are collapsed afterwards."""
    landed = _read_landed(spark, tables_dir)
    rows = decode.decode_messages(landed).where(F.col("reason").isNull())
    done = transform.transform_in_place(keyed.keyed_sales(rows), factory)
    # Dealt out before they are collapsed, as the scan tasks would otherwise sort all their sales a
    # second time for it.
    return done.repartition(_sorting_tasks(landed), "arrival_seq").dropDuplicates(["arrival_seq"])


# ---------------------------------------------------------------- uploaded files

def loaded_sales(spark: SparkSession, tables_dir: str, mode: str = decode.LENIENT
                 ) -> DataFrame:
    """Valid uploaded lines as keyed sales (not written anywhere)."""
    return up.load_sales(read_upload_lines(spark, tables_dir), mode)


def bulk_load_upload_files(spark: SparkSession, tables_dir: str, mode: str = decode.LENIENT,
                           location: str | None = None) -> DataFrame:
    """Load uploaded files: write bad lines to a quarantine table and the valid lines as a
    sales table, report both counts, and return the sales table. In strict mode the first
    bad line stops the load before anything is written."""
    lines = read_upload_lines(spark, tables_dir)
    folder = location or shared_work_dir(spark, "upload-load")
    if mode == decode.STRICT:
        up.load_sales(lines, mode).select(F.count(F.lit(1))).collect()
    _write_observed(up.bad_lines(lines), f"{folder}/quarantine", "bad upload lines")
    return _write_observed(up.load_sales(lines, decode.LENIENT), f"{folder}/sales",
                           "loaded sales")


def upload_validation_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return up.validation_report(read_upload_lines(spark, tables_dir))


def upload_file_stats(spark: SparkSession, tables_dir: str, settings: StatsSettings = DEFAULT
                      ) -> DataFrame:
    return up.upload_statistics(loaded_sales(spark, tables_dir), settings)


def upload_first_load_stats(spark: SparkSession, tables_dir: str,
                            settings: StatsSettings = DEFAULT) -> DataFrame:
    loaded = loaded_sales(spark, tables_dir)
    return up.upload_statistics(up.first_loads(loaded, read_upload_lines(spark, tables_dir)),
                                settings)
