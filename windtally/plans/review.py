"""Jobs for those who look after the statistics: what a setting costs, where counts went wrong, and
clean tables made from what the stream left.

Like the jobs in `windtally.plans.batch`, each is a function `(spark, tables_dir, **parameters)`.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from windtally.operators import audit, corrections, decode, keyed, lateness, ledger, windows
from windtally.operators import uploads as up
from windtally.operators.arrival import arrival_range
from windtally.operators.tables import publish
from windtally.plans import batch
from windtally.settings import StatsSettings, ensure_checkpoint_dir
from windtally.sources.tables import read_pickups, read_sessions, read_upload_lines

DEFAULT = StatsSettings()


def retention_sizing(spark: SparkSession, tables_dir: str, settings_count: int = 24) -> DataFrame:
    """What each retention from one window to `settings_count` windows would cost."""
    return lateness.retention_costs(batch.flagged_sales(spark, tables_dir), DEFAULT.window_us,
                                    settings_count)


def _marked_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Windowed sales with `repeat`, one row per delivery."""
    decoded = audit.mark_repeats(decode.decode_messages(batch.read_messages(spark, tables_dir)))
    return windows.assign_windows(keyed.rekey(decoded.where("reason is null").drop("reason")))


def overcount_by_session(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which consumer session caused each extra count in the window statistics."""
    return audit.overcount_by_session(_marked_sales(spark, tables_dir),
                                      read_sessions(spark, tables_dir))


def correct_stats_history(spark: SparkSession, tables_dir: str, table: str | None = None
                          ) -> DataFrame:
    """Replace the streamed history by a corrected one and return what changed."""
    ensure_checkpoint_dir(spark)
    sales = _marked_sales(spark, tables_dir).select(
        "arrival_seq", "key", "make", "year", "window_start", "repeat")
    flagged = lateness.flag_late(sales, arrival_range(batch.read_messages(spark, tables_dir)))
    per_window = corrections.reconciled(flagged).checkpoint()
    publish(corrections.corrected_history(per_window), table, ("key", "window_start"))
    return corrections.changes(per_window)


def build_sales_ledger(spark: SparkSession, tables_dir: str, table: str | None = None,
                       quarantine: str | None = None) -> DataFrame:
    """Write the ledger of genuine sales of topic and uploads, and bad records to a quarantine.

    Of the topic, first deliveries count; of an uploaded file, its first load. Both tables are
    replaced by a rerun.
    """
    decoded = decode.decode_messages(batch.read_messages(spark, tables_dir), keep=("msg_value",))
    bad = F.col("reason").isNotNull()
    # Read twice below; payloads stay only where they could not be decoded.
    messages = audit.first_deliveries(decoded.withColumn(
        "msg_value", F.when(bad, F.col("msg_value")))).persist(StorageLevel.DISK_ONLY)
    uploaded = read_upload_lines(spark, tables_dir)
    lines = up.first_loads(up.classified_lines(uploaded), uploaded).persist(StorageLevel.DISK_ONLY)
    publish(messages.where(bad).select(
        F.lit("topic").alias("source"), "topic_partition", "topic_offset", "arrival_seq",
        F.col("msg_value").alias("payload"), "reason").unionByName(
        lines.where(F.col("class") == "bad").select(
            F.lit("upload").alias("source"), "file_name", "loaded_at", "line_no",
            F.col("line").alias("payload"), "reason"), allowMissingColumns=True), quarantine)
    candidates = ledger.topic_candidates(messages.where(~bad)).unionByName(
        ledger.upload_candidates(lines.where(F.col("class") == "valid")
                                 .withColumn("ts", F.col("loaded_at"))))
    written = publish(ledger.merge_sales(candidates), table)
    messages.unpersist()
    lines.unpersist()
    return written


def hourly_best_sellers(spark: SparkSession, tables_dir: str, places: int = 10) -> DataFrame:
    """The best-selling year and make of every hour, from a new ledger of genuine sales."""
    return ledger.best_sellers(build_sales_ledger(spark, tables_dir), places)


def upload_late_loads(spark: SparkSession, tables_dir: str, discarded: str | None = None
                      ) -> DataFrame:
    """Loads whose sales come too late for a store that takes loads in pickup order.

    Their lines are written to the table `discarded`, with file name, load time and line number.
    """
    ensure_checkpoint_dir(spark)
    sales = batch.loaded_sales(spark, tables_dir)
    late = up.late_loads(sales, read_pickups(spark, tables_dir)).checkpoint()
    publish(sales.join(late.select(*up.LOAD, "clock_start"), list(up.LOAD)), discarded)
    return late
