"""Named streaming jobs over a folder of landed tables.

Each job replays the landed table it reads as a stream in arrival order: the table is landed
range by range into a source folder, and after each range the streaming query catches up with
`trigger(availableNow=True)` and stops, restarting from its checkpoint for the next range (see
`replay_into_store`). The job then returns a batch read of its output. Every run gets its own
folder under the session's shared checkpoint folder.

Jobs over the landed topic run the store in quarantine mode, because the landed topic holds
bad payloads; `StatisticsStore` itself stops at the first bad payload unless told otherwise.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from windtally.functions.time import window_start
from windtally.operators import audit, decode, lookups
from windtally.operators.arrival import arrival_range
from windtally.operators.tables import publish
from windtally.operators.windows import STAT_COLUMNS
from windtally.plans import batch
from windtally.settings import StatsSettings, ensure_checkpoint_dir, shared_work_dir
from windtally.sources.streams import (
    arrival_ranges,
    land_range,
    landed_topic_stream,
    replay_loads,
    replay_requests,
    request_stream,
    upload_stream,
)
from windtally.sources.tables import MESSAGE_SCHEMA, read_messages, read_requests, \
    read_upload_lines
from windtally.streaming import compaction
from windtally.streaming import store as st
from windtally.streaming.checked import CHECK_SCHEMA, CheckedStore
from windtally.streaming.topic import LiveTopicStore, TopicStore, read_live_topic, \
    read_topic_history
from windtally.streaming.uploads import UploadStore

# Micro-batches a landed table is replayed in, at least, and the deliveries one holds on average,
# at most. Every micro-batch costs seconds whatever its size, so a long topic takes large ones.
REPLAY_FILES = 4
MOST_DELIVERIES = 20_000_000

HOUR_US = 3_600_000_000
REPLAY_SCHEMA = T.StructType([T.StructField("hour_start", T.TimestampType())] + [
    T.StructField(name, T.LongType())
    for name in ("last_seq", "live_rows", "live_sales", "mismatches")])


def _layout(spark: SparkSession, purpose: str) -> st.StoreLayout:
    ensure_checkpoint_dir(spark)
    return st.StoreLayout(shared_work_dir(spark, purpose))


def _source(layout: st.StoreLayout) -> str:
    return f"{layout.root}/source"


def replay_into_store(spark: SparkSession, messages: DataFrame, layout: st.StoreLayout,
                      store: st.StatisticsStore, parts: int = REPLAY_FILES,
                      ranges: list[tuple[int, int]] | None = None) -> None:
    """Replay landed deliveries into the store in arrival order, one micro-batch per range.

    Each arrival range is landed in parallel, then the stream catches up on it and stops
    (trigger availableNow), restarting from its checkpoint for the next range. Micro-batches
    therefore follow arrival order whatever the file timestamps, and every range after the
    first also exercises a restart. A long topic takes more ranges than `parts`. With
    `ranges` the caller says where each batch starts and ends.
    """
    for lo, hi in ranges or arrival_ranges(messages, parts, most=MOST_DELIVERIES):
        land_range(messages, _source(layout), lo, hi)
        st.run_until_caught_up(landed_topic_stream(spark, _source(layout), None), store)


def run_topic_store(spark: SparkSession, tables_dir: str, purpose: str,
                    files: int = REPLAY_FILES, **store_options) -> st.StoreLayout:
    """Replay the landed topic and run a statistics store over it until caught up."""
    layout = _layout(spark, purpose)
    store_options.setdefault("decode_mode", decode.LENIENT)
    store = st.StatisticsStore(layout, **store_options)
    replay_into_store(spark, read_messages(spark, tables_dir), layout, store, files)
    return layout


# ---------------------------------------------------------------------- the topic stream

@dataclass
class DeliveryLog:
    """Micro-batch function that writes each delivery of the topic once."""

    layout: st.StoreLayout

    def process_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        spark = batch_df.sparkSession
        # Copies of a delivery are equal in every column; `distinct` collapses them.
        rows = batch_df.distinct().persist(StorageLevel.MEMORY_AND_DISK)
        st._write_batch(rows, self.layout.table("deliveries"), batch_id)
        r = rows.agg(F.max("arrival_seq"), F.count(F.lit(1))).first()
        rows.unpersist()
        progress = spark.createDataFrame(
            [(None, r[0], int(r[1]), 0, 0)], st.PROGRESS_SCHEMA)
        st._write_batch(progress, self.layout.progress, batch_id)


def read_sales_stream(spark: SparkSession, tables_dir: str, files: int = REPLAY_FILES
                      ) -> DataFrame:
    """Every delivery of the topic once, under the declared message schema."""
    layout = _layout(spark, "deliveries")
    messages = read_messages(spark, tables_dir)
    log_writer = DeliveryLog(layout)
    for lo, hi in arrival_ranges(messages, files, most=MOST_DELIVERIES):
        land_range(messages, _source(layout), lo, hi)
        q = (landed_topic_stream(spark, _source(layout), None).writeStream
             .foreachBatch(log_writer.process_batch)
             .option("checkpointLocation", layout.checkpoint)
             .trigger(availableNow=True).start())
        q.awaitTermination()
    return st.read_output(spark, layout, "deliveries", MESSAGE_SCHEMA).select(
        *MESSAGE_SCHEMA.fieldNames())


# ---------------------------------------------------------------------- the default job

def aggregate_sales_stream(spark: SparkSession, tables_dir: str,
                           decode_mode: str = decode.STRICT) -> DataFrame:
    """The default job; returns the store's live statistics after the whole topic.

    A bad delivery stops it, unless `decode_mode` sends those to the quarantine table.
    """
    layout = run_topic_store(spark, tables_dir, "aggregate", decode_mode=decode_mode)
    return st.read_live(spark, layout)


def aggregate_landed_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The default job over a topic with bad deliveries, which go to the quarantine table."""
    return aggregate_sales_stream(spark, tables_dir, decode.LENIENT)


def quarantine_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bad deliveries by reason, from the counts the default job records with its progress."""
    layout = run_topic_store(spark, tables_dir, "quarantine-summary")
    try:
        counts = spark.read.schema("reason string, deliveries bigint").parquet(
            layout.bad_reasons)
    except AnalysisException as e:
        if "PATH_NOT_FOUND" not in str(e):
            raise
        counts = spark.createDataFrame([], "reason string, deliveries bigint")
    return counts.groupBy("reason").agg(F.sum("deliveries").alias("deliveries"))


def write_changelog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The changelog of the default job: every statistic update with its batch_id."""
    layout = run_topic_store(spark, tables_dir, "changelog")
    return st.read_changelog(spark, layout)


def compact_changelog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The default job's changelog, compacted to what a restart needs."""
    layout = run_topic_store(spark, tables_dir, "compacted")
    return compaction.compact(spark, layout).select(*STAT_COLUMNS)


def changelog_replay_consistency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether the changelog gave the live store after every micro-batch, by hour of the clock.

    A batch ends with each hour of the store's clock. One row per hour: its last sale, the live rows
    and sales after it, and the windows in which log and store differed.
    """
    layout, messages = _layout(spark, "replay-check"), read_messages(spark, tables_dir)
    hours = (batch.flagged_sales(spark, tables_dir)
             .groupBy(window_start("clock_start", HOUR_US).alias("hour_start"))
             .agg(F.max("arrival_seq").alias("last_seq")).orderBy("hour_start").collect())
    if not hours:
        return spark.createDataFrame([], REPLAY_SCHEMA)
    # Before the first and after the last sale there may be bad deliveries.
    ends = arrival_range(messages)
    firsts = [ends.lo, *(h["last_seq"] + 1 for h in hours[:-1])]
    lasts = [*(h["last_seq"] for h in hours[:-1]), ends.hi]
    replay_into_store(spark, messages, layout, CheckedStore(layout, decode_mode=decode.LENIENT),
                      ranges=list(zip(firsts, lasts)))
    checks = st.read_output(spark, layout, "replay_checks", CHECK_SCHEMA)
    per_hour = (checks.groupBy(window_start(F.timestamp_micros("clock"), HOUR_US)
                               .alias("hour_start"))
                .agg(F.max_by("live_rows", "batch_id").alias("live_rows"),
                     F.max_by("live_sales", "batch_id").alias("live_sales"),
                     F.sum("mismatches").alias("mismatches")))
    return (spark.createDataFrame(hours, "hour_start timestamp, last_seq bigint")
            .join(per_hour, "hour_start").select(*REPLAY_SCHEMA.fieldNames()))


def rebuild_from_changelog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recover the statistics table from the default job's changelog alone, as after losing
    the store, write it as a new statistics table and return it."""
    layout = run_topic_store(spark, tables_dir, "rebuild")
    recovered = st.rebuild_from_changelog(st.read_changelog(spark, layout))
    return publish(recovered, None, ("key", "window_start"))


def merge_stats_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The keyed history table the default job upserts after every micro-batch."""
    layout = run_topic_store(spark, tables_dir, "history", keep_history=True)
    return st.read_history(spark, layout)


def merge_live_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The live-statistics table: upserted and expired after every micro-batch."""
    layout = run_topic_store(spark, tables_dir, "live", publish_live=True)
    return spark.read.schema(st.STAT_SCHEMA).parquet(layout.table("live_stats"))


def publish_closed_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each window's final statistic, appended once when the window closes.

    `closed_seq` is the arrival position of the sale that closed it. Live windows are left out.
    """
    layout = run_topic_store(spark, tables_dir, "closed", publish_closed=True)
    return st.read_output(spark, layout, "closed_windows", st.CLOSED_SCHEMA).drop("batch_id")


def late_sales_side_output(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The side table of sales the store discarded as late."""
    layout = run_topic_store(spark, tables_dir, "late")
    return st.read_output(spark, layout, "late_sales", st.LATE_SCHEMA).select(*st.LATE_COLUMNS)


def exactly_once_stream_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The default job counting each topic message once, redeliveries dropped."""
    layout = run_topic_store(spark, tables_dir, "exactly-once", exactly_once=True)
    return st.read_live(spark, layout)


def transform_by_key_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 'predictable' job: through a keyed copy, transformer per key, then the store."""
    layout = run_topic_store(spark, tables_dir, "predictable", mode=st.PREDICTABLE)
    return st.read_live(spark, layout)


def transform_in_place_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 'unpredictable' job: transformer in the reading task, then the store."""
    layout = run_topic_store(spark, tables_dir, "unpredictable", mode=st.UNPREDICTABLE)
    return st.read_live(spark, layout)


# Session settings read by `run_configured_mode` when no argument is given.
MODE_SETTING = "windtally.transformer"
RETENTION_SETTING = "windtally.retention-ms"


def run_configured_mode(spark: SparkSession, tables_dir: str, mode: str | None = None,
                        retention_ms: int | None = None) -> DataFrame:
    """Start the job the mode setting names, with window and retention from one setting.

    `mode` ('none', 'predictable' or 'unpredictable', any case) and `retention_ms` default to
    the session settings `windtally.transformer` (default 'none') and
    `windtally.retention-ms` (default 300000). An unknown mode starts nothing: no store is
    created and no statistics are returned.
    """
    if mode is None:
        mode = spark.conf.get(MODE_SETTING, st.NONE)
    if retention_ms is None:
        retention_ms = int(spark.conf.get(RETENTION_SETTING, "300000"))
    chosen = (mode or "").lower()
    if chosen not in st.MODES:
        return spark.createDataFrame([], st.STAT_SCHEMA)
    layout = run_topic_store(spark, tables_dir, f"mode-{chosen}", mode=chosen,
                             settings=StatsSettings.from_retention_ms(retention_ms))
    return st.read_live(spark, layout)


# ---------------------------------------------------------------------- a live topic

def _replay_partitions(spark: SparkSession, messages: DataFrame, store: TopicStore) -> None:
    """Replay each message of the landed topic once, in ranges of offsets."""
    layout = store.layout
    messages = audit.dedupe_redeliveries(messages).persist(StorageLevel.MEMORY_AND_DISK)
    for lo, hi in arrival_ranges(messages, REPLAY_FILES, "topic_offset"):
        land_range(messages, _source(layout), lo, hi, "topic_offset")
        st.run_until_caught_up(landed_topic_stream(spark, _source(layout), None), store)
    messages.unpersist()


def live_topic_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The statistics history of a topic that has order only within each partition."""
    layout = _layout(spark, "live-topic")
    _replay_partitions(spark, read_messages(spark, tables_dir), TopicStore(layout))
    return read_topic_history(spark, layout)


def live_topic_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The store of such a topic, kept to the windows that can still change."""
    layout, messages = _layout(spark, "live-topic-store"), read_messages(spark, tables_dir)
    partitions = [row[0] for row in messages.select("topic_partition").distinct().collect()]
    _replay_partitions(spark, messages, LiveTopicStore(layout, partitions=tuple(partitions)))
    return read_live_topic(spark, layout)


# ---------------------------------------------------------------------- restart and state

def _run_in_two_parts(spark: SparkSession, tables_dir: str, purpose: str,
                      split_seq: int | None, second_part: bool = True) -> st.StoreLayout:
    """Run the default job over deliveries up to `split_seq`, stop, then (optionally) land
    the rest and restart from the same checkpoint with a new store object."""
    layout = _layout(spark, purpose)
    messages = read_messages(spark, tables_dir)
    replay_into_store(spark, messages.where(F.col("arrival_seq") <= split_seq), layout,
                      st.StatisticsStore(layout, decode_mode=decode.LENIENT),
                      REPLAY_FILES // 2)
    if second_part:
        replay_into_store(spark, messages.where(F.col("arrival_seq") > split_seq), layout,
                          st.StatisticsStore(layout, decode_mode=decode.LENIENT),
                          REPLAY_FILES // 2)
    return layout


def restart_from_checkpoint(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stop the default job after the first half of the deliveries, restart it from its
    checkpoint for the rest, and return the live statistics."""
    layout = _run_in_two_parts(spark, tables_dir, "restart", batch.median_arrival(spark,
                                                                                 tables_dir))
    return st.read_live(spark, layout)


def lookup_local_state(spark: SparkSession, tables_dir: str, year: str = batch.LOOKUP_YEAR,
                       make: str = batch.LOOKUP_MAKE, now=batch.LOOKUP_NOW) -> DataFrame:
    """Run the default job over the first half of the deliveries, stop it, and answer a
    lookup from the live windows saved in its checkpoint."""
    layout = _run_in_two_parts(spark, tables_dir, "local-state",
                               batch.median_arrival(spark, tables_dir), second_part=False)
    saved = st.read_live(spark, layout)
    last = st.latest_batch(spark, layout)
    if last is not None and last["clock"] is not None:
        saved = saved.where(
            F.unix_micros("window_start") > last["clock"] - StatsSettings().retention_us)
    return lookups.lookup(saved, year, make, now)


# ---------------------------------------------------------------------- request stream

@dataclass
class RequestAnswerer:
    """Micro-batch function answering each batch of lookup requests against static stats."""

    stats_location: str
    answers_location: str

    def process_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        stats = batch_df.sparkSession.read.parquet(self.stats_location)
        st._write_batch(lookups.lookup_many(batch_df, stats), self.answers_location, batch_id)


def stream_lookup_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Answer lookup requests as they stream in, against the statistics history."""
    layout = _layout(spark, "requests")
    stats_location = layout.table("stats")
    batch.window_stats_late_aware(spark, tables_dir).write.mode("overwrite").parquet(
        stats_location)
    replay_requests(read_requests(spark, tables_dir), _source(layout), REPLAY_FILES)
    answerer = RequestAnswerer(stats_location, layout.table("answers"))
    q = (request_stream(spark, _source(layout)).writeStream
         .foreachBatch(answerer.process_batch)
         .option("checkpointLocation", layout.checkpoint)
         .trigger(availableNow=True).start())
    q.awaitTermination()
    answers = spark.read.parquet(layout.table("answers"))
    return answers.select("request_id", "requested_at", "key", "window_start", "make",
                          "year", "quantity")


# ---------------------------------------------------------------------- upload stream

def stream_upload_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feed uploaded loads one per micro-batch into the windowed store."""
    layout = _layout(spark, "uploads")
    replay_loads(read_upload_lines(spark, tables_dir), _source(layout))
    store = UploadStore(layout, decode_mode=decode.LENIENT)
    st.run_until_caught_up(upload_stream(spark, _source(layout)), store)
    return st.read_live(spark, layout).select(*STAT_COLUMNS)
