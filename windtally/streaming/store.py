"""The streaming statistics store.

The store counts sales per key and tumbling window, labels each window with the raw make and
year of its last sale, discards late sales and expires windows under the retention rule (see
`windtally.operators.lateness`). Its visible state must not depend on how deliveries are cut
into micro-batches, and every statistic update must reach an append-only changelog.

Spark's own watermark drops late records one micro-batch later than that rule (the watermark
only advances between batches), so a watermark aggregation would count some late sales into
windows that are about to expire and its changelog would vary with batch boundaries. The store
therefore runs each micro-batch through the exact batch operators inside `foreachBatch`,
carrying a one-row progress record (the clock and the last arrival position) and the live
windows from one batch to the next:

1. drop deliveries that an earlier batch already had: the landing writes some twice, and the copies
   may fall into different batches; in exactly-once mode, drop all messages delivered before,
2. decode payloads (strict: the first bad one fails the batch; lenient: bad ones go to the
   quarantine table),
3. key the sales and optionally run the record transformer, regrouped by key through a durable
   copy ('predictable') or in place ('unpredictable'),
4. find late sales with the clock seeded from the previous batch and write them to a side
   table,
5. aggregate the on-time sales, add them to the live windows of the previous batch, write the
   changed statistics to the changelog and merge them into the history table,
6. expire windows and save the new live windows, then the progress record.

Every write goes to the micro-batch's own `batch_id` partition with dynamic overwrite, and
each batch reads only state written by earlier batch ids, so a retried batch rewrites exactly
what it wrote before. The saved state (progress, live windows, delivered positions) lives in
the store folder inside the job's checkpoint folder; the output tables (changelog, history, live
statistics, late sales, quarantine) live beside it. Of the live windows only the versions stay that
a retry may need: a run removes those it wrote itself two batches earlier. See
`windtally.streaming.compaction` for the changelog.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark import StorageLevel
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from windtally.operators import decode, encode, transform
from windtally.operators.arrival import ArrivalRange
from windtally.operators.keyed import KEYED_COLUMNS, rekey
from windtally.operators.lateness import first_arrivals, last_chances, split_late
from windtally.operators.windows import STAT_COLUMNS, assign_windows, window_statistics
from windtally.settings import StatsSettings, ensure_checkpoint_dir
from windtally.sources.tables import spread

NONE, PREDICTABLE, UNPREDICTABLE = "none", "predictable", "unpredictable"
MODES = (NONE, PREDICTABLE, UNPREDICTABLE)

STAT_SCHEMA = T.StructType([
    T.StructField("key", T.StringType()),
    T.StructField("window_start", T.TimestampType()),
    T.StructField("window_end", T.TimestampType()),
    T.StructField("make", T.StringType()),
    T.StructField("year", T.StringType()),
    T.StructField("quantity", T.LongType()),
])

CLOSED_SCHEMA = T.StructType([*STAT_SCHEMA.fields, T.StructField("closed_seq", T.LongType())])

# One row per micro-batch: the clock and last arrival position after it, and its counts.
PROGRESS_SCHEMA = T.StructType([
    T.StructField("clock", T.LongType()),  # microseconds since 1970, whatever the time zone
    T.StructField("last_seq", T.LongType()),
    T.StructField("deliveries", T.LongType()),
    T.StructField("bad", T.LongType()),
    T.StructField("late", T.LongType()),
])

LATE_SCHEMA = T.StructType([
    T.StructField("arrival_seq", T.LongType()),
    T.StructField("key", T.StringType()),
    T.StructField("id", T.StringType()),
    T.StructField("make", T.StringType()),
    T.StructField("year", T.StringType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("window_start", T.TimestampType()),
    T.StructField("clock_start", T.TimestampType()),
])
LATE_COLUMNS = tuple(LATE_SCHEMA.fieldNames())

# Sales of a micro-batch whose clock one task follows.
ROWS_PER_CLOCK_TASK = 1 << 17

ARRIVAL_SCHEMA = T.StructType([T.StructField("arrival_seq", T.LongType())])


def _with_batch(schema: T.StructType) -> T.StructType:
    return T.StructType(list(schema.fields) + [T.StructField("batch_id", T.LongType())])


@dataclass(frozen=True)
class StoreLayout:
    """Folders of one statistics job."""

    root: str

    @property
    def checkpoint(self) -> str:
        """The job's checkpoint folder: Spark's query checkpoint plus the store's state."""
        return f"{self.root}/checkpoint"

    @property
    def state(self) -> str:
        return f"{self.checkpoint}/store"

    @property
    def progress(self) -> str:
        return f"{self.state}/progress"

    @property
    def live_state(self) -> str:
        return f"{self.state}/live"

    @property
    def bad_reasons(self) -> str:
        return f"{self.state}/bad_reasons"

    @property
    def positions(self) -> str:
        return f"{self.state}/positions"

    @property
    def arrivals(self) -> str:
        return f"{self.state}/arrivals"

    def table(self, name: str) -> str:
        return f"{self.root}/tables/{name}"

    @property
    def through(self) -> str:
        return f"{self.root}/through"


def _write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Replace the `batch_id` partition of a table with `df`."""
    (df.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("batch_id").parquet(path))


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder that this run has written."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)


def read_table(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame | None:
    """A table written per batch, or None before its first batch."""
    try:
        return spark.read.schema(_with_batch(schema)).parquet(path)
    except AnalysisException as e:
        if "PATH_NOT_FOUND" in str(e) or "UNABLE_TO_INFER_SCHEMA" in str(e):
            return None
        raise


POSITION_SCHEMA = T.StructType([
    T.StructField("topic_offset", T.LongType()),
    T.StructField("batch_id", T.LongType()),
    T.StructField("topic_partition", T.IntegerType()),
])


def read_positions(spark: SparkSession, path: str) -> DataFrame | None:
    """Topic positions delivered so far, partitioned by topic partition."""
    try:
        return spark.read.schema(POSITION_SCHEMA).parquet(path)
    except AnalysisException as e:
        if "PATH_NOT_FOUND" in str(e) or "UNABLE_TO_INFER_SCHEMA" in str(e):
            return None
        raise


@dataclass
class StatisticsStore:
    """The micro-batch function of a statistics job; pass `process_batch` to foreachBatch."""

    layout: StoreLayout
    settings: StatsSettings = StatsSettings()
    decode_mode: str = decode.STRICT
    mode: str = NONE
    exactly_once: bool = False
    factory: transform.TransformerFactory = transform.RecordTransformer
    through_partitions: int = 10
    keep_history: bool = False
    publish_live: bool = False  # keep the table live_stats at the current live statistics
    publish_closed: bool = False  # append windows to the table closed_windows as they close
    trace: bool = True
    runs: list = field(default_factory=list)
    _last: object = field(default=None, repr=False)

    def __post_init__(self) -> None:
        if self.mode not in MODES:
            raise ValueError(f"unknown transformer mode {self.mode!r}")

    # ------------------------------------------------------------------ state

    def previous(self, spark: SparkSession, batch_id: int):
        """The progress record of the newest earlier batch, or None.

        The record this object wrote for batch_id - 1 is reused from memory; after a restart
        or for a retried batch it is read from the progress table.
        """
        if batch_id == 0:
            return None
        if self._last is not None and self._last["batch_id"] == batch_id - 1:
            return self._last
        progress = read_table(spark, self.layout.progress, PROGRESS_SCHEMA)
        if progress is None:
            return None
        return (progress.where(F.col("batch_id") < batch_id)
                .orderBy(F.col("batch_id").desc()).limit(1).first())

    def previous_live(self, spark: SparkSession, prev) -> DataFrame:
        """The live windows saved by the previous batch, read from that batch's own folder."""
        if prev is None:
            return spark.createDataFrame([], STAT_SCHEMA)
        try:
            return spark.read.schema(STAT_SCHEMA).parquet(
                f"{self.layout.live_state}/batch_id={prev['batch_id']}")
        except AnalysisException as e:
            if "PATH_NOT_FOUND" in str(e) or "UNABLE_TO_INFER_SCHEMA" in str(e):
                return spark.createDataFrame([], STAT_SCHEMA)
            raise

    def _first_positions(self, decoded: DataFrame, rows: DataFrame, batch_id: int) -> DataFrame:
        """Keep each topic position once: its first delivery in this batch, and only if no
        earlier batch delivered it. Earlier positions are read only inside this batch's
        offset range per partition, which prunes the position table's files."""
        first_here = (
            decoded.withColumn("_n", F.row_number().over(
                Window.partitionBy("topic_partition", "topic_offset").orderBy("arrival_seq")))
            .where(F.col("_n") == 1).drop("_n")
        )
        seen = read_positions(rows.sparkSession, self.layout.positions)
        if seen is not None:
            ranges = (rows.groupBy("topic_partition")
                      .agg(F.min("topic_offset").alias("lo"), F.max("topic_offset").alias("hi"))
                      .collect())
            cond = F.lit(False)
            for r in ranges:
                cond = cond | ((F.col("topic_partition") == r["topic_partition"])
                               & F.col("topic_offset").between(r["lo"], r["hi"]))
            earlier = seen.where((F.col("batch_id") < batch_id) & cond).select(
                "topic_partition", "topic_offset")
            first_here = first_here.join(earlier, on=["topic_partition", "topic_offset"],
                                         how="left_anti")
        return first_here

    def _remember_positions(self, kept: DataFrame, batch_id: int) -> None:
        """Add a batch's topic positions to those delivered.

        They are kept per topic partition in ranges of offsets, so the range filter above prunes
        folders by partition and files by offset. A retried batch appends its positions again
        under the same batch_id, which the `batch_id < b` filter ignores.
        """
        (kept.select("topic_partition", "topic_offset",
                     F.lit(batch_id).cast("bigint").alias("batch_id"))
         .repartitionByRange("topic_partition", "topic_offset")
         .sortWithinPartitions("topic_partition", "topic_offset")
         .write.mode("append").partitionBy("topic_partition").parquet(self.layout.positions))

    def _counts(self, decoded: DataFrame) -> Row:
        """The range of arrival positions, and the number of deliveries and of bad ones."""
        if self.mode == UNPREDICTABLE:  # copies within the batch are still there
            decoded = decoded.select("arrival_seq", "reason").distinct()
        return decoded.agg(
            F.min("arrival_seq").alias("lo"), F.max("arrival_seq").alias("hi"),
            F.count(F.lit(1)).alias("n"), F.count("reason").alias("bad")).first()

    def _new_deliveries(self, decoded: DataFrame, counts: Row, prev, batch_id: int
                        ) -> tuple[DataFrame, Row]:
        """Leave out deliveries of earlier batches and remember the others.

        Copies are told by their arrival position. Positions that never came before count, however
        late they are. Only a batch that reaches back behind the newest position reads what is
        remembered, and of that only its own range.
        """
        if counts["lo"] is None:
            return decoded, counts
        spark = decoded.sparkSession
        if prev is not None and prev["last_seq"] is not None and counts["lo"] <= prev["last_seq"]:
            seen = read_table(spark, self.layout.arrivals, ARRIVAL_SCHEMA)
            if seen is not None:
                decoded = decoded.join(
                    seen.where((F.col("batch_id") < batch_id)
                               & F.col("arrival_seq").between(counts["lo"], counts["hi"]))
                    .select("arrival_seq").distinct(), "arrival_seq", "left_anti")
                counts = self._counts(decoded)
        _write_batch(decoded.select("arrival_seq").sortWithinPartitions("arrival_seq"),
                     self.layout.arrivals, batch_id)
        return decoded, counts

    # ------------------------------------------------------------------ record transformer

    def _transformed(self, keyed: DataFrame, batch_id: int) -> DataFrame:
        if self.mode == NONE:
            return keyed
        label = transform.PREDICTABLE if self.mode == PREDICTABLE else transform.UNPREDICTABLE
        if self.mode == PREDICTABLE:
            keyed = keyed.dropDuplicates(["arrival_seq"])  # copies the landing wrote twice
            location = f"{self.layout.through}/batch_id={batch_id}"
            encode.write_through(keyed, location, self.through_partitions)
            copy = encode.read_through(
                keyed.sparkSession, location,
                T.StructType(keyed.schema.fields + [T.StructField("part", T.IntegerType())]))
            keyed = copy.select(*keyed.columns)
            placed = (copy.repartition(self.through_partitions, "part")
                      .sortWithinPartitions("part", "key", "arrival_seq")
                      .select(*keyed.columns))
        else:
            placed = keyed.sortWithinPartitions("arrival_seq")
        if self.trace:
            lines = transform.trace_records(keyed, label).select("arrival_seq", "trace")
            if self.mode == UNPREDICTABLE:
                lines = lines.distinct()
            _write_batch(lines, self.layout.table("trace"), batch_id)
        done = transform.transform_records(placed, self.factory)
        # In place, a copied record is transformed like any other, and collapsed only here.
        return done.dropDuplicates(["arrival_seq"]) if self.mode == UNPREDICTABLE else done

    # ------------------------------------------------------------------ one micro-batch

    def process_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        spark = batch_df.sparkSession
        ensure_checkpoint_dir(spark)
        prev = self.previous(spark, batch_id)
        cached = []
        try:
            # Decode once, over enough tasks; the payload text is only kept for bad deliveries.
            # In place, records stay in the task that read them until they are transformed.
            placed = batch_df if self.mode == UNPREDICTABLE else spread(
                batch_df, "topic_offset" if self.exactly_once else "arrival_seq")
            decoded = (
                decode.decode_messages(placed, keep=("msg_value",))
                .withColumn("msg_value", F.when(F.col("reason").isNotNull(),
                                                F.col("msg_value")))
            )
            if self.exactly_once:
                decoded = self._first_positions(decoded, batch_df, batch_id)
            elif self.mode != UNPREDICTABLE:
                decoded = decode.deliveries(decoded)
            decoded = rekey(decoded).persist(StorageLevel.MEMORY_AND_DISK)
            cached.append(decoded)
            counts = self._counts(decoded)
            if not self.exactly_once:
                decoded, counts = self._new_deliveries(decoded, counts, prev, batch_id)
            self._process(spark, decoded, counts, batch_id, prev)
            if self.exactly_once:
                # Last, as a write to a table drops what is cached of it: here, the whole batch.
                self._remember_positions(decoded, batch_id)
        finally:
            for df in cached:
                df.unpersist()

    def _process(self, spark: SparkSession, decoded: DataFrame, counts: Row, batch_id: int, prev
                 ) -> None:
        s = self.settings
        if counts["bad"] and self.decode_mode == decode.STRICT:
            first_bad = decoded.where(F.col("reason").isNotNull()).agg(
                F.min_by(F.struct("arrival_seq", "reason"), "arrival_seq")).first()[0]
            raise ValueError(f"bad payload ({first_bad['reason']}) at arrival_seq "
                             f"{first_bad['arrival_seq']}; stopping as configured")
        if counts["bad"]:
            bad = (decode.deliveries(decoded.where(F.col("reason").isNotNull()))
                   .select("arrival_seq", "topic_partition", "topic_offset", "msg_value",
                           F.col("ts").alias("msg_ts"), "reason"))
            _write_batch(bad, self.layout.table("quarantine"), batch_id)
            _write_batch(bad.groupBy("reason").agg(F.count(F.lit(1)).alias("deliveries")),
                         self.layout.bad_reasons, batch_id)
        valid = decoded.where(F.col("reason").isNull()).drop("reason", "msg_value")
        keyed = self._transformed(
            valid.select(*KEYED_COLUMNS, "topic_partition", "topic_offset"), batch_id)
        if self.mode != NONE:
            # Read twice below; the record transformer must see each record once.
            keyed = keyed.persist(StorageLevel.MEMORY_AND_DISK)
        windowed = assign_windows(keyed, s)

        prev_clock = None if prev is None else prev["clock"]
        seed = F.timestamp_micros(F.lit(prev_clock)) if prev_clock is not None else None
        rng = ArrivalRange(int(counts["lo"] or 0), int(counts["hi"] or 0))
        firsts = first_arrivals(windowed).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            newest = firsts.agg(F.unix_micros(F.max("window_start"))).first()[0]
            clock = max([c for c in (prev_clock, newest) if c is not None], default=None)
            on_time, late = split_late(
                windowed, firsts, rng, s, initial_clock=seed,
                rows_per_bucket=rng.stretch(counts["n"], ROWS_PER_CLOCK_TASK))
            late = late.select(*LATE_COLUMNS).persist(StorageLevel.MEMORY_AND_DISK)
            late_sales = late.count()
            if late_sales:
                _write_batch(late, self.layout.table("late_sales"), batch_id)
            late.unpersist()
            self._merge(spark, window_statistics(on_time, s), prev, clock, batch_id, firsts)
        finally:
            firsts.unpersist()
            keyed.unpersist()

        prev_seq = None if prev is None else prev["last_seq"]
        last_seq = max([v for v in (prev_seq, counts["hi"]) if v is not None], default=None)
        self._finish(spark, batch_id, clock, last_seq, counts["n"], counts["bad"], late_sales)

    def _finish(self, spark: SparkSession, batch_id: int, *record) -> None:
        """Write the progress record, given in the order of its schema. Then remove what no retry
        needs any more, of what this run has written."""
        values = dict(zip(PROGRESS_SCHEMA.fieldNames(), record))
        _write_batch(spark.range(0, 1, 1, 1).select(
            *[F.lit(value).cast("bigint").alias(name) for name, value in values.items()]),
            self.layout.progress, batch_id)
        self._last = Row(**values, batch_id=batch_id)
        for old in [b for b in self.runs if b < batch_id - 1]:
            remove_own_folder(spark, f"{self.layout.live_state}/batch_id={old}")
            self.runs.remove(old)
        self.runs.append(batch_id)

    def _publish_closed(self, closed: DataFrame, old: DataFrame, firsts: DataFrame, batch_id: int
                        ) -> None:
        """Append the final statistics of windows that closed in this batch, with the sale that
        closed them. These windows are among the live ones before it, `old`, and those of its sales.
        A retried batch leaves alone what it has published already."""
        table = self.layout.table("closed_windows")
        before = read_table(closed.sparkSession, table, CLOSED_SCHEMA)
        if before is not None and not before.where(F.col("batch_id") == batch_id).isEmpty():
            return
        starts = old.select("window_start", F.lit(None).cast("bigint").alias("arrival_seq"))
        ends = last_chances(firsts.unionByName(starts), self.settings)
        _write_batch(closed.join(ends, "window_start").withColumnRenamed("expired_at", "closed_seq")
                     .select(*CLOSED_SCHEMA.fieldNames()), table, batch_id)

    def _merge(self, spark: SparkSession, stats: DataFrame, prev, clock, batch_id: int,
               firsts: DataFrame | None = None) -> None:
        """Add the batch's statistics to the live windows, log and publish the changes.

        Closed windows are only published with `firsts`, the first arrivals of the batch's windows.
        """
        s = self.settings
        old = self.previous_live(spark, prev).alias("o")
        new = stats.alias("n")
        merged = old.join(new, on=["key", "window_start"], how="full").select(
            "key", "window_start",
            F.coalesce("n.window_end", "o.window_end").alias("window_end"),
            F.when(F.col("n.quantity").isNotNull(), F.col("n.make"))
            .otherwise(F.col("o.make")).alias("make"),
            F.when(F.col("n.quantity").isNotNull(), F.col("n.year"))
            .otherwise(F.col("o.year")).alias("year"),
            (F.coalesce("o.quantity", F.lit(0)) + F.coalesce("n.quantity", F.lit(0)))
            .alias("quantity"),
            F.col("n.quantity").isNotNull().alias("_changed"),
        ).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            changed = merged.where("_changed").select(*STAT_COLUMNS)
            _write_batch(changed, self.layout.table("changelog"), batch_id)
            if self.keep_history:
                merge_into_history(changed, self.layout.table("stats_history"), batch_id)
            if clock is None:
                live = merged.where(F.lit(False))
            else:
                live = merged.where(F.unix_micros("window_start") > clock - s.retention_us)
            if self.publish_closed and firsts is not None and clock is not None:
                self._publish_closed(merged.where(
                    F.unix_micros("window_start") <= clock - s.retention_us), old, firsts, batch_id)
            if self.publish_live:
                live.select(*STAT_COLUMNS).write.mode("overwrite").parquet(
                    self.layout.table("live_stats"))
            # Last, as a write to a table drops what is cached of it, and `merged` reads this one.
            _write_batch(live.select(*STAT_COLUMNS), self.layout.live_state, batch_id)
        finally:
            merged.unpersist()


HISTORY_SCHEMA = T.StructType(STAT_SCHEMA.fields + [
    T.StructField("window_day", T.DateType()), T.StructField("batch_id", T.LongType())])


def _newest_versions(history: DataFrame) -> DataFrame:
    """Per window day, the rows of its newest version."""
    newest = history.groupBy("window_day").agg(F.max("batch_id").alias("batch_id"))
    return history.join(newest, ["window_day", "batch_id"], "left_semi")


def merge_into_history(changed: DataFrame, path: str, batch_id: int) -> None:
    """Upsert changed statistics into a table keyed by (key, window_start).

    The table is partitioned by the window's day and versioned by micro-batch: a batch reads
    the newest earlier version of each day it touches, merges its changes (insert new windows,
    replace changed ones, delete nothing) and writes that day's new version under its own
    batch_id. Older versions stay in place, so nothing is deleted, and a retried batch rewrites
    only its own version with the same rows. A micro-batch costs the days it touches, not the
    whole table.
    """
    spark = changed.sparkSession
    changed = changed.withColumn("window_day", F.to_date("window_start"))
    days = [r["window_day"] for r in changed.select("window_day").distinct().collect()]
    if not days:
        return
    try:
        current = (spark.read.schema(HISTORY_SCHEMA).parquet(path)
                   .where(F.col("window_day").isin(days) & (F.col("batch_id") < batch_id)))
        current = _newest_versions(current).drop("batch_id")
    except AnalysisException as e:
        if "PATH_NOT_FOUND" not in str(e):
            raise
        current = spark.createDataFrame([], T.StructType(HISTORY_SCHEMA.fields[:-1]))
    merged = (current.join(changed, on=["key", "window_start"], how="left_anti")
              .unionByName(changed)
              .withColumn("batch_id", F.lit(batch_id).cast("bigint")))
    (merged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("window_day", "batch_id").parquet(path))


# ---------------------------------------------------------------------- readers

def latest_batch(spark: SparkSession, layout: StoreLayout):
    prog = read_table(spark, layout.progress, PROGRESS_SCHEMA)
    if prog is None:
        return None
    return prog.orderBy(F.col("batch_id").desc()).limit(1).first()


def read_live(spark: SparkSession, layout: StoreLayout) -> DataFrame:
    """The live statistics after the newest completed micro-batch, read from the store's
    saved state in the job's checkpoint folder."""
    last = latest_batch(spark, layout)
    table = None if last is None else read_table(spark, layout.live_state, STAT_SCHEMA)
    if table is None:
        return spark.createDataFrame([], STAT_SCHEMA)
    return table.where(F.col("batch_id") == last["batch_id"]).select(*STAT_COLUMNS)


def read_output(spark: SparkSession, layout: StoreLayout, name: str, schema: T.StructType
                ) -> DataFrame:
    table = read_table(spark, layout.table(name), schema)
    return spark.createDataFrame([], _with_batch(schema)) if table is None else table


def read_changelog(spark: SparkSession, layout: StoreLayout) -> DataFrame:
    """Every statistic update in order of micro-batch: the stat columns plus batch_id."""
    return read_output(spark, layout, "changelog", STAT_SCHEMA)


def read_history(spark: SparkSession, layout: StoreLayout) -> DataFrame:
    """The statistics history table: the newest version of every window day."""
    try:
        history = spark.read.schema(HISTORY_SCHEMA).parquet(layout.table("stats_history"))
    except AnalysisException as e:
        if "PATH_NOT_FOUND" not in str(e):
            raise
        return spark.createDataFrame([], STAT_SCHEMA)
    return _newest_versions(history).select(*STAT_COLUMNS)


def rebuild_from_changelog(changelog: DataFrame) -> DataFrame:
    """The statistics table recovered from its changelog: each (key, window)'s last entry."""
    cols = [c for c in STAT_COLUMNS if c not in ("key", "window_start")]
    return (
        changelog.groupBy("key", "window_start")
        .agg(F.max_by(F.struct(*cols), "batch_id").alias("_last"))
        .select("key", "window_start", *[F.col(f"_last.{c}").alias(c) for c in cols])
    )


def run_until_caught_up(source: DataFrame, store: StatisticsStore, query_name: str | None = None
                        ) -> None:
    """Run the store over everything the source has now, then stop (trigger availableNow)."""
    writer = (source.writeStream.foreachBatch(store.process_batch)
              .option("checkpointLocation", store.layout.checkpoint)
              .trigger(availableNow=True))
    if query_name:
        writer = writer.queryName(query_name)
    q = writer.start()
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()
