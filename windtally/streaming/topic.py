"""The statistics store of a live topic, which has order only within each partition.

Every partition has a clock of its own: the newest window among its sales so far. Each
micro-batch writes what it adds to the statistics, not their new values. The history is the sum of
these additions, so it depends neither on where batches end nor on how partitions interleave.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from windtally.functions.time import window_end
from windtally.operators import decode
from windtally.operators.arrival import arrival_range
from windtally.operators.keyed import rekey
from windtally.operators.lateness import flag_late
from windtally.operators.windows import STAT_COLUMNS, assign_windows
from windtally.settings import StatsSettings, ensure_checkpoint_dir
from windtally.streaming.store import StoreLayout, _write_batch, read_table, remove_own_folder

CLOCKS = T.StructType([T.StructField("topic_partition", T.IntegerType()),
                       T.StructField("clock", T.TimestampType())])
# When and where the sale was made that gives an addition its labels, and the labels.
LAST = T.StructType([
    T.StructField("ts", T.TimestampType()), T.StructField("topic_partition", T.IntegerType()),
    T.StructField("topic_offset", T.LongType()), T.StructField("make", T.StringType()),
    T.StructField("year", T.StringType())])
ADDITIONS = T.StructType([
    T.StructField("key", T.StringType()), T.StructField("window_start", T.TimestampType()),
    T.StructField("quantity", T.LongType()), T.StructField("last", LAST)])


@dataclass
class TopicStore:
    """Pass `process_batch` to foreachBatch of a stream with the landed-message schema.

    The stream must give each message once, in order of offset within its partition. Sales whose
    window had expired go to the table late_sales, bad messages to quarantine. A retried batch
    replaces what it wrote before.
    """

    layout: StoreLayout
    settings: StatsSettings = StatsSettings()

    def _clocks(self, spark: SparkSession, batch_id: int) -> DataFrame:
        """Each partition's clock before this batch."""
        clocks = read_table(spark, f"{self.layout.state}/clocks", CLOCKS)
        if clocks is None:
            return spark.createDataFrame([], CLOCKS)
        return (clocks.where(F.col("batch_id") < batch_id).groupBy("topic_partition")
                .agg(F.max("clock").alias("clock")))

    def _add(self, additions: DataFrame, batch_id: int) -> None:
        _write_batch(additions, self.layout.table("additions"), batch_id)

    def process_batch(self, batch: DataFrame, batch_id: int) -> None:
        spark, table = batch.sparkSession, self.layout.table
        ensure_checkpoint_dir(spark)
        decoded = decode.decode_messages(batch, keep=("msg_value",)).persist(
            StorageLevel.MEMORY_AND_DISK)
        _write_batch(decoded.where("reason is not null").select(
            "topic_partition", "topic_offset", "msg_value", "reason"), table("quarantine"),
            batch_id)
        sales = assign_windows(rekey(decoded.where("reason is null").drop(
            "reason", "msg_value")), self.settings)
        seeded = sales.join(self._clocks(spark, batch_id), "topic_partition", "left")
        flagged = flag_late(
            seeded, arrival_range(batch, "topic_offset"), self.settings,
            clock_by=("topic_partition",), initial_clock=F.col("clock"),
            order_col="topic_offset", materialize=False).persist(StorageLevel.MEMORY_AND_DISK)
        _write_batch(flagged.where("late").drop("clock", "late"), table("late_sales"), batch_id)
        last = F.struct(*LAST.fieldNames())
        _write_batch(flagged.groupBy("topic_partition").agg(F.max("clock_start").alias("clock")),
                     f"{self.layout.state}/clocks", batch_id)
        self._add(flagged.where("not late").groupBy("key", "window_start").agg(
            F.count(F.lit(1)).alias("quantity"), F.max(last).alias("last")), batch_id)
        flagged.unpersist()
        decoded.unpersist()


@dataclass
class LiveTopicStore(TopicStore):
    """A `TopicStore` that keeps only the windows some partition could still add to.

    Such a window starts after the slowest partition's clock less the retention. The others are
    deleted with all that led to them, so there is no history. `partitions` are those of the topic:
    one that had no sale yet may begin with any window, so nothing is deleted before it does. The
    store can be read at any time (`read_live_topic`): the version before the newest stays.
    """

    partitions: tuple[int, ...] = ()
    runs: list[int] = field(default_factory=list)

    def _add(self, additions: DataFrame, batch_id: int) -> None:
        spark, path = additions.sparkSession, self.layout.live_state
        live, before = additions, read_table(spark, path, ADDITIONS)
        if before is not None:
            live = summed(additions.unionByName(
                before.where(F.col("batch_id") == batch_id - 1).drop("batch_id")))
        clocks = self._clocks(spark, batch_id + 1)
        begun = {row.topic_partition for row in clocks.select("topic_partition").collect()}
        if begun.issuperset(self.partitions):
            live = still_open(live, clocks, self.settings)
        _write_batch(live, path, batch_id)
        for old in [b for b in self.runs if b < batch_id - 1]:
            remove_own_folder(spark, f"{path}/batch_id={old}")
            self.runs.remove(old)
        self.runs.append(batch_id)


def summed(additions: DataFrame) -> DataFrame:
    return additions.groupBy("key", "window_start").agg(
        F.sum("quantity").alias("quantity"), F.max("last").alias("last"))


def still_open(stats: DataFrame, clocks: DataFrame, settings: StatsSettings) -> DataFrame:
    """The windows that a partition could still add a sale to on time."""
    slowest = (clocks.groupBy("topic_partition").agg(F.max("clock").alias("clock"))
               .agg(F.min(F.unix_micros("clock"))).first()[0])
    return stats.where(F.unix_micros("window_start") > F.lit(slowest) - settings.retention_us)


def read_live_topic(spark: SparkSession, layout: StoreLayout,
                    settings: StatsSettings = StatsSettings()) -> DataFrame:
    """What a `LiveTopicStore` holds. Partitions without any sale don't count."""
    live = read_table(spark, layout.live_state, ADDITIONS)
    clocks = read_table(spark, f"{layout.state}/clocks", CLOCKS)
    newest = None if live is None else live.agg(F.max("batch_id")).first()[0]
    if newest is None:
        return _statistics(spark.createDataFrame([], ADDITIONS), settings)
    return _statistics(still_open(live.where(F.col("batch_id") == newest),
                                  clocks.where(F.col("batch_id") <= newest), settings), settings)


def read_topic_history(spark: SparkSession, layout: StoreLayout,
                       settings: StatsSettings = StatsSettings()) -> DataFrame:
    """Every window that was ever live, at its value so far."""
    additions = read_table(spark, layout.table("additions"), ADDITIONS)
    if additions is None:
        additions = spark.createDataFrame([], ADDITIONS)
    return _statistics(summed(additions), settings)


def _statistics(sums: DataFrame, settings: StatsSettings) -> DataFrame:
    return (sums.withColumn("window_end", window_end("window_start", settings.window_us))
            .select("*", "last.make", "last.year").select(*STAT_COLUMNS))
