"""Streaming sources: the sale topic, and replay of landed tables as ordered file streams.

The statistics jobs read a stream whose rows have the landed-message schema
(`MESSAGE_SCHEMA`). Two sources produce it:

* `kafka_topic_stream` subscribes to the sale topic itself (needs the Kafka connector);
* `landed_topic_stream` reads a folder of landed Parquet files, one micro-batch per file,
  oldest file first.

`land_range` appends one arrival range of a landed table to such a folder, written in parallel;
a job that lands range after range and lets the stream catch up after each one replays the
table in arrival order at any size (see `windtally.streaming.jobs`). `replay_topic` lands a
small table as a few single files in arrival order; `replay_loads` lands uploaded files one
load per file, and `replay_requests` lands lookup requests.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from windtally.operators.arrival import arrival_range
from windtally.sources.tables import MESSAGE_SCHEMA, REQUEST_SCHEMA, UPLOAD_LINE_SCHEMA


def landed_topic_stream(spark: SparkSession, source_dir: str,
                        files_per_trigger: int | None = 1) -> DataFrame:
    """A stream of landed deliveries from a folder of Parquet files, oldest file first.

    With `files_per_trigger=None` every new file joins one micro-batch.
    """
    reader = spark.readStream.schema(MESSAGE_SCHEMA)
    if files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(source_dir)


def kafka_records_to_messages(records: DataFrame) -> DataFrame:
    """Map Kafka source rows (partition, offset, key, value, timestamp) to the landed-message
    schema.

    The topic has order only within a partition. arrival_seq keeps that order and differs for
    any two messages: the offset, then the partition (below 65,536). Jobs that need a clock
    should keep one per partition (see `windtally.streaming.topic`).
    """
    seq = F.col("offset") * F.lit(1 << 16) + F.col("partition")
    return records.select(
        seq.alias("arrival_seq"),
        F.col("partition").cast("int").alias("topic_partition"),
        F.col("offset").alias("topic_offset"),
        F.col("key").cast("string").alias("msg_key"),
        F.col("value").cast("string").alias("msg_value"),
        F.col("timestamp").alias("msg_ts"),
    )


def kafka_topic_stream(spark: SparkSession, bootstrap_servers: str, topic: str,
                       starting_offsets: str = "earliest") -> DataFrame:
    """The sale topic itself, mapped to the landed-message schema (needs the Kafka
    connector on the classpath)."""
    raw = (spark.readStream.format("kafka")
           .option("kafka.bootstrap.servers", bootstrap_servers)
           .option("subscribe", topic)
           .option("startingOffsets", starting_offsets)
           .load())
    return kafka_records_to_messages(raw)


def arrival_ranges(messages: DataFrame, parts: int, order_col: str = "arrival_seq",
                   most: int | None = None) -> list[tuple[int, int]]:
    """Cut the arrival positions of `messages` into consecutive ranges: `parts` of them, or more
    if these would hold more than `most` rows each on average."""
    rng = arrival_range(messages, order_col)
    if most is not None:
        parts = max(parts, -(-messages.count() // most))
    width = max(1, -(-(rng.hi - rng.lo + 1) // parts))
    ranges = []
    for i in range(parts):
        lo = rng.lo + i * width
        if lo > rng.hi:
            break
        ranges.append((lo, min(rng.hi, lo + width - 1)))
    return ranges


def land_range(messages: DataFrame, target_dir: str, lo: int, hi: int,
               order_col: str = "arrival_seq") -> None:
    """Append the rows with lo <= order_col <= hi to a landed folder, written in parallel by the
    tasks that read them and sorted by arrival within each file."""
    (messages.where(F.col(order_col).between(lo, hi)).sortWithinPartitions(order_col)
     .write.mode("append").parquet(target_dir))


def replay_topic(messages: DataFrame, target_dir: str, files: int = 4,
                 order_col: str = "arrival_seq") -> list[tuple[int, int]]:
    """Land `messages` into `target_dir` as `files` single files covering consecutive arrival
    ranges, written one after the other, so that a file stream with one file per trigger
    reads them in arrival order. Meant for small replays and tests; `land_range` lands a
    large range in parallel. Returns the ranges.
    """
    ranges = arrival_ranges(messages, files, order_col)
    for lo, hi in ranges:
        (messages.where(F.col(order_col).between(lo, hi))
         .coalesce(1).sortWithinPartitions(order_col)
         .write.mode("append").parquet(target_dir))
    return ranges


def replay_loads(lines: DataFrame, target_dir: str) -> int:
    """Land each upload load (file_name, loaded_at) as its own file, in loaded_at order.

    All files are written at once, a task for each. A file stream reads the oldest file first, so
    the files then get modification times in the order of their loads. The file system must keep
    these, as HDFS and local disks do.
    """
    spark = lines.sparkSession
    # One row per load, not per line.
    loads = lines.select("loaded_at", "file_name").distinct().withColumn(
        "_load", F.row_number().over(Window.orderBy("loaded_at", "file_name")) - 1)
    count = loads.count()
    if not count:
        return 0
    (lines.join(loads, ["loaded_at", "file_name"]).repartitionById(count, F.col("_load"))
     .sortWithinPartitions("line_no").select(*lines.columns)
     .write.mode("append").parquet(target_dir))
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(target_dir)
    fs = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    files = [f.getPath() for f in fs.listStatus(folder) if f.getPath().getName().startswith("part-")]
    # File names start with the number of the task that wrote them.
    files.sort(key=lambda path: int(path.getName().split("-")[1]))
    newest = int(time.time() * 1000)
    for number, path in enumerate(files):
        fs.setTimes(path, newest - len(files) + number, -1)
    return count


def upload_stream(spark: SparkSession, source_dir: str, files_per_trigger: int = 1
                  ) -> DataFrame:
    """A stream of uploaded lines from a folder of landed loads, one load per micro-batch."""
    return (spark.readStream.schema(UPLOAD_LINE_SCHEMA)
            .option("maxFilesPerTrigger", files_per_trigger)
            .parquet(source_dir))


def replay_requests(requests: DataFrame, target_dir: str, files: int = 4) -> None:
    """Land lookup requests as `files` files in request_id ranges, oldest range first."""
    replay_topic(requests, target_dir, files, order_col="request_id")


def request_stream(spark: SparkSession, source_dir: str, files_per_trigger: int = 1
                   ) -> DataFrame:
    return (spark.readStream.schema(REQUEST_SCHEMA)
            .option("maxFilesPerTrigger", files_per_trigger)
            .parquet(source_dir))
