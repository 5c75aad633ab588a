"""Declared schemas and batch readers for the landed tables.

Every reader passes its schema explicitly, so nothing is inferred and a drifted file fails
loudly instead of changing types downstream.

* `sale_messages`: one row per delivery of a sale-topic message to the consumer. Rows that share
  `arrival_seq` are copies the landing wrote twice; (topic_partition, topic_offset) names a
  message, which consumer restarts may deliver again under a later `arrival_seq`.
* `sale_upload_lines`: one row per text line of an uploaded JSON-lines file and load.
* `stat_requests`: one row per statistic lookup request.
* `consumer_sessions`: one row per consumer session and topic partition, with the first arrival
  position it delivered there.
* `upload_pickups`: one row per uploaded load, with the time a reader picked it up.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

MESSAGE_SCHEMA = T.StructType([
    T.StructField("arrival_seq", T.LongType()),
    T.StructField("topic_partition", T.IntegerType()),
    T.StructField("topic_offset", T.LongType()),
    T.StructField("msg_key", T.StringType()),
    T.StructField("msg_value", T.StringType()),
    T.StructField("msg_ts", T.TimestampType()),
])

UPLOAD_LINE_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
    T.StructField("loaded_at", T.TimestampType()),
])

REQUEST_SCHEMA = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("requested_at", T.TimestampType()),
    T.StructField("year", T.StringType()),
    T.StructField("make", T.StringType()),
])

SESSION_SCHEMA = T.StructType([
    T.StructField("session_id", T.LongType()),
    T.StructField("topic_partition", T.IntegerType()),
    T.StructField("first_seq", T.LongType()),
    T.StructField("started_at", T.TimestampType()),
])

PICKUP_SCHEMA = T.StructType([
    T.StructField("pickup_id", T.LongType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("loaded_at", T.TimestampType()),
    T.StructField("picked_at", T.TimestampType()),
])

MESSAGES = "sale_messages"
UPLOAD_LINES = "sale_upload_lines"
REQUESTS = "stat_requests"
SESSIONS = "consumer_sessions"
PICKUPS = "upload_pickups"


def table_path(tables_dir: str, name: str) -> str:
    """Location of one landed table inside a folder of tables."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.schema(MESSAGE_SCHEMA).parquet(table_path(tables_dir, MESSAGES))


def read_upload_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.schema(UPLOAD_LINE_SCHEMA).parquet(table_path(tables_dir, UPLOAD_LINES))


def read_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.schema(REQUEST_SCHEMA).parquet(table_path(tables_dir, REQUESTS))


def read_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.schema(SESSION_SCHEMA).parquet(table_path(tables_dir, SESSIONS))


def read_pickups(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.schema(PICKUP_SCHEMA).parquet(table_path(tables_dir, PICKUPS))


def spread(df: DataFrame, by: str | None = None) -> DataFrame:
    """Give a scan of a few large row groups enough tasks for CPU-heavy work (JSON decoding).

    Large tables already arrive in many splits and pass through unchanged; only a scan with
    fewer partitions than the cluster's default parallelism is redistributed. Spreading by
    `by` (hash) instead of round-robin lets a later step that groups on that column, such as
    collapsing copies of a delivery, reuse this shuffle.
    """
    target = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < target:
        return df.repartition(target, by) if by else df.repartition(target)
    return df
