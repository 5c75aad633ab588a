"""Sales and statistics as message records (string key plus JSON value), and durable copies.

Values are written with `to_json` on a struct with null fields kept, so a null label is written
as JSON null rather than omitted, and any Unicode, quote, backslash or control character
survives the round trip through `from_json`.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from windtally.functions.payload import sale_json, statistic_json
from windtally.operators.arrival import ArrivalRange

STATISTIC_VALUE_SCHEMA = T.StructType([
    T.StructField("make", T.StringType()),
    T.StructField("year", T.StringType()),
    T.StructField("quantity", T.LongType()),
])


def encode_sales(keyed: DataFrame) -> DataFrame:
    """Keyed sales as records: arrival_seq, record_key, record_value."""
    return keyed.select("arrival_seq", F.col("key").alias("record_key"),
                        sale_json("id", "make", "year").alias("record_value"))


def encode_statistics(stats: DataFrame) -> DataFrame:
    """Statistics as records: key, window_start, record_value {make, year, quantity}."""
    return stats.select("key", "window_start",
                        statistic_json("make", "year", "quantity").alias("record_value"))


def decode_statistics(records: DataFrame, value_col: str = "record_value") -> DataFrame:
    """Read statistic records back into make, year and quantity columns."""
    parsed = F.from_json(value_col, STATISTIC_VALUE_SCHEMA, {"mode": "FAILFAST"})
    return records.withColumn("_v", parsed).select(
        *[c for c in records.columns if c != value_col],
        F.col("_v.make").alias("make"), F.col("_v.year").alias("year"),
        F.col("_v.quantity").alias("quantity"),
    )


def key_partition(key_col: str, partitions: int):
    """Stable partition number 0..partitions-1 of a key."""
    return F.pmod(F.xxhash64(F.col(key_col)), F.lit(partitions)).cast("int")


def write_through(keyed: DataFrame, location: str, partitions: int = 10,
                  key_col: str = "key", order_col: str = "arrival_seq",
                  rng: ArrivalRange | None = None, slices: int = 1) -> None:
    """Write keyed records to a durable copy split into `partitions` parts by key.

    Each part is one folder (`part=N`) written by a task of its own, sorted by (key, arrival), so a
    reader of a part gets every record of its keys in arrival order.

    A part may be too large for one task, above all one with a hot key. The arrival range `rng` is
    then cut into `slices`, each written by its own task. Files of a part are in order of arrival
    by their names.
    """
    writer = F.col("part")
    if slices > 1:
        width = math.ceil((rng.hi - rng.lo + 1) / slices)
        writer = writer * slices + F.floor((F.col(order_col) - rng.lo) / width).cast("int")
    (
        keyed.withColumn("part", key_partition(key_col, partitions))
        .repartitionById(partitions * slices, writer)
        .sortWithinPartitions("part", key_col, order_col)
        .write.mode("overwrite").partitionBy("part").parquet(location)
    )


def read_through(spark: SparkSession, location: str, schema: T.StructType | None = None
                 ) -> DataFrame:
    """Read a copy written by `write_through`; `part` comes back as a column."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(location)


def through(keyed: DataFrame, location: str, partitions: int = 10,
            rng: ArrivalRange | None = None, slices: int = 1) -> DataFrame:
    """Write the keyed copy and continue from it, cutting the lineage at the durable copy."""
    write_through(keyed, location, partitions, rng=rng, slices=slices)
    return read_through(keyed.sparkSession, location)
