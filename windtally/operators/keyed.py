"""Keying sales by their normalized year and make."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from windtally.functions.keys import key_part, sale_key

KEYED_COLUMNS = ("arrival_seq", "key", "id", "make", "year", "ts")


def rekey(sales: DataFrame) -> DataFrame:
    """Attach the statistic key to every sale; the sale itself stays as it was."""
    return sales.withColumn("key", sale_key("year", "make"))


def keyed_sales(sales: DataFrame) -> DataFrame:
    """The keyed-sale record: arrival_seq, key, id, make, year, ts."""
    return rekey(sales).select(*KEYED_COLUMNS)


def normalize_keys(sales: DataFrame) -> DataFrame:
    """Every distinct raw (year, make) spelling with its key and number of sales.

    Null is a value of its own in the grouping, so (null, 'A') and ('NULL', 'A') stay apart while
    sharing the key 'null_a'. The aggregation is partial before the shuffle, so a hot spelling
    costs one row per task.
    """
    return (
        sales.groupBy("year", "make")
        .agg(F.count(F.lit(1)).alias("sales"))
        .select("year", "make", sale_key("year", "make").alias("key"), "sales")
    )


def key_collisions(sales: DataFrame) -> DataFrame:
    """Keys reached by two or more distinct normalized (year, make) pairs.

    A pair is (lower(trim(year)), lower(trim(make))), so spellings differing only in case or
    surrounding white space, and null versus 'NULL', are one pair. Pairs are counted per key
    after a first aggregation per (key, pair), so a hot key only ships its distinct pairs.
    """
    per_pair = (
        sales.select(
            sale_key("year", "make").alias("key"),
            F.lower(key_part("year")).alias("pyear"),
            F.lower(key_part("make")).alias("pmake"),
        )
        .groupBy("key", "pyear", "pmake")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return (
        per_pair.groupBy("key")
        .agg(
            F.array_sort(F.array_distinct(F.collect_list("pyear"))).alias("years"),
            F.count(F.lit(1)).alias("pairs"),
            F.sum("n").alias("sales"),
        )
        .where(F.col("pairs") >= 2)
    )
