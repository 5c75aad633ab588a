"""One clean ledger of genuine sales out of several sources that repeat each other.

A sale is known by its id together with its make and year. Messages that producers sent twice and
lines of files that repeat topic messages carry the same three values and become one row. An id that
is missing or empty identifies nothing: such records are never merged, and never grouped either, so
they don't meet in one task however many there are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from windtally.functions.keys import sale_key
from windtally.functions.time import window_start

IDENTITY = ("id", "make", "year")
# Where a record stood in its source; the first of equal ones stays, topic before upload.
ORIGIN = ("ts", "source", "arrival_seq", "file_name", "line_no")
LEDGER_COLUMNS = ("source", "arrival_seq", "file_name", "line_no", *IDENTITY, "key", "ts", "copies")


def topic_candidates(first_sales: DataFrame) -> DataFrame:
    """Valid first deliveries as ledger candidates."""
    return first_sales.select(
        *IDENTITY, "ts", F.lit("topic").alias("source"), "arrival_seq",
        F.lit(None).cast("string").alias("file_name"), F.lit(None).cast("bigint").alias("line_no"))


def upload_candidates(first_loaded: DataFrame) -> DataFrame:
    """Valid lines of first loads as ledger candidates."""
    return first_loaded.select(
        *IDENTITY, "ts", F.lit("upload").alias("source"),
        F.lit(None).cast("bigint").alias("arrival_seq"), "file_name", "line_no")


def merge_sales(candidates: DataFrame) -> DataFrame:
    """One row per sale, from its earliest record, with the number of records merged (`copies`)."""
    known = F.coalesce(F.col("id") != "", F.lit(False))
    merged = (candidates.where(known).groupBy(*IDENTITY)
              .agg(F.min(F.struct(*ORIGIN)).alias("_first"), F.count(F.lit(1)).alias("copies"))
              .select(*IDENTITY, "_first.*", "copies"))
    alone = candidates.where(~known).withColumn("copies", F.lit(1).cast("bigint"))
    return (merged.unionByName(alone).withColumn("key", sale_key("year", "make"))
            .select(*LEDGER_COLUMNS))


def best_sellers(ledger: DataFrame, places: int = 10) -> DataFrame:
    """The keys sold most in each hour: hour_start, key, rank, sales, share, previous_rank.

    Keys with equal sales share a rank, so an hour may have more than `places` rows. `share` is the
    part of all the hour's sales; `previous_rank` is the rank one hour earlier, however low, or null
    if the key sold nothing then. Windows run over counts per hour and key, not over sales.
    """
    hour = 3_600_000_000
    sold = (ledger.groupBy(window_start("ts", hour).alias("hour_start"), "key")
            .agg(F.count(F.lit(1)).alias("sales")))
    in_hour = Window.partitionBy("hour_start")
    of_key = Window.partitionBy("key").orderBy("hour_start")
    an_hour_apart = (F.unix_micros("hour_start")
                     - F.unix_micros(F.lag("hour_start").over(of_key)) == hour)
    return (sold
            .withColumn("rank", F.rank().over(in_hour.orderBy(F.desc("sales"))).cast("bigint"))
            .withColumn("share", F.col("sales") / F.sum("sales").over(in_hour))
            .withColumn("previous_rank", F.when(an_hour_apart, F.lag("rank").over(of_key)))
            .where(F.col("rank") <= places)
            .select("hour_start", "key", "rank", "sales", "share", "previous_rank"))
