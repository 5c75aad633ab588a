"""Shuffled shards by a keyed permutation of row numbers.

Every row gets a global row number in a fixed order. A Feistel network permutes the numbers
0..n-1; the permuted number gives the shard (remainder) and the slot in it (quotient). Shard and
slot of any row can so be computed from its number, the seed and n alone, the counts of the
shards differ by one at most, and the same input gives the same shuffle on any cluster.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from windtally.settings import ensure_checkpoint_dir

ROUNDS = 4


def number_rows(rows: DataFrame, order: list[str]) -> DataFrame:
    """`rows` with `row_number` (0..n-1 in the given order) and `row_count` (n).

    The rows are range-partitioned and sorted, so each task numbers its own share; one small row
    per partition carries the counts before it. Rows that tie in all of `order` are numbered in
    either order, spread over partitions however many there are. The placed rows are written to
    the checkpoint folder, since a second run of the range partitioner may cut elsewhere. Pass
    narrow rows. An empty table stays empty.
    """
    ensure_checkpoint_dir(rows.sparkSession)
    placed = (rows.withColumn("_tie", F.monotonically_increasing_id())
              .repartitionByRange(*order, "_tie").sortWithinPartitions(*order, "_tie")
              .drop("_tie").withColumn("_place", F.monotonically_increasing_id())
              .checkpoint())
    # The upper bits of the place are the partition, the lower 33 bits the position in it.
    part = F.shiftright("_place", 33)
    sizes = placed.groupBy(part.alias("_part")).agg(F.count("*").alias("_n"))
    before = sizes.select(
        "_part",
        (F.sum("_n").over(Window.orderBy("_part")) - F.col("_n")).alias("_before"),
        F.sum("_n").over(Window.partitionBy()).alias("row_count"))
    return (placed.withColumn("_part", part)
            .join(F.broadcast(before), "_part")  # one row per partition
            .withColumn("row_number", F.col("_before")
                        + F.col("_place").bitwiseAND(F.lit((1 << 33) - 1)))
            .drop("_part", "_place", "_before"))


def permuted(number: Column, count: Column, seed: int = 0) -> Column:
    """A permutation of 0..count-1, applied to `number`.

    The network works on a grid of a x b >= count cells, with fewer than a cells too many. A
    number that lands outside 0..count-1 walks on until it is inside; a walk meets each outside
    cell once at most, which bounds its length.
    """
    a = F.ceil(F.sqrt(count.cast("double"))).cast("bigint")
    b = F.ceil(count / a).cast("bigint")

    def once(x: Column) -> Column:
        left, right = F.floor(x / b).cast("bigint"), x % b
        for i in range(0, ROUNDS, 2):
            left = (left + F.pmod(F.xxhash64(F.lit(seed), F.lit(i), right), a)) % a
            right = (right + F.pmod(F.xxhash64(F.lit(seed), F.lit(i + 1), left), b)) % b
        return left * b + right

    first = once(number)
    walk = F.aggregate(F.sequence(F.lit(1).cast("bigint"), a * b - count), first,
                       lambda x, _: F.when(x < count, x).otherwise(once(x)))
    return F.when(first < count, first).otherwise(walk)


def assign_shards(rows: DataFrame, order: list[str], shards: int, seed: int = 0) -> DataFrame:
    """`rows` with `shard` (0..shards-1) and `slot` (gapless from 0 in each shard).

    Nulls in `order` sort first; repeated rows each get their own slot; an empty table gives an
    empty result. Columns named shard or slot are replaced.
    """
    numbered = number_rows(rows, order)
    place = permuted(F.col("row_number"), F.col("row_count"), seed)
    return (numbered.withColumn("_permuted", place)
            .withColumn("shard", (F.col("_permuted") % shards).cast("int"))
            .withColumn("slot", F.floor(F.col("_permuted") / shards).cast("bigint"))
            .drop("_permuted", "row_number", "row_count"))
