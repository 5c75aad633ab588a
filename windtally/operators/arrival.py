"""Running values in arrival order, without a single-partition window.

Several rules depend on everything that arrived before a record: the store's expiry clock is
the largest window start seen so far over all keys, and a running statistic counts the earlier
sales of its window. Written directly, such a window function has no partition key (or a hot
one) and runs in one task.

Instead, the arrival positions are cut into ranges ("buckets") of bounded size. Each bucket
computes its own running value after one shuffle; a small per-bucket summary, combined over the
preceding buckets, is joined back as the carry-in value. Because arrival positions are unique
after copies are collapsed, a bucket never holds more rows than its width, so a hot key or a
burst of traffic is split instead of landing in one task.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from windtally.settings import ensure_checkpoint_dir

# Largest arrival range handled by one task of a running computation.
DEFAULT_ROWS_PER_BUCKET = 1 << 20

# Upper bound on the number of buckets, which bounds the per-bucket summary tables.
DEFAULT_MAX_BUCKETS = 1 << 16

BUCKET = "_arrival_bucket"


@dataclass(frozen=True)
class ArrivalRange:
    """Smallest and largest arrival position of a table."""

    lo: int
    hi: int

    def bucket_width(self, rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET,
                     max_buckets: int = DEFAULT_MAX_BUCKETS) -> int:
        span = self.hi - self.lo + 1
        return max(int(rows_per_bucket), math.ceil(span / max_buckets), 1)

    def bucket_count(self, rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> int:
        return math.ceil((self.hi - self.lo + 1) / self.bucket_width(rows_per_bucket))

    def stretch(self, rows: int, rows_per_task: int) -> int:
        """How many positions hold about `rows_per_task` of `rows` rows spread over the range."""
        return math.ceil((self.hi - self.lo + 1) / math.ceil(max(rows, 1) / rows_per_task))


def arrival_range(df: DataFrame, order_col: str = "arrival_seq") -> ArrivalRange:
    """Bounds of the arrival positions: a one-row aggregate that only reads `order_col`."""
    row = df.agg(F.min(order_col).alias("lo"), F.max(order_col).alias("hi")).first()
    if row is None or row["lo"] is None:
        return ArrivalRange(0, 0)
    return ArrivalRange(int(row["lo"]), int(row["hi"]))


def with_bucket(df: DataFrame, rng: ArrivalRange, order_col: str = "arrival_seq",
                rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    width = rng.bucket_width(rows_per_bucket)
    return df.withColumn(
        BUCKET, F.floor((F.col(order_col) - F.lit(rng.lo)) / F.lit(width)).cast("bigint")
    )


def _checkpoint_keeping_partitioning(df: DataFrame) -> DataFrame:
    """Save `df` with a reliable checkpoint whose hash partitioning the planner still knows.

    An adaptive plan does not report its output partitioning to the checkpoint, so the
    checkpoint job is planned without adaptive execution; later queries over the checkpoint
    keep it.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    key = "spark.sql.adaptive.enabled"
    before = spark.conf.get(key)
    spark.conf.set(key, "false")
    try:
        return df.checkpoint(eager=True)
    finally:
        spark.conf.set(key, before)


def running_over_arrival(
    df: DataFrame,
    rng: ArrivalRange,
    value: Column | None,
    how: str,
    out_col: str,
    by: tuple[str, ...] = (),
    order_col: str = "arrival_seq",
    rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET,
    materialize: bool = True,
) -> DataFrame:
    """Add `out_col`: the running max of `value` (how="max") or the running count of distinct
    `order_col` values (how="count") over the rows of the same `by` group with `order_col` <=
    the row's own. Copies (rows repeating an `order_col` value) are collapsed to one row.

    Plan: one shuffle on (by, bucket). With `materialize`, the shuffled narrow rows are saved
    with a reliable checkpoint, which keeps their hash partitioning, so the sorted window per
    (by, bucket) and the per-bucket totals both read them without another shuffle and without
    recomputing the input. The totals of earlier buckets (a table of at most one row per
    bucket and group) are joined back on (by, bucket); only that small side moves.
    """
    if how not in ("max", "count"):
        raise ValueError("how must be 'max' or 'count'")
    keys = [*by, BUCKET]
    part = with_bucket(df, rng, order_col, rows_per_bucket)
    if how == "max":
        part = part.withColumn("_running_value", value)
    # An explicit partition count keeps the hash partitioning fixed (adaptive execution does
    # not coalesce it), so it survives the checkpoint and later steps on `keys` reuse it. About
    # one partition per bucket keeps each sorted window task near one bucket's size; the count
    # stays within 64 times the configured shuffle partitions.
    # With no grouping columns the bucket is the whole key, so one partition per bucket is
    # enough and small inputs do not pay for empty tasks.
    configured = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    buckets = min(rng.bucket_count(rows_per_bucket), 64 * configured)
    partitions = buckets if not by else max(configured, buckets)
    part = part.repartition(partitions, *keys)
    if materialize:
        part = _checkpoint_keeping_partitioning(part)

    ordered = Window.partitionBy(*keys).orderBy(order_col)
    if how == "max":
        in_bucket = F.max("_running_value").over(
            ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow))
        bucket_total = F.max("_running_value")
        carry_total = F.max("_bucket_total")
    else:
        in_bucket = F.dense_rank().over(ordered)
        bucket_total = F.count_distinct(order_col)
        carry_total = F.sum("_bucket_total")
    local = (
        part.withColumn("_in_bucket", in_bucket)
        .withColumn("_copy", F.lag(order_col).over(ordered) == F.col(order_col))
        .where(F.col("_copy").isNull() | ~F.col("_copy"))
    )
    if rng.bucket_count(rows_per_bucket) == 1:  # nothing to carry in
        others = [c for c in df.columns if c not in by]
        done = F.col("_in_bucket") if how == "max" else F.col("_in_bucket").cast("bigint")
        return local.select(*by, *others, done.alias(out_col))
    earlier = Window.partitionBy(*by).orderBy(BUCKET).rowsBetween(
        Window.unboundedPreceding, -1)
    carry = (
        part.groupBy(*keys).agg(bucket_total.alias("_bucket_total"))
        .withColumn("_carry", carry_total.over(earlier))
        .select(*keys, "_carry")
    )
    joined = local.join(carry, on=keys, how="left")
    if how == "max":
        result = F.greatest(F.col("_in_bucket"), F.col("_carry"))
    else:
        result = F.col("_in_bucket") + F.coalesce(F.col("_carry"), F.lit(0))
    drop = [BUCKET, "_in_bucket", "_carry", "_copy"] + (
        ["_running_value"] if how == "max" else [])
    return joined.withColumn(out_col, result).drop(*drop)


def latest_before(
    events: DataFrame,
    probes: DataFrame,
    value: str,
    out_col: str,
    by: tuple[str, ...] = (),
    inclusive: bool = True,
    rows_per_task: int = DEFAULT_ROWS_PER_BUCKET,
) -> DataFrame:
    """Add `out_col` to `probes`: the largest `value` among the events up to each one's position.

    Both tables have an integer column `position` and the columns `by`; events and probes are
    matched within a group. With `inclusive=False` only events before the position count. Probes at
    one position of a group must be one row, and so must events. A probe without an event before
    it gets null.

    Events and probes are laid out on one line, a probe just after or just before an event at its
    position, and a running maximum is taken over that line (`running_over_arrival`), in stretches of
    about `rows_per_task` rows. So neither a long line nor a large group runs in one task. Both
    tables are read twice, so they are best saved before.
    """
    shift = 0 if inclusive else 1
    line = events.select(*by, (F.col("position") * 2 + shift).alias("_place"),
                         F.col(value).alias("_value")).unionByName(
        probes.withColumns({"_place": F.col("position") * 2 + 1 - shift,
                            "_probe": F.lit(True)}), allowMissingColumns=True)
    ends = line.agg(F.min("_place"), F.max("_place"), F.count(F.lit(1))).first()
    rng = ArrivalRange(ends[0] or 0, ends[1] or 0)
    # Positions may be far apart, like times in microseconds.
    stretch = rng.stretch(ends[2], rows_per_task)
    found = running_over_arrival(line, rng, F.col("_value"), "max", out_col, by=by,
                                 order_col="_place", rows_per_bucket=stretch)
    return found.where("_probe").select(*probes.columns, out_col)


def kth_smallest(df: DataFrame, col: str, k: int, bins: int = 4096) -> int | None:
    """The exact k-th smallest (1-based) value of an integer column.

    Each step scans only `col` inside the current range, with the range filter pushed to the
    scan, and collects a histogram of at most `bins` rows; the range shrinks by a factor of
    `bins` per step, so a 64-bit range needs at most six steps and no step holds more than
    `bins` values on the driver.
    """
    row = df.agg(F.min(col).alias("lo"), F.max(col).alias("hi"),
                 F.count(col).alias("n")).first()
    if row is None or row["n"] == 0 or not 1 <= k <= row["n"]:
        return None
    lo, hi, below = int(row["lo"]), int(row["hi"]), 0
    while lo < hi:
        width = max(1, math.ceil((hi - lo + 1) / bins))
        hist = (
            df.where(F.col(col).between(lo, hi))
            .groupBy(F.floor((F.col(col) - F.lit(lo)) / F.lit(width)).alias("b"))
            .agg(F.count(F.lit(1)).alias("n"))
            .collect()
        )
        for r in sorted(hist, key=lambda r: r["b"]):
            if below + r["n"] >= k:
                lo, hi = lo + int(r["b"]) * width, min(hi, lo + (int(r["b"]) + 1) * width - 1)
                break
            below += r["n"]
        if width == 1:
            return lo
    return lo


def lower_median(df: DataFrame, col: str) -> int | None:
    """The lower median of an integer column: its ceil(n/2)-th smallest value.

    Filtering `col <= lower_median` keeps exactly the rows at or below the median, the same
    rows as comparing with the mean of the two middle values when n is even.
    """
    n = df.where(F.col(col).isNotNull()).count()
    return kth_smallest(df, col, (n + 1) // 2) if n else None
