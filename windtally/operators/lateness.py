"""The store's expiry clock, late sales, and the statistics the store actually keeps.

Rule: let C be the largest window start among all sales that arrived so far (over all keys,
the sale itself included). A window is live while window_start > C - R. A sale whose window is
no longer live when it arrives is late, and the store discards it. Consequences:

* one key's sale can expire another key's window;
* a late sale never moves the clock;
* with R = W only sales of the newest window so far are on time;
* the final live content does not depend on how the input was split into batches.

The clock is a running maximum in arrival order, computed with `running_over_arrival`, so no
stage needs a single partition over the sales.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from windtally.operators.arrival import DEFAULT_ROWS_PER_BUCKET, ArrivalRange, \
    running_over_arrival
from windtally.operators.windows import STAT_COLUMNS, window_statistics
from windtally.settings import StatsSettings


def flag_late(
    windowed: DataFrame,
    rng: ArrivalRange,
    settings: StatsSettings = StatsSettings(),
    clock_by: tuple[str, ...] = (),
    initial_clock: Column | None = None,
    order_col: str = "arrival_seq",
    materialize: bool = True,
    rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET,
) -> DataFrame:
    """Add clock_start (C at the sale's arrival) and late (window_start <= C - R).

    `clock_by` keeps one clock per group, e.g. per topic partition for a source without order
    across partitions. `initial_clock` seeds the clock with what earlier input already moved it
    to, which is how a micro-batch continues where the previous one stopped. Copies (rows with
    the same `order_col`) are collapsed.
    """
    clocked = running_over_arrival(
        windowed, rng, F.col("window_start"), "max", "clock_start",
        by=clock_by, order_col=order_col, materialize=materialize,
        rows_per_bucket=rows_per_bucket,
    )
    if initial_clock is not None:
        clocked = clocked.withColumn("clock_start", F.greatest("clock_start", initial_clock))
    expired_before = F.unix_micros("clock_start") - F.lit(settings.retention_us)
    return clocked.withColumn("late", F.unix_micros("window_start") <= expired_before)


def first_arrivals(windowed: DataFrame) -> DataFrame:
    """For each window start, the arrival position of its first sale: window_start, arrival_seq.

    The clock depends on nothing else.
    """
    return windowed.groupBy("window_start").agg(F.min("arrival_seq").alias("arrival_seq"))


def last_chances(windowed: DataFrame, settings: StatsSettings = StatsSettings()) -> DataFrame:
    """For each window start, the arrival position at which it expired: window_start, expired_at.

    A window expires with the first sale of any window that starts R or more after it. So one
    minimum per window tells, and no sale needs a clock of its own. Null while a window is live.
    """
    # Newest first, so that the later windows of a row are a growing frame, summed up as it grows.
    later = Window.orderBy(-F.unix_micros("window_start")).rangeBetween(
        Window.unboundedPreceding, -settings.retention_us)
    return first_arrivals(windowed).select(
        "window_start", F.min("arrival_seq").over(later).alias("expired_at"))


def split_late(windowed: DataFrame, firsts: DataFrame, rng: ArrivalRange,
               settings: StatsSettings = StatsSettings(), initial_clock: Column | None = None,
               rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> tuple[DataFrame, DataFrame]:
    """The sales on time, and the late ones with their clock_start, as `flag_late` tells them.

    `firsts` from `first_arrivals` decides which sales are late. Only these are then put in order
    to find their clock, together with the first sale of each window, which moves it. Each sale
    must be one row.
    """
    chances = last_chances(firsts, settings).join(
        firsts.withColumnRenamed("arrival_seq", "_first"), "window_start")
    late = F.coalesce(F.col("arrival_seq") >= F.col("expired_at"), F.lit(False))
    if initial_clock is not None:
        late |= (F.unix_micros("window_start")
                 <= F.unix_micros(initial_clock) - F.lit(settings.retention_us))
    marked = windowed.join(chances, "window_start").withColumn("_late", late)
    clocked = flag_late(
        marked.where(F.col("_late") | (F.col("arrival_seq") == F.col("_first")))
        .select(*windowed.columns),
        rng, settings, initial_clock=initial_clock, materialize=False,
        rows_per_bucket=rows_per_bucket)
    return (marked.where(~F.col("_late")).select(*windowed.columns),
            clocked.where(F.col("late")).drop("late"))


def on_time(windowed: DataFrame, chances: DataFrame) -> DataFrame:
    """The sales that arrived before their window expired (`chances` from `last_chances`)."""
    expired = F.coalesce(F.col("arrival_seq") >= F.col("expired_at"), F.lit(False))
    return windowed.join(chances, "window_start").where(~expired).drop("expired_at")


def late_aware_statistics(flagged: DataFrame, settings: StatsSettings = StatsSettings()
                          ) -> DataFrame:
    """Statistics as the store builds them: late sales discarded, every window that was ever
    live kept at its final value."""
    return window_statistics(flagged.where(~F.col("late")), settings)


def live_after(stats: DataFrame, clock: Column, settings: StatsSettings = StatsSettings()
               ) -> DataFrame:
    """Keep the windows still inside retention for clock value C: window_start > C - R."""
    cutoff = F.unix_micros(clock) - F.lit(settings.retention_us)
    return stats.where(F.unix_micros("window_start") > cutoff)


def newest_window(df: DataFrame) -> Column:
    """The clock after all of `df`: its largest window start, as a scalar subquery."""
    return df.agg(F.max("window_start")).scalar()


def retained_statistics(flagged: DataFrame, settings: StatsSettings = StatsSettings()
                        ) -> DataFrame:
    """The store's live content after all sales in `flagged`."""
    stats = late_aware_statistics(flagged, settings)
    # Late sales never move the clock, so the newest window among the kept statistics is the
    # clock over all sales.
    return live_after(stats, newest_window(stats), settings).select(*STAT_COLUMNS)


def live_statistics(windowed: DataFrame, settings: StatsSettings = StatsSettings()
                    ) -> DataFrame:
    """The store's live content after all sales, straight from windowed sales.

    A sale in a window that is live at the end was never late, since the clock only rises. So
    no sale needs its own clock: the statistics of the newest windows are already right.
    """
    stats = window_statistics(windowed, settings)
    return live_after(stats, newest_window(stats), settings).select(*STAT_COLUMNS)


def late_drop_summary(flagged: DataFrame) -> DataFrame:
    """Per window holding late sales: how many were discarded, over how many keys, and the
    first and last arrival among them."""
    return (
        flagged.where(F.col("late"))
        .groupBy("window_start")
        .agg(
            F.count(F.lit(1)).alias("late_sales"),
            F.count_distinct("key").alias("keys"),
            F.min("arrival_seq").alias("first_arrival"),
            F.max("arrival_seq").alias("last_arrival"),
        )
    )


def retention_costs(flagged: DataFrame, window_us: int, settings_count: int) -> DataFrame:
    """What retention of 1, 2, ... `settings_count` windows would have cost over the same sales.

    One row each: retention_ms, late_sales, lost_windows (no sale of theirs was on time) and
    live_rows (windows in the store at the end). `flagged` has each sale's clock_start; any flag in
    it is ignored.

    A sale is late under a retention of k windows when its window starts at least k windows before
    the clock. So each sale's lag decides for all settings at once: the sales are read once and
    summed up by lag, and only these sums meet the settings.
    """
    def windows_between(start: Column, end: Column) -> Column:
        gap = (F.unix_micros(end) - F.unix_micros(start)) / F.lit(window_us)
        return F.least(gap, F.lit(settings_count)).cast("int")

    lag = windows_between(F.col("window_start"), F.col("clock_start"))
    per_window = (flagged.groupBy("key", "window_start", lag.alias("lag"))
                  .agg(F.count(F.lit(1)).alias("sales"))
                  .groupBy("key", "window_start")
                  .agg(F.min("lag").alias("least_lag"),
                       F.collect_list(F.struct("lag", "sales")).alias("by_lag"))
                  .checkpoint())
    age = windows_between(F.col("window_start"), newest_window(per_window))
    # At most one row per lag, and one per pair of least lag and age.
    sales = (per_window.select(F.inline("by_lag")).groupBy("lag")
             .agg(F.sum("sales").alias("sales"))
             .select("lag", "sales", F.lit(None).cast("int").alias("age"),
                     F.lit(0).cast("bigint").alias("windows")))
    windows = (per_window.groupBy(F.col("least_lag").alias("lag"), age.alias("age"))
               .agg(F.count(F.lit(1)).alias("windows"))
               .select("lag", F.lit(0).cast("bigint").alias("sales"), "age", "windows"))
    kept = F.explode(F.sequence(F.lit(1), F.lit(settings_count))).alias("kept")
    costs = (sales.unionByName(windows).select("*", kept).groupBy("kept")
             .agg(F.sum(F.when(F.col("lag") >= F.col("kept"), F.col("sales"))).alias("late_sales"),
                  F.sum(F.when(F.col("lag") >= F.col("kept"), F.col("windows")))
                  .alias("lost_windows"),
                  F.sum(F.when(F.col("age") < F.col("kept"), F.col("windows"))).alias("live_rows")))
    settings = flagged.sparkSession.range(1, settings_count + 1)
    counts = [F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
              for c in ("late_sales", "lost_windows", "live_rows")]
    return settings.join(costs, F.col("id") == F.col("kept"), "left").select(
        (F.col("id") * F.lit(window_us // 1000)).alias("retention_ms"), *counts)
