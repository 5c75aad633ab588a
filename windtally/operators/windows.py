"""Tumbling-window statistics without lateness or expiry.

A statistic is one row per (key, window_start): the number of sales and the raw make and year
of the sale that arrived last (largest `arrival_seq`). Arrival order, not event time, picks the
labels, and `max_by` over `arrival_seq` keeps that choice deterministic after any shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from windtally.functions.time import window_end, window_start
from windtally.settings import StatsSettings

STAT_COLUMNS = ("key", "window_start", "window_end", "make", "year", "quantity")


def assign_windows(keyed: DataFrame, settings: StatsSettings = StatsSettings(),
                   ts_col: str = "ts") -> DataFrame:
    """Add window_start and window_end: the half-open window [start, start + W) holding ts."""
    return (
        keyed
        .withColumn("window_start", window_start(ts_col, settings.window_us))
        .withColumn("window_end", window_end("window_start", settings.window_us))
    )


def windowed_count(windowed: DataFrame, settings: StatsSettings = StatsSettings()) -> DataFrame:
    """Sales per (key, window): key, window_start, window_end, quantity."""
    return (
        windowed.groupBy("key", "window_start")
        .agg(F.count(F.lit(1)).alias("quantity"))
        .select("key", "window_start", window_end("window_start", settings.window_us)
                .alias("window_end"), "quantity")
    )


def window_statistics(windowed: DataFrame, settings: StatsSettings = StatsSettings(),
                      order_col: str = "arrival_seq") -> DataFrame:
    """The statistic per (key, window): count plus the labels of the last arrival.

    One aggregation, partial on the map side, so a hot key or window ships one partial row per
    task instead of its sales.
    """
    return (
        windowed.groupBy("key", "window_start")
        .agg(
            F.count(F.lit(1)).alias("quantity"),
            F.max_by(F.struct("make", "year"), order_col).alias("_last"),
        )
        .select(
            "key", "window_start",
            window_end("window_start", settings.window_us).alias("window_end"),
            F.col("_last.make").alias("make"), F.col("_last.year").alias("year"),
            "quantity",
        )
    )


def running_stats(windowed: DataFrame, order_col: str = "arrival_seq") -> DataFrame:
    """The statistic just after each sale: its window's count so far and its own labels.

    The window function is partitioned by (key, window_start); the shuffle spreads the windows
    of a hot key over tasks, and one window's sales are sorted within one task.
    """
    w = (Window.partitionBy("key", "window_start").orderBy(order_col)
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return windowed.select(
        order_col, "key", "window_start", "make", "year",
        F.count(F.lit(1)).over(w).alias("quantity"),
    )
