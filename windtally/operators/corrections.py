"""Corrections of the streamed statistics history once all sales of a day are known.

The stream discards late sales and counts redelivered messages again. The right history counts each
message once, whenever it came. Both can be told from one flagged table of sales, so the old history,
the new one and the differences come out of a single aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from windtally.functions.time import window_end
from windtally.settings import StatsSettings


def reconciled(flagged: DataFrame) -> DataFrame:
    """Per window: its streamed count, both corrections, the corrected count and its labels.

    `flagged` has sales with `late` and `repeat` (an earlier delivery of the message exists). Always
    corrected = stored + late_added - repeats_removed. The labels are those of the last sale that
    counts, null where none does.
    """
    late, first = F.col("late"), ~F.col("repeat")
    last = F.max_by(F.when(first, F.struct("make", "year")),
                    F.when(first, F.col("arrival_seq"))).alias("_last")
    return (flagged.groupBy("key", "window_start")
            .agg(F.count_if(~late).alias("stored"), F.count_if(first & late).alias("late_added"),
                 F.count_if(~first & ~late).alias("repeats_removed"),
                 F.count_if(first).alias("corrected"), last)
            .select("key", "window_start", "stored", "late_added", "repeats_removed", "corrected",
                    "_last.make", "_last.year"))


def corrected_history(windows: DataFrame, settings: StatsSettings = StatsSettings()) -> DataFrame:
    """The corrected statistics of all windows that have sales left."""
    return windows.where("corrected > 0").select(
        "key", "window_start", window_end("window_start", settings.window_us).alias("window_end"),
        "make", "year", F.col("corrected").alias("quantity"))


def changes(windows: DataFrame) -> DataFrame:
    """The windows with a correction, also where two of them cancel out."""
    return windows.where("late_added > 0 or repeats_removed > 0")
