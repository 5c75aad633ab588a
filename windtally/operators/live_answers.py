"""Lookups answered from the store as it stood when each caller asked.

A sale counts as consumed at the largest event time among the sales up to it. That moment never falls
in arrival order, so the sales a caller could see end at one arrival position. The store of
that position holds, for each key, the counts of its last sale in each live window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from windtally.operators.arrival import ArrivalRange, latest_before, running_over_arrival
from windtally.operators.lookups import ANSWER_COLUMNS, keyed_requests
from windtally.settings import StatsSettings


def answer_live(requests: DataFrame, flagged: DataFrame, rng: ArrivalRange,
                settings: StatsSettings = StatsSettings()) -> DataFrame:
    """Each request with the last arrival position it saw and its key's newest live window then.

    `flagged` holds the sales with ts, clock_start and late. A request before the first sale has a
    null seen_seq. A miss has null answer columns.
    """
    consumed = running_over_arrival(flagged, rng, F.unix_micros("ts"), "max", "position")
    moments = (consumed.groupBy("position")
               .agg(F.max(F.struct("arrival_seq", "clock_start")).alias("seen")).checkpoint())
    asked = keyed_requests(requests, settings).withColumn("position", F.unix_micros("requested_at"))
    times = latest_before(moments, asked.select("position").distinct().checkpoint(), "seen", "seen")
    asked = asked.join(times, "position", "left").select(
        "request_id", "requested_at", "key", "seen.*").withColumnRenamed(
        "arrival_seq", "seen_seq").checkpoint()

    # The windows that were live at each moment; many callers may ask for the same ones.
    ages = F.explode(F.sequence(F.lit(0), F.lit(settings.retention_us - settings.window_us),
                                F.lit(settings.window_us)))
    wanted = (asked.where("seen_seq is not null").select("key", "seen_seq", "clock_start").distinct()
              .select("key", F.col("seen_seq").alias("position"), "clock_start", ages.alias("_age"))
              .select("key", "position", F.timestamp_micros(
                  F.unix_micros("clock_start") - F.col("_age")).alias("window_start"))
              .checkpoint())
    counted = running_over_arrival(flagged.where(~F.col("late")), rng, None, "count", "quantity",
                                   by=("key", "window_start"))
    events = counted.select("key", "window_start", F.col("arrival_seq").alias("position"), F.struct(
        "arrival_seq", "make", "year", "quantity").alias("stat")).checkpoint()
    found = latest_before(events, wanted, "stat", "stat", by=("key", "window_start"))
    newest = (found.where("stat is not null").groupBy("key", F.col("position").alias("seen_seq"))
              .agg(F.max_by(F.struct("window_start", "stat.make", "stat.year", "stat.quantity"),
                            "window_start").alias("_found")))
    return asked.join(newest, ["key", "seen_seq"], "left").select(
        "request_id", "requested_at", "key", "seen_seq",
        *[F.col(f"_found.{c}").alias(c) for c in ANSWER_COLUMNS])
