"""Lookups against a table of window statistics.

A lookup keys the request's year and make like a sale, so case and surrounding white space
don't matter, and answers with the statistic of the key's newest window starting no later than
the request's time. Windows are never summed, and a miss is null (no row for one lookup), never
a zero count.

Many requests at once form an as-of join. Requests are first reduced to their distinct
(key, window slot) pairs, which are bounded by keys x windows whatever the number of requests,
so the per-key ordering step never sees a hot key's requests. Each request then picks its
answer with an equi-join on (key, slot), where adaptive execution can split a hot slot.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from windtally.functions.keys import sale_key
from windtally.functions.payload import statistic_json
from windtally.functions.time import window_start
from windtally.settings import StatsSettings

ANSWER_COLUMNS = ("window_start", "make", "year", "quantity")


def _ts(value: datetime | str | Column) -> Column:
    if isinstance(value, Column):
        return value
    return F.lit(value).cast("timestamp")


def fetch_windows(stats: DataFrame, year: str, make: str, start, end) -> DataFrame:
    """One key's windows with start <= window_start <= end, oldest first."""
    key = sale_key(F.lit(year), F.lit(make))
    return (
        stats.where((F.col("key") == key)
                    & F.col("window_start").between(_ts(start), _ts(end)))
        .orderBy("window_start")
    )


def latest_per_key(stats: DataFrame, as_of) -> DataFrame:
    """Each key's newest window with window_start <= as_of, as one row per key.

    `max_by` aggregates partially before the shuffle, so each task ships one row per key.
    """
    cols = [c for c in stats.columns if c != "key"]
    return (
        stats.where(F.col("window_start") <= _ts(as_of))
        .groupBy("key")
        .agg(F.max_by(F.struct(*cols), "window_start").alias("_s"))
        .select("key", *[F.col(f"_s.{c}").alias(c) for c in cols])
    )


def lookup(stats: DataFrame, year: str, make: str, now) -> DataFrame:
    """The answer to one lookup: zero or one row with key, make, year, quantity, window_start.

    The key filter reaches the scan of a stored statistics table; the window bounds follow
    a window fetch from the epoch up to `now`, both inclusive.
    """
    key = sale_key(F.lit(year), F.lit(make))
    return (
        stats.where((F.col("key") == key)
                    & F.col("window_start").between(F.lit("1970-01-01 00:00:00").cast("timestamp"),
                                                    _ts(now)))
        .orderBy(F.col("window_start").desc())
        .limit(1)
        .select("key", "make", "year", "quantity", "window_start")
    )


def keyed_requests(requests: DataFrame, settings: StatsSettings = StatsSettings()) -> DataFrame:
    """Requests with their statistic key and the window slot of their time."""
    return (
        requests
        .withColumn("key", sale_key("year", "make"))
        .withColumn("_slot", window_start("requested_at", settings.window_us))
    )


def slot_answers(slots: DataFrame, stats: DataFrame) -> DataFrame:
    """For each distinct (key, _slot): the key's newest statistic with window_start <= _slot.

    Window starts are multiples of W, so "<= requested_at" equals "<= the request's slot".
    Statistics and slots are merged per key in time order and each slot takes the last
    statistic before it; both inputs are aggregates, bounded by keys x windows.
    """
    stat_rows = stats.select(
        "key", F.col("window_start").alias("_t"), F.lit(0).alias("_kind"),
        F.struct(*[F.col(c) for c in ANSWER_COLUMNS]).alias("_answer"),
    )
    slot_rows = slots.select(
        "key", F.col("_slot").alias("_t"), F.lit(1).alias("_kind"),
        F.lit(None).cast(stat_rows.schema["_answer"].dataType).alias("_answer"),
    )
    w = (Window.partitionBy("key").orderBy("_t", "_kind")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (
        stat_rows.unionByName(slot_rows)
        .withColumn("_found", F.last("_answer", ignorenulls=True).over(w))
        .where(F.col("_kind") == 1)
        .select("key", F.col("_t").alias("_slot"), "_found")
    )


def lookup_many(requests: DataFrame, stats: DataFrame,
                settings: StatsSettings = StatsSettings()) -> DataFrame:
    """Answer every request: request_id, requested_at, key, window_start, make, year, quantity.

    Each request keeps its row; a miss has the four answer columns null.
    """
    req = keyed_requests(requests, settings)
    slots = req.select("key", "_slot").distinct()
    answers = slot_answers(slots, stats)
    return (
        req.join(answers, on=["key", "_slot"], how="left")
        .select("request_id", "requested_at", "key",
                *[F.col(f"_found.{c}").alias(c) for c in ANSWER_COLUMNS])
    )


def miss_reasons(requests: DataFrame, live_stats: DataFrame, history: DataFrame,
                 settings: StatsSettings = StatsSettings()) -> DataFrame:
    """Per request: 'hit' when the live store answers it, 'expired' when only windows that
    retention removed would answer it, 'no_sales' when the key never sold by then."""
    req = keyed_requests(requests, settings)
    slots = req.select("key", "_slot").distinct()
    live = slot_answers(slots, live_stats).withColumnRenamed("_found", "_live")
    ever = slot_answers(slots, history).withColumnRenamed("_found", "_ever")
    outcome = (
        F.when(F.col("_live").isNotNull(), F.lit("hit"))
        .when(F.col("_ever").isNotNull(), F.lit("expired"))
        .otherwise(F.lit("no_sales"))
    )
    return (
        req.join(live.join(ever, on=["key", "_slot"], how="full"), on=["key", "_slot"],
                 how="left")
        .select("request_id", "key", outcome.alias("outcome"))
    )


def response_bodies(answers: DataFrame) -> DataFrame:
    """The lookup endpoint's body per request: the statistic as JSON, or '' on a miss."""
    body = F.when(F.col("quantity").isNull(), F.lit("")).otherwise(
        statistic_json("make", "year", "quantity"))
    return answers.select("request_id", body.alias("body"))
