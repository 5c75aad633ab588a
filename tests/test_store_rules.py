"""Windows, lateness, retention and lookups on a hand-made sequence of sales."""

from datetime import datetime, timezone

import pytest

from tests.helpers import message_rows, messages_df, sale_payload
from windtally.operators import decode, keyed, lateness, lookups, windows
from windtally.operators.arrival import arrival_range
from windtally.settings import StatsSettings

# Sales of two keys: a = (2024, A), b = (2024, B). Seconds after 2024-01-01 00:00 UTC.
# Window and retention are 300 s.
F4 = [(1, "A", 10), (2, "B", 299), (3, "A", 300), (4, "A", 20), (5, "A", 30),
      (6, "A", 590), (7, "B", 400), (8, "a", 310)]
LATE = {4, 5}


def flagged(spark, sales=F4, settings=StatsSettings()):
    rows = message_rows([(seq, sale_payload(make, "2024"), sec) for seq, make, sec in sales])
    msgs = messages_df(spark, rows + rows[:2])  # the landing wrote two rows twice
    w = windows.assign_windows(keyed.rekey(decode.decode_sales(msgs)), settings)
    return lateness.flag_late(w, arrival_range(msgs), settings)


def test_flags_and_clock(spark):
    got = {r["arrival_seq"]: r for r in flagged(spark).collect()}
    assert len(got) == len(F4)
    assert {s for s, r in got.items() if r["late"]} == LATE
    t = lambda sec: datetime.fromtimestamp(1704067200 + sec, tz=timezone.utc).replace(tzinfo=None)
    assert got[4]["clock_start"] == t(300) and got[6]["clock_start"] == t(300)
    assert got[1]["clock_start"] == t(0)


def test_late_aware_and_retained(spark):
    f = flagged(spark)
    stats = {(r["key"], r["window_start"].timestamp()): r
             for r in lateness.late_aware_statistics(f).collect()}
    base = 1704067200
    assert stats[("2024_a", base)]["quantity"] == 1
    assert stats[("2024_a", base + 300)]["quantity"] == 3
    # The last arrival labels the window, not the latest event time.
    assert stats[("2024_a", base + 300)]["make"] == "a"
    live = lateness.retained_statistics(f).collect()
    assert {(r["key"], r["quantity"]) for r in live} == {("2024_a", 3), ("2024_b", 1)}


def test_retention_multiple_of_window(spark):
    s = StatsSettings(window_ms=300_000, retention_ms=900_000)
    f = flagged(spark, settings=s)
    assert not [r for r in f.collect() if r["late"]]
    live = lateness.retained_statistics(f, s).collect()
    assert sum(r["quantity"] for r in live) == len(F4)


def test_lookups_hit_miss_and_no_summing(spark):
    stats = lateness.late_aware_statistics(flagged(spark))
    now = datetime(2024, 1, 1, 1, 0, tzinfo=timezone.utc)
    hit = lookups.lookup(stats, " 2024", "a\t", now).collect()
    assert len(hit) == 1 and hit[0]["quantity"] == 3 and hit[0]["make"] == "a"
    assert lookups.lookup(stats, "2023", "A", now).collect() == []
    early = datetime(2024, 1, 1, 0, 4, tzinfo=timezone.utc)
    assert lookups.lookup(stats, "2024", "A", early).collect()[0]["quantity"] == 1
    reqs = spark.createDataFrame(
        [(1, early, "2024", "A"), (2, now, "2024", " b"), (3, now, "1999", "A"),
         (4, now, "2024", "A")],
        "request_id long, requested_at timestamp, year string, make string")
    ans = {r["request_id"]: r for r in lookups.lookup_many(reqs, stats).collect()}
    assert ans[1]["quantity"] == 1 and ans[2]["quantity"] == 1 and ans[4]["quantity"] == 3
    assert ans[3]["quantity"] is None and ans[3]["window_start"] is None


def test_windows_are_half_open(spark):
    rows = message_rows([(1, sale_payload("A", "1"), 299.999999), (2, sale_payload("A", "1"), 300)])
    w = windows.assign_windows(keyed.rekey(decode.decode_sales(messages_df(spark, rows))))
    starts = {r["arrival_seq"]: r["window_start"].timestamp() - 1704067200 for r in w.collect()}
    assert starts == {1: 0, 2: 300}


def test_strict_decode_fails_on_bad_payload(spark):
    rows = message_rows([(1, sale_payload("A", "1"), 1), (2, "{'bad'", 2)])
    with pytest.raises(Exception):
        decode.decode_sales(messages_df(spark, rows), mode=decode.STRICT).collect()
