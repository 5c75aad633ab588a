"""Running values in arrival order, checked against brute force on made-up rows with many
small buckets, so the carry between buckets is exercised."""

import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from windtally.operators.arrival import (
    ArrivalRange, arrival_range, kth_smallest, latest_before, lower_median,
    running_over_arrival)


def make_rows(seed, n=400):
    rng = np.random.default_rng(seed)
    seq = np.sort(rng.choice(np.arange(10, 5000), size=n, replace=False))
    grp = rng.integers(0, 3, size=n)
    val = rng.integers(0, 50, size=n)
    pdf = pd.DataFrame({"seq": seq, "grp": grp, "val": val})
    # Copies: the same row written twice.
    return pd.concat([pdf, pdf.iloc[::37]], ignore_index=True)


@pytest.mark.parametrize("rows_per_bucket", [1, 7, 100, 10_000])
@pytest.mark.parametrize("by", [(), ("grp",)])
def test_running_max_and_count(spark, rows_per_bucket, by):
    pdf = make_rows(3)
    df = spark.createDataFrame(pdf)
    rng = arrival_range(df, "seq")
    got_max = running_over_arrival(df, rng, F.col("val"), "max", "m", by=by, order_col="seq",
                                   rows_per_bucket=rows_per_bucket).toPandas()
    got_cnt = running_over_arrival(df, rng, None, "count", "c", by=by, order_col="seq",
                                   rows_per_bucket=rows_per_bucket,
                                   materialize=False).toPandas()
    base = pdf.drop_duplicates().sort_values("seq")
    keys = list(by)
    if keys:
        exp_max = base.groupby(keys)["val"].cummax()
        exp_cnt = base.groupby(keys).cumcount() + 1
    else:
        exp_max = base["val"].cummax()
        exp_cnt = pd.Series(np.arange(1, len(base) + 1), index=base.index)
    expected = base.assign(m=exp_max, c=exp_cnt).set_index("seq")
    assert len(got_max) == len(base) and len(got_cnt) == len(base)
    assert (got_max.set_index("seq")["m"].sort_index() == expected["m"].sort_index()).all()
    assert (got_cnt.set_index("seq")["c"].sort_index() == expected["c"].sort_index()).all()


def test_bucket_width_bounds_rows():
    rng = ArrivalRange(0, 10**12)
    assert rng.bucket_width(1000, 1 << 16) >= 10**12 // (1 << 16)
    assert ArrivalRange(5, 5).bucket_width(100) == 100


def test_kth_smallest_and_median(spark):
    values = [5, 1, 9, 9, 3, 10**15, 7, 7, 7, 2]
    df = spark.createDataFrame([(v,) for v in values], "v bigint")
    s = sorted(values)
    for k in range(1, len(values) + 1):
        assert kth_smallest(df, "v", k, bins=4) == s[k - 1]
    assert lower_median(df, "v") == s[(len(values) + 1) // 2 - 1]
    assert kth_smallest(df, "v", 0) is None


@pytest.mark.parametrize("inclusive", [True, False])
def test_latest_before(spark, inclusive):
    """Against a plain search, in stretches of a few rows."""
    random.seed(3)
    events = [(g, p, random.randrange(50)) for g in (0, 1) for p in random.sample(range(10**6), 40)]
    probes = [(g, p, "x") for g in (0, 1, 2) for p in random.sample(range(10**6), 60)]
    probes += [(g, p, "same") for g, p, _ in events[:20]]
    found = latest_before(
        spark.createDataFrame(events, "g int, position long, v long"),
        spark.createDataFrame(probes, "g int, position long, name string"),
        "v", "latest", by=("g",), inclusive=inclusive, rows_per_task=10).collect()
    assert len(found) == len(probes)
    for r in found:
        before = [v for g, p, v in events if g == r.g and (p < r.position or (
            inclusive and p == r.position))]
        assert r.latest == max(before, default=None)
