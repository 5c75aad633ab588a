"""Helpers shared by the tests: building small sale tables and comparing results."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

import numpy as np
import pandas as pd

from windtally.sources.tables import MESSAGE_SCHEMA

T0 = datetime(2024, 1, 1, tzinfo=timezone.utc)


def message_rows(sales, partition: int = 0):
    """Landed-topic rows from (seq, payload, seconds after T0) tuples."""
    return [(seq, partition, seq, None, payload, T0 + timedelta(seconds=sec))
            for seq, payload, sec in sales]


def messages_df(spark, rows):
    return spark.createDataFrame(rows, MESSAGE_SCHEMA)


def sale_payload(make, year, id_="1") -> str:
    import json
    return json.dumps({"id": id_, "make": make, "year": year})


def normalized(df: pd.DataFrame) -> pd.DataFrame:
    out = df.copy()
    for c in out.columns:
        s = out[c]
        if pd.api.types.is_datetime64_any_dtype(s):
            if getattr(s.dt, "tz", None) is not None:
                s = s.dt.tz_convert("UTC").dt.tz_localize(None)
            out[c] = s.astype("datetime64[us]").astype(str)
        elif pd.api.types.is_float_dtype(s) and s.dropna().apply(float.is_integer).all():
            out[c] = s.astype("Int64").astype(str)
        elif pd.api.types.is_integer_dtype(s) or pd.api.types.is_bool_dtype(s):
            out[c] = s.astype("Int64").astype(str) if pd.api.types.is_integer_dtype(s) \
                else s.astype(str)
        else:
            out[c] = s.map(lambda v: str(tuple(v)) if isinstance(v, (list, np.ndarray))
                           else ("<NA>" if v is None or (isinstance(v, float) and np.isnan(v))
                                 else str(v)))
    return out.sort_values(list(out.columns)).reset_index(drop=True)


def assert_same_rows(actual: pd.DataFrame, expected: pd.DataFrame) -> None:
    a, e = normalized(actual), normalized(expected[list(actual.columns)])
    assert list(a.columns) == list(e.columns)
    assert len(a) == len(e), f"{len(a)} rows, expected {len(e)}"
    merged = a.merge(e, how="outer", indicator=True)
    bad = merged[merged["_merge"] != "both"]
    assert bad.empty, bad.head(10).to_string()
