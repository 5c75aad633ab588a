"""The whole statistics job on a batch of sales, in any of the three transformer modes.

* 'none': key the sales and aggregate;
* 'predictable': regroup by key, run the record transformer where each key lives, aggregate;
* 'unpredictable': run the transformer in the reading task, then aggregate.

The default transformer returns its input, so the three modes give the same
statistics; they differ in which task sees which sale.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from windtally.operators import transform
from windtally.operators.keyed import KEYED_COLUMNS, keyed_sales
from windtally.operators.windows import assign_windows, window_statistics
from windtally.settings import StatsSettings

MODES = ("none", "predictable", "unpredictable")


def sales_pipeline(sales: DataFrame, mode: str = "none",
                   settings: StatsSettings = StatsSettings(),
                   factory: transform.TransformerFactory = transform.RecordTransformer,
                   tasks: int = 10) -> DataFrame:
    """Window statistics of `sales` after the chosen transformer placement."""
    chosen = mode.strip().lower()
    if chosen not in MODES:
        raise ValueError(f"unknown transformer mode {mode!r}")
    keyed = keyed_sales(sales)
    if chosen == "predictable":
        keyed = transform.transform_by_key(keyed, factory, tasks, with_position=False)
    elif chosen == "unpredictable":
        keyed = transform.transform_in_place(keyed, factory, with_position=False)
    return window_statistics(assign_windows(keyed.select(*KEYED_COLUMNS), settings), settings)
