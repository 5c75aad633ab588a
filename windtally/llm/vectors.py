"""Columns of vectors as matrices that tasks can multiply."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def usable(rows: DataFrame, vector: str = "vector") -> tuple[DataFrame, int]:
    """The rows whose vector can be computed with, and the length of those vectors.

    Left out are null and empty vectors, those with a null, NaN or infinite entry, and those of
    another length than most have (of two equally common lengths the longer one counts). Without
    any usable row the length is 0.
    """
    whole = rows.where((F.size(vector) > 0) & F.forall(vector, lambda x: F.coalesce(
        F.abs(x.cast("double")) < float("inf"), F.lit(False))))
    common = (whole.groupBy(F.size(vector).alias("size")).count()
              .orderBy(F.desc("count"), F.desc("size")).first())
    size = common["size"] if common else 0
    return whole.where(F.size(vector) == size), size


def matrix(column: pa.Array, size: int) -> np.ndarray:
    """A column of arrays of `size` numbers as one matrix, a row each."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, size)
