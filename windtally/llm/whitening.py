"""Whitening of embeddings: uncorrelated components of unit variance, the strongest first.

The components are the leading eigenvectors of the covariance V = XᵀX / n, X being the centred
vectors. V itself is never formed. A block of directions Q is multiplied by it in passes over the
data, each task adding up XᵀXQ for its rows:

1. A few Lanczos steps tell how small the eigenvalues get.
2. Chebyshev polynomials of V, by their three-term recurrence, damp everything in Q that belongs to
   the unwanted part of the spectrum and let the rest grow fast.
3. Q is made orthogonal by QR, and Rayleigh-Ritz finds the best eigenvectors within its span. Their
   residuals |Vq - eq| certify them; until all are small enough, 2 and 3 go on.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from windtally.llm.saved import saved
from windtally.llm.vectors import matrix

# Directions carried besides the wanted ones; more of them make the gap to the rest wider.
SPARE = 24
DEGREE = 10
# A component is certified when its residual is this small a part of the largest eigenvalue.
RESIDUAL = 1e-13
MOST_TURNS = 60

Multiply = Callable[[np.ndarray], np.ndarray]


@dataclass
class Whitening:
    """What was fitted: `components` has a column for each of `values`, which fall."""

    count: int
    sums: np.ndarray
    values: np.ndarray
    components: np.ndarray
    variance: float  # over all directions, those without a component included

    @property
    def mean(self) -> np.ndarray:
        return self.sums / max(self.count, 1)

    def apply(self, vectors: np.ndarray) -> np.ndarray:
        return (vectors - self.mean) @ (self.components / np.sqrt(self.values))


class Passes:
    """The vectors as saved blocks of rows, over which sums of small matrices are computed."""

    def __init__(self, rows: DataFrame, vector: str, size: int) -> None:
        def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                block = np.ascontiguousarray(matrix(batch.column(0), size))
                yield pa.RecordBatch.from_arrays([pa.array([block.tobytes()], pa.binary())],
                                                 ["block"])

        self.size = size
        self.type = np.int64 if rows.schema[vector].dataType.elementType.simpleString() in (
            "tinyint", "smallint", "int", "bigint") else np.float64
        wide = "array<bigint>" if self.type is np.int64 else "array<double>"
        self.blocks = saved(rows.select(F.col(vector).cast(wide)).mapInArrow(pack, "block binary"))
        # Tasks add up their blocks, groups of tasks add up theirs, and the driver the rest.
        self.groups = max(1, round(self.blocks.rdd.getNumPartitions() ** 0.5))

    def total(self, part: Callable[[np.ndarray], np.ndarray]) -> np.ndarray | None:
        """The sum of `part(block)` over all blocks; None if there are none."""
        size, kind = self.size, self.type

        def added(items: Iterator[np.ndarray]) -> Iterator[pa.RecordBatch]:
            total = None
            for item in items:
                total = item if total is None else total + item
            if total is not None:
                yield pa.RecordBatch.from_arrays(
                    [pa.array([total.tobytes()]), pa.array([total.dtype.str]),
                     pa.array([list(total.shape)])], ["sum", "type", "shape"])

        def read(sums: list) -> Iterator[np.ndarray]:
            for row in sums:
                yield np.frombuffer(row["sum"], row["type"]).reshape(row["shape"])

        def of_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            yield from added(part(np.frombuffer(block.as_py(), kind).reshape(-1, size))
                             for batch in batches for block in batch.column(0))

        def of_group(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            yield from added(item for batch in batches for item in read(batch.to_pylist()))

        schema = "sum binary, type string, shape array<bigint>"
        sums = (self.blocks.mapInArrow(of_task, schema).repartition(self.groups)
                .mapInArrow(of_group, schema).collect())
        return sum(read(sums)) if sums else None


def lowest_value(multiply: Multiply, size: int, steps: int = 12) -> float:
    """A lower estimate of the smallest eigenvalue, by Lanczos steps from a random direction."""
    random = np.random.default_rng(1)
    basis, diagonal, beside = [random.normal(size=size)], [], []
    basis[0] /= np.linalg.norm(basis[0])
    for _ in range(min(steps, size)):
        new = multiply(basis[-1][:, None])[:, 0]
        diagonal.append(new @ basis[-1])
        for _ in range(2):  # twice, to stay orthogonal in spite of rounding
            new -= np.array(basis).T @ (np.array(basis) @ new)
        beside.append(np.linalg.norm(new))
        if beside[-1] <= 1e-12 * max(diagonal):
            break
        basis.append(new / beside[-1])
    values, vectors = np.linalg.eigh(np.diag(diagonal) + np.diag(beside[:-1], 1)
                                     + np.diag(beside[:-1], -1))
    return max(0.0, values[0] - beside[-1] * abs(vectors[-1, 0]))


def filtered(multiply: Multiply, block: np.ndarray, low: float, high: float,
             top: float) -> np.ndarray:
    """A Chebyshev polynomial of V times the block, small on [low, high] and 1 near `top`."""
    half, middle = (high - low) / 2, (high + low) / 2
    scale = first = half / (top - middle)
    before, now = block, (multiply(block) - middle * block) * (scale / half)
    for _ in range(DEGREE - 1):
        new = 1 / (2 / first - scale)
        before, now = now, (multiply(now) - middle * now) * (2 * new / half) - scale * new * before
        scale = new
    return now


def leading(multiply: Multiply, size: int, wanted: int) -> tuple[np.ndarray, np.ndarray]:
    """The `wanted` largest eigenvalues, falling, and their eigenvectors as columns."""
    block = np.random.default_rng(2).normal(size=(size, min(size, wanted + SPARE)))
    low = lowest_value(multiply, size) if block.shape[1] < size else 0.0
    best = np.inf
    for turn in range(MOST_TURNS):
        block = np.linalg.qr(block)[0]
        image = multiply(block)
        projected = block.T @ image
        values, turned = np.linalg.eigh((projected + projected.T) / 2)
        values, turned = values[::-1], turned[:, ::-1]
        block, image = block @ turned, image @ turned
        left = np.linalg.norm(image - block * values, axis=0)[:wanted].max() / max(values[0], 1e-300)
        # Below 1e-11 rounding decides; once it no longer falls there, it is as small as it gets.
        if left <= RESIDUAL or left < 1e-11 and left > best / 2 or block.shape[1] == size:
            return values[:wanted], block[:, :wanted]
        best = min(best, left)
        if values[-1] > low:
            block = filtered(multiply, block, low, values[-1], values[0])
        else:
            block = image
    raise ArithmeticError(f"components not certified after {MOST_TURNS} turns: residual {left:.1e}")


def fit(rows: DataFrame, vector: str, size: int, components: int = 8) -> tuple[Whitening, float]:
    """The whitening of the vectors of `rows`, and how far it is from perfect.

    All vectors have `size` numbers (see `vectors.usable`), none null. Integers are summed exactly.
    There are fewer components if the vectors vary in fewer directions, and none for fewer than two
    different vectors. The second value is the largest absolute entry of the whitened vectors'
    covariance less the identity, from a pass of its own.
    """
    if not size:
        return Whitening(0, np.zeros(0), np.zeros(0), np.zeros((0, 0)), 0.0), 0.0
    passes = Passes(rows, vector, size)
    sums = passes.total(lambda x: np.append(x.sum(axis=0), x.dtype.type(len(x))))
    count, sums = int(sums[-1]), sums[:-1]
    mean = sums / count

    def multiply(block: np.ndarray) -> np.ndarray:
        def part(x: np.ndarray) -> np.ndarray:
            centred = x - mean
            return centred.T @ (centred @ block)
        return passes.total(part) / count

    variance = float(passes.total(lambda x: np.square(x - mean).sum(keepdims=True))[0, 0]) / count
    values, found = np.zeros(0), np.zeros((size, 0))
    if variance > 0:
        values, found = leading(multiply, size, min(components, size))
        real = values > 1e-12 * values[0]
        values, found = values[real], found[:, real]
    fitted = Whitening(count, sums, values, found, variance)

    def products(x: np.ndarray) -> np.ndarray:
        white = fitted.apply(x)
        return white.T @ white

    error = np.abs(passes.total(products) / count - np.eye(len(values))).max(initial=0.0)
    return fitted, float(error)


def whitener(fitted: Whitening) -> Callable[[Column], Column]:
    """A column function from vectors to their whitened components, an array of doubles."""
    @F.arrow_udf("array<double>")
    def whiten(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in batches:
            white = fitted.apply(matrix(column, len(fitted.sums)))
            ends = np.arange(len(white) + 1, dtype=np.int32) * white.shape[1]
            yield pa.ListArray.from_arrays(pa.array(ends), pa.array(white.ravel()))

    return whiten
