"""Hard negatives: rows of another label that are nearly as alike to an anchor as its positives.

Likeness is the inner product of integer vectors. The candidates of each label are put in order
along a Hilbert curve through all dimensions, so that neighbours have similar vectors, and written
to Parquet in blocks. A block is one row: its vectors, and its zone map, the smallest and largest
value in each dimension. Interval arithmetic on the zone map bounds every inner product with the
block from both sides. An anchor asks for scores within a window (for negatives, a share of a
positive's score); only blocks whose bounds reach into it, and could still improve on what was
found, are multiplied with the anchor.

Anchors are worked through in packs of a fixed size. Each pack is sent to all tasks, which keep the
few best rows per window and return nothing else.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from windtally.llm.saved import saved
from windtally.llm.vectors import matrix

BLOCK_ROWS = 1024
PACK_ANCHORS = 8192
# So many anchors are multiplied with a block at once.
SLICE = 512
BITS = 4  # of each dimension, along the curve
FARTHEST = np.iinfo(np.int64).max


def curve_keys(cells: np.ndarray) -> np.ndarray:
    """Where each row stands on the Hilbert curve, as bytes that sort like the curve.

    `cells` has whole numbers below 2**BITS. The curve is taken apart bit by bit from the highest:
    each step undoes the turns and mirrorings of the cube that the higher bits led into.
    """
    x = cells.T.astype(np.uint8).copy()
    bit = 1 << (BITS - 1)
    while bit > 1:
        lower = np.uint8(bit - 1)
        for i in range(len(x)):
            mirrored = (x[i] & bit) > 0
            swapped = np.where(mirrored, 0, (x[0] ^ x[i]) & lower).astype(np.uint8)
            x[0] ^= np.where(mirrored, lower, swapped).astype(np.uint8)
            x[i] ^= swapped
        bit >>= 1
    for i in range(1, len(x)):
        x[i] ^= x[i - 1]
    turned, bit = np.zeros(x.shape[1], np.uint8), 1 << (BITS - 1)
    while bit > 1:
        turned ^= np.where(x[-1] & bit, bit - 1, 0).astype(np.uint8)
        bit >>= 1
    x ^= turned
    planes = [(x >> b) & 1 for b in range(BITS - 1, -1, -1)]  # highest bits of all dimensions first
    return np.packbits(np.concatenate(planes), axis=0).T


def with_curve(rows: DataFrame, size: int) -> DataFrame:
    """`rows` (id, label, vector) with `curve`, each one's place on the Hilbert curve."""
    ends = rows.agg(*[f(F.get("vector", F.lit(i))) for i in range(size) for f in (F.min, F.max)])
    ends = np.array(ends.first(), np.float64).reshape(size, 2)
    width = np.maximum(ends[:, 1] - ends[:, 0], 1)

    @F.arrow_udf("binary")
    def place(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in batches:
            share = (matrix(column, size) - ends[:, 0]) / width
            keys = curve_keys(np.minimum(share * 2**BITS, 2**BITS - 1))
            yield pa.array([key.tobytes() for key in keys], pa.binary())

    return rows.withColumn("curve", place("vector"))


def written_blocks(rows: DataFrame, size: int) -> DataFrame:
    """The rows in blocks of one label each: label, lows, highs, ids and vectors."""
    fields = [("label", pa.int64()), ("lows", pa.binary()), ("highs", pa.binary()),
              ("ids", pa.binary()), ("vectors", pa.binary())]

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            labels, ids = (batch.column(i).to_numpy(zero_copy_only=False) for i in (0, 1))
            vectors = matrix(batch.column(2), size)
            cuts = np.flatnonzero(np.diff(labels)) + 1
            starts = [s for a, b in zip([0, *cuts], [*cuts, len(ids)])
                      for s in range(a, b, BLOCK_ROWS)]
            out = []
            for a, b in zip(starts, [*starts[1:], len(ids)]):
                own = np.ascontiguousarray(vectors[a:b])
                out.append((int(labels[a]), own.min(axis=0).tobytes(), own.max(axis=0).tobytes(),
                            ids[a:b].tobytes(), own.tobytes()))
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, (_, t) in zip(zip(*out), fields)], [n for n, _ in fields])

    # The id also decides, so that one label or vector with very many rows is cut like any other.
    order = ["label", "curve", "id"]
    return saved(with_curve(rows, size).repartitionByRange(*order).sortWithinPartitions(*order)
                 .select("label", "id", "vector")
                 .mapInArrow(pack, "label bigint, lows binary, highs binary, ids binary, "
                                   "vectors binary"))


def products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products of the rows of two integer matrices."""
    most = np.abs(a).max(initial=0).astype(float) * np.abs(b).max(initial=0) * a.shape[1]
    if most < 2**53:  # doubles hold every sum exactly, and are multiplied much faster
        return (a.astype(np.float64) @ b.T.astype(np.float64)).astype(np.int64)
    return a @ b.T


@dataclass
class Anchors:
    """A pack of anchors and the windows of scores that each asks for.

    Window w of anchor i takes scores from lows[i, w] to highs[i, w]; one with lows above highs
    takes none.
    """

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    lows: np.ndarray
    highs: np.ndarray


class Best:
    """The first `most` rows of each window found so far: highest score, then smallest id."""

    def __init__(self, windows: int, most: int) -> None:
        self.most = most
        self.rows = np.zeros((3, 0), np.int64)  # window, score with its sign changed, id
        self.last = np.full((2, windows), FARTHEST)  # what a new row must come before

    def add(self, windows: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        rows = np.concatenate([self.rows, [windows, -scores, ids]], axis=1)
        rows = rows[:, np.lexsort(rows[::-1])]
        starts = np.searchsorted(rows[0], rows[0])
        place = np.arange(rows.shape[1]) - starts
        self.rows = rows[:, place < self.most]
        full = rows[:, place == self.most - 1]
        self.last[:, full[0]] = full[1:]


def search(anchors: Anchors, block: Row, same_label: bool, best: Best) -> None:
    """Add to `best` the rows of a block that fall into the anchors' windows."""
    size, count = anchors.vectors.shape[1], anchors.lows.shape[1]
    low, high = (np.frombuffer(block[k], np.int64) for k in ("lows", "highs"))
    asked = np.flatnonzero((anchors.labels == block["label"]) == same_label)
    # An inner product lies between these: each dimension at its end of the interval.
    up, down = np.maximum(anchors.vectors[asked], 0), np.minimum(anchors.vectors[asked], 0)
    most = products(up, high[None]) + products(down, low[None])
    least = products(up, low[None]) + products(down, high[None])
    worst = -best.last[0].reshape(-1, count)[asked]
    reached = ((least <= anchors.highs[asked]) & (most >= anchors.lows[asked]) & (most >= worst))
    asked = asked[reached.any(axis=1)]
    if not len(asked):
        return
    ids = np.frombuffer(block["ids"], np.int64)
    vectors = np.frombuffer(block["vectors"], np.int64).reshape(-1, size)
    for some in np.split(asked, range(SLICE, len(asked), SLICE)):
        scores = products(anchors.vectors[some], vectors)
        others = ids != anchors.ids[some][:, None]
        for w in range(count):
            last_score, last_id = best.last[:, some * count + w][:, :, None]
            better = (-scores < last_score) | ((-scores == last_score) & (ids < last_id))
            inside = (scores >= anchors.lows[some, w, None]) & (scores <= anchors.highs[some, w, None])
            i, j = np.nonzero(others & better & inside)
            if len(i):
                best.add(some[i] * count + w, scores[i, j], ids[j])


def first_in_windows(blocks: DataFrame, anchors: Anchors, same_label: bool,
                     most: int) -> DataFrame:
    """The first `most` rows of every window: slot (anchor * windows + window), rank, id, score."""
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = Best(anchors.lows.size, most)
        for batch in batches:
            for i in range(len(batch)):
                search(anchors, batch.slice(i, 1).to_pylist()[0], same_label, best)
        yield pa.RecordBatch.from_arrays(
            [pa.array(best.rows[0]), pa.array(-best.rows[1]), pa.array(best.rows[2])],
            ["slot", "score", "id"])

    order = Window.partitionBy("slot").orderBy(F.desc("score"), "id")
    return (blocks.mapInArrow(find, "slot bigint, score bigint, id bigint")
            .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most))


def packs(rows: DataFrame, size: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """The anchors in packs of about PACK_ANCHORS, one in memory at a time: ids, labels, vectors."""
    anchors = saved(rows.where("anchor").select("id", "label", "vector"))
    count = -(-anchors.count() // PACK_ANCHORS)
    for number in range(count):
        pack = anchors.where(F.pmod(F.xxhash64("id"), F.lit(count)) == number).toArrow()
        if len(pack):
            pack = pack.combine_chunks()
            yield (pack["id"].to_numpy(), pack["label"].to_numpy(),
                   np.ascontiguousarray(matrix(pack["vector"].combine_chunks(), size)))


def hard_negatives(rows: DataFrame, size: int, positives: int = 5, negatives: int = 5,
                   percent: int = 80) -> DataFrame:
    """For each anchor and positive the first `negatives` rows that are nearly as alike.

    `rows` has id (bigint), label (bigint), vector (array<bigint> of `size` numbers) and anchor
    (boolean), none null (see `vectors.usable`); other columns are ignored. An anchor's positives
    are the `positives` rows of its label with the highest inner product, ties by smaller id. Its
    negatives have another label and at least `percent` of the positive's score but no more than all
    of it. A positive with a score below 0 has none. Rows with the anchor's own id are not its
    positives; otherwise each of several rows with one id counts by itself.

    Result: anchor_id, positive_id, rank (from 1), negative_id, positive_score, negative_score.
    """
    spark = rows.sparkSession
    schema = ("anchor_id bigint, positive_id bigint, rank int, negative_id bigint, "
              "positive_score bigint, negative_score bigint")
    if not size:
        return spark.createDataFrame([], schema)
    blocks, found = written_blocks(rows, size), []
    for ids, labels, vectors in packs(rows, size):
        everything = np.full((len(ids), 1), FARTHEST)
        anchors = Anchors(ids, labels, vectors, -everything, everything)
        best = first_in_windows(blocks, anchors, True, positives).toArrow()
        slot, rank, id_, score = (best[c].to_numpy() for c in ("slot", "rank", "id", "score"))
        # A window per positive: from `percent` of its score, rounded up, to all of it.
        lows = np.full((len(ids), positives), 1)
        highs, positive = np.zeros_like(lows), np.zeros_like(lows)
        lows[slot, rank - 1] = -(-percent * score // 100)
        highs[slot, rank - 1], positive[slot, rank - 1] = score, id_
        negative = first_in_windows(blocks, Anchors(ids, labels, vectors, lows, highs), False,
                                    negatives)
        known = spark.createDataFrame(pa.table({
            "slot": np.arange(lows.size), "anchor_id": np.repeat(ids, positives),
            "positive_id": positive.ravel(), "positive_score": highs.ravel()}))
        found.append(saved(negative.join(F.broadcast(known), "slot").select(
            "anchor_id", "positive_id", F.col("rank").cast("int"), F.col("id").alias("negative_id"),
            "positive_score", F.col("score").alias("negative_score"))))
    return reduce(DataFrame.unionByName, found) if found else spark.createDataFrame([], schema)
