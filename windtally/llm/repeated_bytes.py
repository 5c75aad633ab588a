"""Passages that occur earlier in the corpus, found by hashes of anchors and their surroundings.

Comparing every position with all others would take a row for each byte. So each passage of the
full length is first represented by its anchor: of the short strings inside it, the one with the
smallest hash. Equal passages have equal anchors at equal places. Hashes of fixed parts of the text
are grouped, from anchors to single passages, and each step keeps only what the last left open.

1. Anchors are grouped by their short string; those that stand once drop out.
2. The others are grouped by their surroundings, all passages that share the anchor. Wherever the
   same surroundings stood before, all these passages repeat.
3. First surroundings that share an anchor with different ones may still share some passages.
   They are cut into blocks of eight passages. These have a long core in common, and only seven
   bytes on either side tell them apart.
4. First blocks that share a core with different ones are compared passage by passage.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from windtally.llm.saved import saved
from windtally.llm.textbytes import BYTE_CODES, STEP, blocks, mixed

BACK = np.uint64(pow(int(STEP), -1, 2**64))
# A place in a document is one number: a mark of the text (25 bits), where a run of positions
# starts (31 bits), and how many more follow (7 bits).
START_BITS, RUN_BITS = 31, 7
RESULT_BYTES = 8_000_000


def _mark(text: bytes | memoryview) -> int:
    return zlib.crc32(text) & 0x1FFFFFF


def _places(mark: np.ndarray | int, starts: np.ndarray, more: np.ndarray | int = 0) -> np.ndarray:
    return (mark << START_BITS | starts) << RUN_BITS | more


def _runs(places: np.ndarray, mark: int) -> tuple[np.ndarray, np.ndarray]:
    """First and last positions of the places that belong to the text with this mark."""
    own = places[places >> START_BITS + RUN_BITS == mark]
    starts = own >> RUN_BITS & (1 << START_BITS) - 1
    return starts, starts + (own & (1 << RUN_BITS) - 1)


class _Hashes:
    """Hashes of any parts of a byte array, each in constant time."""

    def __init__(self, data: np.ndarray) -> None:
        powers = np.cumprod(np.full(len(data), STEP))
        self.sums = np.append(np.uint64(0), np.cumsum(BYTE_CODES[data] * powers))
        self.back = np.cumprod(np.full(len(data), BACK))

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mixed((self.sums[ends] - self.sums[starts]) * self.back[starts])

    def of_all(self, length: int) -> np.ndarray:
        """The hashes of all parts of this length, in order."""
        sums = self.sums[length:] - self.sums[:-length]
        return mixed(sums * self.back[:len(sums)])


def _smallest(values: np.ndarray, width: int) -> np.ndarray:
    """Where the smallest of each `width` neighbours stands, the first one of equals.

    Only the upper bits of the values are compared; the lower ones make room for the position.
    """
    room = np.uint64(START_BITS)
    least, reach = values >> room << room | np.arange(len(values), dtype=np.uint64), 1
    while reach < width:
        step = min(reach, width - reach)
        least = np.minimum(least[:-step], least[step:])
        reach += step
    return (least & np.uint64((1 << START_BITS) - 1)).astype(np.int64)


def _anchor_length(length: int) -> int:
    return max(length // 5, length + 1 - (1 << RUN_BITS))


def _anchors(docs: DataFrame, length: int) -> DataFrame:
    """`gram`, `around`, `doc_id`, `place`: each anchor with the passages that it stands for."""
    short = _anchor_length(length)

    def anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            for first, data, offsets in blocks(batch.column(1), 1_000_000):
                if len(data) < length:
                    continue
                hashes = _Hashes(data)
                grams = hashes.of_all(short)
                anchor = _smallest(grams, length - short + 1)
                room = np.diff(offsets) - length + 1  # passages of each text
                text = np.repeat(np.arange(len(room)), np.maximum(room, 0))
                before = np.cumsum(np.maximum(room, 0)) - np.maximum(room, 0)
                at = np.arange(len(text)) + (offsets[:-1] - before)[text]
                if not len(at):
                    continue
                new = np.append(True, (np.diff(anchor[at]) != 0) | (np.diff(at) != 1))
                starts, lasts = at[new], at[np.append(new[1:], True)]
                text = text[new]
                marks = np.array([_mark(data[a:b]) for a, b in zip(offsets[:-1], offsets[1:])])
                around = hashes.of(starts, lasts + length) + (lasts - starts).astype(np.uint64)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(grams[anchor[starts]].view(np.int64)), pa.array(around.view(np.int64)),
                     pa.array(ids[first + text]),
                     pa.array(_places(marks[text], starts - offsets[text], lasts - starts))],
                    ["gram", "around", "doc_id", "place"])

    return docs.mapInArrow(anchors, "gram bigint, around bigint, doc_id bigint, place bigint")


def _first(positions: DataFrame, keys: list[str]) -> DataFrame:
    """The earliest position of each key, with `n`, how many there are.

    It is saved, so that the join that follows can split keys with very many positions.
    """
    return saved(positions.groupBy(*keys).agg(F.min(F.struct("doc_id", "place")).alias("first"),
                                              F.count("*").alias("n")))


def _later(positions: DataFrame, first: DataFrame, keys: list[str]) -> DataFrame:
    """`doc_id`, `place` of the positions whose keys stood before."""
    return (positions.join(first.where("n > 1").hint("merge"), keys)
            .where("first <> struct(doc_id, place)").select("doc_id", "place"))


def _of_several(positions: DataFrame, key: str) -> DataFrame:
    """The positions whose key is not theirs alone."""
    several = saved(positions.groupBy(key).count().where("count > 1").select(key))
    return positions.join(several.hint("merge"), key, "left_semi")


def _packed(docs: DataFrame) -> DataFrame:
    """`doc_id`, `packed`: the texts compressed, as they are shuffled twice."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compress = zstandard.ZstdCompressor().compress
        for batch in batches:
            texts = batch.column(1).cast(pa.large_binary())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([compress(t.as_buffer()) for t in texts], pa.binary())],
                ["doc_id", "packed"])

    return docs.mapInArrow(pack, "doc_id bigint, packed binary")


def _by_document(places: DataFrame) -> DataFrame:
    return places.groupBy("doc_id").agg(F.collect_list("place").alias("places"))


def _blocks(texts: DataFrame, length: int) -> DataFrame:
    """The passages at the given places, in blocks of up to eight that start side by side.

    `core` is a hash of what all eight share, `left` and `right` are the seven bytes before and
    after it, `skipped` and `more` say which of the eight belong to the place.
    """
    short = _anchor_length(length)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unpack = zstandard.ZstdDecompressor().decompress
        for batch in batches:
            for doc_id, packed, places in zip(*batch.columns):
                data = np.frombuffer(unpack(packed.as_buffer()), np.uint8)
                mark = _mark(data)
                firsts, lasts = _runs(places.values.to_numpy(), mark)
                if not len(firsts):
                    continue
                hashes = _Hashes(data)
                anchors = _smallest(hashes.of_all(short), length - short + 1)[firsts]
                sizes = lasts - firsts + 1
                run = np.repeat(np.arange(len(sizes)), sizes)
                at = np.arange(len(run)) + (firsts - np.cumsum(sizes) + sizes)[run]
                base = anchors[run] + (at - anchors[run]) // 8 * 8  # equal passages, equal blocks
                new = np.append(True, (np.diff(base) != 0) | (np.diff(run) != 0))
                starts, ends, base = at[new], at[np.append(new[1:], True)], base[new]
                padded = np.pad(data, 7).astype(np.int64)
                left, right = np.zeros((2, len(base)), np.int64)
                for i in range(7, 14):
                    left = left << 8 | padded[base + i]
                    right = right << 8 | padded[base + length + i]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(hashes.of(base + 7, base + length).view(np.int64)), pa.array(left),
                     pa.array(right), pa.array((starts - base).astype(np.int32)),
                     pa.array((ends - starts).astype(np.int32)),
                     pa.array(np.full(len(base), doc_id.as_py())),
                     pa.array(_places(mark, starts, ends - starts))],
                    ["core", "left", "right", "skipped", "more", "doc_id", "place"])

    return texts.mapInArrow(cut, "core bigint, left bigint, right bigint, skipped int, more int, "
                                 "doc_id bigint, place bigint")


def _passages(blocks: DataFrame) -> DataFrame:
    """Each passage of the blocks: its `core`, its place `nth` in the block and its other bytes."""
    return (blocks.select("*", F.explode(F.sequence(F.lit(0), "more")).alias("i"))
            .withColumn("nth", F.col("skipped") + F.col("i"))
            .select("core", "nth", "doc_id",
                    F.expr(f"shiftleft(shiftright(place, {RUN_BITS}) + i, {RUN_BITS})")
                    .alias("place"),
                    F.expr("shiftleft(left & (shiftleft(1L, 56 - 8 * nth) - 1), 8 * nth)"
                           " | shiftright(right, 56 - 8 * nth)").alias("others")))


def repeated_places(docs: DataFrame, texts: DataFrame, length: int) -> DataFrame:
    """`doc_id`, `place` of all `length`-byte strings that also start earlier.

    `texts` holds the compressed texts of `docs`.
    """
    anchors = saved(_of_several(_anchors(docs, length), "gram"))
    around = ["gram", "around"]
    first_anchors = _first(anchors, around)

    unsettled = _by_document(_of_several(first_anchors, "gram").select("first.*"))
    blocks = saved(_blocks(texts.join(unsettled, "doc_id").select("doc_id", "packed", "places"),
                           length))
    sides = ["core", "left", "right", "skipped", "more"]
    first_blocks = _first(blocks, sides)

    passages = saved(_passages(_of_several(first_blocks, "core").select("*", "first.*")))
    own = ["core", "nth", "others"]
    return saved(_later(anchors, first_anchors, around)
                 .unionAll(_later(blocks, first_blocks, sides))
                 .unionAll(_later(passages, _first(passages, own), own)))


def remove_repeats(docs: DataFrame, length: int = 100) -> DataFrame:
    """One row per document: `doc_id`, `kept` (binary), `removed` and `spans` (counts).

    Each byte covered by a `length`-byte string that also starts earlier is removed: in a
    document of smaller doc_id, or further ahead in the same one. Matches may overlap and are
    judged on the input. `length` must be 16 or more. A null text counts as empty. Rows that
    repeat doc_id and text are one document; different texts under one doc_id are documents of
    their own, in a fixed order. A row without doc_id is left out. Columns other than doc_id and
    text are ignored.
    """
    docs = docs.where("doc_id is not null").select(
        F.col("doc_id").cast("bigint"), F.coalesce("text", F.lit("")).alias("text"))
    texts = _packed(docs)
    places = _by_document(repeated_places(docs, texts, length))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unpack = zstandard.ZstdDecompressor().decompress
        names = ["doc_id", "kept", "removed", "spans"]
        for batch in batches:
            rows, held = [], 0
            for doc_id, packed, places in zip(*batch.columns):
                data = np.frombuffer(unpack(packed.as_buffer()), np.uint8)
                edges = np.zeros(len(data) + 1, np.int64)
                if places.is_valid:
                    firsts, lasts = _runs(places.values.to_numpy(), _mark(data))
                    np.add.at(edges, firsts, 1)
                    np.add.at(edges, lasts + length, -1)
                gone = np.cumsum(edges)[:-1] > 0
                rows.append((doc_id.as_py(), data[~gone].tobytes(), int(gone.sum()),
                             int((np.diff(gone.astype(np.int8), prepend=0) == 1).sum())))
                held += len(data)
                if held > RESULT_BYTES:
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], names)
                    rows, held = [], 0
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], names)

    # Dealt by doc_id first, the texts need no second shuffle for the join.
    return (texts.repartition("doc_id").distinct().join(places, "doc_id", "left")
            .select("doc_id", "packed", "places")
            .mapInArrow(cut, "doc_id bigint, kept binary, removed bigint, spans bigint"))
