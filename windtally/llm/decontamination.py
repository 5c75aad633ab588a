"""Benchmark passages inside documents, found although up to EDITS of their characters differ.

Benchmark items are cut into overlapping segments. By the q-gram lemma a segment of m characters
that stands in a document with k edits shares at least m - Q + 1 - k*Q character q-grams with it,
all on diagonals (document position less segment position) at most k apart. So the shared q-grams
are counted in overlapping bands of diagonals, and only bands that reach the bound are verified by
a banded alignment. Only letters and digits count, in lower case for A-Z, so neither spacing nor
punctuation hides a passage.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from windtally.llm.textbytes import STEP, blocks

Q = 10
SEGMENT = 100
# A segment starts every so many characters, so any part of SEGMENT + STRIDE holds a whole one.
STRIDE = 10
EDITS = 0.08
# Benchmarks are searched in parts of about so many characters, one after the other.
PART_CHARS = 500_000
SLOTS = 22
MATCH = pa.list_(pa.struct([("item_id", pa.int64()), ("start", pa.int64()), ("end", pa.int64()),
                            ("edits", pa.int64())]))


def plain(points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Letters and digits in lower case (A-Z), and where each stood."""
    upper = (points >= 65) & (points <= 90)
    other = (points < 128) & ~(upper | ((points >= 97) & (points <= 122))
                               | ((points >= 48) & (points <= 57)))
    kept = np.flatnonzero(~other)
    return np.where(upper, points + 32, points)[kept], kept


def grams(points: np.ndarray) -> np.ndarray:
    """A hash of the Q characters from each position on; the last Q - 1 positions have none."""
    if len(points) < Q:
        return np.zeros(0, np.uint64)
    hashes = (points.astype(np.uint64) + np.uint64(1)) * STEP
    done, width, left, factor = 0, 1, Q, np.array([STEP])  # an array, as its products overflow
    total = np.zeros(len(points), np.uint64)
    while left:  # Q as a sum of powers of two
        if left & 1:
            shifted = hashes[done:]
            total = total[:len(shifted)] * factor + shifted
            done += width
        left >>= 1
        if left:
            hashes = hashes[:-width] * factor + hashes[width:]
            width, factor = 2 * width, factor * factor * np.uint64(5)
    return (total[:len(points) - Q + 1] * STEP) ^ (total[:len(points) - Q + 1] >> np.uint64(29))


def alignment(segment: np.ndarray, text: np.ndarray, most: int) -> tuple[int, int] | None:
    """Fewest edits that turn the segment into some part of the text, and where that part ends.

    None beyond `most` edits. The text is short: a band's diagonals and the segment's length.
    """
    steps = np.arange(len(text) + 1)
    row = np.zeros(len(text) + 1, np.int64)
    for i, c in enumerate(segment, 1):
        new = np.empty_like(row)
        new[0] = i
        np.minimum(row[:-1] + (text != c), row[1:] + 1, out=new[1:])
        row = np.minimum.accumulate(new - steps) + steps
        if row.min() > most:
            return None
    end = int(row.argmin())
    return (int(row[end]), end) if row[end] <= most else None


@dataclass
class Passages:
    """The searchable segments of some benchmark items."""

    items: list[int]
    segments: list[np.ndarray]

    def __post_init__(self) -> None:
        hashed = [grams(s) for s in self.segments]
        hashes = np.concatenate(hashed) if hashed else np.zeros(0, np.uint64)
        order = np.argsort(hashes, kind="stable")
        self.hashes = hashes[order]
        self.owner = np.repeat(np.arange(len(hashed)), [len(h) for h in hashed])[order]
        self.place = np.concatenate([np.arange(len(h)) for h in hashed])[order] if hashed else order
        self.present = np.zeros(1 << SLOTS, bool)
        self.present[self.hashes >> np.uint64(64 - SLOTS)] = True
        sizes = np.array([len(s) for s in self.segments], np.int64)
        # At most as many edits as leave one shared q-gram.
        self.edits = np.minimum((sizes * EDITS).astype(np.int64), (sizes - Q) // Q)
        self.bound = sizes - Q + 1 - self.edits * Q

    def search(self, texts: pa.Array) -> Iterator[list[dict]]:
        """For each text its passages: one per item, over all its segments found."""
        for _, data, offsets in blocks(texts, 500_000):
            points = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), np.uint32)
            begins = np.append(0, np.cumsum((data & 0xC0) != 0x80))[offsets]
            chars, kept = plain(points)
            edges = np.searchsorted(kept, begins)
            found: list[dict[int, dict]] = [{} for _ in range(len(offsets) - 1)]
            for text, segment, at in self._bands(chars, edges):
                self._verify(chars, edges, kept, begins, text, segment, at, found[text])
            for matches in found:
                yield sorted(matches.values(), key=lambda m: (m["start"], m["item_id"]))

    def _bands(self, chars: np.ndarray, edges: np.ndarray) -> Iterator[tuple[int, int, int]]:
        """(text, segment, first diagonal) of the bands that share enough q-grams."""
        hashes = grams(chars)
        hits = np.flatnonzero(self.present[hashes >> np.uint64(64 - SLOTS)])
        first = np.searchsorted(self.hashes, hashes[hits], "left")
        count = np.searchsorted(self.hashes, hashes[hits], "right") - first
        hits, first, count = hits[count > 0], first[count > 0], count[count > 0]
        if not len(hits):
            return
        entry = np.repeat(first - np.cumsum(count) + count, count) + np.arange(count.sum())
        position = np.repeat(hits, count)
        segment = self.owner[entry]
        text = np.searchsorted(edges, position, "right") - 1
        width = self.edits[segment] + 1
        diagonal = position - self.place[entry] + SEGMENT * 2
        band = diagonal // width
        # Each diagonal lies in two bands, which overlap by half.
        keys = np.stack([np.tile(text, 2), np.tile(segment, 2), np.append(band, band - 1)])
        keys = keys[:, np.lexsort(keys[::-1])]
        starts = np.flatnonzero(np.append(True, (keys[:, 1:] != keys[:, :-1]).any(axis=0)))
        shared = np.diff(np.append(starts, keys.shape[1]))
        for t, s, b in keys[:, starts[shared >= self.bound[keys[1, starts]]]].T:
            yield int(t), int(s), int(b * (self.edits[s] + 1) - SEGMENT * 2)

    def _verify(self, chars: np.ndarray, edges: np.ndarray, kept: np.ndarray,
                begins: np.ndarray, text: int, segment: int, at: int,
                found: dict[int, dict]) -> None:
        wanted, most = self.segments[segment], int(self.edits[segment])
        low = max(at - most, edges[text])
        high = min(at + 3 * most + 2 + len(wanted), edges[text + 1])
        window = chars[low:high]
        match = None
        for shift in np.flatnonzero(window[:max(0, len(window) - len(wanted) + 1)] == wanted[0]):
            if (window[shift:shift + len(wanted)] == wanted).all():
                match = (0, int(shift) + len(wanted))
                break
        match = match or alignment(wanted, window, most)
        if match:
            edits, end = match
            last = low + end - 1
            start = int(kept[max(last - len(wanted) + 1, edges[text])] - begins[text])
            item = self.items[segment]
            old = found.get(item, {"start": start, "end": 0, "edits": 0})
            found[item] = {"item_id": item, "start": min(start, old["start"]),
                           "end": max(int(kept[last] - begins[text]) + 1, old["end"]),
                           "edits": max(edits, old["edits"])}


def segments_of(text: str) -> list[np.ndarray]:
    """The item's letters and digits in overlapping segments; none if there are under 2 * Q."""
    chars, _ = plain(np.frombuffer(text.encode("utf-32-le"), np.uint32))
    if len(chars) < 2 * Q:
        return []
    if len(chars) <= SEGMENT:
        return [chars]
    starts = [*range(0, len(chars) - SEGMENT, STRIDE), len(chars) - SEGMENT]
    return [chars[s:s + SEGMENT] for s in starts]


def parts_of(benchmark: DataFrame) -> list[DataFrame]:
    """The benchmark in parts of some PART_CHARS characters; all texts of an item stay together."""
    total = benchmark.agg(F.sum(F.length("text").cast("bigint"))).first()[0] or 0
    count = total // PART_CHARS + 1
    return [benchmark.where(F.pmod(F.xxhash64("item_id"), F.lit(count)) == part)
            for part in range(count)] if count > 1 else [benchmark]


def passage_finder(benchmark: DataFrame) -> Callable[[Column], Column]:
    """A column function from texts to their passages: item_id, start, end, edits.

    `benchmark` has item_id and text. Start and end (exclusive) count code points and span all
    segments found of an item; `edits` is the most in one segment. A segment is found if at most
    EDITS of its characters differ, so an item is also found by any part of SEGMENT + STRIDE letters
    and digits. Null and empty texts hold no passages; items without an id or with under 2 * Q
    letters and digits are not looked for. The benchmark is read here and sent to all tasks as a
    whole, so a large one is to be given in parts (`parts_of`), each used up before the next.
    """
    rows = benchmark.where("item_id is not null and text is not null").select(
        F.col("item_id").cast("bigint"), "text").distinct().collect()
    cut = [(row.item_id, s) for row in sorted(rows) for s in segments_of(row.text)]
    return _finder(Passages([i for i, _ in cut], [s for _, s in cut]))


def _finder(passages: Passages) -> Callable[[Column], Column]:
    @F.arrow_udf("array<struct<item_id: bigint, start: bigint, end: bigint, edits: bigint>>")
    def find(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array(list(passages.search(texts)), MATCH)

    return find
