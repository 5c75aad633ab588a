"""Byte-level BPE with a public vocabulary: texts to token ids and back.

A text is split into pre-tokens. One that is itself in the vocabulary, as most are, is resolved by
a minimal perfect hash: one slot per vocabulary entry and no collisions, at the cost of a small
displacement per bucket. The others are merged from their bytes, lowest rank first, with a heap
over a linked list. Ids are kept as little-endian unsigned 32-bit integers.
"""

from __future__ import annotations

import base64
import heapq
from array import array
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

# The published split pattern of the vocabulary.
PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
# The ids of so many different words are remembered by a process; others are computed again.
REMEMBERED = 300_000
# Results leave a task in batches of so many rows, however large those that come in are.
ROWS = 500
MASK = (1 << 64) - 1


class Vocabulary:
    """Ranked byte strings, found through a minimal perfect hash.

    `entries[i]` is the byte string of id i. Each key belongs to a bucket; the bucket's
    displacement sends its keys to slots of their own.
    """

    def __init__(self, entries: list[bytes]) -> None:
        self.entries = entries
        self.ranks = {e: i for i, e in enumerate(entries)}  # for the parts met while merging
        size = len(entries)
        self.displacements = [0] * max(1, size // 3)
        self.slots = [-1] * size
        buckets: dict[int, list[int]] = {}
        hashes = [xxhash.xxh3_64_intdigest(e) for e in entries]
        for i, h in enumerate(hashes):
            buckets.setdefault(h % len(self.displacements), []).append(i)
        free = size - 1
        for bucket, members in sorted(buckets.items(), key=lambda b: -len(b[1])):
            if len(members) == 1:  # any free slot will do; it is noted as a negative number
                while self.slots[free] >= 0:
                    free -= 1
                self.slots[free] = members[0]
                self.displacements[bucket] = -free - 1
                continue
            shift = 0
            while True:
                places = {self._slot(hashes[i], shift) for i in members}
                if len(places) == len(members) and all(self.slots[p] < 0 for p in places):
                    break
                shift += 1
            self.displacements[bucket] = shift
            for i in members:
                self.slots[self._slot(hashes[i], shift)] = i

    def _slot(self, hashed: int, shift: int) -> int:
        return ((((hashed ^ shift) * 0x9E3779B97F4A7C15) & MASK) >> 24) % len(self.slots)

    def find(self, key: bytes) -> int:
        """The id of a byte string, or -1."""
        hashed = xxhash.xxh3_64_intdigest(key)
        shift = self.displacements[hashed % len(self.displacements)]
        found = self.slots[-shift - 1 if shift < 0 else self._slot(hashed, shift)]
        return found if self.entries[found] == key else -1

    def encode_token(self, token: bytes) -> list[int]:
        """The ids of one pre-token."""
        whole = self.find(token)
        return [whole] if whole >= 0 else self._merge(token)

    def _merge(self, token: bytes) -> list[int]:
        """Join the pair of lowest rank, leftmost first, until no neighbours form an entry."""
        size, rank_of = len(token), self.ranks.get
        ends = list(range(1, size + 1))  # where the part that starts here ends; 0 once joined
        before = list(range(-1, size))
        heap = [(rank, i, i + 2) for i in range(size - 1)
                if (rank := rank_of(token[i:i + 2])) is not None]
        heapq.heapify(heap)
        while heap:
            _, start, end = heapq.heappop(heap)
            middle = ends[start]
            if not middle or middle >= end or ends[middle] != end:
                continue  # one of the two parts has changed since
            ends[start], ends[middle] = end, 0
            before[end] = start
            if end < size and (rank := rank_of(token[start:ends[end]])) is not None:
                heapq.heappush(heap, (rank, start, ends[end]))
            if start and (rank := rank_of(token[before[start]:end])) is not None:
                heapq.heappush(heap, (rank, before[start], end))
        ids, start = [], 0
        while start < size:
            ids.append(self.ranks[token[start:ends[start]]])
            start = ends[start]
        return ids


@lru_cache(maxsize=4)
def read_vocabulary(path: str) -> Vocabulary:
    """A rank file: one base64 string and its rank a line. Ranks must be 0, 1, 2 and so on."""
    with open(path, "rb") as lines:
        ranked = sorted((int(rank), base64.b64decode(token))
                        for token, rank in (line.split() for line in lines if line.strip()))
    if [rank for rank, _ in ranked] != list(range(len(ranked))):
        raise ValueError(f"ranks in {path} are not consecutive from 0")
    return Vocabulary([token for _, token in ranked])


class _Words(dict):
    """Ids, as bytes, of a space and the word that follows it; computed when first asked for.

    A word here is what stands between two spaces, so it may split into several pre-tokens.
    """

    split = regex.compile(PATTERN).findall
    vocabulary: Vocabulary | None = None

    def use(self, vocabulary: Vocabulary) -> None:
        if self.vocabulary is None or self.vocabulary.entries != vocabulary.entries:
            self.clear()
            self.vocabulary = vocabulary

    def encode(self, tokens: list[str]) -> bytes:
        return array("I", [i for token in tokens
                           for i in self.vocabulary.encode_token(token.encode())]).tobytes()

    def __missing__(self, word: str) -> bytes:
        first, *rest = self.split(" " + word)
        # What follows the first pre-token is mostly a punctuation mark.
        ids = self[first[1:]] + self.encode(rest) if rest else self.encode([first])
        if len(self) < REMEMBERED and len(word) < 64:
            self[word] = ids
        return ids


_words = _Words()  # kept while the worker process serves one task after another
_SPACE_RUN = regex.compile(r" (?=\s|$)")


def encode_text(text: str) -> bytes:
    """The ids of a text, found word by word.

    A space before a character that is not white space always begins a pre-token, whatever comes
    before it, so the text can be cut there. A space that is followed by more white space or ends
    the text belongs to a run; texts with such runs are cut only where the runs leave off.
    """
    first, *rest = text.split(" ")
    if _SPACE_RUN.search(text):
        first, *rest = regex.split(r" (?=\S)", text)
    return _words.encode(_words.split(first)) + b"".join(map(_words.__getitem__, rest))


def _small(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for column in batches:
        for first in range(0, len(column), ROWS):
            yield column.slice(first, ROWS)


def encode_texts(texts: pa.Array, vocabulary: Vocabulary) -> pa.Array:
    _words.use(vocabulary)
    return pa.array([encode_text(t.as_py() or "") for t in texts], pa.binary())


def encoder(vocabulary: Vocabulary) -> Callable[[Column], Column]:
    """A column function from texts to ids, as binary. A null text has no ids, like an empty one."""
    @F.arrow_udf("binary")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in _small(batches):
            yield encode_texts(texts, vocabulary)

    return encode


def decoder(vocabulary: Vocabulary) -> Callable[[Column], Column]:
    """A column function from ids, as binary, to the bytes of the text. Null ids give none."""
    entries = vocabulary.entries

    @F.arrow_udf("binary")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in _small(batches):
            yield pa.array([b"".join(map(entries.__getitem__, np.frombuffer(
                ids.as_py() or b"", "<u4").tolist())) for ids in column], pa.binary())

    return decode
