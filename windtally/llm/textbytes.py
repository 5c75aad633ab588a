"""Whole batches of texts as arrays of UTF-8 bytes: words, hashes and shingles without loops."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SPACES = np.zeros(256, bool)
SPACES[[0x20, *range(0x09, 0x0E)]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

_random = np.random.default_rng(20240506)
BYTE_CODES = _random.integers(0, 2**64, 256, dtype=np.uint64)
STEP = np.uint64(0x9E3779B97F4A7C15)  # odd, so multiplying by it loses nothing


def blocks(column: pa.Array, most_bytes: int = 1_000_000) -> Iterator[tuple[int, np.ndarray,
                                                                            np.ndarray]]:
    """(first row, bytes, offsets) for runs of texts of about `most_bytes`, a null as empty.

    A longer text is a block by itself. offsets[i] is where text i starts, and the last entry
    is the end.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_binary()).fill_null(b"")
    if not len(column):
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + most_bytes, "right")) - 1)
        yield first, data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first]
        first = last


def mixed(x: np.ndarray) -> np.ndarray:
    """A hash of 64-bit values that spreads every bit."""
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def words(data: np.ndarray, offsets: np.ndarray, spaces: np.ndarray = SPACES,
          fold: np.ndarray = LOWER) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and hash of each word, and the index of each text's first word.

    Words are runs of bytes that are not in `spaces`; they end with their text. Bytes are mapped
    by `fold` before they are hashed. The last array has one entry more than there are texts.
    """
    solid = np.append(~spaces[data], False)
    after = np.zeros(len(data) + 1, bool)
    after[1:] = solid[:-1]
    after[offsets] = False
    starts = np.flatnonzero(solid & ~after)
    if not len(starts):
        return starts, starts, np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
    # A word ends at the next byte that is a space or begins a text.
    stop = ~solid
    stop[offsets] = True
    stops = np.flatnonzero(stop)
    ends = stops[np.searchsorted(stops, starts, "right")]
    lengths = np.diff(np.append(starts, len(data)))
    inside = np.arange(starts[0], len(data)) - np.repeat(starts, lengths)
    powers = np.cumprod(np.full(int(inside.max()) + 1, STEP))
    codes = BYTE_CODES[fold[data[starts[0]:]]] * powers[inside]
    codes[~solid[starts[0]:-1]] = 0
    hashes = mixed(np.add.reduceat(codes, starts - starts[0]))
    return starts, ends, hashes, np.searchsorted(starts, offsets)


def shingles(hashes: np.ndarray, size: int) -> np.ndarray:
    """The sorted distinct hashes of all runs of `size` words of one text.

    A text with fewer words is one run by itself; one without words has none.
    """
    runs = max(1, len(hashes) - size + 1)
    if not len(hashes):
        return hashes
    out = np.zeros(runs, np.uint64)
    for i in range(min(size, len(hashes))):
        out = mixed(out + hashes[i:i + runs]) + np.uint64(i + 1)
    return np.unique(out)
