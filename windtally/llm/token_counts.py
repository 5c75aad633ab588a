"""Token counts of whole texts, however long, by a byte-level BPE tokenizer file.

A huge text is encoded in overlapping chunks, so that memory holds the tokens of one chunk only.
Each chunk starts where a token of the chunk before it starts, OVERLAP characters before its end,
and the two are spliced after a token that both have, at the same place. That is safe: a sequence of
BPE tokens is the encoding of its text exactly if each pair of neighbours is, and after the splice
every pair stands in one of the two chunks. Tokens that the end of the left chunk cut short, or that
the start of the right one made up, are not common to both; special tokens, which are shorter than the
overlap, stand whole in one of the chunks. If there is no common token, the overlap
is widened until there is one; at last it spans the whole text before the chunk's end.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from tokenizers import Encoding, Tokenizer

CHUNK = 1 << 16  # characters; longer texts are encoded in chunks
OVERLAP = 1 << 8
# Short texts are encoded together, about so many characters at a time.
TOGETHER = 1 << 18


@lru_cache(maxsize=2)
def tokenizer_of(definition: str) -> Tokenizer:
    """The tokenizer a JSON definition describes, without truncation and padding."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark keeps the cores busy
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


class Chunk:
    """The tokens of text[start:end], by their places in the whole text."""

    def __init__(self, tokenizer: Tokenizer, text: str, start: int, end: int) -> None:
        encoded: Encoding = tokenizer.encode(text[start:end], add_special_tokens=False)
        self.start, self.end, self.size = start, end, len(encoded)
        self.ids, self.spans = encoded.ids, encoded.offsets

    def token_before(self, place: int) -> int:
        """The last token that starts at `place` or before it."""
        low, high = 0, self.size
        while high - low > 1:
            middle = (low + high) // 2
            low, high = (middle, high) if self.spans[middle][0] + self.start <= place else (
                low, middle)
        return low

    def whole(self, i: int) -> tuple[int, int, int] | None:
        """Token i with its place, if it shares no character with its neighbours."""
        start, end = self.spans[i]
        if (i and self.spans[i - 1][1] > start) or (
                i + 1 < self.size and self.spans[i + 1][0] < end) or start == end:
            return None
        return self.start + start, self.start + end, self.ids[i]


def splice(left: Chunk, right: Chunk, after: int) -> tuple[int, int] | None:
    """The places, in both chunks, of the first token they share, not before token `after`."""
    places = {}
    for i in range(max(after, left.token_before(right.start)), left.size):
        places[left.whole(i)] = i
    for j in range(right.token_before(left.end) + 1 if right.size else 0):
        token = right.whole(j)
        if token and token in places:
            return places[token], j
    return None


def count_tokens(tokenizer: Tokenizer, text: str, chunk: int = CHUNK,
                 overlap: int = OVERLAP) -> int:
    """How many tokens the tokenizer gives for the text.

    The overlap must be longer than any special token.
    """
    left, first, total = Chunk(tokenizer, text, 0, chunk), 0, 0
    while left.end < len(text):
        wide = overlap
        while True:
            start = left.start + left.spans[left.token_before(left.end - wide)][0]
            right = Chunk(tokenizer, text, start, left.end + chunk)
            if common := splice(left, right, first):
                break
            if wide >= left.end - left.start:
                # Nothing in common at all: the chunk and all before it are encoded as one.
                common, total, first = (-1, -1), 0, 0
                right = Chunk(tokenizer, text, 0, left.end + chunk)
                break
            wide *= 4
        total += common[0] + 1 - first
        left, first = right, common[1] + 1
    return total + left.size - first


def counter(path: str) -> Callable[[Column], Column]:
    """A column function from texts to their number of tokens.

    `path` is a tokenizer file in JSON, byte-level BPE, read here and sent to the tasks. Counts are
    those of the library for the whole text: no tokens are added at its ends, and special tokens
    written in the text count as one each. Null and empty texts have none.
    """
    with open(path, encoding="utf-8") as file:
        definition = file.read()
    if '"ByteLevel"' not in definition:
        raise ValueError(f"{path} does not describe a byte-level BPE tokenizer")
    special = tokenizer_of(definition).get_added_tokens_decoder().values()
    if max((len(token.content) for token in special), default=0) >= OVERLAP:
        raise ValueError(f"a special token in {path} is too long")

    @F.arrow_udf("bigint")
    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tokenizer = tokenizer_of(definition)
        for column in batches:
            counts, waiting, chars = [0] * len(column), [], 0

            def encode() -> None:
                for i, encoded in zip(waiting, tokenizer.encode_batch_fast(
                        [column[i].as_py() for i in waiting], add_special_tokens=False)):
                    counts[i] = len(encoded)
                waiting.clear()

            for i, text in enumerate(column):
                size = len(text.as_py() or "")
                if size > CHUNK:
                    counts[i] = count_tokens(tokenizer, text.as_py())
                elif size:
                    waiting.append(i)
                    chars += size
                if chars > TOGETHER:
                    encode()
                    chars = 0
            encode()
            yield pa.array(counts, pa.int64())

    return count
