"""Document fingerprints from closed syncmers of words.

A run of WORDS words is an anchor when the smallest word hash in it stands at its first or last
word. Whether a run is an anchor depends on the run alone, never on its surroundings, so two
texts that share a passage share all anchors inside it, wherever the passage stands. A text's
fingerprint is the set of its SKETCH smallest anchor hashes; the share of common anchors between
two texts is estimated from the two fingerprints alone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORDS = 3
SKETCH = 64


def word_hashes(text: Column) -> Column:
    """The hash of each word of the text. Null and blank texts have none."""
    words = F.split(F.coalesce(text, F.lit("")), r"\s+")
    return F.transform(F.filter(words, lambda w: w != ""), lambda w: F.xxhash64(w))


def add_anchors(rows: DataFrame, text: str, into: str, words: int = WORDS) -> DataFrame:
    """`rows` with the text's anchors in order: an array of word position (from 0) and hash.

    A text shorter than `words` words is one run by itself; a null or blank text has none. Other
    columns are kept; `into` is replaced if present.
    """
    # A column of its own: inside the expressions below it would be computed for each word.
    hashes = f"_{into}_hashes"

    def run(i: Column) -> list[Column]:
        return [F.get(hashes, i + n) for n in range(words)]  # null beyond a short text's end

    def is_anchor(i: Column) -> Column:
        first, *inner, last = run(i)
        edge = F.least(first, last)
        return edge.isNotNull() & ~F.coalesce(F.least(*inner, edge) < edge, F.lit(False))

    starts = F.sequence(F.lit(0), F.greatest(F.size(hashes) - words, F.lit(0)))
    found = F.transform(F.filter(starts, is_anchor), lambda i: F.struct(
        i.alias("word"), F.hash(*run(i)).alias("hash")))
    return (rows.withColumn(hashes, word_hashes(F.col(text)))
            .withColumn(into, found).drop(hashes))


def add_sketch(rows: DataFrame, text: str, into: str, words: int = WORDS,
               size: int = SKETCH) -> DataFrame:
    """`rows` with the fingerprint of the text: its `size` smallest distinct anchor hashes."""
    return add_anchors(rows, text, into, words).withColumn(into, F.slice(
        F.sort_array(F.array_distinct(F.col(into)["hash"])), 1, size))


def as_text(fingerprint: Column) -> Column:
    """A fingerprint as hexadecimal text, eight digits an anchor."""
    return F.array_join(F.transform(fingerprint, lambda h: F.lpad(
        F.hex(h.cast("bigint").bitwiseAND(F.lit(0xFFFFFFFF))), 8, "0")), "")


def likeness(a: Column, b: Column, size: int = SKETCH) -> Column:
    """The estimated share of anchors that two texts have in common, 0 to 1.

    Among the smallest hashes of both fingerprints together, those in both estimate the overlap
    of the anchor sets; it is given as the common part of an average text. Two texts without
    words are alike, a text without words and one with words are not.
    """
    union = F.slice(F.sort_array(F.array_union(a, b)), 1, size)
    both = F.size(F.array_intersect(F.array_intersect(a, b), union))
    return F.when(F.size(union) == 0, F.lit(1.0)).otherwise(2.0 * both / (F.size(union) + both))
