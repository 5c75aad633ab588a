"""Groups of documents that share most of their word shingles, found by MinHash.

1. Each document's shingles give many universal hash minima. Bands of ROWS minima are hashed to
   buckets; documents of one bucket are candidates. Documents with equal shingle sets count once.
2. Each bucket links its members to its smallest one, never to each other. The connected
   components of these links are the families: no true link leads out of a family, but for a
   chance of MISS per link.
3. Inside a family, signatures rule out most pairs and the full shingle sets decide the rest.
   Large families are cut into parts, and each pair of parts is a task of its own. Only links
   that join two groups are returned, so a family gives fewer links than it has members.
4. The connected components of these links are the groups.

The comparisons in a family of different texts grow with the square of its size, since no method
that must find every link can skip them; they run as array operations, spread over tasks, and no
table of pairs is ever made.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from windtally.llm.components import connected_components
from windtally.llm.saved import saved
from windtally.llm.textbytes import blocks, mixed, shingles, words

ROWS = 8
MISS = 1e-5
# A part of a family holds about so many documents, or shingles, at most.
PART_DOCUMENTS, PART_SHINGLES = 4096, 4_000_000


class MinHash:
    """Universal hash minima of shingle sets, enough of them for links at `percent`."""

    def __init__(self, percent: int) -> None:
        self.share = percent / 100
        self.bands = math.ceil(math.log(MISS) / math.log(1 - self.share**ROWS))
        random = np.random.default_rng(7)
        size = self.bands * ROWS
        self.factors = random.integers(0, 2**32, (size, 1), np.uint32) | np.uint32(1)
        self.terms = random.integers(0, 2**32, (size, 1), np.uint32)
        # Five standard deviations below the share: a pair of signatures that agree in fewer
        # places does not belong to a link.
        self.least_equal = size * self.share - 5 * math.sqrt(
            size * self.share * (1 - self.share))

    def signature(self, shingle_set: np.ndarray) -> np.ndarray:
        values = (shingle_set >> np.uint64(32)).astype(np.uint32)
        least = np.full(len(self.factors), 2**32 - 1, np.uint32)
        for i in range(0, len(values), 512):
            np.minimum(least, (self.factors * values[i:i + 512] + self.terms).min(axis=1), least)
        return least

    def buckets(self, signatures: np.ndarray) -> np.ndarray:
        """One bucket per band: the band's number and minima hashed together."""
        banded = signatures.reshape(len(signatures), self.bands, ROWS).astype(np.uint64)
        out = np.broadcast_to(np.arange(self.bands, dtype=np.uint64), banded.shape[:2])
        for i in range(ROWS):
            out = mixed(out * np.uint64(31) + banded[:, :, i] + np.uint64(1))
        return out.view(np.int64)


def shingle_sets(texts: pa.Array, size: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text."""
    for _, data, offsets in blocks(texts):
        *_, hashes, firsts = words(data, offsets)
        for i, j in zip(firsts[:-1], firsts[1:]):
            yield shingles(hashes[i:j], size)


def text_key(text: Column) -> Column:
    """Tells apart the texts of rows that share a doc_id."""
    return F.xxhash64(text)


def keyed(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("doc_id").cast("bigint"), "text",
                       text_key(F.col("text")).alias("text_key"))


def signed_documents(docs: DataFrame, size: int, minhash: MinHash) -> DataFrame:
    """`doc_id`, `text_key`, `n_shingles`, `set_key` (equal for equal sets) and `buckets`."""
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, keys, signatures = [], [], []
            for found in shingle_sets(batch.column(2), size):
                counts.append(len(found))
                keys.append(hashlib.blake2b(found.tobytes(), digest_size=16).digest()
                            if len(found) else None)
                signatures.append(minhash.signature(found))
            buckets = minhash.buckets(np.array(signatures)) if signatures else np.zeros((0, 1), "i8")
            ends = np.arange(len(counts) + 1, dtype=np.int32) * minhash.bands
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(counts, pa.int64()),
                 pa.array(keys, pa.binary()),
                 pa.ListArray.from_arrays(pa.array(ends), pa.array(buckets.ravel()))],
                ["doc_id", "text_key", "n_shingles", "set_key", "buckets"])

    return (keyed(docs).select("doc_id", "text_key", "text")
            .mapInArrow(sign, "doc_id bigint, text_key bigint, n_shingles bigint, set_key binary, "
                              "buckets array<bigint>"))


def compare(sets: list[np.ndarray], first: int, minhash: MinHash,
            percent: int) -> list[tuple[int, int]]:
    """Links (i, j) that connect what the sets' links connect.

    With `first` = 0 all pairs are compared, else those of the first `first` sets with the rest.
    """
    signatures = np.array([minhash.signature(s) for s in sets])
    sizes = np.array([len(s) for s in sets])
    # Shingles numbered from 0, so that a set can be marked in an array.
    known, flat = np.unique(np.concatenate(sets), return_inverse=True)
    starts = np.cumsum(sizes) - sizes
    marked = np.zeros(len(known), bool)
    group = np.arange(len(sets))
    links = []
    for i in range(first or len(sets)):
        rest = max(first, i + 1)
        if rest >= len(sets):
            break
        open_pairs = group[rest:] != group[i]
        if not open_pairs.any():
            continue
        equal = np.count_nonzero(signatures[rest:] == signatures[i], axis=1)
        if not (open_pairs & (equal >= minhash.least_equal)).any():
            continue
        own = flat[starts[i]:starts[i] + sizes[i]]
        marked[own] = True
        common = np.add.reduceat(marked[flat[starts[rest]:]], starts[rest:] - starts[rest],
                                 dtype=np.int64)
        marked[own] = False
        linked = 100 * common >= percent * (sizes[i] + sizes[rest:] - common)
        for j in np.flatnonzero(linked) + rest:
            if group[j] != group[i]:
                links.append((i, int(j)))
                group[group == group[j]] = group[i]
    return links


def verified_links(members: DataFrame, size: int, minhash: MinHash, percent: int) -> DataFrame:
    """Links (a, b) inside families. `members`: family, parts, doc_id, text."""
    part = F.pmod(F.xxhash64("doc_id"), F.col("parts")).cast("int")
    tasks = (members.withColumn("part", part)
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
             .select("family", F.least("part", "other").alias("low"),
                     F.greatest("part", "other").alias("high"), "part", "doc_id", "text"))

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, ids, parts, sets = None, [], [], []

        def links() -> pa.RecordBatch:
            first = parts.count(task[1]) if task and task[1] != task[2] else 0
            found = (compare(sets, first, minhash, percent)
                     if len(sets) > max(1, first) and (first or task[1] == task[2]) else [])
            return pa.RecordBatch.from_arrays(
                [pa.array([ids[pair[k]] for pair in found], pa.int64()) for k in (0, 1)],
                ["a", "b"])

        for batch in batches:
            columns = [batch.column(n).to_pylist() for n in range(5)]
            for family, low, high, own, doc_id, found in zip(
                    *columns, shingle_sets(batch.column(5), size)):
                if (family, low, high) != task:
                    yield links()
                    task, ids, parts, sets = (family, low, high), [], [], []
                ids.append(doc_id)
                parts.append(own)
                sets.append(found)
        yield links()

    # Sorted by part, so the members of the lower part come first in a task.
    return (tasks.repartition("family", "low", "high")
            .sortWithinPartitions("family", "low", "high", "part")
            .mapInArrow(verify, "a bigint, b bigint"))


def near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """One row per document: `doc_id`, `n_shingles`, `component_id`, `kept`, `text_key`.

    Two documents are linked if their shingle sets share at least `percent` of their union;
    `component_id` is the smallest doc_id reachable by links, and `kept` marks that document.
    Texts are lower-cased (A-Z) and split at ASCII white space; one with fewer than
    `shingle_words` words is one shingle. A text without words has no shingles and no links. Rows
    that repeat a doc_id with its text share a group and are all marked alike. Of different texts
    under one doc_id, one is compared; the others are only matched with texts of equal shingles, and
    `text_key` tells them apart. A row without doc_id has no group and is kept. Columns other than
    doc_id and text are ignored.
    """
    minhash = MinHash(percent)
    signed = saved(signed_documents(docs, shingle_words, minhash))
    compared = F.min("text_key").over(Window.partitionBy("doc_id"))
    classes = saved(signed.where("set_key is not null and doc_id is not null")
               .select("doc_id", "text_key", "set_key", "n_shingles", compared.alias("compared"))
               .where("text_key = compared").groupBy("set_key")
               .agg(F.min("doc_id").alias("first_id"),
                    F.min_by("text_key", "doc_id").alias("text_key"),
                    F.max("n_shingles").alias("size")))
    banded = (signed.select("doc_id", "set_key", "buckets")
              .join(classes.select(F.col("first_id").alias("doc_id"), "set_key"),
                    ["doc_id", "set_key"], "left_semi")
              .select("doc_id", F.explode("buckets").alias("bucket")))
    # Saved first, as Spark splits the tasks of a join only if neither side is summed up in them.
    shared = saved(banded.groupBy("bucket").agg(F.min("doc_id").alias("b"), F.max("doc_id").alias("z"))
              .where("b <> z").select("bucket", "b"))
    families = connected_components(
        banded.join(shared, "bucket").select(F.col("doc_id").alias("a"), "b"))

    family_members = (families.join(classes, F.col("node") == F.col("first_id"))
                      .select("node", F.col("component").alias("family"), "size", "text_key"))
    parts = family_members.groupBy("family").agg(F.greatest(
        F.ceil(F.count("*") / PART_DOCUMENTS), F.ceil(F.sum("size") / PART_SHINGLES))
        .cast("int").alias("parts"))
    members = (keyed(docs)
               .join(family_members.join(parts, "family")
                     .select(F.col("node").alias("doc_id"), "text_key", "family", "parts"),
                     ["doc_id", "text_key"]))
    groups = connected_components(verified_links(members, shingle_words, minhash, percent))

    placed = (classes.join(groups, F.col("first_id") == F.col("node"), "left")
              .select("set_key", F.coalesce("component", "first_id").alias("component_id")))
    out = signed.drop("buckets").join(placed, "set_key", "left")
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id"))
    return out.select("doc_id", "n_shingles", component.alias("component_id"),
                      F.coalesce(component == F.col("doc_id"), F.lit(True)).alias("kept"),
                      "text_key")
