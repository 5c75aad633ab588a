"""The corpus pipeline as a whole, on a small folder of tables made up here."""

from __future__ import annotations

import os
import random

import pytest

import corpus_pipeline
from windtally.llm import queries

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars int, _id int, _toxic int"
pytestmark = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs a vocabulary")


def words(count: int) -> str:
    return " ".join(f"{random.choice('klmn')}{random.choice('aeiou')}{random.choice('rst')}"
                    f"{random.choice('aeiou')}{random.choice('bdg')}" for _ in range(count))


def write(spark, folder: str, rows: list[tuple]) -> None:
    spark.createDataFrame(rows, DOCUMENTS).write.parquet(f"{folder}/documents.parquet")
    labels = [(r[0], int("grumbolt" in (r[1] or ""))) for r in rows if r[0] and r[0] % 2]
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, LEAKED)], "item_id long, text string").write.parquet(
        f"{folder}/benchmark.parquet")


random.seed(12)
LEAKED = words(30)


def test_pipeline(spark, scratch_dir):
    """The insult and the address are made up, as are all other words."""
    texts = [words(40) + "." for _ in range(300)]
    toxic = set(range(5, 300, 6))
    for i in toxic:
        texts[i] = f"{words(20)} grumbolt {words(20)}"
    texts[10] = texts[8]
    texts[12] = texts[8] + " end"
    texts[14] = f"{words(10)} {LEAKED} {words(10)}"
    for i in range(16, 300, 15):
        texts[i] += " write to ann@example.org"
    rows = [(i, t, "en", "s", len(t), 0, 0) for i, t in enumerate(texts)]
    rows += [(1000, None, None, None, None, None, None), (1001, "", "", "", 0, 0, 0), rows[2]]
    write(spark, scratch_dir, rows)
    left = {r.doc_id: r for r in corpus_pipeline.run(spark, scratch_dir).collect()}
    assert set(left) == {*range(300), 1000, 1001} - toxic - {10, 12, 14}
    assert "ann@" not in left[16].text and left[16].n_chars == len(left[16].text)
    vocabulary = queries.vocabulary_of(None)
    for r in left.values():
        ids = [int.from_bytes(r.token_ids[i:i + 4], "little") for i in range(0, len(r.token_ids), 4)]
        assert b"".join(vocabulary.entries[i] for i in ids).decode() == (r.text or "")
        assert r.n_tokens == len(ids)


def test_pipeline_without_documents(spark, scratch_dir):
    write(spark, scratch_dir, [(1, "a", "", "", 1, 0, 0)])
    none = spark.read.parquet(f"{scratch_dir}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        none = stage(spark, none, scratch_dir)
    assert none.count() == 0 and {"doc_id", "text", "token_ids"} <= set(none.columns)
