"""Hard negatives, whitening and token counts against plain restatements on made-up rows."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest

from windtally.llm import hard_negatives, queries, token_counts, vectors, whitening

ROWS = "vec_id long, label int, embedding array<float>, anchor boolean, id string, curve int"


def embedded(count: int, size: int, seed: int) -> list[tuple]:
    """Vectors in clusters, some of them equal, and odd rows that take no part."""
    random_ = np.random.default_rng(seed)
    centres = random_.normal(size=(7, size))
    rows = [(i, i * 7 % 3, (centres[i % 7] + (i % 5) * 0.2 * random_.normal(size=size)).tolist(),
             i % 10 == 0, "x", 0) for i in range(count)]
    nan, none = float("nan"), [None] * size
    odd = [None, [], [nan] * size, none, [float("inf")] * size, [1.0] * (size + 1)]
    return rows + [(count + i, 1, v, True, None, None) for i, v in enumerate(odd)] + [
        (count + 9, None, [1.0] * size, True, None, None)]


def brute_negatives(rows: list[tuple]) -> set[tuple]:
    rows = rows[:-7]  # without the odd ones
    x = np.floor(256 * np.array([r[2] for r in rows], np.float32).astype(float)).astype(int)
    scores, out = x @ x.T, set()
    for a in (r[0] for r in rows if r[3]):
        order = sorted(range(len(rows)), key=lambda i: (-scores[a, i], i))
        for p in [i for i in order if i != a and rows[i][1] == rows[a][1]][:5]:
            fits = [i for i in order if rows[i][1] != rows[a][1]
                    and 80 * scores[a, p] <= 100 * scores[a, i] <= 100 * scores[a, p]]
            out |= {(a, p, k + 1, i, int(scores[a, p]), int(scores[a, i]))
                    for k, i in enumerate(fits[:5])}
    return out


@pytest.mark.parametrize("size, pack", [(3, 8192), (20, 15)])
def test_hard_negatives(spark, monkeypatch, size, pack):
    monkeypatch.setattr(hard_negatives, "PACK_ANCHORS", pack)
    rows = embedded(400, size, size)
    found = queries.mined_negatives(spark.createDataFrame(rows, ROWS)).collect()
    assert len(found) == len(set(found)) and {tuple(r) for r in found} == brute_negatives(rows)


def test_far_blocks_are_not_multiplied(monkeypatch):
    """A block whose zone map cannot reach an anchor's window is left alone."""
    ids, label, near = np.array([1]), np.array([0]), np.array([[10, 0]])
    anchors = hard_negatives.Anchors(ids, label, near, np.array([[500]]), np.array([[1000]]))
    block = {"label": 1, "lows": np.array([-9, -9]).tobytes(), "highs": np.array([9, 9]).tobytes(),
             "ids": None, "vectors": None}
    best = hard_negatives.Best(1, 5)
    hard_negatives.search(anchors, block, False, best)
    assert not best.rows.size


def test_curve_goes_from_neighbour_to_neighbour():
    """All cells of a grid in the order of the curve: each step changes one coordinate by one."""
    cells = np.stack(np.meshgrid(*[np.arange(16)] * 3), axis=-1).reshape(-1, 3)
    keys = [k.tobytes() for k in hard_negatives.curve_keys(cells)]
    path = cells[sorted(range(len(keys)), key=keys.__getitem__)]
    assert len(set(keys)) == len(cells) and (np.abs(np.diff(path, axis=0)).sum(axis=1) == 1).all()


def test_whitening(spark):
    rows = embedded(500, 45, 3)
    table = spark.createDataFrame(rows, ROWS).repartition(5)
    known, size = vectors.usable(table, "embedding")
    fitted, error = whitening.fit(known, "embedding", size)
    x = np.array([r[2] for r in rows[:-7]] + [[1.0] * 45], np.float32).astype(float)
    values, axes = np.linalg.eigh(np.cov(x.T, bias=True))
    assert size == 45 and fitted.count == 501 and error < 1e-9
    assert np.allclose(fitted.values, values[::-1][:8], rtol=1e-10)
    assert np.allclose(np.abs(fitted.components), np.abs(axes[:, ::-1][:, :8]), atol=1e-9)
    assert np.isclose(fitted.variance, values.sum())


def test_whitened_vectors(spark):
    """Whole numbers; the vectors vary in three directions only, so there are three components."""
    random_ = np.random.default_rng(5)
    x = random_.integers(-50, 50, (300, 3)) @ random_.integers(-3, 4, (3, 6)) + 10**6
    table = spark.createDataFrame([(i, v.tolist(), 1) for i, v in enumerate(x)] + [(999, None, 2)],
                                  "vec_id long, vector array<long>, n int")
    found = queries.whitened_vectors(table).toPandas()
    assert len(found) == 900 and set(found.component) == {1, 2, 3} and set(found.n) == {300}
    white = found.pivot(index="vec_id", columns="component", values="whitened").to_numpy()
    assert np.abs(white.T @ white / 300 - np.eye(3)).max() < 1e-9
    deviation = found[found.component == 1].sort_values("vec_id").deviation
    assert (deviation.to_numpy() == ((300 * x - x.sum(axis=0)) ** 2).sum(axis=1)).all()
    assert abs(found.groupby("component").explained.first().sum() - 1) < 1e-9


def test_no_vectors(spark):
    rows = spark.createDataFrame(embedded(3, 2, 1), ROWS)
    same = rows.where("vec_id = 1").selectExpr("vec_id", "array(1L, 2L) vector")
    for none in (rows.limit(0), rows.where("vec_id in (3, 4, 5)")):
        assert queries.mined_negatives(none).count() == 0
        assert queries.whitened_vectors(none.selectExpr(
            "vec_id", "cast(embedding as array<bigint>) vector").limit(0)).count() == 0
    assert queries.whitened_vectors(same.union(same)).count() == 0


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs a vocabulary")
def test_token_counts(spark):
    """Texts in small chunks and as a whole, as the library counts them."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    with open(path, encoding="utf-8") as file:
        tokenizer = token_counts.tokenizer_of(file.read())
    random.seed(2)
    pieces = ["a", " the", "  ", "\n", "'s", "'", "!", "12", "é", "😀", "中文", "<|endoftext|>", "x" * 9]
    texts = ["".join(random.choices(random.sample(pieces, 3 + i % 9), k=300)) for i in range(300)]
    for i, text in enumerate(texts):
        whole = len(tokenizer.encode(text, add_special_tokens=False))
        assert token_counts.count_tokens(tokenizer, text, 40 + i % 50, 16) == whole
    texts += [None, "", "ab" * 70_000 + " end", " " * 70_000, texts[0], texts[0] * 300]
    table = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    counted = table.select("text", token_counts.counter(path)("text").alias("n")).collect()
    assert [r.n for r in counted] == [
        len(tokenizer.encode(t or "", add_special_tokens=False)) for t in texts]
