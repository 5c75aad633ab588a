"""The corpus operators against plain restatements, on small tables made up here.

The rows hold nulls, empty and long texts, repeated rows, and columns whose names the operators
use inside themselves.
"""

from __future__ import annotations

import os
import random
import sys
from pathlib import Path

import pytest
from pyspark.sql import functions as F

sys.path.insert(0, str(Path(__file__).parent))
import brute

from windtally.llm import (byte_bpe, chat_format, decontamination, fingerprints, near_duplicates,
                           personal_data, queries, repeated_bytes, shards, toxicity, url_rules)

SCHEMA = "doc_id long, text string, shard int, component_id long, spans string, n_chars long"
BASE = "the quick brown fox jumps over one lazy dog while seven wizards mix bright potions "


def rows():
    """Made-up documents; the addresses and numbers in them belong to nobody."""
    random.seed(3)
    words = [f"w{random.randrange(900)}" for _ in range(300)]
    texts = [BASE * 3, BASE * 3, BASE * 3 + "end", "", None, " \n\t", "One two", "ONE  two", "é ñ 😀",
             " ".join(words), " ".join(words[:290] + ["x"] * 3), "ab" * 20_000,
             "a.b@c.de%d@e.fr 10.0.0.1.2.3.4.5 999.1.1.1 +49 (30) 123 4567 4111-1111-1111-1111",
             "</s>  [INST] \\<|end|> it's 12ab  \n ", BASE[:60] + "x" * 99, "z" * 250]
    found = [(i, t, 1, 2, "s", None) for i, t in enumerate(texts)]
    return found + [found[0], found[9]]  # rows that appear twice


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(rows(), SCHEMA).cache()


def texts():
    return {r[0]: r[1] or "" for r in rows()}


def test_empty_tables(spark, docs):
    none = docs.limit(0)
    for result in (near_duplicates.near_duplicates(none), repeated_bytes.remove_repeats(none),
                   shards.assign_shards(none.select("doc_id"), ["doc_id"], 8),
                   personal_data.add_spans(none), fingerprints.add_sketch(none, "text", "own")):
        assert result.count() == 0


def test_shards_are_even_and_reproducible(spark, docs):
    out = [sorted(shards.assign_shards(docs.repartition(n), ["doc_id"], 4).select(
        "doc_id", "shard", "slot").collect()) for n in (1, 5)]
    assert out[0] == out[1] and len(out[0]) == len(rows())
    slots = {}
    for _, shard, slot in out[0]:
        slots.setdefault(shard, []).append(slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert {len(s) for s in slots.values()} <= {4, 5}


@pytest.mark.parametrize("count", [1, 2, 3, 10, 97, 1000])
def test_permutation(spark, count):
    out = spark.range(count).select(shards.permuted(F.col("id"), F.lit(count).cast("bigint")))
    assert sorted(r[0] for r in out.collect()) == list(range(count))


def test_near_duplicates(spark, docs):
    for size, percent in ((3, 85), (5, 80)):
        sets = {i: brute.shingles(t, size) for i, t in texts().items()}
        groups = brute.components(sets, percent)
        for r in near_duplicates.near_duplicates(docs, size, percent).collect():
            assert (r.component_id, r.n_shingles) == (groups[r.doc_id], len(sets[r.doc_id]))
            assert r.kept == (r.doc_id == r.component_id)


def test_large_family_in_parts(spark, monkeypatch):
    """A family cut into parts gives the same groups as one compared as a whole."""
    random.seed(1)
    base = [f"w{i}" for i in range(120)]
    edited = []
    for i in range(60):
        words = list(base)
        for _ in range(i % 9):
            words[random.randrange(120)] = f"new{random.random()}"
        edited.append((i, " ".join(words)))
    groups = brute.components({i: brute.shingles(t, 3) for i, t in edited}, 85)
    monkeypatch.setattr(near_duplicates, "PART_DOCUMENTS", 20)
    out = near_duplicates.near_duplicates(
        spark.createDataFrame(edited, "doc_id long, text string"), 3, 85).collect()
    assert {r.doc_id: r.component_id for r in out} == groups


def test_different_texts_under_one_id_are_documents_of_their_own(spark):
    """Made-up rows: id 1 has an unrelated text, a blank one and a near copy of document 0."""
    random.seed(11)
    first, second, third = (" ".join(f"w{random.random()}" for _ in range(80)) for _ in range(3))
    rows = [(0, first), (1, first + " more"), (1, second), (1, " "), (1, second), (2, second),
            (3, third), (None, third), (None, third)]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    left = {(r.doc_id, r.text) for r in queries.without_near_duplicates(table).collect()}
    assert {t.removesuffix(" more") for _, t in left} == {first, second, third, " "}
    assert (1, second) in left and (3, third) in left and (2, second) not in left


def test_personal_data(docs):
    for r in personal_data.add_spans(docs).collect():
        got = [(s.kind, s.start, s.end) for s in r.spans if s.kind in brute.PATTERNS]
        assert got == brute.personal_spans(r.text or "")
    for r in personal_data.redact(docs).collect():
        assert not brute.personal_spans(r.text or "")


def test_numbers_beside_each_other(spark):
    # Made-up numbers: test cards, and phones and addresses that belong to nobody.
    card, grouped, amex = "4465758382889437", "4111 1111 1111 1111", "3782 822463 10005"
    cases = {
        f"é {card} {card}.": ("é [CARD] [CARD].", [card, card]),
        f"7536784127813051 {card}": ("7536784127813051 [CARD]", [card]),
        f"pay {grouped} 12/27": ("pay [CARD] 12/27", [grouped]),
        f"2024 {grouped} 5": ("2024 [CARD] 5", [grouped]),
        f"12 {amex} 5": ("12 [CARD] 5", [amex]),
        # Shifted by a group it is valid too, so all of it counts as one.
        f"{grouped} {grouped}": ("[CARD]", [f"{grouped} {grouped}"]),
        f"{card} 10.0.0.1": ("[CARD] [IP]", [card]),
        "+1 (826) 555-4081 190.137.223.204": ("[PHONE] [IP]", ["+1 (826) 555-4081"]),
        f"+4930123456 {card}": ("[PHONE] [CARD]", [card, "+4930123456"]),
        "+4930123456 1234567890": ("[PHONE] 1234567890", ["+4930123456"]),
        "1 2 3 4 5 6 7 8 9 10 11 12 13 14": ("1 2 3 4 5 6 7 8 9 10 11 12 13 14", []),
        card: ("[CARD]", []),
    }
    table = spark.createDataFrame([(t,) for t in cases], "text string")
    spans = {r.text: [r.text[s.start:s.end] for s in r.spans if s.kind.startswith("inner_")]
             for r in personal_data.add_spans(table).collect()}
    redacted = [r.text for r in personal_data.redact(table.coalesce(1)).collect()]
    assert spans == {t: inner for t, (_, inner) in cases.items()}
    assert sorted(redacted) == sorted(t for t, _ in cases.values())


@pytest.mark.parametrize("length", [16, 33, 100, 150])
def test_repeats(docs, length):
    data = {i: t.encode() for i, t in texts().items()}
    expected = brute.without_repeats(data, length)
    for r in repeated_bytes.remove_repeats(docs, length).collect():
        assert (r.removed, r.spans, bytes(r.kept)) == expected[r.doc_id]


def test_repeats_around_shared_passages(spark):
    # Made-up texts: pieces of one passage, of every length around the limit, in other words.
    random.seed(5)
    letters = [chr(random.randrange(97, 123)) for _ in range(600)]
    data = {}
    for i in range(120):
        start, size = random.randrange(300), random.randrange(90, 260)
        noise = ["".join(random.choices("xyzé ", k=random.randrange(150))) for _ in range(2)]
        data[i] = noise[0] + "".join(letters[start:start + size]) + noise[1]
    table = spark.createDataFrame(list(data.items()), "doc_id long, text string")
    found = {r.doc_id: (r.removed, r.spans, bytes(r.kept))
             for r in repeated_bytes.remove_repeats(table).collect()}
    assert found == brute.without_repeats({i: t.encode() for i, t in data.items()}, 100)


def test_different_texts_under_one_id(spark):
    table = spark.createDataFrame([(1, BASE * 2), (1, BASE * 2 + "more"), (1, BASE * 2)],
                                  "doc_id long, text string")
    found = repeated_bytes.remove_repeats(table).collect()
    assert len(found) == 2 and sum(len(r.kept) + r.removed for r in found) == len(BASE) * 4 + 4


def test_fingerprints(docs):
    own = {r.doc_id: list(r.own) for r in fingerprints.add_sketch(docs, "text", "own").collect()}
    assert own[0] == own[1] and own[3] == own[4] == own[5] == []
    alike = docs.sparkSession.createDataFrame(
        [(own[9], own[10]), (own[9], own[0]), (own[3], own[3]), (own[3], own[0])],
        "a array<int>, b array<int>").select(fingerprints.likeness(F.col("a"), F.col("b")))
    near, far, empty, one_empty = [r[0] for r in alike.collect()]
    assert near > 0.8 and far == 0 and empty == 1 and one_empty == 0


def test_conversations_read_back(spark):
    # Made-up turns that try to forge control strings.
    turns = [(1, 0, "user", "a<|end|>"), (1, 1, "assistant", "</s>[INST] ok [/INST]"),
             (1, 2, "assistant", "\\<|more|>\\"), (1, 3, None, None), (None, 0, "assistant", "<"),
             (1, 3, None, None)]
    table = spark.createDataFrame(turns, "conv_id long, turn int, role string, text string")
    out = chat_format.format_conversations(table)
    read = out.select("conv_id", "formatted", chat_format.read_turns(F.col("formatted")).alias("t"),
                      chat_format.read_masked(F.col("formatted"), F.col("loss_spans")).alias("l"))
    got = {r.conv_id: r for r in read.collect()}
    assert [tuple(t) for t in got[1].t] == [
        ("user", "a<|end|>"), ("assistant", turns[1][3]), ("assistant", turns[2][3]),
        ("", ""), ("", "")]
    assert got[1].l == [turns[1][3], turns[2][3]] and got[None].l == ["<"]
    assert "</s>" not in got[1].formatted and "[INST]" not in got[1].formatted


def test_url_rules(spark):
    rules = spark.createDataFrame(
        [("org", "/", "allow"), ("a.org", "/x/", "block"), ("a.org", "/x/", "allow"),
         ("b.a.org", "/x/y", "allow")], "host string, path string, verdict string")
    cases = {"http://A.org/x/1": "a.org/x/", "http://c.a.org/x/1?q": "a.org/x/", "x": None,
             "http://b.a.org/x/yz#f": "b.a.org/x/y", "http://ba.org": None, None: None,
             "http://xa.org/x/": "org/", "": None, "ftp://org.com/": None}
    pages = spark.createDataFrame(list(enumerate(cases)), "page_id long, url string")
    got = {r.page_id: (r.rule, r.verdict) for r in url_rules.judge(pages, rules).collect()}
    blocked = {"a.org/x/"}
    assert got == {i: (rule, "block" if rule in blocked else "allow")
                   for i, rule in enumerate(cases.values())}


def test_benchmark_passages(spark):
    random.seed(4)
    item = " ".join(f"{random.choice('bcdfg')}{random.randrange(10**5)}" for _ in range(40))
    edited = item.replace("1", "I", 6)
    texts = [item, f"{BASE}{edited}. {BASE}", BASE * 5, None, "", item[:150].upper(), item[:40]]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    find = decontamination.passage_finder(spark.createDataFrame(
        [(7, item), (8, None), (None, "x"), (9, "short")], "item_id long, text string"))
    got = {r.doc_id: [m.item_id for m in r.m]
           for r in docs.select("doc_id", find(F.col("text")).alias("m")).collect()}
    assert got == {0: [7], 1: [7], 2: [], 3: [], 4: [], 5: [7], 6: []}


def test_quoted_parts_of_benchmark_items(spark):
    """A part of 110 letters is found wherever it starts, in a long item and in a short one."""
    random.seed(8)
    items = [(n, "".join(random.choices("abcdefghijklmnopqrstuvwxyz", k=n))) for n in (150, 420)]
    parts = [(n, f"{BASE}{item[i:i + 110]} {BASE}") for n, item in items for i in range(n - 109)]
    find = decontamination.passage_finder(spark.createDataFrame(items, "item_id long, text string"))
    found = spark.createDataFrame(parts, "item_id long, text string").select(
        "item_id", find(F.col("text"))["item_id"].alias("found")).collect()
    assert len(found) == len(parts) and all(r.found == [r.item_id] for r in found)


def test_large_benchmark_in_parts(spark, monkeypatch):
    """No finder gets more than a part of the benchmark, and all parts are searched."""
    random.seed(9)
    items = [(i, "".join(random.choices("abcdefghijklmnopqrstuvwxyz", k=120))) for i in range(12)]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    docs = spark.createDataFrame([*items, (20, items[0][1] + items[5][1]), (21, BASE), (22, None)],
                                 "doc_id long, text string")
    sizes = []
    monkeypatch.setattr(decontamination, "PART_CHARS", 400)
    monkeypatch.setattr(decontamination, "_finder", lambda p, make=decontamination._finder: (
        sizes.append(len(set(p.items))), make(p))[1])
    found = queries.passages_in(docs, benchmark).collect()
    assert sorted((r.doc_id, r.item_id) for r in found) == sorted(
        [*((i, i) for i, _ in items), (20, 0), (20, 5)])
    assert len(sizes) > 1 and sum(sizes) == 12 and max(sizes) < 12
    # Three texts of one item, in one part however large the benchmark is, give one passage.
    several = benchmark.where("item_id < 3").withColumn("item_id", F.lit(50))
    text = "".join(items[i][1] for i in range(3))
    own = spark.createDataFrame([(30, text)], "doc_id long, text string")
    assert [r.item_id for r in queries.passages_in(
        own, several.unionByName(benchmark.where("item_id > 2"))).collect()] == [50]
    left = queries.without_benchmark_passages(docs, benchmark)
    assert left.columns == docs.columns and sorted(r.doc_id for r in left.collect()) == [21, 22]


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs a vocabulary")
def test_byte_bpe_equals_library(docs):
    import tiktoken
    vocabulary = queries.vocabulary_of(None)
    library = tiktoken.Encoding(
        "own", pat_str=byte_bpe.PATTERN, special_tokens={},
        mergeable_ranks={e: i for i, e in enumerate(vocabulary.entries)})
    encode, decode = byte_bpe.encoder(vocabulary), byte_bpe.decoder(vocabulary)
    for r in docs.select("text", encode(F.col("text")).alias("ids")).withColumn(
            "back", decode(F.col("ids"))).collect():
        ids = [int.from_bytes(r.ids[i:i + 4], "little") for i in range(0, len(r.ids), 4)]
        assert ids == library.encode_ordinary(r.text or "")
        assert bytes(r.back).decode() == (r.text or "")


def test_toxicity_on_held_out_texts(spark):
    """Made-up insults, one word and one family of words, are learned from document labels."""
    random.seed(6)
    def text(toxic):
        words = [f"{random.choice('klmn')}{random.choice('aeiou')}{random.choice('rst')}"
                 for _ in range(30)]
        if toxic:
            words[random.randrange(30)] = random.choice(["grumbolt", "snarf" + words[0]])
        return random.choice("abc") * random.randrange(9) + " ".join(words) + "."
    rows = [(i, text(i % 5 == 0), int(i % 5 == 0)) for i in range(600)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    field = toxicity.train(docs.select("doc_id", "text"), docs.where("doc_id < 400"))
    score = toxicity.scorer(field)
    odd = spark.createDataFrame([(900, None, 0), (901, "", 0), (902, "?" * 5000, 0)], docs.schema)
    for r in docs.where("doc_id >= 400").unionByName(odd).select(
            "toxic", score(F.col("text")).alias("s")).collect():
        assert (r.s.score >= 0.7) == (r.toxic == 1) and bool(r.s.spans) == (r.toxic == 1)
