"""The operators applied to the tables of a folder: each job takes (spark, tables_dir)."""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from windtally.llm import (byte_bpe, chat_format, decontamination, fingerprints, hard_negatives,
                           near_duplicates, personal_data, repeated_bytes, shards, token_counts,
                           toxicity, url_rules, vectors, whitening)
from windtally.llm.saved import saved


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def digest(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def fingerprint_pairs(pairs: DataFrame) -> DataFrame:
    """Fingerprints of each text and of its edited form, and how alike they are.

    `pairs` has doc_id, text and its fingerprint `own`, edited_text, and the next document's
    fingerprint `next_own`; null texts count as empty.
    """
    fingerprinted = fingerprints.add_sketch(pairs, "edited_text", "edited")
    return (fingerprinted
            .select(
                "doc_id",
                F.length(F.coalesce("text", F.lit(""))).cast("bigint").alias("n_chars"),
                digest(F.coalesce("edited_text", F.lit(""))).alias("edited_sha256"),
                fingerprints.as_text(F.col("own")).alias("fingerprint"),
                fingerprints.as_text(F.col("edited")).alias("edited_fingerprint"),
                fingerprints.likeness(F.col("own"), F.col("edited")).alias("near_edited"),
                fingerprints.likeness(F.col("own"), F.col("next_own")).alias("near_next")))


def document_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data per document: counts by kind and digests of where it stands."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    found = personal_data.add_spans(docs)
    base = ("email", "ip", "card", "phone")

    def written(spans: Column) -> Column:
        return F.array_join(F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("bigint")

    return found.select(
        "doc_id", *[count(k).alias(f"n_{k}") for k in base],
        digest(written(F.filter("spans", lambda s: s["kind"].isin(*base)))).alias("base_sha256"),
        written(F.col("spans")).alias("spans"),
        F.coalesce(F.array_max(F.transform("spans", lambda s: s["score"])), F.lit(0.0))
        .alias("top_score"))


def formatted_conversations(conversations: DataFrame) -> DataFrame:
    """Conversations as training texts, with digests of what can be read back from them."""
    formatted = chat_format.format_conversations(conversations)
    read = (formatted
            .withColumn("turns", chat_format.read_turns(F.col("formatted")))
            .withColumn("learned", F.array_join(chat_format.read_masked(
                F.col("formatted"), F.col("loss_spans")), "")))
    turn_lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"],
                                                         F.lit("\n")))
    return read.select(
        "conv_id",
        F.size("turns").cast("bigint").alias("n_turns"),
        digest(F.array_join(turn_lines, "")).alias("turns_sha256"),
        F.length("learned").cast("bigint").alias("loss_chars"),
        digest(F.col("learned")).alias("loss_sha256"),
        F.length("formatted").cast("bigint").alias("formatted_chars"))


def sharded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in eight shards whose counts differ by one at most, in shuffled order."""
    docs = table(spark, tables_dir, "documents").select(
        "doc_id",
        (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("bigint").alias("size"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"))
    placed = shards.assign_shards(docs, ["doc_id", "text_crc32", "size"], shards=8)
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"),
                         "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def judged_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page judged by a small set of host and path rules; pages no rule fits are allowed."""
    rules = spark.sql("""
        SELECT * FROM VALUES
            ('org', '/', 'allow'), ('example.org', '/es/', 'block'),
            ('example.org', '/en/1', 'block'), ('com', '/fr/', 'allow'), ('com', '/de/', 'block')
        AS rules(host, path, verdict)""")
    return url_rules.judge(table(spark, tables_dir, "pages"), rules)


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share 85 % of their three-word shingles."""
    return near_duplicates.near_duplicates(
        table(spark, tables_dir, "documents"), shingle_words=3, percent=85)


def benchmark_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every benchmark item found in a document, exactly or nearly, and where."""
    return passages_in(table(spark, tables_dir, "documents"),
                       table(spark, tables_dir, "benchmark"))


def passages_in(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The passages of benchmark items in `docs`: doc_id, item_id, start, end, edits.

    A large benchmark is searched in parts. The matches of each are written before the next part
    is read, so that only one is in memory.
    """
    def found(part: DataFrame) -> DataFrame:
        find = decontamination.passage_finder(part)
        return (docs.select("doc_id", F.explode(find(F.col("text"))).alias("passage"))
                .select("doc_id", "passage.*"))

    *earlier, last = decontamination.parts_of(benchmark)
    written = [saved(found(part)) for part in earlier]
    return reduce(DataFrame.unionByName, written, found(last))


def vocabulary_of(ranks: str | None) -> byte_bpe.Vocabulary:
    """The vocabulary in a rank file; by default the 50k one in the folder TOKENIZER_DIR."""
    return byte_bpe.read_vocabulary(
        ranks or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


def encoded_documents(spark: SparkSession, tables_dir: str,
                      ranks: str | None = None) -> DataFrame:
    """Every document encoded and decoded again, as digests."""
    vocabulary = vocabulary_of(ranks)
    encode, decode = byte_bpe.encoder(vocabulary), byte_bpe.decoder(vocabulary)
    ids = encode(F.col("text"))
    return (table(spark, tables_dir, "documents")
            .select("doc_id", ids.alias("ids"))
            .select("doc_id", "ids", decode(F.col("ids")).alias("decoded"))
            .select("doc_id", (F.octet_length("ids") / 4).cast("bigint").alias("n_tokens"),
                    F.sha2("ids", 256).alias("ids_sha256"),
                    F.sha2("decoded", 256).alias("decoded_sha256")))


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from training: a third of all ids, by their checksum."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's toxicity, by a model that has seen no label of the held-out third."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    labels = table(spark, tables_dir, "labels").where(~held_out(F.col("doc_id")))
    score = toxicity.scorer(toxicity.train(docs, labels))
    return (docs.select("doc_id", score(F.col("text")).alias("found"))
            .select("doc_id", held_out(F.col("doc_id")).alias("held_out"),
                    F.col("found.score").alias("score"),
                    (F.col("found.score") >= 0.7).cast("int").alias("predicted"),
                    F.col("found.spans").alias("spans")))


def without_toxic(docs: DataFrame, labels: DataFrame, most: float = 0.7) -> DataFrame:
    """`docs` without those whose toxicity score is `most` or more.

    A null text scores like one without toxic words.
    """
    score = toxicity.scorer(toxicity.train(docs, labels))
    return docs.where(score(F.col("text"))["score"] < most)


def without_near_duplicates(docs: DataFrame) -> DataFrame:
    """`docs` with one document of each group of near duplicates (five words, 80 %).

    Rows that repeat a doc_id with its text count as copies of one document; different texts under
    one doc_id are different documents. Rows without a doc_id are all kept.
    """
    found = near_duplicates.near_duplicates(docs)
    kept = found.where("kept and doc_id is not null").select("doc_id", "text_key").distinct()
    same = (docs["doc_id"] == kept["doc_id"]) & (
        near_duplicates.text_key(docs["text"]) == kept["text_key"])
    return (docs.join(kept, same, "left_semi").dropDuplicates(["doc_id", "text"])
            .unionByName(docs.where("doc_id is null")))


def without_benchmark_passages(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """`docs` without those that hold a passage of a benchmark item.

    Of a large benchmark, one part is in memory at a time; the texts found with the others are
    written as digests.
    """
    def holds(part: DataFrame) -> Column:
        return F.size(decontamination.passage_finder(part)(F.col("text"))) > 0

    *earlier, last = decontamination.parts_of(benchmark)
    written = [saved(docs.where(holds(part)).select(digest(F.col("text")).alias("_leaked")))
               for part in earlier]
    left = docs.where(~holds(last))
    if not written:
        return left
    leaked = reduce(DataFrame.union, written)
    return left.join(leaked, digest(left["text"]) == leaked["_leaked"], "left_anti")


def with_redacted_texts(docs: DataFrame) -> DataFrame:
    """`docs` with personal data replaced by its kind; n_chars, if present, follows the text."""
    out = personal_data.redact(docs)
    return out.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) \
        if "n_chars" in docs.columns else out


def with_token_ids(docs: DataFrame, ranks: str | None = None) -> DataFrame:
    """`docs` with `token_ids` (little-endian unsigned 32-bit integers) and `n_tokens`.

    A null text has no tokens, like an empty one.
    """
    encode = byte_bpe.encoder(vocabulary_of(ranks))
    return (docs.withColumn("token_ids", encode(F.col("text")))
            .withColumn("n_tokens", (F.octet_length("token_ids") / 4).cast("bigint")))


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the 100-byte passages that stand earlier in the table."""
    left = repeated_bytes.remove_repeats(table(spark, tables_dir, "documents"))
    return left.select(
        "doc_id", (F.octet_length("kept") + F.col("removed")).alias("n_bytes"),
        F.col("removed").alias("n_removed"), F.col("spans").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"))


def mined_negatives(rows: DataFrame) -> DataFrame:
    """Hard negatives of the anchors among `rows`: vec_id, label, embedding and anchor (boolean).

    Vectors are compared in steps of 1/256. Rows without a label or a usable vector take no part.
    """
    known, size = vectors.usable(rows.where("label is not null"), "embedding")
    steps = F.transform("embedding", lambda x: F.floor(x.cast("double") * 256).cast("bigint"))
    return hard_negatives.hard_negatives(known.select(
        F.col("vec_id").alias("id"), F.col("label").cast("bigint"), steps.alias("vector"),
        "anchor"), size)


def whitened_vectors(rows: DataFrame) -> DataFrame:
    """Each vector's components of unit variance, with what they explain and how exact they are.

    `rows` has vec_id and vector (array<bigint>). `deviation` is the vector's squared distance from
    the mean, times the squared number of vectors, which keeps it whole.
    """
    known, size = vectors.usable(rows)
    fitted, error = whitening.fit(known, "vector", size)
    n = F.lit(fitted.count).cast("bigint")
    sums = F.array(*[F.lit(int(s)) for s in fitted.sums]).cast("array<bigint>")
    gaps = F.zip_with("vector", sums, lambda x, s: n * x - s)
    deviation = F.aggregate(gaps, F.lit(0).cast("bigint"), lambda total, d: total + d * d)
    explained = F.array(*[F.lit(float(v / fitted.variance)) for v in fitted.values])
    return (known.select("vec_id", deviation.alias("deviation"),
                         F.posexplode(whitening.whitener(fitted)(F.col("vector"))))
            .select("vec_id", (F.col("pos") + 1).alias("component"), n.alias("n"), "deviation",
                    F.col("col").alias("whitened"),
                    F.get(explained.cast("array<double>"), F.col("pos")).alias("explained"),
                    F.lit(error).alias("identity_error")))


def counted_tokens(spark: SparkSession, tables_dir: str, tokenizer: str | None = None,
                   limit: int = 512) -> DataFrame:
    """Every document's length in tokens, and whether it is over the limit."""
    count = token_counts.counter(tokenizer or os.path.join(
        os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return (table(spark, tables_dir, "documents")
            .select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint")
                    .alias("n_bytes"), count(F.col("text")).alias("n_tokens"))
            .withColumn("over_limit", F.col("n_tokens") > limit))
