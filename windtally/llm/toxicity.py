"""Toxic spans and document scores by a linear-chain conditional random field.

Labels say which documents are toxic, not where. Words and word beginnings that stand in many
toxic and hardly any clean training documents mark the toxic tokens there; these labelled tokens
train a two-state chain over the words of each sentence. Forward-backward marginals give every
word's chance to be toxic, and a logistic curve over the likeliest word and the expected number
of toxic words turns them into the document's score.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from windtally.llm.textbytes import BYTE_CODES, LOWER, STEP, blocks, mixed, words

# Anything but ASCII letters and bytes of other letters parts words.
PARTING = np.ones(256, bool)
PARTING[[*range(65, 91), *range(97, 123), *range(128, 256)]] = False
SENTENCE_ENDS = np.frombuffer(b".!?\n", np.uint8)
BEGINNINGS = (3, 4, 5, 6)  # bytes of a word that are features besides the whole word
WEIGHTS = 1 << 20
RESULT = pa.struct([("score", pa.float64()), ("spans", pa.list_(pa.struct(
    [("start", pa.int64()), ("end", pa.int64())])))])


@dataclass
class Tokens:
    """The words of a block of texts, with the features of each and the chain it is in."""

    starts: np.ndarray
    ends: np.ndarray
    firsts: np.ndarray  # index of each text's first word, and the number of words
    features: np.ndarray
    chains: np.ndarray  # index of each chain's first word, and the number of words


def tokens_of(data: np.ndarray, offsets: np.ndarray) -> Tokens:
    starts, ends, hashes, firsts = words(data, offsets, PARTING)
    # The last row is one feature that all words have: most words are clean, unknown ones too.
    features = np.zeros((len(BEGINNINGS) + 2, len(starts)), np.int32)
    features[0] = hashes >> np.uint64(64 - 20)
    total, row = np.zeros(len(starts), np.uint64), 1
    powers = np.cumprod(np.full(max(BEGINNINGS), STEP))
    for n in range(max(BEGINNINGS)):
        at = np.minimum(starts + n, len(data) - 1)
        total += np.where(starts + n < ends, BYTE_CODES[LOWER[data[at]]] * powers[n], np.uint64(0))
        if n + 1 in BEGINNINGS:
            features[row] = mixed(total + np.uint64(row)) >> np.uint64(64 - 20)
            row += 1
    breaks = np.cumsum(np.isin(data, SENTENCE_ENDS))
    sentence = breaks[starts] if len(starts) else starts
    new = np.zeros(len(starts) + 1, bool)
    new[1:-1] = sentence[1:] != sentence[:-1]
    new[firsts] = True
    new[-1:] = True
    return Tokens(starts, ends, firsts, features, np.flatnonzero(new))


class Field:
    """A chain of two states, clean and toxic, with a weight per feature of a word."""

    def __init__(self) -> None:
        self.weights = np.zeros(WEIGHTS)
        self.change = np.zeros((2, 2))  # log-weight of each state after each other
        self.curve = np.zeros(3)  # bias, likeliest word, expected toxic words

    def marginals(self, features: np.ndarray, chains: np.ndarray,
                  pairs: np.ndarray | None = None) -> np.ndarray:
        """Each word's chance to be toxic; adds the expected state pairs to `pairs` if given.

        Both passes keep one number per word, the odds of the toxic state. They go through all
        chains at once, longest first, so a step works on the chains that are still going.
        """
        emit = np.zeros(features.shape[1])
        for row in features:
            emit += self.weights[row]
        emit = np.exp(np.clip(emit, -30, 30))
        (cc, ct), (tc, tt) = np.exp(self.change)
        lengths = np.diff(chains)
        order = np.argsort(-lengths, kind="stable")
        begins, lengths = chains[:-1][order], lengths[order]
        going = np.searchsorted(-lengths, -np.arange(1, lengths[0] + 1 if len(lengths) else 1),
                                "right")
        ahead, behind = np.empty(len(emit)), np.ones(len(emit))
        odds = np.ones(len(begins))
        for step, n in enumerate(going):
            at, odds = begins[:n] + step, odds[:n]
            odds = emit[at] * ((ct + tt * odds) / (cc + tc * odds) if step else 1.0)
            ahead[at] = odds
        for step in range(len(going) - 2, -1, -1):
            at = begins[:going[step + 1]] + step
            after = emit[at + 1] * behind[at + 1]
            behind[at] = (tc + tt * after) / (cc + ct * after)
            if pairs is not None:
                joint = np.array([[np.full(len(at), cc), ct * after],
                                  [tc * ahead[at], tt * ahead[at] * after]])
                pairs += (joint / joint.sum(axis=(0, 1))).sum(axis=2)
        odds = ahead * behind
        return odds / (1 + odds)

    def fit(self, tokens: Tokens, toxic: np.ndarray, rounds: int = 25) -> None:
        """Gradient ascent with a step size per weight on the likelihood of labelled words."""
        inside = np.ones(len(toxic), bool)
        inside[tokens.chains[1:] - 1] = False
        inside = np.flatnonzero(inside)
        seen = np.bincount(2 * toxic[inside] + toxic[inside + 1], minlength=4).reshape(2, 2)
        squares, change_squares = np.full(WEIGHTS, 1e-2), np.full((2, 2), 1e-2)
        for _ in range(rounds):
            expected = np.zeros((2, 2))
            missing = toxic - self.marginals(tokens.features, tokens.chains, expected)
            slope = -0.01 * self.weights
            for row in tokens.features:
                slope += np.bincount(row, missing, WEIGHTS)
            squares += slope**2
            self.weights += 0.5 * slope / np.sqrt(squares)
            slope = seen - expected - 0.01 * self.change
            change_squares += slope**2
            self.change += 0.2 * slope / np.sqrt(change_squares)

    def summary(self, chances: np.ndarray, firsts: np.ndarray) -> np.ndarray:
        """Per text: 1, its likeliest word, and the logarithm of its expected toxic words."""
        out = np.zeros((3, len(firsts) - 1))
        out[0] = 1
        full = np.flatnonzero(np.diff(firsts))
        if len(full):
            out[1, full] = np.maximum.reduceat(chances, firsts[full])
            out[2, full] = np.log1p(np.add.reduceat(chances, firsts[full]))
        return out

    def fit_curve(self, summary: np.ndarray, toxic: np.ndarray) -> None:
        """Logistic regression by Newton's method, held back a little."""
        for _ in range(25):
            score = 1 / (1 + np.exp(-np.clip(self.curve @ summary, -30, 30)))
            slope = summary @ (toxic - score) - 0.1 * self.curve
            bend = (summary * (score * (1 - score))) @ summary.T + 0.1 * np.eye(3)
            self.curve += np.clip(np.linalg.solve(bend, slope), -2, 2)


def labelled_words(tokens: Tokens, toxic: np.ndarray) -> np.ndarray:
    """1 for each word of a toxic text that has a feature peculiar to toxic texts."""
    text = np.repeat(np.arange(len(toxic)), np.diff(tokens.firsts))
    peculiar = np.zeros(len(text), bool)
    base = toxic.mean()
    for row in tokens.features:
        once = np.unique(row.astype(np.int64) * len(toxic) + text)  # each text counts once
        feature, owner = once // len(toxic), once % len(toxic)
        found = np.bincount(feature, minlength=WEIGHTS)
        bad = np.bincount(feature, toxic[owner], WEIGHTS)
        # So many toxic texts and hardly a clean one: not by chance for any of the features.
        sure = bad * -np.log(base) > np.log(np.count_nonzero(found) + 1) + 1
        peculiar |= (sure & (bad > 0.9 * found))[row]
    return (peculiar & (toxic[text] == 1)).astype(np.int64)


def training_tokens(texts: pa.Array) -> Tokens:
    """The words of all texts, without their places, found a block at a time to save memory."""
    features, firsts, chains, words = [np.zeros((len(BEGINNINGS) + 2, 0), np.int32)], [[0]], [[0]], 0
    for _, data, offsets in blocks(texts, 1_000_000):
        found = tokens_of(data, offsets)
        features.append(found.features)
        firsts.append(found.firsts[1:] + words)
        chains.append(found.chains[1:] + words)
        words += len(found.starts)
    none = np.zeros(0, np.int64)
    return Tokens(none, none, np.concatenate(firsts), np.concatenate(features, axis=1),
                  np.concatenate(chains))


def train(docs: DataFrame, labels: DataFrame, most_documents: int = 8000,
          most_chars: int = 20_000, alike_chars: int = 40) -> Field:
    """A field fitted to labelled documents.

    `labels` has doc_id and toxic (0 or 1). At most `most_documents` labelled rows are
    drawn by a hash of doc_id; those longer than `most_chars` are not used for fitting. Of texts
    with the same first or last `alike_chars` characters only one is used, as copies would make
    every word of theirs look peculiar to their label. Without documents of both kinds every score
    is 0.5. Null labels and texts are left out; other columns are ignored.
    """
    known = labels.where("toxic is not null and doc_id is not null").groupBy(
        F.col("doc_id").alias("_id")).agg(F.max("toxic").alias("_toxic"))
    drawn = known.orderBy(F.xxhash64("_id"), "_id").limit(most_documents)
    rows = (docs.select("doc_id", "text").join(F.broadcast(drawn), F.col("doc_id") == F.col("_id"))
            .where(F.length("text") <= most_chars).select("doc_id", "text", "_toxic"))

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = sorted(row for batch in batches
                       for row in zip(*(column.to_pylist() for column in batch.columns)))
        ends, texts, toxic = set(), [], []
        for _, text, label in found:
            own = {("first", text[:alike_chars]), ("last", text[-alike_chars:])}
            if not own & ends:
                texts.append(text)
                toxic.append(label)
                ends |= own
        field = fitted(pa.array(texts, pa.string()), np.array(toxic, np.int64))
        used = np.flatnonzero(field.weights)
        yield pa.RecordBatch.from_pylist([{
            "used": used.tobytes(), "weights": field.weights[used].tobytes(),
            "change": field.change.tobytes(), "curve": field.curve.tobytes()}])

    # One task fits the bounded sample, which so never comes to the driver.
    trained = (rows.select(F.col("doc_id").cast("bigint"), "text", F.col("_toxic").cast("bigint"))
               .repartition(1)
               .mapInArrow(fit, "used binary, weights binary, change binary, curve binary").collect())
    field = Field()
    for row in trained:
        field.weights[np.frombuffer(row.used, np.int64)] = np.frombuffer(row.weights)
        field.change = np.frombuffer(row.change).reshape(2, 2)
        field.curve = np.frombuffer(row.curve)
    return field


def fitted(texts: pa.Array, toxic: np.ndarray) -> Field:
    """A field fitted to texts that are toxic (1) or not (0)."""
    field = Field()
    if len(set(toxic)) < 2:
        return field
    tokens = training_tokens(texts)
    field.fit(tokens, labelled_words(tokens, toxic))
    field.fit_curve(field.summary(field.marginals(tokens.features, tokens.chains),
                                  tokens.firsts), toxic)
    return field


def scorer(field: Field) -> Callable[[Column], Column]:
    """A column function from texts to a struct: `score` (0 to 1) and `spans`.

    The spans give start and end (exclusive), in code points, of words that are likelier toxic
    than not. Null and empty texts have no spans and the score of a text without toxic words.
    """
    # Most weights are zero; the others are sent to the tasks.
    used = np.flatnonzero(field.weights)
    values, change, curve = field.weights[used].astype(np.float32), field.change, field.curve

    @F.arrow_udf("struct<score: double, spans: array<struct<start: bigint, end: bigint>>>")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        own = Field()
        own.weights[used], own.change, own.curve = values, change, curve
        for texts in batches:
            yield pa.array([row for _, data, offsets in blocks(texts)
                            for row in _scored(own, data, offsets)], RESULT)

    return score


def _scored(field: Field, data: np.ndarray, offsets: np.ndarray) -> Iterator[dict]:
    tokens = tokens_of(data, offsets)
    chances = field.marginals(tokens.features, tokens.chains)
    scores = 1 / (1 + np.exp(-field.curve @ field.summary(chances, tokens.firsts)))
    toxic = np.flatnonzero(chances > 0.5)
    points = np.append(0, np.cumsum((data & 0xC0) != 0x80))
    text = np.searchsorted(tokens.firsts, toxic, "right") - 1
    starts = points[tokens.starts[toxic]] - points[offsets[text]]
    ends = points[tokens.ends[toxic]] - points[offsets[text]]
    cuts = np.searchsorted(text, np.arange(len(offsets)))
    for i, score in enumerate(scores):
        own = slice(cuts[i], cuts[i + 1])
        yield {"score": float(score), "spans": [
            {"start": s, "end": e} for s, e in zip(starts[own].tolist(), ends[own].tolist())]}
