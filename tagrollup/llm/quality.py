"""Text quality without labels: heuristics vote, their accuracies are estimated, a scorer learns.

Several rough heuristics each measure one trait of a text and call it bad, good or neither.
Nearly every text has votes from most of them, and each kind of junk is seen by more than one.
Expectation-maximisation finds, from how the votes fall together, how often each heuristic says what
of good and of bad texts, and so how likely each pattern of votes means a good text. These
likelihoods are the labels from which a linear scorer over hashed word shapes is trained; the
scorer then judges every text, also where the heuristics are undecided.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagrollup.llm.texts import BLANKS, WordIds, low_hash, map_texts
from tagrollup.session import checkpointed

BUCKETS = 1 << 14
BAD, SILENT, GOOD = 0, 1, 2
LETTERS = bytes(range(65, 91)) + bytes(range(97, 123)) + bytes(range(128, 256))
SMALL, CAPITALS = bytes(range(97, 123)), bytes(range(65, 91))
MARKS = b"#$%&*|<>{}[]=^~\\_@"


#: What is measured, and the values beyond which a text is bad and up to which it is good. For
#: letters and plain words more is better. Exclamations, if few, say nothing.
LIMITS = {
    "marks a word": (0.2, 0.02),
    "capitals among letters": (0.4, 0.1),
    "words that repeat the one before": (0.3, 0.05),
    "pairs of words seen before": (0.5, 0.15),
    "double exclamation marks a word": (0.1, -1.0),
    "letters among characters": (0.8, 0.9),
    "words of letters alone": (0.7, 0.9),
    "words a sentence": (80.0, 30.0),
}
BAD_LIMIT, GOOD_LIMIT = np.array(list(LIMITS.values())).T
MORE_IS_BAD = np.where(BAD_LIMIT > GOOD_LIMIT, 1, -1)
#: Letters become a, blanks stay, digits 0, and the rest a full stop.
KINDS = bytes(97 if c in LETTERS else 32 if c in BLANKS.encode() else 48 if 48 <= c < 58 else 46 for c in range(256))


def traits(text: bytes) -> list[float]:
    """What ``LIMITS`` names, for a text with at least one word."""
    found = text.split()
    n, letters = len(found), len(text) - len(text.translate(None, LETTERS))
    small = len(text) - len(text.translate(None, SMALL))
    capitals = len(text) - len(text.translate(None, CAPITALS))
    pairs = list(zip(found, found[1:]))
    ends = 1 + text.count(b".") + text.count(b"?") + text.count(b"!")
    plain = sum(word.strip(b".").isalpha() for word in text.translate(KINDS).split())
    return [(len(text) - len(text.translate(None, MARKS))) / n, capitals / max(1, capitals + small),
            sum(a == b for a, b in pairs) / n, 1 - len(set(pairs)) / max(1, len(pairs)), text.count(b"!!") / n,
            letters / sum(map(len, found)), plain / n, n / ends]


def votes(text: bytes | None) -> list[int]:
    """One vote of each heuristic on a text; a text without words is bad to all."""
    if not text or not text.strip():
        return [BAD] * len(LIMITS)
    found = np.array(traits(text)) * MORE_IS_BAD
    return np.where(found > BAD_LIMIT * MORE_IS_BAD, BAD, np.where(found < GOOD_LIMIT * MORE_IS_BAD, GOOD, SILENT)).tolist()


class Voters(NamedTuple):
    """How the heuristics vote: the shares of bad and good texts, and of each vote on either."""

    classes: np.ndarray
    #: ``says[c, h, v]``: chance that heuristic h votes v on a text of class c (0 bad, 1 good).
    says: np.ndarray


#: What a heuristic is taken to say of bad and of good texts before any is seen: junk of one kind looks good to
#: most heuristics, but good texts seldom look bad to any.
FIRST_GUESS = np.array([[0.4, 0.3, 0.3], [0.01, 0.39, 0.6]])


def estimate(patterns: np.ndarray, counts: np.ndarray, rounds: int = 100, weight: float = 10) -> Voters:
    """Learn how each heuristic votes from vote patterns and their numbers of texts.

    Expectation-maximisation with the heuristics taken as independent within each class. The
    first guess says which class is which and counts as ``weight`` texts.
    """
    voted = (patterns[:, :, None] == np.arange(3)).astype(float)
    prior = np.repeat(FIRST_GUESS[:, None], patterns.shape[1], axis=1)
    found = Voters(np.array([0.5, 0.5]), prior)
    for _ in range(rounds if len(patterns) else 0):
        good = posterior(patterns, found)
        share = np.stack([1 - good, good]) * counts
        says = np.einsum("cp,phv->chv", share, voted) + weight * prior
        found = Voters((share.sum(axis=1) + weight) / (counts.sum() + 2 * weight), says / says.sum(axis=2, keepdims=True))
    return found


def posterior(patterns: np.ndarray, voters: Voters) -> np.ndarray:
    """Chance that texts with these vote patterns are good."""
    logs = np.log(voters.classes)[:, None] + np.log(
        voters.says[:, np.arange(patterns.shape[1]), patterns]).sum(axis=2)
    return 1 / (1 + np.exp(np.clip(logs[0] - logs[1], -500, 500)))


#: Small letters and bytes beyond ASCII become a, capitals A, digits 0; other marks stay.
CLASSES = bytes(97 if c in SMALL or c > 127 else 65 if 65 <= c < 91 else 48 if 48 <= c < 58 else c for c in range(256))


class ShapeIds(WordIds):
    """Word -> even bucket of its shape, the character classes of its first two and last three bytes."""

    def __missing__(self, word: bytes) -> int:
        shape = word.translate(CLASSES)
        return self.keep_id(word, 2 * (xxhash.xxh3_64_intdigest(shape[:2] + shape[-3:]) % (self.size // 2)))


def shape_counts(text: bytes | None, ids: WordIds) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of a text's word shapes and the share of words in each; odd buckets hold repeated words."""
    found = (text or b"").split()
    if not found:
        return np.zeros(0, np.int64), np.zeros(0)
    shapes = ids.of(found)
    fresh = len(set(zip(found, found[1:])))
    buckets, n = np.unique(shapes, return_counts=True)
    return np.append(buckets, 1), np.append(n / len(found), 1 - (fresh + 1) / len(found))


class QualityModel(NamedTuple):
    weights: np.ndarray
    bias: float


def train(texts: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, rounds: int = 400,
          rate: float = 0.3, decay: float = 1e-4) -> QualityModel:
    """Logistic regression of soft labels on shape shares."""
    weights, bias = np.zeros(BUCKETS), 0.0
    if not texts:
        return QualityModel(weights, bias)
    text = np.repeat(np.arange(len(texts)), [len(b) for b, _ in texts])
    bucket, share = (np.concatenate(x) for x in zip(*texts))
    bucket = bucket.astype(np.int64)
    squares, bias_square = np.full(BUCKETS, 1e-8), 1e-8
    for _ in range(rounds):
        logits = np.bincount(text, weights[bucket] * share, len(texts)) + bias
        error = (labels - 1 / (1 + np.exp(-np.clip(logits, -30, 30)))) / len(texts)
        step = np.bincount(bucket, error[text] * share, BUCKETS) - decay * weights
        squares += step * step
        weights += rate * step / np.sqrt(squares)
        bias_square += error.sum() ** 2
        bias += rate * error.sum() / np.sqrt(bias_square)
    return QualityModel(weights, float(bias))


def fit(docs: DataFrame, sample: int = 10_000) -> QualityModel:
    """Learn what a good text looks like from the texts alone.

    All documents vote, and the votes are counted by pattern, of which there are at most
    3 ** 8. The scorer is trained on up to ``sample`` documents picked by a hash of ``doc_id``,
    which reach the driver as shape counts.
    """
    def vote(batches):
        for (ids,), texts in batches:
            yield {"doc_id": ids, "votes": [int("".join(map(str, votes(text))), 3) for text in texts]}

    voted = checkpointed(map_texts(docs, vote, "doc_id bigint, votes int", "doc_id"))
    totals = voted.groupBy("votes").count().toPandas()
    digits = 3 ** np.arange(len(LIMITS))[::-1]
    voters = estimate(totals["votes"].to_numpy()[:, None] // digits % 3, totals["count"].to_numpy(float))

    low = voted.where(low_hash("doc_id", sample, int(totals["count"].sum())))
    chosen = low.orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample).select(F.col("doc_id").alias("_doc_id"), "votes")
    picked = docs.select("doc_id", "text").join(F.broadcast(chosen), F.col("doc_id").eqNullSafe(F.col("_doc_id")))

    def count(batches):
        ids = ShapeIds(BUCKETS)
        for (marks,), texts in batches:
            found = [shape_counts(text, ids) for text in texts]
            yield {"votes": marks, "buckets": [b.astype(np.int64).tobytes() for b, _ in found],
                   "shares": [s.astype(np.float64).tobytes() for _, s in found]}

    rows = map_texts(picked, count, "votes int, buckets binary, shares binary", "votes").toPandas()
    labels = posterior(rows["votes"].to_numpy(np.int64)[:, None] // digits % 3, voters) if len(rows) else np.zeros(0)
    return train([(np.frombuffer(b, np.int64), np.frombuffer(s)) for b, s in zip(rows["buckets"], rows["shares"])], labels)


def score(docs: DataFrame, model: QualityModel) -> DataFrame:
    """``(doc_id, score)``: chance that each text is good. A text without words scores 0."""
    shared = docs.sparkSession.sparkContext.broadcast(tuple(model))

    def each(batches):
        ids = ShapeIds(BUCKETS)
        weights, bias = shared.value
        for (doc_ids,), texts in batches:
            found = [shape_counts(text, ids) for text in texts]
            logits = np.array([weights[b] @ s + bias if len(b) else -np.inf for b, s in found])
            yield {"doc_id": doc_ids, "score": np.where(np.isneginf(logits), 0.0, 1 / (1 + np.exp(-np.clip(logits, -700, 700))))}

    return map_texts(docs, each, "doc_id bigint, score double", "doc_id")
