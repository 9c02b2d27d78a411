"""Toxicity by multiple-instance learning: sentence scores trained from document labels.

A document is toxic if any of its sentences is: with sentence scores p, its score is the
noisy-or ``1 - prod(1 - p)``. Only documents carry labels; the training shares each document's
error among its sentences by their scores, so that the model learns which sentences offend.
"""

from __future__ import annotations

import re
from typing import NamedTuple

import numpy as np
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagrollup.llm.texts import WordIds, map_texts, pick_of_each

BUCKETS = 1 << 18
STEM = 4
STOPS = b".!?:;"
EDGES = b".,!?:;\"'()[]{}*#$%&|-"


class SentenceIds(WordIds):
    """Word -> its bucket, the bucket of its stem, and whether it ends a sentence, in one number.

    The stem is the first ``STEM`` letters, so that inflected and compound forms share evidence.
    Bare punctuation is bucket 0.
    """

    def __missing__(self, word: bytes) -> int:
        bare = word.strip(EDGES)
        whole, stem = (1 + xxhash.xxh3_64_intdigest(part, seed) % (self.size - 1) if bare else 0
                       for seed, part in enumerate((bare, bare.decode("utf-8", "replace")[:STEM].encode())))
        return self.keep_id(word, (whole * self.size + stem) * 2 + (word[-1] in STOPS))


def sentence_words(text: bytes | None, ids: WordIds) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of the words and stems of a text and the number of the sentence that each is in."""
    marked = ids.of((text or b"").lower().replace(b"\n", b" .\n").split())
    ends = marked & 1
    sentences = np.cumsum(ends) - ends
    marked >>= 1
    return np.concatenate([marked // ids.size, marked % ids.size]), np.concatenate([sentences, sentences])


class ToxicityModel(NamedTuple):
    weights: np.ndarray
    bias: float


def sentence_scores(buckets: np.ndarray, sentences: np.ndarray, weights: np.ndarray, bias: float) -> np.ndarray:
    logits = np.bincount(sentences, weights[buckets], minlength=1) + bias
    return 1 / (1 + np.exp(-np.clip(logits, -30, 30)))


def telling_buckets(texts: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, min_z: float) -> np.ndarray:
    """Buckets whose share of toxic texts exceeds their share of clean ones by ``min_z`` standard errors."""
    seen = [np.zeros(BUCKETS), np.zeros(BUCKETS)]
    for (buckets, _), label in zip(texts, labels):
        seen[label][np.unique(buckets)] += 1
    clean, toxic = max(1, int((labels == 0).sum())), max(1, int(labels.sum()))
    share = (seen[0] + seen[1] + 1) / (clean + toxic + 2)
    excess = seen[1] / toxic - seen[0] / clean
    telling = excess / np.sqrt(share * (1 - share) * (1 / clean + 1 / toxic)) >= min_z
    telling[0] = False
    return telling


def train(texts: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, min_z: float = 4.0, rounds: int = 150,
          rate: float = 0.5, decay: float = 1e-6) -> ToxicityModel:
    """Fit the noisy-or by gradient steps on ``(buckets, sentences)`` of each text.

    Only buckets that tell toxic texts from clean ones get a weight. The many others would
    let the model remember texts one by one.
    """
    weights, bias = np.zeros(BUCKETS), -6.0
    known = telling_buckets(texts, labels, min_z)
    counts = np.array([s[-1] + 1 if len(s) else 1 for _, s in texts], np.int64)
    starts = np.concatenate([[0], np.cumsum(counts)])
    text_of = np.repeat(np.arange(len(texts)), counts)
    bucket = np.concatenate([b for b, _ in texts] or [np.zeros(0, int)])
    sentence = np.concatenate([s + start for (_, s), start in zip(texts, starts)] or [np.zeros(0, int)])
    kept = known[bucket]
    # A word counts once a sentence.
    pairs = np.unique(sentence[kept].astype(np.int64) * BUCKETS + bucket[kept])
    sentence, bucket = pairs // BUCKETS, pairs % BUCKETS
    balance = np.where(labels == 1, 0.5 / max(1, labels.sum()), 0.5 / max(1, (1 - labels).sum()))
    squares, bias_square = np.full(BUCKETS, 1e-8), 1e-8
    for _ in range(rounds if len(texts) else 0):
        score = 1 / (1 + np.exp(-np.clip(np.bincount(sentence, weights[bucket], starts[-1]) + bias, -30, 30)))
        text_score = -np.expm1(np.bincount(text_of, np.log1p(-np.minimum(score, 1 - 1e-12)), len(texts)))
        text_score = np.clip(text_score, 1e-9, 1)
        share = np.where(labels == 1, (1 - text_score) / text_score, -1.0) * balance
        slope = share[text_of] * score
        step = np.bincount(bucket, slope[sentence], BUCKETS) - decay * weights
        squares += step * step
        weights += rate * step / np.sqrt(squares) * known
        bias_square += slope.sum() ** 2
        bias += 0.1 * slope.sum() / np.sqrt(bias_square)
    return ToxicityModel(weights.astype(np.float32), float(bias))


def fit(docs: DataFrame, labels: DataFrame, per_label: int = 3000) -> ToxicityModel:
    """Learn from documents with a 0 or 1 in ``labels.toxic``.

    At most ``per_label`` documents of each label, picked by a hash of ``doc_id``, reach the
    driver, as hashed words. Everything else about the model comes from them.
    """
    marked = labels.where(F.col("toxic").isin(0, 1)).select(F.col("doc_id").alias("_doc_id"), "toxic").distinct()
    marked = marked.join(docs.select("doc_id"), F.col("doc_id") == F.col("_doc_id"), "left_semi")
    chosen = F.broadcast(pick_of_each(marked, "toxic", per_label))
    sample = docs.select("doc_id", "text").join(chosen, F.col("doc_id") == F.col("_doc_id"))

    def each(batches):
        ids = SentenceIds(BUCKETS)
        for (marks,), texts in batches:
            found = [sentence_words(text, ids) for text in texts]
            yield {"toxic": marks, "buckets": [b.astype(np.int32).tobytes() for b, _ in found],
                   "sentences": [s.astype(np.int32).tobytes() for _, s in found]}

    rows = map_texts(sample, each, "toxic int, buckets binary, sentences binary", "toxic").toPandas()
    texts = [(np.frombuffer(b, np.int32), np.frombuffer(s, np.int32)) for b, s in zip(rows["buckets"], rows["sentences"])]
    return train(texts, rows["toxic"].to_numpy(np.int64))


def sentence_span(text: bytes, sentence: int, ids: WordIds) -> tuple[int, int]:
    """Start and end of a sentence in code points of the text."""
    at, first, last = 0, None, 0
    for match in re.finditer(rb"\n|[^\x20\x09-\x0D]+", text):
        if at == sentence and match[0] != b"\n":
            first, last = (match.start() if first is None else first), match.end()
        at += match[0] == b"\n" or ids[match[0].lower()] & 1
        if at > sentence:
            break
    first = first or 0
    return len(text[:first].decode("utf-8", "replace")), len(text[:last].decode("utf-8", "replace"))


def score(docs: DataFrame, model: ToxicityModel, threshold: float = 0.7) -> DataFrame:
    """``(doc_id, score, worst_start, worst_end)`` of every document, from its whole text alone.

    The span, in code points, is the highest scoring sentence of a text that reaches
    ``threshold``, else null. Null and empty texts score as one empty sentence.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tuple(model))

    def each(batches):
        ids = SentenceIds(BUCKETS)
        for (doc_ids,), texts in batches:
            out = {"doc_id": doc_ids, "score": [], "worst_start": [], "worst_end": []}
            for text in texts:
                scores = sentence_scores(*sentence_words(text, ids), *shared.value)
                whole = float(-np.expm1(np.log1p(-np.minimum(scores, 1 - 1e-12)).sum()))
                span = sentence_span(text, int(scores.argmax()), ids) if text and whole >= threshold else (None, None)
                for name, value in zip(("score", "worst_start", "worst_end"), (whole, *span)):
                    out[name].append(value)
            yield out

    return map_texts(docs, each, "doc_id bigint, score double, worst_start bigint, worst_end bigint", "doc_id")
