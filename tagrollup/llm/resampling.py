"""Importance resampling: draw the documents whose word pairs are distributed like a target's.

Features are a text's words and pairs of neighbouring words, hashed by CRC-32 into buckets. A
bucket gains by how much more frequent it is in the target than in the documents, a document
weighs the mean gain of its features, and the highest sums of weight and Gumbel noise are drawn.
That draws without replacement, in proportion to the exponent of the weight.

CRCs are taken for many features at once: the distinct features of a portion of text are laid in
one matrix of bytes for each length, and all rows of a matrix advance column by column.
"""

from __future__ import annotations

import math
import zlib
from itertools import chain

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tagrollup.llm.texts import free_name, map_texts, portions
from tagrollup.session import checkpointed

BUCKETS = 10_000
#: Bytes of text whose features are hashed at once, and the longest features laid in a matrix.
PORTION, WIDEST = 1 << 22, 128
#: Words are runs of digits, lower-cased ASCII letters and anything beyond ASCII; the rest parts them.
_PARTED = bytes(c if c >= 128 or chr(c).isalnum() else 32 for c in range(256)).lower()


def _crc_table() -> np.ndarray:
    table = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        table = np.where(table & 1, table >> 1 ^ np.uint32(0xEDB88320), table >> 1)
    return table


_CRC = _crc_table()


def crc32_of(features: list[bytes]) -> np.ndarray:
    """CRC-32 of every feature. Features too long for a matrix go to zlib one by one."""
    lengths = np.fromiter(map(len, features), np.int64, len(features))
    order = np.argsort(lengths, kind="stable")
    cuts = np.flatnonzero(np.diff(lengths[order], prepend=-1))
    found = np.zeros(len(features), np.uint32)
    for rows in np.split(order, cuts[1:]):
        length = lengths[rows[0]] if len(rows) else 0
        if length > WIDEST:
            found[rows] = [zlib.crc32(features[i]) for i in rows]
            continue
        matrix = np.frombuffer(b"".join([features[i] for i in rows]), np.uint8).reshape(len(rows), length)
        crc = np.full(len(rows), 0xFFFFFFFF, np.uint32)
        for column in np.ascontiguousarray(matrix.T):
            crc = _CRC[(crc ^ column) & 0xFF] ^ crc >> 8
        found[rows] = ~crc
    return found


def feature_buckets(texts: list[bytes | None], buckets: int = BUCKETS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Buckets of all features of the texts, the text that each belongs to, and the texts' numbers of words."""
    found = [text.translate(_PARTED).split(b" ") if text else [] for text in texts]
    found = [[word for word in words if word] for words in found]
    sizes = np.fromiter(map(len, found), np.int64, len(found))
    ids: dict[bytes, int] = {}
    word = np.fromiter((ids.setdefault(w, len(ids)) for w in chain.from_iterable(found)), np.int64, int(sizes.sum()))
    text = np.repeat(np.arange(len(texts)), sizes)
    inside = np.flatnonzero(text[1:] == text[:-1])
    pairs, of = np.unique(word[inside] * len(ids) + word[inside + 1], return_inverse=True)
    words = list(ids)
    crc = crc32_of(words + [words[p // len(ids)] + b" " + words[p % len(ids)] for p in pairs.tolist()]) % buckets
    return np.concatenate([crc[word], crc[len(ids) + of]]).astype(np.int64), np.concatenate([text, text[inside]]), sizes


def bucket_counts(docs: DataFrame, buckets: int = BUCKETS) -> np.ndarray:
    """How many features of all texts fall into each bucket."""

    def count(pairs):
        total = np.zeros(buckets, np.int64)
        for _, texts in pairs:
            for part in portions(texts, PORTION):
                total += np.bincount(feature_buckets(texts[part], buckets)[0], minlength=buckets)
        yield {"bucket": np.flatnonzero(total), "n": total[total > 0]}

    found = np.zeros(buckets, np.int64)
    for row in map_texts(docs, count, "bucket int, n bigint").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        found[row.bucket] = row.n
    return found


def bucket_gains(docs: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Log-ratio of each bucket's smoothed frequencies in target and documents, in thousandths."""
    s, t, n = float(docs.sum()), float(target.sum()), len(docs)
    return np.array([math.floor(1000 * math.log((b + 1.0) * (s + n) / ((a + 1.0) * (t + n))))
                     for a, b in zip(docs.tolist(), target.tolist())], np.int64)


def weigh(docs: DataFrame, gains: np.ndarray) -> DataFrame:
    """``(doc_id, n_words, n_features, weight)``: the floored mean gain of every document's features."""

    def weights(pairs):
        for (ids,), texts in pairs:
            words, features, sums = [], [], []
            for part in portions(texts, PORTION):
                found, text, sizes = feature_buckets(texts[part], len(gains))
                total = np.zeros(len(sizes), np.int64)
                np.add.at(total, text, gains[found])
                words.append(sizes)
                features.append(sizes + np.maximum(sizes - 1, 0))
                sums.append(total)
            if ids:
                n = np.concatenate(features)
                yield {"doc_id": ids, "n_words": np.concatenate(words), "n_features": n,
                       "weight": np.concatenate(sums) // np.maximum(n, 1)}

    return map_texts(docs, weights, "doc_id bigint, n_words bigint, n_features bigint, weight bigint", "doc_id")


def resample(docs: DataFrame, target: DataFrame, percent: int = 25, min_words: int = 20, seed: int = 7,
             buckets: int = BUCKETS) -> DataFrame:
    """``(doc_id, n_features, weight, score, rank)`` of every document; ``rank`` is null if it isn't drawn.

    Of the documents with at least ``min_words`` words, ``percent`` in a hundred are drawn, rounded
    down, equal scores by ascending ``doc_id``. The noise depends on ``seed`` and ``doc_id`` alone, so
    reruns agree. A text without words weighs 0. Rows that repeat count one by one and are ranked
    in any order among themselves; a null ``doc_id`` ranks first among equals. Without documents or
    without a target the result is still defined: missing counts are 0.

    Scores are whole numbers, so ranks are counted by score: a document's rank is the number of
    documents with higher scores plus its place within its own. The noise spreads equal weights
    over thousands of scores; no score holds more than about one in 2,700 documents.
    """
    gains = bucket_gains(bucket_counts(docs, buckets), bucket_counts(target, buckets))
    low = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))).cast("binary"), 256), 1, 8), 16, 10)
    noise = F.floor(-1000 * F.log(-F.log((low.cast("double") + 0.5) / F.lit(4294967296.0))))
    scored = checkpointed(weigh(docs, gains).withColumn("score", F.col("weight") + noise))
    eligible = F.col("n_words") >= min_words
    counts = scored.where(eligible).groupBy(F.col("score").alias("_score")).agg(F.count("*").alias("_n"))
    everything = Window.partitionBy()
    above = Window.orderBy(F.desc("_score")).rowsBetween(Window.unboundedPreceding, -1)
    starts = (counts.withColumn("_above", F.coalesce(F.sum("_n").over(above), F.lit(0)))
              .withColumn("_drawn", F.floor(F.sum("_n").over(everything) * percent / F.lit(100)))
              .where(F.col("_above") < F.col("_drawn")))
    place = F.row_number().over(Window.partitionBy("score").orderBy("doc_id"))
    drawn = (scored.where(eligible).join(starts, F.col("score") == F.col("_score"))
             .withColumn("rank", F.col("_above") + place)
             .select("doc_id", "n_features", "weight", "score",
                     F.when(F.col("rank") <= F.col("_drawn"), F.col("rank")).alias("rank")))
    rest = (scored.join(starts, eligible & (F.col("score") == F.col("_score")), "left_anti")
            .select("doc_id", "n_features", "weight", "score", F.lit(None).cast("bigint").alias("rank")))
    return drawn.unionByName(rest)


def resampled_documents(docs: DataFrame, target: DataFrame, **options) -> DataFrame:
    """The drawn documents with all their columns. Rows equal in ``doc_id`` are kept if one of them is drawn."""
    its_id = free_name(docs, "_doc_id")
    drawn = resample(docs, target, **options).where(F.col("rank").isNotNull()).select(F.col("doc_id").alias(its_id))
    return docs.join(drawn, F.col("doc_id").eqNullSafe(F.col(its_id)), "left_semi")
