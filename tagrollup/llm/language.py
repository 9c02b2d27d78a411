"""Language identification: multinomial naive Bayes over hashed character trigrams."""

from __future__ import annotations

from collections import defaultdict
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagrollup.llm.texts import map_texts, pick_of_each

#: Trigrams hash to this many buckets.
BUCKETS = 1 << 15
#: Texts are read in pieces of this many characters, which bounds the memory a long text takes.
PIECE = 1 << 20
UNKNOWN = "und"


def trigrams(text: str) -> np.ndarray:
    """Hashed character trigrams of a piece of lower-cased text padded with spaces."""
    codes = np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "surrogatepass"), np.uint32)
    mixed = codes[:-2] * np.uint32(0x9E3779B1) + codes[1:-1] * np.uint32(0x85EBCA6B) + codes[2:] * np.uint32(0xC2B2AE35)
    return (mixed ^ mixed >> np.uint32(15)) * np.uint32(0x2C1B3C6D) >> np.uint32(17)


def pieces(text: str):
    return (text[i:i + PIECE] for i in range(0, len(text), PIECE))


class LanguageModel(NamedTuple):
    languages: list[str]
    #: Log-probability of each trigram bucket (rows) in each language (columns).
    log_prob: np.ndarray
    #: Log share of each language among the training texts.
    prior: np.ndarray


def identify(text: str | None, languages: list[str], log_prob: np.ndarray, prior: np.ndarray) -> tuple[str, float]:
    """The likeliest language and its posterior; ``und`` and 0 for a text without a letter."""
    if not text or not languages or not any(map(str.isalpha, text)):
        return UNKNOWN, 0.0
    total = prior.copy()
    for piece in pieces(text):
        grams = trigrams(piece)
        if len(grams) < BUCKETS:
            total += log_prob[grams].sum(axis=0, dtype=np.float64)
        else:
            total += np.bincount(grams, minlength=BUCKETS) @ log_prob
    best = int(total.argmax())
    return languages[best], float(1 / np.exp(total - total[best]).sum())


def fit(docs: DataFrame, per_language: int = 2000) -> LanguageModel:
    """Learn from ``text`` and non-null ``lang`` of ``docs``.

    At most ``per_language`` documents of each language, picked by a hash of ``doc_id``, train the
    model. Their trigrams are counted in Spark; the driver receives one count per language
    and bucket.
    """
    known = docs.where(F.col("lang").isNotNull()).select(F.col("doc_id").alias("_doc_id"), "lang")
    chosen = F.broadcast(pick_of_each(known, "lang", per_language).select("_doc_id").distinct())
    labelled = docs.where(F.col("lang").isNotNull() & F.col("text").isNotNull())
    sample = labelled.join(chosen, labelled["doc_id"].eqNullSafe(chosen["_doc_id"]), "left_semi")

    def count(batches):
        found, texts = defaultdict(lambda: np.zeros(BUCKETS, np.int64)), defaultdict(int)
        for (langs,), batch in batches:
            for lang, text in zip(langs, batch):
                texts[lang] += 1
                for piece in pieces(text.decode("utf-8", "replace")):
                    found[lang] += np.bincount(trigrams(piece), minlength=BUCKETS)
        for lang, counts in found.items():
            filled = np.flatnonzero(counts)
            yield {"lang": [lang] * (len(filled) + 1), "bucket": [-1, *filled.tolist()],
                   "n": [texts[lang], *counts[filled].tolist()]}

    totals = (map_texts(sample, count, "lang string, bucket int, n bigint", "lang")
              .groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas())
    languages = sorted(totals["lang"].unique())
    table = np.zeros((len(languages), BUCKETS + 1))
    table[pd.Categorical(totals["lang"], languages).codes, totals["bucket"] + 1] = totals["n"]
    smooth = table[:, 1:] + 0.5
    log_prob = np.log(smooth / smooth.sum(axis=1, keepdims=True)).T.astype(np.float32)
    return LanguageModel(languages, np.ascontiguousarray(log_prob), np.log(table[:, 0] / max(1, table[:, 0].sum())))


def predict(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``(doc_id, lang_pred, score)`` of every document, from its whole text alone."""
    shared = docs.sparkSession.sparkContext.broadcast(tuple(model))

    def each(batches):
        for (ids,), texts in batches:
            found = [identify(text and text.decode("utf-8", "replace"), *shared.value) for text in texts]
            yield {"doc_id": ids, "lang_pred": [lang for lang, _ in found], "score": [score for _, score in found]}

    return map_texts(docs, each, "doc_id bigint, lang_pred string, score double", "doc_id")


def drop_unidentified(docs: DataFrame, model: LanguageModel, min_score: float = 0.5) -> DataFrame:
    """The documents whose language the model can tell, with a posterior of at least ``min_score``."""
    shared = docs.sparkSession.sparkContext.broadcast(tuple(model))

    def told(text: bytes | None) -> bool:
        lang, score = identify(text and text.decode("utf-8", "replace"), *shared.value)
        return lang != UNKNOWN and score >= min_score

    @F.pandas_udf("boolean")
    def identified(texts: pd.Series) -> pd.Series:
        return pd.Series([told(text) for text in texts], dtype=bool)

    return docs.where(identified(F.col("text").cast("string").cast("binary")))
