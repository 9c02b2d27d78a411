"""Ranked search against a plain scoring of every document for every item."""

import math
import random
import re

from pyspark.sql import functions as F

from tagrollup.llm import search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall("".join(c.lower() if c.isascii() else c for c in text or ""))


def plain_search(docs, items, k):
    found = [(doc_id, terms(text)) for doc_id, text in docs]
    found = [(doc_id, words) for doc_id, words in found if words]
    n, total = len(found), sum(len(words) for _, words in found)
    result = []
    for item_id, text in items:
        scores = []
        for doc_id, words in found:
            m, score = 100 - 50 + 50 * len(words) * n // total, 0
            for term in set(terms(text)) & set(words):
                df = sum(term in other for _, other in found)
                weight = math.floor(1000 * math.log((2 * n + 2) / (2 * df + 1)))
                tf = words.count(term)
                score += weight * (1000000000 * tf // (1000 * tf + 20 * m))
            if score:
                scores.append((-score, doc_id is None, doc_id or 0, doc_id))
        result += [(item_id, rank, s[3], -s[0]) for rank, s in enumerate(sorted(scores)[:k], 1)]
    return sorted(result, key=str)


def rows_of(frame):
    return sorted(map(tuple, frame.select("item_id", "rank", "doc_id", "score").collect()), key=str)


def test_search_equals_plain_scores(spark, monkeypatch):
    monkeypatch.setattr(search, "BLOCK", 40)  # several blocks of items
    monkeypatch.setattr(search, "FIRST", 3)
    rng = random.Random(5)
    words = [f"w{i}" for i in range(40)] + ["É", "é", "Straße", "x-y", "a_b", "\x7f", "№1", "DEL\x7fETE"]
    docs = [(i, " ".join(rng.choices(words, [3] * 8 + [1] * 40, k=rng.choice([1, 2, 5, 5, 30, 200])))) for i in range(150)]
    docs += [(500 + i, "w1 W2 w3, w3") for i in range(20)] + [(7, "w1"), (7, "w1"), (None, "w1 w2"), (600, None), (601, ""), (602, "... ")]
    docs.append((603, "w5 " * 20000 + "rare"))
    items = [(i, " ".join(rng.choices(words, k=rng.choice([1, 4, 12])))) for i in range(12)]
    items += [(3, "w1 w2"), (3, "w1 w2"), (None, "rare w3"), (90, None), (91, "!"), (92, "unknown")]
    frame = spark.createDataFrame(docs, "doc_id bigint, text string").repartition(3)
    frame = frame.withColumn("score", F.lit("mine")).withColumn("item_id", F.lit(1)).withColumn("terms", F.lit(1))
    asked = spark.createDataFrame(items, "item_id bigint, text string").withColumn("doc_id", F.lit(0))
    for k in (1, 7, 1000):
        assert rows_of(search.search(frame, asked, k)) == plain_search(docs, items, k)


def test_long_strata_are_scored_in_slices(spark, monkeypatch):
    monkeypatch.setattr(search, "CELLS", 8)
    docs = [(i, f"alpha beta {'beta' if i % 3 else 'gamma'}") for i in range(60)]
    items = [(1, "beta gamma alpha"), (2, "gamma delta")]
    found = search.search(spark.createDataFrame(docs, "doc_id bigint, text string"),
                          spark.createDataFrame(items, "item_id bigint, text string"), 25)
    assert rows_of(found) == plain_search(docs, items, 25)


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id bigint, text string")
    items = spark.createDataFrame([(1, "a word")], "item_id bigint, text string")
    assert search.search(docs, items).count() == 0
    assert search.search(items.withColumnRenamed("item_id", "doc_id"), docs.withColumnRenamed("doc_id", "item_id")).count() == 0
