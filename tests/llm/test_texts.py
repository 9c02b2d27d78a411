"""Small made-up texts with odd blanks, nulls and repeats, against plain Python."""

import numpy as np
from pyspark.sql import functions as F

from tagrollup.llm import mixing
from tagrollup.llm.components import connected_components
from tagrollup.llm.texts import pick_of_each, portions, word_hashes, words

TEXTS = [None, b"", b"  ", b"One two\tTWO\n\x0bone", "Ünder ünder x a".encode(), b"x" * 300_000 + b" x", b"a b a"]


def test_hashed_words_match_plain_words():
    hashes, counts = word_hashes(TEXTS)
    found = [word for text in TEXTS for word in words(text)]
    assert counts.tolist() == [len(words(text)) for text in TEXTS]
    assert len(hashes) == len(found)
    by_word = {}
    for word, value in zip(found, hashes.tolist()):
        assert by_word.setdefault(word, value) == value
    assert len(set(by_word.values())) == len(by_word)


def test_portions_cover_all_texts_once():
    assert [t for part in portions(TEXTS, 10) for t in TEXTS[part]] == TEXTS


def test_words_are_counted_alike_in_spark(spark):
    rows = [(i, None if text is None else text.decode()) for i, text in enumerate(TEXTS)]
    got = {r.i: r.n for r in spark.createDataFrame(rows, "i int, text string")
           .select("i", mixing.count_words(F.col("text")).alias("n")).collect()}
    assert got == {i: len(words(text)) for i, text in enumerate(TEXTS)}


def test_components_of_a_random_graph(spark):
    rng = np.random.default_rng(5)
    edges = [(int(a), int(b)) for a, b in rng.integers(0, 300, (170, 2))] + [(i, i + 1) for i in range(1000, 1040)]
    parent = {}

    def root(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    for a, b in edges:
        parent[max(root(a), root(b))] = min(root(a), root(b))
    got = {r.node: r.root for r in connected_components(spark.createDataFrame(edges, "a bigint, b bigint")).collect()}
    assert all(got.get(x, x) == root(x) for x in parent)


def test_components_of_nothing(spark):
    assert connected_components(spark.createDataFrame([], "a bigint, b bigint")).count() == 0


def test_samples_hold_the_lowest_hashes_of_each_group(spark):
    rows = spark.range(20_000).select(F.col("id").alias("_doc_id"), (F.col("id") % 100 == 0).alias("rare"))
    hashed = rows.withColumn("h", F.xxhash64("_doc_id")).toPandas().sort_values("h")
    got = {r["_doc_id"] for r in pick_of_each(rows, "rare", 300).collect()}
    assert got == {i for _, group in hashed.groupby("rare") for i in group["_doc_id"][:300]}
