"""Importance resampling against a plain version that hashes feature by feature."""

import hashlib
import math
import random
import re
import zlib

import pytest
from pyspark.sql import functions as F

from tagrollup.llm import resampling

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def features(text):
    words = WORD.findall("".join(c.lower() if c.isascii() else c for c in text or ""))
    return words, words + [f"{a} {b}" for a, b in zip(words, words[1:])]


def plain_resample(docs, target, min_words=20):
    def counts(texts):
        found = [0] * 10000
        for text in texts:
            for feature in features(text)[1]:
                found[zlib.crc32(feature.encode()) % 10000] += 1
        return found

    s, t = counts(text for _, text in docs), counts(target)
    gains = [math.floor(1000 * math.log((b + 1) * (sum(s) + 10000) / ((a + 1) * (sum(t) + 10000)))) for a, b in zip(s, t)]
    rows = []
    for doc_id, text in docs:
        words, found = features(text)
        weight = sum(gains[zlib.crc32(f.encode()) % 10000] for f in found) // len(found) if found else 0
        h = int(hashlib.sha256(f"7:{doc_id}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        rows.append((doc_id, len(found), weight, score, len(words) >= min_words))
    able = sorted((r for r in rows if r[4]), key=lambda r: (-r[3], r[0]))
    ranks = {r[0]: i for i, r in enumerate(able[: 25 * len(able) // 100], 1)}
    return sorted((*r[:4], ranks.get(r[0])) for r in rows)


def test_resampling_equals_the_plain_version(spark):
    rng = random.Random(2)
    words = [f"w{i}" for i in range(200)] + ["É", "Straße", "x-y", "a_b", "A`b", "9", "l" * 300]
    docs = [(i, " ".join(rng.choices(words, k=rng.choice([1, 19, 20, 21, 60, 300])))) for i in range(400)]
    docs += [(1000 + i, " ".join(["same"] * 25)) for i in range(50)] + [(2000, None), (2001, ""), (2002, " .\n"), (2003, "long " * 50000)]
    target = [" ".join(rng.choices(words[:50], k=40)) for _ in range(30)] + [None, ""]
    frame = spark.createDataFrame(docs, "doc_id bigint, text string").repartition(3)
    frame = frame.withColumn("score", F.lit("mine")).withColumn("_score", F.lit(1)).withColumn("_drawn_id", F.lit(1))
    found = resampling.resample(frame, spark.createDataFrame([(t,) for t in target], "text string"))
    assert sorted(map(tuple, found.collect())) == plain_resample(docs, target)


def test_crcs_of_odd_lengths():
    found = [b"", b"a", b"123456789", b"\xff" * 127, b"x" * 128, b"y" * 129, b"z" * 5000, b"a"]
    assert resampling.crc32_of(found).tolist() == [zlib.crc32(f) for f in found]
    assert resampling.crc32_of([]).tolist() == []


def test_drawn_documents_lean_towards_the_target(spark):
    rng = random.Random(4)
    docs = [(i, " ".join(rng.choices([f"{'near' if i % 2 else 'far'}{j}" for j in range(30)], k=40)), i) for i in range(400)]
    frame = spark.createDataFrame(docs, "doc_id bigint, text string, rank int")
    target = spark.createDataFrame([(" ".join(rng.choices([f"near{j}" for j in range(30)], k=40)),) for _ in range(200)], "text string")
    drawn = resampling.resampled_documents(frame, target)
    assert drawn.columns == frame.columns
    rows = drawn.collect()
    assert len(rows) == 100 and sum(r.doc_id % 2 for r in rows) > 80


@pytest.mark.parametrize("rows", [[], [(None, None), (None, "a few words"), (5, "again"), (5, "again")]])
def test_odd_tables(spark, rows):
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    found = resampling.resample(docs, docs, percent=100, min_words=0).collect()
    assert len(found) == len(rows) and sorted(r["rank"] for r in found) == list(range(1, len(rows) + 1))
    assert resampling.resample(docs, docs.limit(0)).count() == len(rows)
