"""Source targets and systematic draws, against a plain water-filling loop."""

import random

from pyspark.sql import functions as F

from tagrollup.llm import mixing


def plain_targets(sizes, share=1.5, most=2.0, weights=(5, 2, 1)):
    names = sorted((s for s in sizes if s is not None)) + [None] * (None in sizes)
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    left, target, free = share * sum(sizes.values()), {}, set(names)
    while free:
        level = left / sum(weight[s] for s in free)
        full = {s for s in free if weight[s] * level > most * sizes[s]}
        if not full:
            return target | {s: weight[s] * level for s in free}
        for s in full:
            target[s] = most * sizes[s]
            left -= target[s]
        free -= full
    return target


def test_targets_fill_up_by_weight(spark):
    rng = random.Random(3)
    for _ in range(5):
        sizes = {s: rng.choice([0, 3, 50, 1000, 90000]) for s in ["a", "B", "é", "", "zz", None][:rng.randint(1, 6)]}
        found = mixing.source_targets(spark.createDataFrame(list(sizes.items()), "source string, size bigint"))
        expected = plain_targets(sizes)
        for row in found.collect():
            assert abs(row.target - expected[row.source]) < 1e-6 * max(1, expected[row.source])


def test_documents_are_drawn_near_the_target(spark):
    rng = random.Random(9)
    rows = [(i, " ".join(["w"] * rng.choice([0, 1, 5, 40, 300])), rng.choice(["a", "a", "b", "c", None])) for i in range(900)]
    rows += [(None, None, None), (7, "again and again", "a")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string").withColumn("size", F.lit("mine"))
    first, second = (sorted(map(tuple, mixing.mix(docs.repartition(n)).collect()), key=str) for n in (2, 7))
    assert first == second and len(first) == len(rows)
    taken = {}
    for _, source, size, source_size, target, copies in first:
        assert 0 <= copies <= 2
        taken.setdefault(source, [target, 0])[1] += size * copies
    assert all(abs(target - words) <= 300 for target, words in taken.values())


def test_the_mix_repeats_whole_rows(spark):
    docs = spark.createDataFrame([(i, "some words", "s", i) for i in range(40)], "doc_id bigint, text string, source string, copies int")
    mixed = mixing.mixed_documents(docs)
    assert mixed.columns == docs.columns and mixed.count() == 60


def test_nothing_to_mix(spark):
    empty = spark.createDataFrame([], "doc_id bigint, text string, source string")
    assert mixing.mixed_documents(empty).count() == 0


def test_the_mix_runs_no_python(spark):
    docs = spark.createDataFrame([(1, "a", "s")], "doc_id bigint, text string, source string")
    plan = mixing.mix(docs)._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Arrow" not in plan
