"""Completed daily sums and replayed changelogs."""

import math

from fixtures import utc
from pyspark.sql import functions as F

from tagrollup import schemas
from tagrollup.functions.time import Period
from tagrollup.operators import changelog, completion

PERIOD = Period.parse("2025-11-01T00:00+01:00", "2025-11-11T00:00+01:00")


def end(day, hour=0):
    return utc(f"2025-11-{day:02d}T{hour:02d}:00:00+01:00")


def test_gaps_are_filled_between_measured_days(spark):
    nan, inf = float("nan"), float("inf")
    rows = [("a", 3, 0, 10.0, 1), ("a", 4, 12, 99.0, 1), ("a", 6, 0, 40.0, 1), ("a", 5, 0, 77.0, 0), ("a", 7, 0, 41.0, 1),
            ("b", 2, 0, nan, 1), ("b", 4, 0, 1.0, 1), ("b", 6, 0, inf, 1), ("b", 11, 0, 2.0, 1), ("c", 5, 0, 1.0, 0),
            ("d", 11, 0, 5.0, 1), ("d", 12, 0, 6.0, 1), ("d", 1, 0, 6.0, 1)]
    daily = spark.createDataFrame([(s, "GDT", end(d, h), total, None, None, n) for s, d, h, total, n in rows]
                                  + [("a", "ELK", end(9), 1.0, None, None, 1)], schemas.DAILY)
    found = completion.complete_daily_sums(daily, "GDT", PERIOD)
    start = PERIOD.start_us
    got = {(r.source, r.day): (r.sum_value, r.estimated) for r in found.withColumn(
        "day", ((F.unix_micros("period_end") - start) / 86_400_000_000).cast("int") + 1).collect()}
    assert all(math.isnan(got.pop(("b", 2))[0]) for _ in range(1))
    assert {k: v for k, v in got.items() if k[0] != "b"} == {
        ("a", 3): (10.0, False), ("a", 4): (20.0, True), ("a", 5): (30.0, True), ("a", 6): (40.0, False), ("a", 7): (41.0, False),
        ("d", 11): (5.0, False)}
    assert {k[1]: v for k, v in got.items() if k[0] == "b"} == {
        3: (None, True), 4: (1.0, False), 5: (None, True), 6: (inf, False), **{d: (None, True) for d in range(7, 11)}, 11: (2.0, False)}


def change(batch, kind, tag, total, top=1.0):
    return batch, kind, "city", tag, "GDT", end(2), end(3), total, None, top, 1


def test_a_changelog_gives_the_table_or_shows_its_faults(spark):
    schema = "batch_id long, change string, " + ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in schemas.CONSOLIDATION)
    nan = float("nan")
    log = [change(0, "insert", "a", 1.0), change(2, "update", "a", 3.0), change(1, "update", "a", 2.0), change(2, "update", "a", 3.0),
           change(0, "insert", "b", 5.0, nan), change(0, "insert", "gone", 1.0), change(3, "delete", "gone", 1.0),
           change(0, "insert", "back", 1.0), change(1, "delete", "back", 1.0), change(2, "insert", "back", 7.0)]
    table = spark.createDataFrame([change(0, "", "a", 3.0 + 1e-12)[2:], change(0, "", "b", 5.0, nan)[2:], change(0, "", "back", 7.0)[2:]],
                                  schemas.CONSOLIDATION)

    def statuses(changes):
        found = changelog.compare(changelog.replay(spark.createDataFrame(changes, schema)), table)
        return {r.tag_value: (r.sum_value, r.status) for r in found.collect()}

    assert statuses(log) == {"a": (3.0, "same"), "b": (5.0, "same"), "back": (7.0, "same")}
    lost = [c for c in log if c[:2] != (3, "delete") and c[3] != "b"]
    garbled = [(*c[:7], c[7] + 1, *c[8:]) if c[0] == 2 else c for c in lost]
    assert statuses(garbled) == {"a": (4.0, "differs"), "back": (8.0, "differs"), "gone": (1.0, "changelog_only"), "b": (None, "table_only")}
