"""Approximate queries against exact answers computed the long way."""

import math

from pyspark.sql import functions as F

from tagrollup.operators import approx, filters, joins, profiles, rollups
from tagrollup.plans import defaults, queries
from tagrollup.sources import feed, tables


def test_series_estimates_within_ten_percent(spark, data_root):
    d = f"{data_root}/sf0.01"
    exact = {(r[0], r[1], r[2]): r[3] for r in queries.series_per_tag_value(spark, d).collect()}
    est = {(r[0], r[1], r[2]): r[3] for r in queries.approx_series_per_tag_value(spark, d).collect()}
    assert set(est) == set(exact)
    for key, n in exact.items():
        assert abs(est[key] - n) <= math.ceil(0.1 * n), key


def test_quantiles_within_one_percent_of_rank(spark, data_root):
    d = f"{data_root}/sf0.01"
    daily, tags = tables.meter_days(spark, d), tables.series_tags(spark, d)
    facts = filters.filter_day_ends(filters.scan_daily(daily, defaults.CHANNEL, defaults.PERIOD), defaults.PERIOD)
    kept = filters.filter_tag_key(rollups.clean_tags(tags), "zipCode")
    values = {}
    for r in joins.join_tags(facts, kept).where(~F.isnan("sum_value")).select("tag_value", "sum_value").collect():
        values.setdefault(r[0], []).append(r[1])
    got = {r["tag_value"]: r for r in queries.approx_daily_sum_quantiles(spark, d).collect()}
    assert set(got) == set(values)
    for value, xs in values.items():
        xs.sort()
        n = len(xs)
        assert got[value]["facts"] == n
        for p, col in ((0.5, "p50"), (0.9, "p90")):
            target = math.ceil(p * n)
            ranks = [i + 1 for i, x in enumerate(xs) if x == got[value][col]]
            assert ranks and min(abs(r - target) for r in ranks) <= max(1, math.ceil(0.01 * n)), (value, col)


def test_weighted_quantiles_keep_their_rank_however_many_copies(spark):
    import random

    rng = random.Random(6)
    groups = {"few": [(rng.random(), rng.randint(1, 3)) for _ in range(300)], "one": [(4.0, 1)],
              "hot": [(rng.random(), rng.choice([1, 5, 70_000, 9_000_000])) for _ in range(300)],
              "heavy": [(float(i), 1) for i in range(500)] + [(0.5, 10**9)]}
    rows = spark.createDataFrame([(g, v, c) for g, found in groups.items() for v, c in found], "g string, v double, c long")
    found = {r.g: r for r in approx.weighted_quantiles(rows, "g", "v", "c", [0.5, 0.9]).collect()}
    for group, values in groups.items():
        n = sum(c for _, c in values)
        assert found[group].n == n
        for share, q in zip((0.5, 0.9), found[group].q):
            first, last = sum(c for v, c in values if v < q) + 1, sum(c for v, c in values if v <= q)
            assert first - 0.01 * n <= math.ceil(share * n) <= last + 0.01 * n


def test_heavy_sources_found_within_bounds(spark, data_root):
    d = f"{data_root}/sf0.01"
    parsed = feed.read_measurements(tables.feed_lines(spark, d))
    exact = {r["source"]: r for r in profiles.feed_lines_per_source(parsed).collect()}
    total = sum(r["lines"] for r in exact.values())
    got = {r["source"]: r["lines_estimate"] for r in approx.approx_heavy_sources(parsed).collect()}
    for source, row in exact.items():
        if row["share"] > 0.01:
            assert source in got
        if row["share"] < 0.005:
            assert source not in got
        if source in got:
            assert abs(got[source] - row["lines"]) <= 0.005 * total
