"""Profiles, checks and reports on a small set of made-up tables, with every expected row worked out by hand."""

import pytest

from fixtures import utc
from tagrollup import schemas
from tagrollup.operators import outliers
from tagrollup.plans import defaults, jobs, queries


def end(day, hour=0):
    return utc(f"2025-11-{day:02d}T{hour:02d}:00:00+01:00")


def ms(day, hour=0):
    return int(end(day, hour).timestamp() * 1000)


METER_DAYS = [
    ("a", "GDT", end(2), 10.0, 1.0, 4.0, 4), ("a", "GDT", end(3), 20.0, 2.0, 6.0, 4), ("a", "GDT", end(6), 30.0, 3.0, 9.0, 4),
    ("a", "GDT", end(6, 12), 5.0, 1.0, 2.0, 2), ("a", "ELK", end(2), 7.0, 1.0, 1.0, 1),
    ("b", "GDT", end(3), 100.0, 9.0, 1.0, 10), ("c", "GDT", end(2), 0.0, None, None, 0)]
SERIES_TAGS = [
    ("a", "GDT", "zipCode", "1000"), ("a", "GDT", "zipCode", "1000"), ("a", "GDT", "city", "Ede"), ("a", "GDT", "asset", "x"),
    ("a", "ELK", "zipCode", "1000"), ("b", "GDT", "zipCode", "2000"), ("b", "GDT", "city", " ede"), ("z", "GDT", "city", "Ede")]
FEED = [
    (1, "hub/1", end(3, 6), 1, f"a,GDT,{ms(2)},10.0,4.0,1.0,4"), (2, "hub/1", end(3, 6), 2, f"a,GDT,{ms(4)},1.0,1.0,1.0,1"),
    (3, "hub/1", end(3, 6), 3, f"a,GDT,{ms(5)},x,1.0,1.0,1"), (4, "hub/1", end(3, 6), 4, ""),
    (5, "hub/2", end(9), 1, f" a ,GDT,{ms(2)},11.0,4.0,1.0,4"), (6, "hub/2", end(9), 2, f"a,GDT,{ms(2)},11.0,4.0,1.0,4,"),
    (7, "hub/2", end(9), 3, f"a,gdt,{ms(5)},1.0,1.0,1.0,1"), (8, "hub/2", end(9), 4, f"b,GDT,{ms(3)},100.0,1.0,9.0,10")]
TAG_LINES = [(1, "t", "a,GDT,zipCode,1000"), (2, "t", "a,GDT,city,Ede"), (3, "t", "b,GDT,zipCode,2001"), (4, "t", "b,GDT,city")]


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("tables"))
    for name, rows, schema in (("meter_days", METER_DAYS, schemas.DAILY), ("series_tags", SERIES_TAGS, schemas.TAGS),
                               ("feed_lines", FEED, schemas.FEED_LINES), ("tag_lines", TAG_LINES, schemas.TAG_LINES)):
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    return folder


A, B = ("a", "GDT"), ("b", "GDT")


def day(tag_key, tag_value, number, *summary, channel="GDT"):
    return tag_key, tag_value, channel, end(number - 1), end(number), *summary


def test_a_reading_far_from_the_last_weeks_is_flagged(spark):
    # Made-up readings of 10 and 12 in turn have the median 11, from which each is 1 away.
    rows = [("a", "GDT", end(day), 2.0 * (10 + 2 * (day % 2)), None, None, 2) for day in range(1, 15)]
    rows += [("a", "GDT", end(15), 17.5, None, None, 1), ("a", "GDT", end(16), 16.9, None, None, 1), ("a", "GDT", end(17), 0.0, None, None, 0)]
    rows += [("b", "GDT", end(day), 12.0, None, None, 1) for day in range(1, 15)] + [("b", "GDT", end(15), 12.1, None, None, 1)]
    rows += [("c", "GDT", end(day), 1.0, None, None, 1) for day in range(1, 14)] + [("c", "GDT", end(14), 99.0, None, None, 1)]
    found = outliers.flag_unusual_days(spark.createDataFrame(rows, schemas.DAILY), "GDT", defaults.PERIOD).drop("date").collect()
    assert sorted(map(tuple, found)) == [("a", "GDT", 17.5, 11.0, 1.0), ("b", "GDT", 12.1, 12.0, 0.0)]


def test_older_tables_are_migrated(spark, scratch):
    columns = "key string, value string, channel string, start string, end string, sum double, min double, max double, counter long"
    first, second, later = (f"2025-11-{day}T00:00:00.000+01:00" for day in ("01", "02", "03"))
    rows = [("city", "Ede (x)", "GDT", first, second, 5.0, 3.0, 1.0, 2), ("city", "Ede", "GDT", first, later, 5.0, 1.0, 3.0, 2),
            ("city", "low", "GDT", first, second, 5.0, None, 1.0, 2)]
    for _ in range(2):
        jobs.migrate_consolidations(spark.createDataFrame(rows, columns), scratch)
        found = {r.tag_value: (r.min_value, r.max_value) for r in jobs.read_table_rows(spark, scratch).collect()}
        assert found == {"Ede (x)": (1.0, 3.0), "Ede": (1.0, 3.0), "low": (1.0, None)}
    with pytest.raises(jobs.MalformedInputError):
        jobs.migrate_consolidations(spark.createDataFrame([("k", "v", "GDT", "1 Nov", later, 1.0, 1.0, 1.0, 1)], columns), scratch)
