"""Small hand-written inputs for the tests.  All rows are made up for the tests."""

from __future__ import annotations

from datetime import datetime, timezone

from tagrollup import schemas

# Made-up measurement feed lines: source,channel,epoch_ms,sum,max,min,count.
# In order: exactly at the start (excluded), a plain row, padding, noon on
# 2 April (range only), exactly at the end (included), after the end,
# another channel, an untagged source.
GOLDEN_FEED = [
    "s1,GDT,1459461600000,100.0,60.0,40.0,2",
    "s1,GDT,1459548000000,10.0,4.0,1.0,4",
    "s2, GDT ,1459548000000,20.0,9.0,2.0,5",
    "s1,GDT,1459591200000,7.0,6.5,0.5,2",
    "s2,GDT,1462053600000,-3.0,1.0,-4.0,2",
    "s2,GDT,1462140000000,100.0,60.0,40.0,2",
    "s1,ELK,1459548000000,100.0,60.0,40.0,2",
    "s3,GDT,1459548000000,100.0,60.0,40.0,2",
]

# Made-up tag feed lines: a plain tag, a surplus field, key asset (dropped),
# key channel (kept), value channel (dropped), a duplicate pair with
# parentheses, another channel, a tag with no measurements.
GOLDEN_TAGS = [
    "s1,GDT,zipCode,3452",
    "s2,GDT,zipCode,3452,ignored",
    "s1,GDT,asset,A1",
    "s1,GDT,channel,c1",
    "s2,GDT,kind,channel",
    "s2,GDT,city,Ede (GLD)",
    "s2,GDT,city,Ede (GLD)",
    "s1,ELK,zipCode,3452",
    "s9,GDT,zipCode,9999",
]

GOLDEN_START = "2016-04-01T00:00+02:00"
GOLDEN_END = "2016-05-01T00:00+02:00"


def feed_frame(spark, lines, received="2016-05-02T06:00:00+00:00", file_name="hub/export.csv"):
    at = datetime.fromisoformat(received).astimezone(timezone.utc)
    rows = [(i + 1, file_name, at, i + 1, line) for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, schemas.FEED_LINES)


def tag_frame(spark, lines, file_name="tags.csv"):
    rows = [(i + 1, file_name, line) for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, schemas.TAG_LINES)


def utc(text: str) -> datetime:
    return datetime.fromisoformat(text).astimezone(timezone.utc)
