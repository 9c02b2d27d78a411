"""Streams resume after a stop and end where the batch jobs end."""

from fixtures import GOLDEN_FEED, GOLDEN_TAGS, feed_frame, tag_frame
from tagrollup.functions.time import Period
from tagrollup.plans import jobs
from tagrollup.sources import feed, tags
from tagrollup.streaming import file_quality, tag_staging

PERIOD = Period.parse("2016-04-01T00:00+02:00", "2016-05-01T00:00+02:00")

# Made-up later deliveries: a correction of 1 April for s1, a stale resend
# of the older value in a file received earlier, and a malformed line.
LATER = ["s1,GDT,1459548000000,12.0,5.0,1.0,4", "header,line", "s2,GDT,1459634400000,3.0,2.0,1.0,2"]


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def _arrive(spark, landing, lines, received, file_name, first_id):
    df = feed_frame(spark, lines, received=received, file_name=file_name)
    df = df.withColumn("line_id", df.line_id + first_id)
    df.coalesce(1).write.mode("append").parquet(landing)
    return df


def test_tag_staging_stages_each_line_once(spark, scratch):
    landing, out = f"{scratch}/landing", f"{scratch}/out"
    lines = tag_frame(spark, GOLDEN_TAGS + ["s1,GDT,zipCode,"])
    lines.coalesce(1).write.mode("append").parquet(landing)
    tag_staging.stream_tag_staging(spark, landing, out)
    lines.coalesce(1).write.mode("append").parquet(landing)
    got = tag_staging.stream_tag_staging(spark, landing, out)
    assert _rows(got) == _rows(tags.stage_tags(lines))
    assert tag_staging.read_tag_quarantine(spark, out).count() == 1


def test_file_quality_stream_matches_the_batch_summary(spark, scratch):
    from tagrollup.operators import profiles

    landing, out = f"{scratch}/landing", f"{scratch}/out"
    a = _arrive(spark, landing, GOLDEN_FEED, "2016-05-02T06:00:00+00:00", "hub/1.csv", 0)
    file_quality.stream_file_quality(spark, landing, out)
    b = _arrive(spark, landing, LATER, "2016-05-02T06:00:00+00:00", "hub/1.csv", 100)
    got = file_quality.stream_file_quality(spark, landing, out)
    expected = profiles.feed_file_summary(feed.parse_outcomes(a.unionByName(b)))
    assert _rows(got) == _rows(expected)
