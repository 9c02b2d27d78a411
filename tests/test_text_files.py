"""Text files read by line and loaded, and tag validity over exports."""

import os
import random
from datetime import datetime

import pytest

from fixtures import GOLDEN_FEED, GOLDEN_TAGS, feed_frame, tag_frame
from tagrollup import schemas
from tagrollup.operators.tag_history import series_tag_history
from tagrollup.plans import jobs
from tagrollup.session import configure

BLOCK = "spark.sql.files.maxPartitionBytes"


@pytest.fixture(params=["64b", "128m"])
def block_size(spark, request):
    before = spark.conf.get(BLOCK)
    spark.conf.set(BLOCK, request.param)
    yield
    spark.conf.set(BLOCK, before)


def _put(folder, name, lines, end="\n"):
    os.makedirs(os.path.dirname(f"{folder}/{name}"), exist_ok=True)
    with open(f"{folder}/{name}", "w", encoding="utf-8", newline="") as file:
        file.write("".join(line + end for line in lines))


def test_files_load_like_the_table(spark, scratch, tmp_path, block_size):
    lines = ["source,channel,epoch,sum,max,min,count", "", *GOLDEN_FEED]
    _put(tmp_path, "received_at=2016-05-02 06%3A00%3A00/hub/export.csv", lines, end="\r\n")
    expected = jobs.load_measurements(feed_frame(spark, lines), f"{scratch}/a", f"{scratch}/aq")
    for _ in range(2):
        got = jobs.load_measurement_files(spark, str(tmp_path), f"{scratch}/b", f"{scratch}/bq")
        assert sorted(got.collect()) == sorted(expected.collect())
        bad = jobs.feed_quarantine_table(f"{scratch}/bq").read(spark).collect()
        assert sorted((r.line_no, r.reason) for r in bad) == [(1, "bad_epoch"), (2, "too_few_fields")]


def test_tag_files_are_staged_with_their_place(spark, scratch, tmp_path):
    lines = ["", *GOLDEN_TAGS, "s1,GDT,short"]
    _put(tmp_path, "tags.csv", lines)
    got = jobs.load_tag_files(spark, str(tmp_path), f"{scratch}/staged", f"{scratch}/q").collect()
    table = jobs.load_tags(tag_frame(spark, lines), f"{scratch}/staged2", f"{scratch}/q2").collect()
    assert sorted(tuple(r)[1:] for r in got) == sorted(tuple(r) for r in table)
    assert {r.file_name for r in got} == {"tags.csv"}


def test_tag_history_restores_every_export(spark):
    rng = random.Random(3)
    times = [datetime(2025, 1, 1 + 3 * i) for i in range(8)]
    held = {t: {("s", "GDT", "city", v) for v in "abcd" if rng.random() < 0.6} | {("s", "ELK", "k", "v")} for t in times}
    rows = [(t, *tag) for t in times for tag in held[t]]
    found = series_tag_history(spark.createDataFrame(rows + rows[:9], schemas.TAG_EXPORTS)).collect()
    for t in times:
        valid = [tuple(r)[:4] for r in found if r.valid_from <= t and (r.valid_to is None or t < r.valid_to)]
        assert sorted(valid) == sorted(held[t])
    runs = sum(tag not in held[times[i - 1]] or not i for i, t in enumerate(times) for tag in held[t])
    assert len(found) == runs


def test_loading_reads_each_line_once(spark, tmp_path, monkeypatch):
    lines, seen = feed_frame(spark, GOLDEN_FEED), spark.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            seen.add(len(batch))
            yield batch

    monkeypatch.setattr(jobs.text_files, "read_text_files", lambda *_: lines.mapInPandas(count, lines.schema))
    jobs.load_measurement_files(spark, "unused", f"{tmp_path}/store", f"{tmp_path}/quarantine")
    assert seen.value == lines.count()


def test_a_task_reads_a_bounded_part_of_a_large_table(spark):
    """A compressed feed grows about eightfold when a task reads and sorts its part."""
    configure(spark)
    assert spark.conf.get(BLOCK) == "32m"
