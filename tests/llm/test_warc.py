"""Archives are read back to the pages they were written from, and their files keep the format."""

import base64
import hashlib
import random

import pytest
import zstandard
from pyspark.sql import functions as F

from tagrollup.llm import warc


def expected(pages, min_bytes=0):
    first, rows = {}, []
    for page_id, _, html in pages:
        payload = (html or "").encode()
        first[payload] = min((i for i in (first.get(payload), page_id) if i is not None), default=None)
    for page_id, _, html in pages:
        payload = (html or "").encode()
        copy = len(payload) >= min_bytes and first[payload] not in (None, page_id)
        rows.append((page_id, len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode(),
                     "revisit" if copy else "response", first[payload] if copy else None))
    return sorted(rows, key=str)


def pages_of(n):
    rng = random.Random(n)
    rows = [(i, f"https://example.org/{i}", "<html><body>" + " ".join(rng.choices(["<p>", "é", "a", "</p>", "\r\n\r\n"], k=rng.choice([0, 3, 900]))))
            for i in range(n)]
    return rows + [(1000 + i, None, "<p>the same</p>") for i in range(40)] + [
        (2000, "https://example.org/a b\r\nX: y", None), (2001, "", ""), (None, None, "<p>the same</p>"), (None, "é", "alone"),
        (3000, "u", "P*M\x18\0\0\0\0 inside"), (3001, "u", "x" * 300000), (1000, None, "<p>the same</p>")]


@pytest.mark.parametrize("most_sent", [0, 1000])
def test_pages_survive_the_archives(spark, scratch, monkeypatch, most_sent):
    monkeypatch.setattr(warc, "ARCHIVE", 100000)  # several archives per task
    monkeypatch.setattr(warc, "SAMPLE", 20000)
    monkeypatch.setattr(warc, "MOST_SENT", most_sent)
    pages = pages_of(300)
    frame = spark.createDataFrame(pages, "page_id bigint, url string, html string").repartition(3)
    frame = frame.withColumn("text", F.lit(1)).withColumn("sha1", F.lit("mine")).withColumn("first_id", F.lit(2))
    warc.write_archives(frame, scratch, min_bytes=5)
    found = warc.read_archives(spark, scratch, payload=True).collect()
    assert sorted(((r.page_id, r.payload_bytes, r.payload_digest, r.record_type, r.refers_to) for r in found), key=str) == expected(pages, 5)
    texts = {(page_id, (html or "").encode()) for page_id, _, html in pages}
    assert all((r.page_id, bytes(r.payload)) in texts for r in found if r.record_type == "response")
    assert all(r.payload is None for r in found if r.record_type == "revisit")
    assert not any("\n" in r.url or " " in r.url for r in found)


def test_the_file_format(spark, scratch):
    warc.write_archives(spark.createDataFrame(pages_of(200), "page_id bigint, url string, html string").coalesce(1), scratch)
    (row,) = spark.read.format("binaryFile").load(scratch).collect()
    data = bytes(row.content)
    assert row.path.endswith(".warc.zst") and data[:4] == bytes.fromhex("5d2a4d18")
    size = int.from_bytes(data[4:8], "little")
    trained, rest, frames = zstandard.ZstdCompressionDict(data[8:8 + size]), data[8 + size:], 0
    assert trained.dict_id()  # trained, not raw content
    while rest[:4] == zstandard.FRAME_HEADER:  # every record can be inflated by itself
        one = zstandard.ZstdDecompressor(dict_data=trained).decompressobj()
        assert one.decompress(rest).startswith(b"WARC/1.1\r\n")
        rest, frames = one.unused_data, frames + 1
    assert frames == len(pages_of(200)) and rest == bytes.fromhex("502a4d1800000000")


def test_no_pages(spark, scratch):
    warc.write_archives(spark.createDataFrame([], "page_id bigint, url string, html string"), scratch)
    assert warc.read_archives(spark, scratch).count() == 0


def test_damage_is_noticed():
    found = warc.record(1, "u", b"payload", None, "2025-01-01T00:00:00Z")
    (archive,) = warc.archives([found.replace(b"\r\n\r\npayload", b"\r\n\r\npayl0ad")])
    ((headers, block),) = warc.records(archive)
    assert warc.digest(block.partition(b"\r\n\r\n")[2]) != headers["WARC-Payload-Digest"].removeprefix("sha1:")
    with pytest.raises(ValueError):
        list(warc.records(next(warc.archives([found[:-4]]))))
