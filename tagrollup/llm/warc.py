"""Write pages as WARC archives compressed with a dictionary of their own, and read them back.

An archive is a ``.warc.zst`` file: a skippable frame that holds a Zstandard dictionary, then one
frame for every record. The dictionary is trained on the archive's first records, so short pages
that share their markup compress well and any record can still be inflated by itself.

Archives are built in tasks and written by Spark's text writer, one row and one file each, so any
Hadoop path will do and a lost executor leaves no half-written archive. The writer ends every row
with a separator; an empty skippable frame serves as one, which readers pass over.
"""

from __future__ import annotations

import base64
import hashlib
import io
from collections.abc import Iterator
from datetime import datetime, timezone
from urllib.parse import quote

import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagrollup.llm.texts import map_texts
from tagrollup.session import checkpointed
from tagrollup.sources import fs

#: Magic numbers of the leading frame with the dictionary and of the empty frame that ends a file.
_DICTIONARY_FRAME, _END_FRAME = b"\x5d\x2a\x4d\x18", b"\x50\x2a\x4d\x18" + bytes(4)
#: Bytes of records in an archive, of the records that train its dictionary, and of the dictionary.
ARCHIVE, SAMPLE, DICTIONARY = 1 << 26, 1 << 22, 1 << 16
#: Most groups of equal pages that are sent to every task; more are joined by shuffling the pages.
MOST_SENT = 200_000
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_URL_CHARACTERS = "".join(map(chr, range(33, 127)))


def digest(payload: bytes) -> str:
    """SHA-1 in upper-case base32."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def with_first_copy(pages: DataFrame, min_bytes: int = 0) -> DataFrame:
    """Columns ``page_id, url, text`` and ``first_id``, the least ``page_id`` of the pages with the same text.

    ``first_id`` is null for pages that have no copy or are shorter than ``min_bytes``. ``text`` is binary.
    """
    payload = F.coalesce(F.col("html").cast("string").cast("binary"), F.lit("").cast("binary"))
    rows = pages.select("page_id", "url", payload.alias("text")).withColumn("sha1", F.unhex(F.sha1("text")))
    same = (rows.where(F.octet_length("text") >= min_bytes).groupBy("sha1")
            .agg(F.min("page_id").alias("first_id"), F.count("*").alias("n")).where("n > 1").drop("n"))
    same = checkpointed(same)
    # Beyond the limit a hot group's pages meet in one join partition, which adaptive execution splits.
    sent = F.broadcast(same) if same.count() <= MOST_SENT else same
    return rows.join(sent, "sha1", "left").drop("sha1")


def record(page_id: int | None, url: str | None, payload: bytes, first_id: int | None, date: str) -> bytes:
    """One WARC record: the page itself, or a reference to the page that has the same payload."""
    copy = first_id is not None and first_id != page_id
    http = (f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n").encode()
    block = http if copy else http + payload
    name = "none" if page_id is None else page_id
    refers = f"WARC-Refers-To: <urn:page:{first_id}>\r\nWARC-Profile: {_PROFILE}\r\n" if copy else ""
    head = (f"WARC/1.1\r\nWARC-Type: {'revisit' if copy else 'response'}\r\nWARC-Record-ID: <urn:page:{name}>\r\n"
            f"WARC-Date: {date}\r\nWARC-Target-URI: {quote(url or f'urn:page:{name}', safe=_URL_CHARACTERS)}\r\n"
            f"WARC-Payload-Digest: sha1:{digest(payload)}\r\n{refers}"
            f"Content-Type: application/http; msgtype=response\r\nContent-Length: {len(block)}\r\n\r\n")
    return head.encode() + block + b"\r\n\r\n"


def _dictionary(records: list[bytes]) -> zstandard.ZstdCompressionDict:
    try:
        return zstandard.train_dictionary(DICTIONARY, records)
    except zstandard.ZstdError:  # too few or too uniform records to train on: they serve as they are
        return zstandard.ZstdCompressionDict(b"".join(records)[:DICTIONARY], dict_type=zstandard.DICT_TYPE_RAWCONTENT)


def archives(records: Iterator[bytes]) -> Iterator[bytes]:
    """Pack records into archives of about ``ARCHIVE`` bytes before compression."""
    waiting, frames, size, compressor = [], [], 0, None

    def start():
        trained = _dictionary(waiting)
        held = trained.as_bytes()
        frames.append(_DICTIONARY_FRAME + len(held).to_bytes(4, "little") + held)
        return zstandard.ZstdCompressor(dict_data=trained, write_checksum=True)

    for found in records:
        size += len(found)
        waiting.append(found)
        if compressor or size >= SAMPLE:
            compressor = compressor or start()
            frames += map(compressor.compress, waiting)
            waiting = []
        if size >= ARCHIVE:
            yield b"".join(frames)
            frames, size, compressor = [], 0, None
    if size:
        compressor = compressor or start()
        yield b"".join(frames + [compressor.compress(found) for found in waiting])


def write_archives(pages: DataFrame, path: str, min_bytes: int = 0) -> None:
    """Write a record for each row of ``pages(page_id, url, html)`` to ``*.warc.zst`` files in the new folder ``path``.

    Of pages with equal html of at least ``min_bytes`` bytes, the one with the least ``page_id`` is stored
    and the others refer to it. A null html is empty, a null url is replaced by the page's own
    name. Rows that repeat the least ``page_id`` are all stored; a page without ``page_id`` refers to a copy
    that has one. Other columns are ignored. Without pages there is no archive.
    """
    spark, date = pages.sparkSession, datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def pack(pairs):
        rows = (record(page_id, url, payload, first_id, date) for (ids, urls, firsts), texts in pairs
                for page_id, url, first_id, payload in zip(ids, urls, firsts, texts))
        for archive in archives(rows):
            yield {"value": [archive]}

    packed = map_texts(with_first_copy(pages, min_bytes), pack, "value binary", "page_id", "url", "first_id", binary=True)
    packed.select(F.col("value").cast("string")).write.options(
        maxRecordsPerFile=1, lineSep=_END_FRAME.decode(), compression="none").text(path)
    for name in fs.children(spark, path):
        fs.rename(spark, f"{path}/{name}", f"{path}/{name.removesuffix('.txt')}.warc.zst")


def records(archive: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers and block of each record of an archive, inflated one after the other."""
    trained = None
    if archive[:4] == _DICTIONARY_FRAME:
        trained = zstandard.ZstdCompressionDict(archive[8:8 + int.from_bytes(archive[4:8], "little")])
    inflated = zstandard.ZstdDecompressor(dict_data=trained).stream_reader(archive, read_across_frames=True)
    stream = io.BufferedReader(inflated, 1 << 16)
    while stream.readline():
        headers = {}
        while line := stream.readline().strip():
            name, _, value = line.decode().partition(": ")
            headers[name] = value
        block = stream.read(int(headers["Content-Length"]))
        if stream.read(4) != b"\r\n\r\n":
            raise ValueError(f"record {headers.get('WARC-Record-ID')} is cut short")
        yield headers, block


def read_archives(spark: SparkSession, path: str, payload: bool = False) -> DataFrame:
    """One row per record: ``page_id, url, payload_bytes, payload_digest, record_type, refers_to``.

    ``payload`` adds the stored bytes, null for a record that refers to another. Size and digest of
    a stored page are taken anew from its bytes, and a page that doesn't match its digest is an error.
    """
    schema = "page_id bigint, url string, payload_bytes bigint, payload_digest string, record_type string, refers_to bigint"

    def unpack(pairs):
        for _, files in pairs:
            for archive in files:
                out = {name: [] for name in [*(part.split()[0] for part in schema.split(", ")), "payload"]}
                held = 0
                for headers, block in records(archive):
                    http, _, body = block.partition(b"\r\n\r\n")
                    stored, said = headers["WARC-Type"] == "response", headers["WARC-Payload-Digest"].removeprefix("sha1:")
                    if stored and digest(body) != said:
                        raise ValueError(f"record {headers['WARC-Record-ID']} doesn't match its digest")
                    out["page_id"].append(_page(headers["WARC-Record-ID"]))
                    out["url"].append(headers["WARC-Target-URI"])
                    out["payload_bytes"].append(len(body) if stored else int(http.rpartition(b"Content-Length: ")[2]))
                    out["payload_digest"].append(said)
                    out["record_type"].append(headers["WARC-Type"])
                    out["refers_to"].append(_page(headers.get("WARC-Refers-To", "")))
                    out["payload"].append(body if payload and stored else None)
                    held += len(body) if payload else 0
                    if held > SAMPLE:
                        yield out
                        out, held = {name: [] for name in out}, 0
                yield out

    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.warc.zst").load(path)
    return map_texts(files.select(F.col("content").alias("text")), unpack, schema + (", payload binary" if payload else ""), binary=True)


def _page(name: str) -> int | None:
    number = name.removeprefix("<urn:page:").removesuffix(">")
    return int(number) if number not in ("", "none") else None
