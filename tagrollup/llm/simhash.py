"""SimHash near-duplicates: fingerprints of word shingles, linked within a few bits.

Fingerprints that differ in at most ``radius`` of 64 bits are found without comparing all
pairs. The bits are cut into ``4 * radius`` blocks; two such fingerprints agree outside some
``radius`` of them, so they share a bucket in one of the tables that mask ``radius`` blocks
out. A bucket leaves 16 bits free and so never holds more than 65,536 fingerprints.

Inside a bucket the fingerprints are stored as vertical bit planes: one 64-bit word carries
the same bit of 64 fingerprints, and a few bitwise operations update 64 distances at once.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagrollup.llm.components import connected_components
from tagrollup.llm.texts import map_texts, words
from tagrollup.session import checkpointed

SEED = 42
ALL = np.uint64(0xFFFFFFFFFFFFFFFF)
#: Planes that are compared before finished blocks are dropped.
STRIDE = 4


def fingerprint(text: bytes | None, shingle: int) -> int:
    """Majority vote per bit over the XXH64 of the text's word shingles, as a signed 64-bit integer.

    A text with fewer words than a shingle is one shingle; one without words is 0.
    """
    found = words(text)
    if not found:
        return 0
    runs = zip(*(found[k:] for k in range(shingle))) if len(found) >= shingle else [found]
    digest, join = xxhash.xxh64_digest, b" ".join
    hashes = np.frombuffer(b"".join([digest(join(run), SEED) for run in runs]), np.uint8).reshape(-1, 8)
    votes = np.zeros(64, np.int64)
    for start in range(0, len(hashes), 1 << 16):
        votes += np.unpackbits(hashes[start:start + (1 << 16)], axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(votes * 2 > len(hashes)).tobytes(), "big", signed=True)


def fingerprints(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """``(doc_id, fingerprint)`` of every document; null texts count as empty."""

    def each(batches):
        for (ids,), texts in batches:
            yield {"doc_id": ids, "fingerprint": [fingerprint(text, shingle) for text in texts]}

    return map_texts(docs, each, "doc_id bigint, fingerprint bigint", "doc_id")


def planes_of(members: np.ndarray, bits: list[int]) -> np.ndarray:
    """Bit planes: row b, word w holds bit ``bits[b]`` of members 64w to 64w + 63."""
    padded = np.zeros(-(-len(members) // 64) * 64, np.uint64)
    padded[:len(members)] = members
    rows = [np.packbits((padded >> np.uint64(b)).astype(np.uint8) & 1, bitorder="little") for b in bits]
    return np.array(rows, np.uint8).view(np.uint64) if bits else np.zeros((0, len(padded) // 64), np.uint64)


def near_lanes(planes: np.ndarray, bits: list[int], member: int, radius: int) -> np.ndarray:
    """Words whose set bits mark the members within ``radius`` bits of ``member``.

    The counters start so that the bit after ``radius`` differences carries out of them. A word is a
    block of 64 members. Once all its lanes have overflowed, the remaining planes can't change its
    answer, and only the other blocks go on.
    """
    width = max(1, radius.bit_length())
    start = (1 << width) - 1 - radius
    counters = [np.full(planes.shape[1], ALL if start >> k & 1 else 0, np.uint64) for k in range(width)]
    over = np.zeros(planes.shape[1], np.uint64)
    near, blocks = np.zeros(planes.shape[1], np.uint64), np.arange(planes.shape[1])
    for low in range(0, len(bits), STRIDE):
        part = planes[low:low + STRIDE]
        for plane, bit in zip(part if len(blocks) == len(near) else part[:, blocks], bits[low:low + STRIDE]):
            carry = plane ^ ALL if member >> bit & 1 else plane.copy()
            for k, counter in enumerate(counters):
                counters[k], carry = counter ^ carry, counter & carry
            over |= carry
        going = over != ALL
        if not going.all():
            blocks, over, counters = blocks[going], over[going], [counter[going] for counter in counters]
            if not len(blocks):
                break
    near[blocks] = ~over
    return near


def spanning_links(members: np.ndarray, radius: int) -> list[tuple[int, int]]:
    """Positions of members linked within ``radius`` bits, one link fewer than each group has members."""
    spread = int(np.bitwise_or.reduce(members ^ members[0]))
    bits = [b for b in range(64) if spread >> b & 1]
    planes = planes_of(members, bits)
    left = np.packbits(np.arange(planes.shape[1] * 64) < len(members), bitorder="little").view(np.uint64)
    links = []
    for seed in range(len(members)):
        if not int(left[seed >> 6]) >> (seed & 63) & 1:
            continue
        left[seed >> 6] &= ~np.uint64(1 << (seed & 63))
        queue = [seed]
        while queue and left.any():
            at = queue.pop()
            near = near_lanes(planes, bits, int(members[at]), radius) & left
            if near.any():
                left &= ~near
                found = np.flatnonzero(np.unpackbits(near.view(np.uint8), bitorder="little")).tolist()
                links += [(at, other) for other in found]
                queue += found
    return links


def near_links(prints: DataFrame, radius: int = 2) -> DataFrame:
    """Links ``(a, b)`` that connect all distinct ``fingerprint`` values at most ``radius`` bits apart.

    They connect each group without listing all its pairs.
    """
    if not 0 < radius <= 3:
        raise ValueError("radius must be 1, 2 or 3")
    edges = np.linspace(0, 64, 4 * radius + 1).astype(int)
    blocks = [((1 << int(hi)) - 1) ^ ((1 << int(lo)) - 1) for lo, hi in zip(edges, edges[1:])]
    masks = [((1 << 64) - 1) ^ sum(left) for left in combinations(blocks, radius)]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    keys = F.array(*(F.struct(F.lit(i).alias("mask"), F.col("fingerprint").bitwiseAND(F.lit(m)).alias("key"))
                     for i, m in enumerate(signed)))
    # Each fingerprint grows to one row per mask: deal them out first, or a few tasks would do all of it.
    spread = prints.select("fingerprint").repartition(prints.sparkSession.sparkContext.defaultParallelism * 4, "fingerprint")
    buckets = (spread.select("fingerprint", F.explode(keys).alias("bucket")).groupBy("bucket")
               .agg(F.collect_list("fingerprint").alias("members")).where(F.size("members") > 1).select("members"))

    def compare(batches):
        for batch in batches:
            for members in batch["members"]:
                links = spanning_links(np.asarray(members, np.int64).view(np.uint64), radius)
                if links:
                    yield pd.DataFrame([(members[i], members[j]) for i, j in links], columns=["a", "b"])

    return buckets.mapInPandas(compare, "a bigint, b bigint")


def near_duplicates(docs: DataFrame, shingle: int = 3, radius: int = 2) -> DataFrame:
    """``(doc_id, fingerprint, component_id)``: groups of documents chained by near fingerprints.

    ``component_id`` is the smallest ``doc_id`` reachable, the document's own included. Texts
    that are null or have no word share fingerprint 0 and so one group. Repeated rows stay
    repeated; other columns are not read.
    """
    prints = checkpointed(fingerprints(docs, shingle))
    distinct = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    roots = connected_components(near_links(distinct, radius)).withColumnRenamed("node", "fingerprint")
    roots = roots.union(roots.select("root", "root")).distinct()
    linked = distinct.join(roots, "fingerprint")
    group = linked.groupBy("root").agg(F.min("first_id").alias("component_id"))
    groups = linked.join(group, "root").select("fingerprint", "component_id")
    labels = distinct.join(groups, "fingerprint", "left").select(
        "fingerprint", F.coalesce("component_id", "first_id").alias("component_id"))
    return prints.join(labels, "fingerprint").select("doc_id", "fingerprint", "component_id")


def keep_one_per_group(docs: DataFrame, shingle: int = 3, radius: int = 2) -> DataFrame:
    """The documents whose ``doc_id`` names their near-duplicate group; rows without ``doc_id`` stay."""
    dropped = near_duplicates(docs, shingle, radius).where("doc_id <> component_id").select("doc_id").distinct()
    return docs.join(dropped, "doc_id", "left_anti").select(*docs.columns)
