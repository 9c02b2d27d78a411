"""Find benchmark items in documents, reworded ones included, by latent semantic retrieval.

Passages of all documents form a TF-IDF matrix over hashed words. A randomised singular value
decomposition, whose one pass over the passages runs in Spark, gives its main directions.
Windows of every document are compared with pieces of every benchmark item by cosine in
that space. What looks alike is then checked word by word: how much of the item the document
holds in order, and whether it holds the item's answer.

The text around an item shorter than a window would hide it there. Such items are looked up by
pairs of neighbouring words and checked in the same way.
"""

from __future__ import annotations

import re
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagrollup.llm.texts import free_name, map_texts, portions, word_hashes, words

#: Buckets of hashed words, of which 0 is padding, and latent directions.
BUCKETS, RANK = 1 << 13, 16
#: Words in a passage, and words between the starts of windows.
PASSAGE, STRIDE = 16, 4
#: Latent sums travel in so many slices, each of which one task adds up.
SLICES = 32
#: Documents are read in portions of about this many bytes, which bounds memory.
PORTION = 1 << 19


def buckets_of(texts: list[bytes | None], unit: int) -> tuple[np.ndarray, np.ndarray]:
    """Word buckets in rows of ``unit`` words, every text starting a row, and each text's number of rows."""
    hashes, counts = word_hashes(texts)
    rows = -(-counts // unit)
    table = np.zeros(int(rows.sum()) * unit, np.int16)
    skipped = np.cumsum(rows * unit - counts) - (rows * unit - counts)
    table[np.arange(len(hashes)) + np.repeat(skipped, counts)] = hashes % np.uint64(BUCKETS - 1) + np.uint64(1)
    return table.reshape(-1, unit), rows


def inverse_frequencies(docs: DataFrame) -> np.ndarray:
    """IDF of each bucket over the passages of all documents; 0 for padding."""

    def each(batches):
        seen, passages = np.zeros(BUCKETS, np.int64), 0
        for _, texts in batches:
            for part in portions(texts, PORTION):
                table, _ = buckets_of(texts[part], PASSAGE)
                table.sort(axis=1)
                fresh = np.diff(table, axis=1, prepend=0) != 0
                passages += len(table)
                seen += np.bincount(table[fresh], minlength=BUCKETS)
        found = np.flatnonzero(seen)
        yield {"bucket": [0, *found.tolist()], "n": [passages, *seen[found].tolist()]}

    rows = map_texts(docs, each, "bucket int, n bigint").groupBy("bucket").agg(F.sum("n").alias("n")).toPandas()
    totals = np.zeros(BUCKETS)
    totals[rows["bucket"]] = rows["n"]
    idf = np.log((totals[0] + 1) / (totals + 1)).astype(np.float32)
    idf[0] = 0
    return idf


def latent_space(docs: DataFrame, idf: np.ndarray) -> np.ndarray:
    """The leading right singular vectors of the passage matrix, one row a bucket.

    With A the matrix of unit TF-IDF passages and G random, tasks add up ``A' (A G)``. From that
    the driver, which sees ``BUCKETS`` x ``RANK`` numbers, takes the leading directions of ``A' A``.
    """
    probe = np.random.default_rng(7).standard_normal((BUCKETS, RANK)).astype(np.float32)
    shared = docs.sparkSession.sparkContext.broadcast((idf, probe))

    def sketch(batches):
        idf, probe = shared.value
        total = np.zeros((BUCKETS, RANK), np.float32)
        for _, texts in batches:
            for part in portions(texts, PORTION):
                table, _ = buckets_of(texts[part], PASSAGE)
                weight = idf[table]
                weight /= np.sqrt(np.maximum((weight * weight).sum(axis=1, keepdims=True), 1e-9))
                image = np.zeros((len(table), RANK), np.float32)
                for buckets, weights in zip(table.T, weight.T):
                    image += probe[buckets] * weights[:, None]
                order = np.argsort(table, axis=None, kind="stable")
                ordered = table.ravel()[order]
                heads = np.flatnonzero(np.diff(ordered, prepend=-1))
                if len(heads):
                    spread = image[order // PASSAGE] * weight.ravel()[order, None]
                    total[ordered[heads]] += np.add.reduceat(spread, heads)
        yield {"slice": list(range(SLICES)), "total": [part.tobytes() for part in np.split(total, SLICES)]}

    def add(batches):
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, total in zip(batch["slice"], batch["total"]):
                sums[part] = sums.get(part, 0) + np.frombuffer(total, np.float32).astype(np.float64)
        yield pd.DataFrame({"slice": list(sums), "total": [total.tobytes() for total in sums.values()]})

    schema = "slice int, total binary"
    rows = map_texts(docs, sketch, schema).repartition(SLICES, "slice").mapInPandas(add, schema).toPandas()
    image = np.zeros((SLICES, BUCKETS // SLICES * RANK))
    for part, total in zip(rows["slice"], rows["total"]):
        image[part] = np.frombuffer(total)
    image = image.reshape(BUCKETS, RANK)
    basis, small = np.linalg.qr(image)
    _, turn = np.linalg.eigh(small @ np.linalg.pinv(probe.T @ image) @ small.T)
    return (basis @ turn).astype(np.float32)


class Items(NamedTuple):
    """Benchmark items by their words, and latent vectors of pieces of them."""

    ids: list[int]
    words: list[list[bytes]]
    #: The words of the last sentence, or the last words where it is short.
    answers: list[list[bytes]]
    #: Vectors of the start, middle and end of each item.
    pieces: np.ndarray


def _units(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)


def _latent(passage: list[bytes], weighted: np.ndarray) -> np.ndarray:
    return _units(weighted[buckets_of([b" ".join(passage)], 1)[0]].sum(axis=(0, 1))[None])[0]


def read_items(rows: list[tuple[int, str]], weighted: np.ndarray) -> Items:
    """Items with at least three words, each with a piece at its start, middle and end."""
    ids, found, answers, pieces = [], [], [], []
    for item_id, text in rows:
        raw = (text or "").encode("utf-8", "replace")
        item = words(raw)
        if len(item) < 3:
            continue
        last = words(re.split(rb"[.?!]\s+", raw.strip())[-1])
        ids.append(item_id)
        found.append(item)
        answers.append(item[-max(len(last), 5):])
        ends = max(0, len(item) - PASSAGE)
        pieces += [_latent(item[start:start + PASSAGE], weighted) for start in (0, ends // 2, ends)]
    return Items(ids, found, answers, np.array(pieces, np.float32).reshape(-1, 3, RANK))


def common_words(a: list[bytes], b: list[bytes]) -> int:
    """Length of the longest common subsequence; the bits of one integer hold a row of its table."""
    places: dict[bytes, int] = {}
    for i, word in enumerate(a):
        places[word] = places.get(word, 0) | 1 << i
    full = row = (1 << len(a)) - 1
    for hit in filter(None, map(places.get, b)):
        hit &= row
        row = (row + hit | row - hit) & full
    return len(a) - row.bit_count()


def find_leaks(docs: DataFrame, benchmark: DataFrame, min_cosine: float = 0.7, copied: float = 0.8,
               reworded: float = 0.5, max_items: int = 100_000) -> DataFrame:
    """``(doc_id, item_id, cosine, item_share, answer_share)`` for every benchmark item in a document.

    A document holds an item if it has ``copied`` of its words in order, or ``reworded`` of them
    and ``copied`` of its answer. Case does not count. Items without at least three words are ignored;
    null and empty texts hold nothing. The benchmark, a fixed set of questions, is sent to all
    tasks, and more than ``max_items`` of it are an error.
    """
    spark = docs.sparkSession
    rows = [tuple(row) for row in benchmark.select("item_id", "text").limit(max_items + 1).collect()]
    if len(rows) > max_items:
        raise ValueError(f"more than {max_items} benchmark items; search them in parts")
    idf = inverse_frequencies(docs)
    weighted = latent_space(docs, idf) * idf[:, None]
    shared = spark.sparkContext.broadcast((weighted, tuple(read_items(rows, weighted))))

    def each(batches):
        weighted, items = shared.value
        items = Items(*items)
        member = np.zeros((BUCKETS, len(items.ids)), np.uint8)
        for number, item in enumerate(items.words):
            member[buckets_of([b" ".join(item)], 1)[0], number] = 1
        pairs = _item_pairs(items)
        for (doc_ids,), texts in batches:
            out = {name: [] for name in ("doc_id", "item_id", "cosine", "item_share", "answer_share")}
            for part in portions(texts, PORTION) if items.ids else ():
                best: dict[tuple[int, int], tuple[float, float, float]] = {}
                split: dict[int, list[bytes]] = {}
                places = [*_alike(texts[part], weighted, items, min_cosine, member, reworded), *_paired(texts[part], items, pairs)]
                checked, common, until = None, 0, 0
                for text, number, low, high, cosine in sorted(places, key=itemgetter(0, 1, 2)):
                    least = min(copied, reworded) * len(items.words[number])
                    # Each word further on adds at most one to what the last place had in common.
                    if checked == (text, number) and common + high - until < least:
                        continue
                    if text not in split:
                        split[text] = words(texts[part.start + text])
                    item, answer, around = items.words[number], items.answers[number], split[text][max(0, low):high]
                    checked, common, until = (text, number), common_words(item, around), high
                    if common < least:
                        continue
                    share = common / len(item)
                    answered = common_words(answer, around) / len(answer)
                    if share >= copied or share >= reworded and answered >= copied:
                        if cosine is None:
                            cosine = float(_latent(around, weighted) @ items.pieces[number, 0])
                        best[text, number] = max(best.get((text, number), (0.0, 0.0, -1.0)), (share, answered, cosine))
                for (text, number), (share, answered, cosine) in best.items():
                    for name, value in zip(out, (doc_ids[part.start + text], items.ids[number], cosine, share, answered)):
                        out[name].append(value)
            yield out

    return map_texts(docs, each, "doc_id bigint, item_id bigint, cosine double, item_share double, answer_share double",
                     "doc_id")


def _alike(texts: list[bytes | None], weighted: np.ndarray, items: Items, min_cosine: float, member: np.ndarray,
           reworded: float):
    """Where items may be, by windows ``min_cosine`` alike: text, item, first and last word to check, cosine.

    Windows start every ``STRIDE`` words. Sums over strides are taken first and shared by the
    windows that overlap there. A window in which less than ``reworded`` of the words are the
    item's, as ``member`` tells, cannot hold enough of them in order and is passed over.
    """
    table, rows = buckets_of(texts, STRIDE)
    reach = PASSAGE // STRIDE
    table = np.concatenate([table, np.zeros((reach, STRIDE), np.int16)])
    sums = np.zeros((len(table), RANK), np.float32)
    for buckets in table.T:
        sums += weighted[buckets]
    first = np.cumsum(rows) - rows
    sizes = np.array([len(item) for item in items.words])
    long = np.flatnonzero(sizes >= PASSAGE)
    member = np.ascontiguousarray(member[:, long])
    for low in range(0, len(table) - reach if len(long) else 0, 1 << 10):
        high = min(low + (1 << 10), len(table) - reach)
        strides = sum(member[buckets] for buckets in table[low:high + reach - 1].T)
        shared = sum(strides[k:k + high - low] for k in range(reach))
        window, number = np.divmod(np.flatnonzero(shared.ravel() >= reworded * PASSAGE), len(long))
        number = long[number]
        vectors = _units(sum(sums[low + k:high + k] for k in range(reach)))
        cosines = np.einsum("wr,wpr->wp", vectors[window], items.pieces[number]).max(axis=1)
        kept = cosines >= min_cosine
        window, number = window[kept], number[kept]
        text = np.searchsorted(first, low + window, "right") - 1
        start = (low + window - first[text]) * STRIDE
        yield from zip(text.tolist(), number.tolist(), (start - sizes[number]).tolist(),
                       (start + PASSAGE + sizes[number]).tolist(), cosines[kept].tolist())


def _pair_hashes(hashes: np.ndarray) -> np.ndarray:
    return hashes[:-1] * np.uint64(0x9E3779B97F4A7C15) + hashes[1:]


def _item_pairs(items: Items) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sorted hashes of neighbouring words in items shorter than a window, with the item and place of each."""
    found = [(pair, number, place) for number, item in enumerate(items.words) if len(item) < PASSAGE
             for place, pair in enumerate(_pair_hashes(word_hashes([b" ".join(item)])[0]).tolist())]
    found.sort()
    return (np.array([pair for pair, _, _ in found], np.uint64), np.array([number for _, number, _ in found], int),
            np.array([place for _, _, place in found], int))


def _paired(texts: list[bytes | None], items: Items, pairs: tuple[np.ndarray, np.ndarray, np.ndarray]):
    """Where short items may be, as ``_alike`` gives it but without a cosine.

    A copy with a fifth of an item's or its answer's words replaced still has two of them side by side. Half as many
    words as the item has may have been slipped in.
    """
    keys, numbers, offsets = pairs
    if not len(keys):
        return
    hashes, counts = word_hashes(texts)
    found = _pair_hashes(hashes)
    likely = np.zeros(1 << 16, bool)
    likely[keys >> np.uint64(48)] = True
    at = np.flatnonzero(likely[found >> np.uint64(48)])
    low, high = (np.searchsorted(keys, found[at], side) for side in ("left", "right"))
    many = high - low
    entry = np.arange(many.sum()) + np.repeat(low - (np.cumsum(many) - many), many)
    ends = np.cumsum(counts)
    text = np.searchsorted(ends, at, "right")
    start = np.repeat(at - (ends - counts)[text], many) - offsets[entry]
    for text, number, start in sorted(set(zip(np.repeat(text, many).tolist(), numbers[entry].tolist(), start.tolist()))):
        size = len(items.words[number])
        yield text, number, start - size // 2, start + size + size // 2, None


def drop_leaks(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """The documents that hold no benchmark item."""
    its_id = free_name(docs, "_doc_id")
    leaks = find_leaks(docs, benchmark, **options).select(F.col("doc_id").alias(its_id)).distinct()
    return docs.join(leaks, F.col("doc_id").eqNullSafe(F.col(its_id)), "left_anti")
