"""Ranked full-text search over a length-stratified index.

A document's score for an item sums, over the item's terms, the term's weight times its impact
``1000000000 * tf div (1000 * tf + 20 * m)``. The normaliser ``m`` grows with the document's
length and comes in few values, so the documents of a segment are grouped by equal ``m``. Inside
such a stratum the postings of a term are grouped by ``tf`` and share one impact. The highest
``tf`` of each term bounds what the stratum can give an item. Strata are visited from the highest
bound down, and an item skips those that can't reach its best documents so far.

Every document is indexed, a segment at a time inside its task; only the best of each task
leave it. Items are given to the tasks in blocks of bounded size.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tagrollup.llm.texts import map_texts, portions, word_hashes
from tagrollup.session import checkpointed

#: Bytes of text in an index segment, and scores that are summed at once.
SEGMENT, CELLS = 1 << 24, 1 << 22
#: Terms of all items in a block, repeats between items included.
BLOCK = 1 << 14
#: One document in so many is searched first: its best scores are a floor for the search of all.
FIRST = 100
#: Terms are runs of ASCII letters and digits and of anything beyond ASCII; the rest parts them.
_PARTED = bytes(c if c >= 128 or chr(c).isalnum() else 32 for c in range(256)).lower()
_NO_ID = np.iinfo(np.int64).max


def term_hashes(texts: list[bytes | None]) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of the terms of all texts in a row, and each text's number of terms."""
    return word_hashes([text and text.translate(_PARTED) for text in texts])


class Items:
    """A block of items: the terms they hold, and which item holds which."""

    def __init__(self, terms: list[list[int]]):
        self.n = len(terms)
        held = np.array([t for found in terms for t in found], np.int64).view(np.uint64)
        self.vocabulary, self.term = np.unique(held, return_inverse=True)
        self.item = np.repeat(np.arange(self.n), [len(found) for found in terms])

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Positions of the hashes that are terms of an item, and the terms."""
        at = np.minimum(np.searchsorted(self.vocabulary, hashes), len(self.vocabulary) - 1)
        known = np.flatnonzero(self.vocabulary[at] == hashes)
        return known, at[known]


def _postings(items: Items, texts: list[bytes | None]) -> tuple[np.ndarray, ...]:
    """Length of every text, and (text, term, occurrences) of every term of an item in it."""
    hashes, sizes = term_hashes(texts)
    known, terms = items.find(hashes)
    keys, tf = np.unique(np.repeat(np.arange(len(texts)), sizes)[known] * len(items.vocabulary) + terms, return_counts=True)
    return sizes, *np.divmod(keys, len(items.vocabulary)), tf


def _statistics(docs: DataFrame, items: Items) -> tuple[int, int, np.ndarray]:
    """Documents with a term, terms in all of them, and documents that hold each of the items' terms."""

    def count(pairs):
        held, n, total = np.zeros(len(items.vocabulary), np.int64), 0, 0
        for _, texts in pairs:
            for part in portions(texts, SEGMENT):
                sizes, _, terms, _ = _postings(items, texts[part])
                held += np.bincount(terms, minlength=len(held))
                n, total = n + int((sizes > 0).sum()), total + int(sizes.sum())
        found = np.flatnonzero(held)
        yield {"term": [-1, *found], "n": [n, *held[found]], "total": [total, *[0] * len(found)]}

    counts = map_texts(docs, count, "term bigint, n bigint, total bigint")
    held, n, total = np.zeros(len(items.vocabulary), np.int64), 0, 0
    for row in counts.groupBy("term").agg(F.sum("n").alias("n"), F.sum("total").alias("total")).collect():
        if row.term < 0:
            n, total = row.n, row.total
        else:
            held[row.term] = row.n
    return n, total, held


class Best:
    """The ``k`` highest-scoring documents of each item so far; equal scores by ascending id."""

    def __init__(self, k: int, floor: np.ndarray):
        self.k, self.floor = k, floor.copy()
        self.rows, self.new = np.zeros((3, 0), np.int64), []

    def add(self, item: np.ndarray, score: np.ndarray, doc: np.ndarray) -> None:
        self.new.append(np.stack([item, score, doc]))
        if sum(rows.shape[1] for rows in self.new) > self.k * len(self.floor):
            self.settle()

    def settle(self) -> np.ndarray:
        rows = np.concatenate([self.rows, *self.new], axis=1)
        rows = rows[:, np.lexsort((rows[2], -rows[1], rows[0]))]
        nth = np.arange(rows.shape[1]) - np.searchsorted(rows[0], rows[0])
        self.rows, self.new = rows[:, nth < self.k], []
        last = rows[:, nth == self.k - 1]
        self.floor[last[0]] = np.maximum(self.floor[last[0]], last[1])
        return self.rows


def _visit(items: Items, weights: np.ndarray, best: Best, ids: np.ndarray, m: np.ndarray,
           doc: np.ndarray, term: np.ndarray, tf: np.ndarray) -> None:
    """Index one segment's postings by stratum, term and ``tf``, and search it for all items."""
    order = np.lexsort((tf, term, m[doc]))
    doc, term, tf = doc[order], term[order], tf[order]
    levels, starts = np.unique(m[doc], return_index=True)
    strata = []
    for level, low, high in zip(levels.tolist(), starts, [*starts[1:], len(doc)]):
        tfs, of = np.unique(tf[low:high], return_inverse=True)
        gain = weights[term[low:high]] * (1_000_000_000 * tfs // (1000 * tfs + 20 * level))[of]
        peak = np.zeros(len(weights), np.int64)
        last = np.flatnonzero(np.diff(term[low:high], append=-1))  # a term's highest tf comes last
        peak[term[low:high][last]] = gain[last]
        bound = np.bincount(items.item, peak[items.term], items.n)
        strata.append((bound, low, high, gain))
    for bound, low, high, gain in sorted(strata, key=lambda s: -s[0].max()):
        open_ = (bound > 0) & (bound >= best.floor)
        if not open_.any():
            continue
        asked = open_[items.item]
        terms, item = items.term[asked], items.item[asked]
        firsts = np.flatnonzero(np.diff(item, prepend=-1))
        docs, column = np.unique(doc[low:high], return_inverse=True)
        present, row = np.unique(term[low:high], return_inverse=True)
        place = np.full(len(weights), len(present))
        place[present] = np.arange(len(present))
        step = max(1, CELLS // max(len(terms), len(present)))
        for left in range(0, len(docs), step):
            grid = np.zeros((len(present) + 1, min(step, len(docs) - left)), np.int64)
            here = (column >= left) & (column < left + step)
            grid[row[here], column[here] - left] = gain[here]
            scores = np.add.reduceat(grid[place[terms]], firsts, axis=0)
            hit, at = np.nonzero((scores > 0) & (scores >= best.floor[item[firsts], None]))
            best.add(item[firsts][hit], scores[hit, at], ids[docs[left + at]])


def _search(docs: DataFrame, items: Items, weights: np.ndarray, n: int, total: int, k: int, floor: np.ndarray) -> DataFrame:
    """``(item, doc_id, score)``: the best documents of each task, none below the item's floor."""

    def find(pairs):
        best = Best(k, floor)
        for (ids,), texts in pairs:
            ids = np.array([_NO_ID if i is None else i for i in ids], np.int64)
            for part in portions(texts, SEGMENT):
                sizes, *postings = _postings(items, texts[part])
                m = np.array([50 + 50 * size * n // total for size in sizes.tolist()], np.int64)
                _visit(items, weights, best, ids[part], m, *postings)
        item, score, doc = best.settle()
        yield {"item": item, "doc_id": [None if i == _NO_ID else i for i in doc.tolist()], "score": score}

    found = map_texts(docs, find, "item int, doc_id bigint, score bigint", "doc_id")
    nth = F.row_number().over(Window.partitionBy("item").orderBy(F.desc("score"), F.col("doc_id").asc_nulls_last()))
    return found.withColumn("rank", nth).where(F.col("rank") <= k)


def search(docs: DataFrame, items: DataFrame, k: int = 50) -> DataFrame:
    """The ``k`` best documents of every item: ``(item_id, rank, doc_id, score)``.

    ``docs`` has an integer ``doc_id`` and ``text``, ``items`` ``item_id`` and ``text``; other
    columns are ignored. Null and empty texts have no terms and are never found, and an item
    without a term gets no row. Rows that repeat count and are ranked one by one, in ``docs`` as
    in ``items``. Equal scores are ranked by ascending ``doc_id``, a null one last.
    """

    def terms_of(pairs):
        for (ids,), texts in pairs:
            hashes, sizes = term_hashes(texts)
            yield {"item_id": ids, "terms": [np.unique(h).view(np.int64) for h in np.split(hashes, np.cumsum(sizes)[:-1])]}

    asked = map_texts(items, terms_of, f"item_id {items.schema['item_id'].dataType.simpleString()}, terms array<bigint>", "item_id")
    asked = checkpointed(asked.where(F.size("terms") > 0).withColumn("row", F.monotonically_increasing_id()))
    blocks = math.ceil((asked.agg(F.sum(F.size("terms"))).first()[0] or 0) / BLOCK)
    found = docs.sparkSession.createDataFrame([], f"item_id {asked.schema['item_id'].dataType.simpleString()}, rank int, doc_id bigint, score bigint")
    for block in range(blocks):
        rows = asked.where(F.pmod(F.xxhash64("row"), F.lit(blocks)) == block).orderBy("row").collect()
        if rows:
            found = found.union(_best_of_block(docs, rows, k, asked.schema["item_id"].dataType))
    return found


def _best_of_block(docs: DataFrame, rows: list, k: int, kind) -> DataFrame:
    items = Items([row.terms for row in rows])
    n, total, held = _statistics(docs, items)
    weights = np.array([math.floor(1000 * math.log((2 * n + 2) / (2 * df + 1))) for df in held.tolist()], np.int64)
    first = _search(docs.where(F.pmod(F.xxhash64("doc_id"), F.lit(FIRST)) == 0), items, weights, n, total, k, np.zeros(items.n, np.int64))
    floor = np.zeros(items.n, np.int64)
    for row in first.where(F.col("rank") == k).collect():
        floor[row["item"]] = row.score
    names = docs.sparkSession.createDataFrame([(i, row.item_id) for i, row in enumerate(rows)],
                                              f"item int, item_id {kind.simpleString()}")
    found = _search(docs, items, weights, n, total, k, floor)
    return found.join(F.broadcast(names), "item").select("item_id", "rank", "doc_id", "score")
