"""Document fingerprints by randomised edit embedding.

Random walks that all texts share read each text character by character. At step t the walk
emits the character under it and then moves on or stays, as a random table says for t and that
character. Two texts that agree are read alike, and after an edit their walks soon fall into
step again, so few edits change few emitted characters: edit distance becomes Hamming distance.

A fingerprint samples steps of the walk and keeps one hashed bit of each. Two texts are as alike
as the share of their bits that agree.
"""

from __future__ import annotations

import hashlib
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagrollup.llm.components import connected_components
from tagrollup.llm.texts import map_texts
from tagrollup.session import checkpointed, scratch_path

#: Bits of a fingerprint.
BITS = 512
#: Steps for which moves are drawn at once. The walk itself runs on from block to block.
STEPS = 1024
SEED = 20_240_601
#: Texts walked at once and characters read at once, which bound memory.
ROWS = 1 << 13
PORTION = 1 << 22
#: So few texts walk faster one by one than side by side.
FEW = 24
#: Blocks of moves that are kept from text to text.
KEPT_BLOCKS = 128
#: Fingerprints of a tile at most, and tiles at least. A task compares those of two tiles.
TILE, TILES = 1 << 19, 4
#: Pairs of fingerprints compared at once.
PAIRS = 1 << 18


def walk_moves(block: int) -> np.ndarray:
    """``moves[t, c]``: 1 to step past a character of class c at step t of a block of steps."""
    moves = np.frombuffer(np.random.default_rng((SEED, block)).bytes(STEPS * 256), np.uint8).reshape(STEPS, 256) & 1
    moves[:, 0] = 0  # class 0 is the end of a text
    return moves


def sample_records(length: int) -> list[np.ndarray]:
    """For each fingerprint bit, the steps that are its sample in texts of growing length.

    The sample of a text of n steps is the last record below n. Records thin out
    as the walk goes on, as the minimum of random numbers changes, so texts of about the same
    length share most of their samples and every step is as likely to be sampled.
    """
    rng = np.random.default_rng(SEED + 1)
    draws = rng.random((BITS, 64))
    records = []
    for row in draws:
        steps = [0]
        for u in row:
            following = int((steps[-1] + 1) / max(u, 1e-12)) + 1
            if following >= length:
                break
            steps.append(following)
        records.append(np.array(steps))
    return records


class Fingerprinter:
    """Fingerprints of many texts at once."""

    def __init__(self, longest: int = 1 << 40):
        #: ``bits[k, c]``: bit of a character of class c in sample k.
        self.bits = np.random.default_rng(SEED).integers(0, 2, (BITS, 256), np.uint8)
        self.records = sample_records(longest)
        #: Moves of the first blocks of steps, which most texts share.
        self.moves: dict[int, np.ndarray] = {}

    def samples(self, steps: np.ndarray) -> np.ndarray:
        """Sampled step of each bit (columns) for texts of so many steps (rows)."""
        return np.stack([r[np.searchsorted(r, steps, "left") - 1] for r in self.records], axis=1)

    def walk(self, classes: np.ndarray, at: np.ndarray, steps: np.ndarray, sampled: np.ndarray) -> np.ndarray:
        """Character class under the walk at the ``sampled`` steps of each text.

        Texts start ``at`` their places in ``classes`` and come in falling order of ``steps``, so those
        that still walk in a block of steps are the first ones.
        """
        counts = np.searchsorted(-steps, -np.arange(0, steps[0], STEPS))
        begins = np.cumsum(counts * STEPS) - counts * STEPS
        seen = np.empty(int(counts.sum()) * STEPS, np.uint8)
        for block, (begin, count) in enumerate(zip(begins.tolist(), counts.tolist())):
            moves, now = self.moves.get(block), at[:count]
            if moves is None:
                moves = walk_moves(block)
                if block < KEPT_BLOCKS:
                    self.moves[block] = moves
            under = seen[begin:begin + count * STEPS].reshape(STEPS, count)
            if count > FEW:
                for here, move in zip(under, moves):
                    np.take(classes, now, out=here, mode="clip")
                    now += move.take(here)
                continue
            rows = [move.tobytes() for move in moves]
            for text, start in enumerate(now.tolist()):
                ahead, place, found = classes[start:start + STEPS].tobytes(), 0, bytearray()
                for move in rows:
                    here = ahead[place]
                    found.append(here)
                    place += move[here]
                under[:, text] = found
                now[text] += place
        block = sampled // STEPS
        return seen[begins[block] + sampled % STEPS * counts[block] + np.arange(len(at))[:, None]]

    def __call__(self, texts: list[str]) -> list[bytes]:
        """One fingerprint of ``BITS`` bits a text. An empty text gives all zeros."""
        codes = np.frombuffer("\0".join([*texts, ""]).encode("utf-32-le", "surrogatepass"), np.uint32)
        classes = (codes * np.uint32(0x9E3779B1) >> np.uint32(24)).astype(np.uint8)
        np.maximum(classes, 1, out=classes)
        sizes = np.array([len(text) for text in texts], np.int64)
        ends = np.cumsum(sizes + 1) - 1
        classes[ends] = 0

        steps = np.maximum(2 * sizes, 1)
        order = np.argsort(-steps, kind="stable")
        emitted = np.zeros((len(texts), BITS), np.uint8)
        for low in range(0, len(texts), ROWS):
            part = order[low:low + ROWS]
            emitted[part] = self.walk(classes, (ends - sizes)[part], steps[part], self.samples(steps[part]))
        drawn = self.bits[np.arange(BITS)[None, :], emitted]
        drawn[sizes == 0] = 0
        return [row.tobytes() for row in np.packbits(drawn, axis=1)]


def alike(a: list[bytes], b: list[bytes]) -> np.ndarray:
    """1 for equal fingerprints down to 0 for those that agree no more than by chance."""
    pairs = (np.frombuffer(b"".join(x), np.uint8).reshape(len(x), -1) for x in (a, b))
    return np.maximum(0, 1 - 2 * np.bitwise_count(np.bitwise_xor(*pairs)).sum(axis=1, dtype=np.int64) / BITS)


def _portions(texts: list[str]):
    """Runs of texts of about ``PORTION`` characters."""
    start = size = 0
    for i, text in enumerate(texts):
        if size and size + len(text) > PORTION:
            yield slice(start, i)
            start, size = i, 0
        size += len(text)
    if start < len(texts):
        yield slice(start, len(texts))


def fingerprint_all(printer: Fingerprinter, texts: list[str]) -> list[bytes]:
    return [found for part in _portions(texts) for found in printer(texts[part])]


def fingerprints(docs: DataFrame) -> DataFrame:
    """``(doc_id, n_chars, fingerprint)`` of every whole text; null counts as empty."""

    def each(batches):
        printer = Fingerprinter()
        for (ids,), texts in batches:
            plain = [(text or b"").decode("utf-8", "replace") for text in texts]
            yield {"doc_id": ids, "n_chars": list(map(len, plain)), "fingerprint": fingerprint_all(printer, plain)}

    return map_texts(docs, each, "doc_id bigint, n_chars bigint, fingerprint binary", "doc_id")


PAIR = ("doc_id bigint, n_chars bigint, edited_sha256 string, fingerprint binary, edited_fingerprint binary, "
        "near_edited double, near_next double")


def _edit(printer: Fingerprinter, ids: list[int], texts: list[str], following: list[str]) -> dict:
    edited = [text[:len(text) - len(text) // 2] + after[:len(text) // 2] for text, after in zip(texts, following)]
    own, changed = fingerprint_all(printer, texts), fingerprint_all(printer, edited)
    after = own[1:] + fingerprint_all(printer, following[-1:])
    return {"doc_id": ids, "n_chars": list(map(len, texts)), "fingerprint": own, "edited_fingerprint": changed,
            "edited_sha256": [hashlib.sha256(text.encode("utf-8", "surrogatepass")).hexdigest() for text in edited],
            "near_edited": alike(own, changed), "near_next": alike(own, after)}


def splice_fingerprints(docs: DataFrame) -> DataFrame:
    """Compare each text with a spliced version of itself and with the next text.

    In the order of ``doc_id``, the last half of each text gives way to as much of the start of the
    next one; after the last text comes the first. The result measures on real texts how the
    fingerprint follows edits. Documents are sorted in ranges. Each range settles all its
    documents but the last, and the last ones then meet the first text of the next range. Rows
    equal in ``doc_id`` follow each other in any order.
    """
    spark = docs.sparkSession
    ranges = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    schema = f"{PAIR}, part int, head binary, tail binary"

    def each(batches):
        printer, part = Fingerprinter(), TaskContext.get().partitionId()
        empty = {name: [None] for name in PAIR.replace(",", "").split()[::2]}
        held: list[tuple[int, str]] = []
        for (ids,), texts in batches:
            rows = held + [(i, (text or b"").decode("utf-8", "replace")) for i, text in zip(ids, texts)]
            if not held and rows:
                yield empty | {"part": [part], "head": [rows[0][1].encode("utf-8")], "tail": [None]}
            if len(rows) > 1:
                found = _edit(printer, [i for i, _ in rows[:-1]], [t for _, t in rows[:-1]], [t for _, t in rows[1:]])
                yield found | {"part": [part] * len(rows[1:]), "head": [None] * len(rows[1:]), "tail": [None] * len(rows[1:])}
            held = rows[-1:]
        for doc_id, text in held:
            yield empty | {"doc_id": [doc_id], "part": [part], "head": [None], "tail": [text.encode("utf-8")]}

    path = scratch_path(spark, "splices")
    map_texts(ranges, each, schema, "doc_id").write.parquet(path)
    found = spark.read.parquet(path)
    parts = [row.part for row in found.where("head is not null").select("part").orderBy("part").collect()]
    turn = spark.createDataFrame(list(zip(parts, parts[1:] + parts[:1])), "part int, next int")
    heads = found.where("head is not null").select(F.col("part").alias("next"), "head")
    tails = found.where("tail is not null").select("doc_id", "part", F.col("tail").alias("text"))

    def settle(batches):
        printer = Fingerprinter()
        for (ids, heads), texts in batches:
            for doc_id, head, text in zip(ids, heads, texts):
                yield _edit(printer, [doc_id], [text.decode("utf-8")], [head.decode("utf-8")])

    last = map_texts(tails.join(turn, "part").join(heads, "next"), settle, PAIR, "doc_id", "head")
    return found.where("head is null and tail is null").select(last.columns).union(last)


def _merge(group: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Groups, each named by its smallest member, after ``a`` and ``b`` are linked one to one."""
    while len(a):
        low = np.minimum(group[a], group[b])
        np.minimum.at(group, group[a], low)
        np.minimum.at(group, group[b], low)
        while (group[group] != group).any():
            group = group[group]
        apart = group[a] != group[b]
        a, b = a[apart], b[apart]
    return group


def _runs(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the run of equal rows that each row of sorted columns is in starts and ends."""
    changes = np.flatnonzero(np.any([c[1:] != c[:-1] for c in columns], axis=0)) + 1
    starts, ends = np.append(0, changes), np.append(changes, len(columns[0]))
    return np.repeat(starts, ends - starts), np.repeat(ends, ends - starts)


def _pairs(first: np.ndarray, stop: np.ndarray):
    """Each row with every row from its ``first`` to before its ``stop``, in portions of about ``PAIRS``."""
    counts, low = stop - first, 0
    total = np.cumsum(counts)
    while low < len(counts):
        before = total[low] - counts[low]
        high = max(low + 1, int(np.searchsorted(total, before + PAIRS, "right")))
        part = counts[low:high]
        shift = first[low:high] - (total[low:high] - part - before)
        yield np.repeat(np.arange(low, high), part), np.arange(total[high - 1] - before) + np.repeat(shift, part)
        low = high


def groups_within(prints: np.ndarray, most: int) -> np.ndarray:
    """The smallest row that each row of ``prints`` (bytes) reaches by links of at most ``most`` differing bits.

    Where two fingerprints differ in ``most`` bits, one of their 64-bit words has no more than its share of
    them, which leaves some of its eight bytes alike. So for every word and every two of its bytes, all
    fingerprints that agree there are compared, unless links connect them already. Where ``most`` is so high
    that fewer bytes are sure to agree, fewer are asked for.
    """
    words, group = prints.view(np.uint64), np.arange(len(prints))
    share = most // words.shape[1]

    def link(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        apart = group[a] != group[b]
        a, b = a[apart], b[apart]
        near = np.bitwise_count(words[a] ^ words[b]).sum(axis=1, dtype=np.int64) <= most
        return _merge(group, a[near], b[near])

    for number in range(words.shape[1] if len(prints) else 0):
        word, at = np.ascontiguousarray(words[:, number]), prints[:, 8 * number:8 * number + 8].astype(np.uint16)
        keys = [sum((at[:, byte] << np.uint16(8 * k) for k, byte in enumerate(alike)), np.zeros(len(prints), np.uint16))
                for alike in combinations(range(8), max(0, min(2, 8 - share)))]
        for key in keys:  # most of a large group is near its first member, which spares comparing the rest with each other
            order = np.argsort(key, kind="stable")
            first = order[_runs(key[order])[0]]
            near = np.bitwise_count(word[order] ^ word[first]) <= share
            group = link(order[near], first[near])
        grouped, known = np.argsort(group, kind="stable"), group.copy()
        for key in keys:
            order = grouped[np.argsort(key[grouped], kind="stable")]
            ordered = word[order]
            for a, b in _pairs(_runs(key[order], known[order])[1], _runs(key[order])[1]):
                near = np.bitwise_count(ordered[a] ^ ordered[b]) <= share
                group = link(order[a[near]], order[b[near]])
    return group


def near_duplicates(prints: DataFrame, min_likeness: float = 0.8) -> DataFrame:
    """``(fingerprint, group_id)``: documents whose fingerprints are alike, named by their smallest ``doc_id``.

    No two fingerprints at least ``min_likeness`` alike are missed, and such links chain to groups. The
    distinct fingerprints are dealt into tiles, and a task finds the groups within each two tiles. Its
    memory is bounded by ``TILE``; the number of pairs of tiles grows with the square of the corpus.
    """
    most = int(BITS * (1 - min_likeness) / 2 + 1e-9)
    distinct = checkpointed(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("id")).where("id is not null"))
    tiles = max(TILES, -(-distinct.count() // TILE))
    tile = F.pmod(F.xxhash64("id"), F.lit(tiles)).cast("int")
    pair = F.transform(F.sequence(F.lit(0), F.lit(tiles - 2)), lambda k: (k + (k >= tile).cast("int")).cast("int"))
    dealt = distinct.select("id", "fingerprint", tile.alias("tile"), F.explode(pair).alias("other")).select(
        "id", "fingerprint", F.least("tile", "other").alias("low"), F.greatest("tile", "other").alias("high"))

    def connect(rows: pa.Table) -> pa.Table:
        ids = rows["id"].to_numpy()
        root = ids[groups_within(np.frombuffer(b"".join(rows["fingerprint"].to_pylist()), np.uint8).reshape(len(ids), -1), most)]
        return pa.table({"a": ids[root != ids], "b": root[root != ids]})

    links = dealt.groupBy("low", "high").applyInArrow(connect, "a bigint, b bigint")
    roots = connected_components(links).select(F.col("node").alias("id"), "root")
    return distinct.join(roots, "id", "left").select("fingerprint", F.coalesce("root", "id").alias("group_id"))
