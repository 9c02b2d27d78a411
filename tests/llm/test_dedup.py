"""Line and SimHash de-duplication against brute force, on made-up rows and the odd sample table."""

from collections import Counter

import numpy as np
import pytest
import xxhash

from tagrollup.llm import line_dedup, simhash
from tagrollup.llm.texts import words

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, line_key string, id int"


def table(spark, texts):
    return spark.createDataFrame([(i, t, "en", "s", 1, "kept", 7) for i, t in enumerate(texts)], SCHEMA)


def lines_left(texts, min_docs, min_chars=1):
    def key(line):
        return line.strip(" \t\n\x0b\x0c\r").encode().lower()

    docs = Counter(k for t in texts for k in {key(line) for line in (t or "").split("\n")})
    return [[line for line in (t or "").split("\n")
             if len(key(line).decode()) < min_chars or docs[key(line)] < min_docs] for t in texts]


def test_frequent_lines_leave_every_document(spark):
    texts = [None, "", "\n", " Shared line\nown 1", "shared LINE\t\nshared line\nown 2\r", "É\ném", "é\nÉ", "own 1",
             "SHARED line", "shared line\n\nlast"] * 2 + ["É"]
    found = line_dedup.drop_frequent_lines(table(spark, texts), min_docs=4)
    assert found.columns == SCHEMA.replace(",", "").split()[::2] + ["n_lines", "n_dropped"]
    rows = {r.doc_id: r for r in found.collect()}
    for i, (text, left) in enumerate(zip(texts, lines_left(texts, 4))):
        assert (rows[i].text or "") == "\n".join(left)
        assert rows[i].n_lines == len((text or "").split("\n"))
        assert rows[i].n_dropped == rows[i].n_lines - len(left)
        assert rows[i].line_key == "kept"


def test_frequent_lines_of_an_empty_table(spark):
    assert line_dedup.drop_frequent_lines(table(spark, [])).count() == 0


def test_runs_compact_and_survive_reopening(spark, scratch):
    index = line_dedup.LineRuns(spark, scratch, min_docs=6, fanout=2)
    for number in range(5):
        keys = [(b"always", 2), (b"once%d" % number, 1)]
        index.add(spark.createDataFrame(keys, line_dedup.KEYS))
    assert [run[:2] for run in index.runs] == [(0, 3), (4, 4)]
    reopened = line_dedup.LineRuns(spark, scratch, min_docs=6, fanout=2)
    assert reopened.runs == index.runs
    assert [bytes(r.line_key) for r in reopened.frequent().collect()] == [b"always"]


def plain_fingerprint(text, shingle):
    found = words((text or "").encode())
    if not found:
        return 0
    parts = [found[i:i + shingle] for i in range(max(1, len(found) - shingle + 1))]
    values = [xxhash.xxh64_intdigest(b" ".join(p), 42) for p in parts]
    return sum(1 << b for b in range(64) if 2 * sum(v >> b & 1 for v in values) > len(values))


def plain_groups(prints, radius):
    group = list(range(len(prints)))
    for i in range(len(prints)):
        for j in range(i):
            if (prints[i] ^ prints[j]).bit_count() <= radius and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    return group


@pytest.mark.parametrize("radius", [1, 2, 3])
def test_links_connect_all_near_fingerprints(spark, radius):
    rng = np.random.default_rng(radius)
    centres = rng.integers(0, 1 << 64, 12, np.uint64)
    prints = {int(c) for c in centres}
    for c in centres:
        for _ in range(20):
            prints.add(int(c) ^ sum({1 << int(b) for b in rng.integers(0, 64, radius + int(rng.integers(0, 2)))}))
    prints = sorted(prints)
    signed = [p - (1 << 64) if p >> 63 else p for p in prints]
    links = simhash.near_links(spark.createDataFrame([(p,) for p in signed], "fingerprint bigint"), radius).collect()
    place = {p: i for i, p in enumerate(signed)}
    group = list(range(len(prints)))
    for a, b in links:
        assert (prints[place[a]] ^ prints[place[b]]).bit_count() <= radius
        low, high = sorted((group[place[a]], group[place[b]]))
        group = [low if g == high else g for g in group]
    assert group == plain_groups(prints, radius)


def test_near_duplicates_of_the_odd_table(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/odd/documents.parquet")
    rows = sorted((r.doc_id, r.text) for r in docs.where("text is not null").select("doc_id", "text").collect())
    rows += [(10**9, None), (10**9 + 1, ""), (10**9 + 2, "two words"), (10**9 + 3, "TWO\twords")]
    got = {r.doc_id: r for r in simhash.near_duplicates(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()}
    prints = [plain_fingerprint(text, 3) for _, text in rows]
    groups = plain_groups(prints, 2)
    for (doc_id, _), value, group in zip(rows, prints, groups):
        assert got[doc_id].fingerprint % (1 << 64) == value
        assert got[doc_id].component_id == rows[group][0]


def test_one_document_of_each_group_stays(spark):
    kept = simhash.keep_one_per_group(table(spark, ["a b c d", "A b c d", None, "", "e f g h"]))
    assert sorted(r.doc_id for r in kept.collect()) == [0, 2, 4]


def test_finished_blocks_are_abandoned():
    class Watched(np.ndarray):
        compared: list = []

        def __getitem__(self, at):
            found = super().__getitem__(at)
            if isinstance(at, tuple):
                self.compared.append(found.shape[1])
            return found

    rng = np.random.default_rng(5)
    members = rng.integers(0, 1 << 63, 64 * 50, np.uint64)
    members[70] = members[3] ^ np.uint64(5)  # one member of the second block is near the one looked for
    bits = list(range(64))
    planes = simhash.planes_of(members, bits)
    near = simhash.near_lanes(planes.view(Watched), bits, int(members[3]), 2)
    found = np.flatnonzero(np.unpackbits(np.asarray(near).view(np.uint8), bitorder="little"))
    assert found.tolist() == [3, 70]
    assert Watched.compared[-1] == 2 and sum(Watched.compared) < 50 * len(bits) / simhash.STRIDE / 2
