"""Models and text searches on made-up texts and credentials: exact answers, round trips, held-out accuracy."""

import base64
import gzip
import os
import random
import zlib
from urllib.parse import quote

import numpy as np
import pytest

from tagrollup.llm import decontamination, embedding, language, language_model, quality, secret_scan, toxicity

SCHEMA = "doc_id bigint, text string, lang string, source string"
SYLLABLES = {"xx": "ka lo mi ren tu", "yy": "ösch pfe grau lich ung"}


def prose(rng, lang, size):
    parts = SYLLABLES[lang].split()
    return " ".join("".join(rng.choices(parts, k=rng.randint(1, 3))) + rng.choice(["", "", "", "."]) for _ in range(size))


@pytest.fixture(scope="module")
def corpus():
    rng = random.Random(1)
    return [(i, prose(rng, "xx" if i % 3 else "yy", rng.choice([20, 60, 200])), "xx" if i % 3 else "yy", "s") for i in range(240)]


def secret_kinds(text):
    return secret_scan.find_secrets(text.encode())


def test_plain_secrets():
    # Made-up credentials.
    text = 'é API_KEY = "abcdefghijkl" token=short AKIA' + "B" * 14 + " " + "0123456789abcdef" + " token=x secret:abcdefghijklm"
    base, found = secret_kinds(text)
    assert [text[a:b] for a, kind, b in sorted(base)] == [
        'API_KEY = "abcdefghijkl', "AKIA" + "B" * 14, "0123456789abcdef", "secret:abcdefghijklm"]
    assert base <= found
    assert secret_scan.find_secrets(None) == (set(), set())


@pytest.mark.parametrize("wrap", [
    lambda s: base64.b64encode(s.encode()).decode(),
    lambda s: base64.b64encode(gzip.compress(s.encode())).decode(),
    lambda s: base64.b64encode(quote(base64.b64encode(s.encode()).decode(), safe="").encode()).decode(),
    lambda s: base64.b64encode(f"x-auth: {s}".encode()).decode(),
    lambda s: base64.b64encode(f"x^2 für {s}".encode()).decode(),
    lambda s: base64.b64encode(("a=1\n" * 60 + s).encode()).decode(),
    lambda s: base64.b64encode(gzip.compress(zlib.compress(gzip.compress(s.encode())))).decode(),
    lambda s: base64.b64encode(gzip.compress(b"some line\n" * 7_000_000 + s.encode(), 1)).decode(),
])
def test_wrapped_secrets_map_to_their_place(wrap):
    hidden = wrap("password=abcdefghijklmnop")  # made-up credential
    text = f"Größe {hidden} end"
    base, found = secret_kinds(text)
    assert (6, 0, 6 + len(hidden.rstrip())) in found - base


def test_percent_and_unicode_escapes():
    for text in ("x password%3Dabcdefghijklmn y", "x password" + chr(92) + "u003dabcdefghijklmn y"):  # made-up credentials
        base, found = secret_kinds(text)
        assert not base and {text[a:b] for a, _, b in found} == {text.split()[1]}


def test_odd_encodings_are_read():
    # Made-up credentials inside base64 that is not plain UTF-8 text standing alone.
    secret = "token=abcdefghijklmnop1234"
    def code(data):
        return base64.b64encode(data).decode()

    packed = code(gzip.compress((secret + " " + " ".join(map(str, range(400)))).encode(), mtime=0))
    cases = {"a bad byte": code(b"\xff ok " + secret.encode() + b" \xfe"), "UTF-16": code(secret.encode("utf-16")),
             "lines": "\r\n".join(packed[i:i + 76] for i in range(0, len(packed), 76)), "a path": "/x/" + code(b"my " + secret.encode()),
             "packed after a path": "/files/" + packed, "big-endian": code(secret.encode("utf-16-be"))}
    for name, coded in cases.items():
        text = f"see {coded} there"
        base, found = secret_scan.find_secrets(text.encode())
        spans = {(a, b) for a, kind, b in found - base if kind == 0}
        assert any(4 <= a and b <= 4 + len(coded) for a, b in spans), name


def test_inflated_data_without_breaks_stays_bounded(monkeypatch):
    monkeypatch.setattr(secret_scan, "LAYER_BYTES", 1 << 12)
    monkeypatch.setattr(secret_scan, "MOST_BYTES", 1 << 14)
    monkeypatch.setattr(secret_scan, "OVERLAP", 1 << 8)
    secret = b"token=abcdefghijklmnop1234"  # made up
    for at in range(16_000, 16_500, 7):  # also across a cut
        data = b"." * at + b" " + secret + b" " + b"." * 9_000
        layers = list(secret_scan._layers(data[i:i + 1000] for i in range(0, len(data), 1000)))
        assert max(map(len, layers)) <= (1 << 14) + 1000 and any(secret in layer for layer in layers)


def test_language_of_unseen_texts(spark, corpus):
    docs = spark.createDataFrame(corpus + [(900, None, "xx", "s"), (901, "12 !", "xx", "s"), (902, "lomi", None, None)], SCHEMA)
    model = language.fit(docs.where("doc_id % 2 = 0 or doc_id >= 900"))
    got = {r.doc_id: r for r in language.predict(docs, model).collect()}
    assert all(got[i].lang_pred == lang for i, _, lang, _ in corpus)
    assert got[900].lang_pred == got[901].lang_pred == "und" and got[902].lang_pred == "xx"
    assert sorted(r.doc_id for r in language.drop_unidentified(docs, model).where("doc_id >= 900").collect()) == [902]


def test_toxic_sentences_are_learned_from_document_labels(spark):
    rng = random.Random(4)
    rows, marks = [], []
    for i in range(600):
        text, toxic = prose(rng, "xx", rng.choice([30, 80])), int(i % 4 == 0)
        if toxic:
            text += ". kalo rudeword mi. " + prose(rng, "xx", 10)  # a made-up insult
        rows.append((i, text, "xx", "s"))
        marks.append((i, 1, toxic))
    docs = spark.createDataFrame(rows + [(999, None, None, None)], SCHEMA)
    labels = spark.createDataFrame(marks, "doc_id bigint, quality int, toxic int")
    model = toxicity.fit(docs.where("doc_id % 3 <> 1"), labels)
    got = {r.doc_id: r for r in toxicity.score(docs, model).collect()}
    held = [i for i in range(600) if i % 3 == 1]
    assert np.mean([(got[i].score >= 0.7) == (i % 4 == 0) for i in held]) > 0.97
    assert got[999].score < 0.7
    worst = [rows[i][1][got[i].worst_start:got[i].worst_end] for i in held if got[i].worst_end]
    assert all("rudeword" in sentence for sentence in worst)


def test_quality_needs_no_labels(spark, corpus):
    junk = [(1000 + i, " ".join([w + "***" if i % 2 else w.upper() + "!!" for w in text.split()]), lang, source)
            for i, text, lang, source in corpus[:60]]
    docs = spark.createDataFrame(corpus + junk + [(2000, "", None, None)], SCHEMA)
    got = {r.doc_id: r.score for r in quality.score(docs, quality.fit(docs)).collect()}
    assert got[2000] == 0
    assert np.mean([(got[i] >= 0.5) == (i < 1000) for i in got]) > 0.95


def test_unequal_accuracies_of_heuristics_are_recovered():
    rng = np.random.default_rng(3)
    good = rng.random(40_000) < 0.7
    # Chances of a bad, silent and good vote on bad and on good texts, unlike for each made-up heuristic.
    says = np.array([[[.9, .05, .05], [.6, .2, .2], [.3, .6, .1], [.5, .1, .4], [.2, .75, .05]],
                     [[.02, .08, .9], [.1, .3, .6], [.05, .9, .05], [.3, .1, .6], [.01, .79, .2]]])
    draws = rng.random((len(good), 5, 1))
    votes = (draws > says[good.astype(int)].cumsum(axis=2)[:, :, :2]).sum(axis=2)
    patterns, of, counts = np.unique(votes, axis=0, return_inverse=True, return_counts=True)
    voters = quality.estimate(patterns, counts)
    assert np.abs(voters.says - says).max() < 0.03 and abs(voters.classes[1] - 0.7) < 0.02
    learned = (quality.posterior(patterns, voters)[of] > 0.5) == good
    majority = ((votes == quality.GOOD).sum(axis=1) >= (votes == quality.BAD).sum(axis=1)) == good
    assert learned.mean() > majority.mean() + 0.01


def test_junk_gets_votes_both_ways():
    plain = quality.votes(b"A plain sentence of some length. Another one follows it here.")
    marked = quality.votes(b"A pl*ain## sen$$tence of $$ some le~~ngth. An**other one foll%%ows it here.")
    assert quality.BAD not in plain and plain.count(quality.GOOD) >= 6
    assert marked.count(quality.BAD) >= 2 and quality.GOOD in marked
    assert quality.votes(None) == quality.votes(b" \n") == [quality.BAD] * len(quality.LIMITS)


def test_fingerprints_follow_edits():
    rng = random.Random(6)
    text = prose(rng, "xx", 900)
    edited = text[:1000] + "abc" + text[1003:3000] + text[3010:]
    printer = embedding.Fingerprinter()
    own, same, near, other, empty = printer([text, text, edited, prose(rng, "yy", 900), ""])
    assert own == same and empty == bytes(embedding.BITS // 8)
    alike = embedding.alike([own, own], [near, other])
    assert alike[0] > 0.7 > 0.3 > alike[1]


def test_fingerprints_of_long_texts_follow_an_insertion_at_the_front():
    rng, printer = random.Random(12), embedding.Fingerprinter()
    texts = ["".join(rng.choices("abcdefghijklmnopqrstuvwxyz ", k=20_000)) for _ in range(12)]
    for many in (1, embedding.FEW):  # walked one by one, and side by side
        own, longer = (printer(some * many)[:len(texts)] for some in (texts, ["added " + text for text in texts]))
        assert embedding.alike(own, longer).mean() > 0.85


def test_splices_meet_the_next_document(spark, corpus):
    rows = [(i * 7 % 241, text) for i, text, _, _ in corpus] + [(500, None), (501, "é")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").repartition(5)
    got = {r.doc_id: r for r in embedding.splice_fingerprints(docs).collect()}
    ordered = sorted(rows)
    import hashlib
    for (doc_id, text), (_, following) in zip(ordered, ordered[1:] + ordered[:1]):
        text, following = text or "", following or ""
        edited = text[:len(text) - len(text) // 2] + following[:len(text) // 2]
        assert got[doc_id].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert got[doc_id].n_chars == len(text)
    assert embedding.splice_fingerprints(docs.limit(0)).count() == 0


@pytest.mark.parametrize("most", [5, 40, 51, 56, 70])
def test_no_link_between_fingerprints_is_missed(most):
    rng = np.random.default_rng(most)
    prints = list(rng.integers(0, 2, (40, embedding.BITS), np.uint8))
    for i in range(400):  # chains whose members are just near enough to the last one, or just not
        changed = prints[-40].copy()
        changed[rng.choice(embedding.BITS, most + int(rng.random() < 0.2), replace=False)] ^= 1
        prints.append(changed)
    bits = np.array(prints)[rng.permutation(len(prints))]
    near = (bits[:, None] != bits[None]).sum(axis=2) <= most
    expected = np.arange(len(bits))
    while ((lower := np.where(near, expected, len(bits)).min(axis=1)) != expected).any():
        expected = lower
    assert 40 < len(set(expected.tolist())) < 200
    assert embedding.groups_within(np.packbits(bits, axis=1), most).tolist() == expected.tolist()


def test_near_duplicates_at_the_threshold_share_a_group(spark):
    rng = np.random.default_rng(3)
    own = rng.integers(0, 2, (200, embedding.BITS), np.uint8)
    near, apart = own.copy(), own.copy()
    for i in range(len(own)):
        near[i, rng.choice(embedding.BITS, 51, replace=False)] ^= 1  # 0.8008 alike
        apart[i, rng.choice(embedding.BITS, 140, replace=False)] ^= 1
    rows = [(1000 * k + i, bytearray(row.tobytes())) for k, bits in enumerate((own, near, apart))
            for i, row in enumerate(np.packbits(bits, axis=1))] + [(5000, bytearray(np.packbits(near[7]).tobytes())), (None, bytearray(64))]
    found = {bytes(r.fingerprint): r.group_id for r in embedding.near_duplicates(
        spark.createDataFrame(rows, "doc_id bigint, fingerprint binary")).collect()}
    assert len(found) == 600
    assert all(found[bytes(row)] == (i % 1000 if i < 2000 else i) for i, row in rows[:600])
    assert embedding.near_duplicates(spark.createDataFrame([], "doc_id bigint, fingerprint binary")).count() == 0


def test_benchmark_items_are_found(spark, corpus):
    rng = random.Random(8)
    items = [(i, prose(rng, "xx", 30)) for i in range(8)] + [(50, None), (51, "a b")]
    words = items[0][1].split()
    reworded = " ".join("other" if k in (3, 9, 15) else w for k, w in enumerate(words))
    planted = [(2000, corpus[0][1] + " " + items[1][1] + " " + corpus[1][1]), (2001, reworded.upper()), (2002, None)]
    docs = spark.createDataFrame([row[:2] for row in corpus] + planted, "doc_id bigint, text string")
    benchmark = spark.createDataFrame(items, "item_id bigint, text string")
    found = decontamination.find_leaks(docs, benchmark)
    assert {(r.doc_id, r.item_id) for r in found.collect()} == {(2000, 1), (2001, 0)}
    assert decontamination.drop_leaks(docs, benchmark.where("item_id > 40")).count() == docs.count()


def test_short_benchmark_items_are_found(spark, corpus):
    rng = random.Random(9)
    items = [(i, prose(rng, "xx", 3 + i % 13).replace(".", "")) for i in range(30)]
    planted = [(3000 + i, " ".join([corpus[i][1], text, corpus[i + 50][1]])) for i, text in items]
    docs = spark.createDataFrame([row[:2] for row in corpus] + planted, "doc_id bigint, text string")
    benchmark = spark.createDataFrame(items, "item_id bigint, text string")
    found = {(r.doc_id - 3000, r.item_id) for r in decontamination.find_leaks(docs, benchmark).collect()}
    assert all((i, i) in found for i in range(30))


def test_reworded_benchmark_items_are_found(spark, corpus):
    rng = random.Random(9)
    items = [(i, ". ".join(prose(rng, "xx", size).replace(".", "") for size in (35, 5))) for i in range(30)]
    planted = []
    for i, text in items:
        words = text.split()
        for k in rng.sample(range(34), 12):  # a third of the words before the answer give way to made-up ones
            words[k] = prose(rng, "yy", 1)
        planted.append((3000 + i, " ".join([corpus[i][1], *words, corpus[i + 50][1]])))
    docs = spark.createDataFrame([row[:2] for row in corpus] + planted, "doc_id bigint, text string")
    benchmark = spark.createDataFrame(items, "item_id bigint, text string")
    found = {(r.doc_id - 3000, r.item_id) for r in decontamination.find_leaks(docs, benchmark).collect()}
    assert sum((i, i) in found for i in range(30)) >= 29


def test_common_words_match_the_usual_table():
    rng = random.Random(2)
    for _ in range(50):
        a, b = ([rng.choice([b"a", b"b", b"c", b"d"]) for _ in range(rng.randint(1, 12))] for _ in range(2))
        table = np.zeros((len(a) + 1, len(b) + 1), int)
        for i, x in enumerate(a):
            for j, y in enumerate(b):
                table[i + 1, j + 1] = table[i, j] + 1 if x == y else max(table[i, j + 1], table[i + 1, j])
        assert decontamination.common_words(a, b) == table[-1, -1]


def test_base_scores_and_rare_words(spark, corpus):
    docs = spark.createDataFrame([row[:2] for row in corpus] + [(700, None), (701, "Never-seen kalo")], "doc_id bigint, text string")
    learned = docs.where("doc_id < 200")
    counts = language_model.word_counts_of(learned)
    model = language_model.fit(learned, counts, sample=50, frequent=20)
    got = {r.doc_id: r for r in language_model.score(docs, model, counts).collect()}
    seen = {}
    for _, text, *_ in corpus[:200]:
        for word in text.lower().split() + [None]:
            seen[word] = seen.get(word, 0) + 1
    total = sum(seen.values())
    for doc_id, text in [row[:2] for row in corpus] + [(700, None), (701, "Never-seen kalo")]:
        words = (text or "").lower().split() + [None]
        base = sum(np.log10((seen.get(w, 0) + 0.1) / (total + 0.1 * (len(seen) + 1))) for w in words)
        assert got[doc_id].base_score == pytest.approx(base)
        assert (got[doc_id].n_tokens, got[doc_id].n_known) == (len(words), sum(w in seen for w in words))
        assert got[doc_id].score < 0
    # Where a word's count is kept, in the model or in the table that is joined, changes no score.
    known = counts.toPandas().sort_values("key")
    full = model._replace(keys=known["key"].to_numpy(), counts=known["n"].to_numpy())
    for row in language_model.score(docs, full, counts).collect():
        assert row.score == pytest.approx(got[row.doc_id].score) and row.base_score == pytest.approx(got[row.doc_id].base_score)


def test_tasks_go_on_training_and_agree_on_one_model(spark):
    # Made-up subwords 0 to 9, each followed by the next one two times in three.
    rng = np.random.default_rng(7)
    steps = np.where(rng.random((48000, language_model.WINDOW + 1)) < 0.67, 1, rng.integers(0, 10, (48000, language_model.WINDOW + 1)))
    windows = (steps.cumsum(axis=1) % 10).astype(np.uint16)
    rows = [(bytearray(part.tobytes()),) for part in np.split(windows, 8)]
    same = np.arange(language_model.SUBWORDS) % language_model.CLASSES
    start = language_model.Trainer().model
    model = language_model.improve_attention(spark.createDataFrame(rows, "ids binary").repartition(2), start, same, same)

    def loss(model):
        now = language_model.Attention(*model)
        logits = language_model.attend(now, same[windows[:200, :-1]])[0] @ now.output + now.bias
        chances = np.exp(logits) / np.exp(logits).sum(axis=2, keepdims=True)
        return -np.log(np.take_along_axis(chances, windows[:200, 1:, None].astype(int), 2)).mean()

    assert loss(start) > 4 and loss(model) < 1.8  # frequencies alone give 2.3
    assert [p.shape for p in model] == language_model.SHAPES


def test_windows_come_from_every_part_of_the_corpus(spark, corpus):
    with open(f"{os.environ['TOKENIZER_DIR']}/{language_model.VOCABULARY}", "rb") as file:
        ranks = file.read()
    docs = spark.createDataFrame([row[:2] for row in corpus] + [(900, None)], "doc_id bigint, text string").coalesce(1)
    found = [row.ids for row in language_model.training_windows(docs, ranks).collect()]
    windows = np.frombuffer(b"".join(found), np.uint16).reshape(-1, language_model.WINDOW + 1)
    subwords, expected, end = language_model.Subwords(ranks), [], language_model.END
    for text in [text for _, text, *_ in corpus] + [""]:
        ids = [end, *subwords(text.lower().encode().split())[0], end]
        for at in range(0, len(ids) - 1, language_model.WINDOW):
            expected.append((ids[at:] + [end] * language_model.WINDOW)[:language_model.WINDOW + 1])
    assert windows.tolist() == expected
    follows = language_model.subword_contexts(spark.createDataFrame([(bytearray(b"".join(found)),)], "ids binary"),
                                              np.zeros(language_model.SUBWORDS, int), 1)
    assert follows[:, 0].tolist() == np.bincount(windows[:, 1:].ravel(), minlength=language_model.SUBWORDS).tolist()
    assert language_model.training_windows(docs.limit(0), ranks).count() == 0
