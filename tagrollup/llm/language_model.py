"""Score texts with a small causal self-attention model over subwords.

The model reads a window of subwords through one layer of masked attention, trained in numpy, and
predicts the class of the next one; the subword within its class follows from its frequency in the
whole corpus. Once a word has begun, it goes on as known words with that beginning do, or
else subword by subword.
Long texts are read in overlapping windows; each subword is scored once, in the window that
shows most of what comes before it.

Attention learns from every training text. After a start on a small sample, Spark's tasks go on
from the same model, each over the windows of its own texts, and their models are averaged. Word
counts of all training texts come from Spark too. Frequent words travel to the tasks; the counts of
the rest are joined, so that a word is scored alike wherever its count is kept.
"""

from __future__ import annotations

import base64
import os
from typing import NamedTuple

import numpy as np
import tiktoken
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagrollup.llm.texts import free_name, low_hash, map_texts, portions, word_hashes
from tagrollup.session import checkpointed, scratch_path

#: How the byte-pair vocabulary splits text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
VOCABULARY = "byte_bpe_multi_50k.tiktoken"
#: Subword ids below this, the last of which marks the start and end of a text.
SUBWORDS = 50_257
END = SUBWORDS - 1
#: Subwords that are read as themselves, the commonest ones; the rest are read by class.
READ_APART = 1920
#: Rounds of averaging in which the windows are learned from.
ROUNDS = 3
#: Classes of subwords, width of the model, subwords in a window, and context that windows share.
CLASSES, WIDTH, WINDOW, SHARED = 128, 24, 32, 8
#: Chance that a word goes on as a frequent word does.
WHOLE = 0.9
#: Key of the end of a text among word hashes.
END_KEY = 0
#: Texts are read in portions of about this many bytes.
PORTION = 1 << 22
#: Texts are scored in smaller portions, since several numbers are held for each of their subwords.
SCORED = 1 << 19


class Subwords:
    """Subword ids of words, by a public byte-pair vocabulary."""

    def __init__(self, ranks: bytes):
        merges = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
        self.encoding = tiktoken.Encoding("subwords", pat_str=SPLIT, mergeable_ranks=merges, special_tokens={})
        self.spaced = np.zeros(SUBWORDS, bool)
        self.spaced[[rank for token, rank in merges.items() if token.startswith(b" ")]] = True

    def __call__(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Subwords of all words in a row, and where each word starts."""
        if not words:
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        plain = [" " + word.decode("utf-8", "replace") for word in words]
        ids = np.array(self.encoding.encode_ordinary("".join(plain)), np.int64)
        starts = np.flatnonzero(self.spaced[ids])
        if len(starts) != len(words):  # an odd blank inside a word has joined its neighbour
            each = self.encoding.encode_ordinary_batch(plain, num_threads=1)
            starts = np.cumsum([0, *map(len, each[:-1])])
            ids = np.concatenate([np.array(found, np.int64) for found in each])
        return ids, starts


def _distinct(texts: list[bytes | None]) -> tuple[list[bytes], np.ndarray, np.ndarray, np.ndarray]:
    """Distinct words of texts, their keys, the place of each text's words among them, and words per text."""
    hashes, counts = word_hashes(texts)
    keys, first, places = np.unique(hashes, return_index=True, return_inverse=True)
    found = b" ".join([text or b"" for text in texts]).lower().split()
    return [found[i] for i in first.tolist()], keys.view(np.int64), places, counts


def count_words(docs: DataFrame) -> DataFrame:
    """``(key, word, n)``: occurrences of each word, and of the end of a text, in all of ``docs``."""

    def each(batches):
        for _, texts in batches:
            for part in portions(texts, PORTION):
                found, keys, places, counts = _distinct(texts[part])
                yield {"key": [END_KEY, *keys.tolist()], "word": [b"", *found],
                       "n": [len(counts), *np.bincount(places, minlength=len(keys)).tolist()]}

    found = map_texts(docs, each, "key bigint, word binary, n bigint")
    return found.groupBy("key").agg(F.first("word").alias("word"), F.sum("n").alias("n"))


def subword_counts(counts: DataFrame, ranks: bytes) -> np.ndarray:
    """How often each subword occurs, and how often it begins a word, in the corpus of ``counts``."""

    def each(batches):
        subwords = Subwords(ranks)
        for (numbers,), found in batches:
            ids, starts = subwords([word for word in found if word])
            weights = np.repeat([n for n, word in zip(numbers, found) if word], np.diff(starts, append=len(ids)))
            total = np.bincount(ids, weights, 2 * SUBWORDS)
            total += np.bincount(ids[starts] + SUBWORDS, weights[starts], 2 * SUBWORDS)
            total[[END, END + SUBWORDS]] = sum(n for n, word in zip(numbers, found) if not word)
            kept = np.flatnonzero(total)
            yield {"id": kept.tolist(), "n": total[kept].astype(np.int64).tolist()}

    rows = (map_texts(counts.withColumnRenamed("word", "text"), each, "id int, n bigint", "n", binary=True)
            .groupBy("id").agg(F.sum("n").alias("n")).toPandas())
    total = np.zeros(2 * SUBWORDS)
    total[rows["id"]] = rows["n"]
    return total.reshape(2, SUBWORDS)


class Attention(NamedTuple):
    """Embeddings of what is read and of places, query, key and value maps, and the output layer."""

    reads: np.ndarray
    places: np.ndarray
    query: np.ndarray
    key: np.ndarray
    value: np.ndarray
    output: np.ndarray
    bias: np.ndarray


FUTURE = np.triu(np.full((WINDOW, WINDOW), -1e9, np.float32), 1)


def _softmax(x: np.ndarray) -> np.ndarray:
    """Softmax along the last axis; changes ``x``. Sums go through the matrix product, which is faster on short rows."""
    x -= x.max()
    np.exp(x, out=x)
    x /= (x @ np.ones(x.shape[-1], np.float32) + np.float32(1e-30))[..., None]
    return x


def attend(model: Attention, reads: np.ndarray) -> tuple[np.ndarray, ...]:
    """Hidden states of windows that are read, and what training needs of how they came about."""
    x = model.reads.take(reads, axis=0)
    x += model.places
    q, k, v = np.split(x @ np.concatenate([model.query, model.key, model.value], axis=1), 3, axis=-1)
    scores = q @ np.ascontiguousarray(k.transpose(0, 2, 1))
    scores *= np.float32(WIDTH ** -0.5)
    scores += FUTURE
    weights = _softmax(scores)
    return x + weights @ v, x, q, k, v, weights


SHAPES = [(READ_APART + CLASSES, WIDTH), (WINDOW, WIDTH), *[(WIDTH, WIDTH)] * 3, (WIDTH, CLASSES), (CLASSES,)]


def _parts(numbers: np.ndarray) -> list[np.ndarray]:
    """The arrays of a model whose numbers stand in a row, without copying them."""
    sizes = [int(np.prod(shape)) for shape in SHAPES]
    return [part.reshape(shape) for part, shape in zip(np.split(numbers, np.cumsum(sizes)[:-1]), SHAPES)]


class Trainer:
    """Fits a model to predict each next class in windows, by Adam, from where ``model`` stands."""

    def __init__(self, model: list[np.ndarray] | None = None):
        rng = np.random.default_rng(11)
        start = model or [rng.normal(0, 0.1, shape) for shape in SHAPES]
        self.numbers = np.concatenate([p.ravel() for p in start]).astype(np.float32)
        self.slopes, self.means, self.squares = (np.zeros_like(self.numbers) for _ in range(3))
        self.model = _parts(self.numbers)
        self.steps = 0

    def step(self, seen: np.ndarray, target: np.ndarray, pace: float) -> None:
        """Learn from windows of what is read and of the classes that follow."""
        now, size = Attention(*self.model), target.size
        h, x, q, k, v, weights = attend(now, seen)
        x, h = x.reshape(size, WIDTH), h.reshape(size, WIDTH)
        slope = _softmax(h @ now.output + now.bias)
        slope[np.arange(size), target.ravel()] -= 1
        slope /= np.float32(size)
        dh = (slope @ now.output.T).reshape(v.shape)
        dscores = dh @ v.transpose(0, 2, 1)
        dscores -= np.einsum("bij,bij->bi", dscores, weights)[..., None]
        dscores *= weights
        dscores *= np.float32(WIDTH ** -0.5)
        dmaps = np.concatenate([dscores @ k, dscores.transpose(0, 2, 1) @ q, weights.transpose(0, 2, 1) @ dh], axis=2).reshape(size, -1)
        dx = dmaps @ np.concatenate([now.query, now.key, now.value], axis=1).T
        dx += dh.reshape(size, WIDTH)
        order = np.argsort(seen.ravel().astype(np.uint16), kind="stable")
        found = seen.ravel()[order]
        first = np.flatnonzero(np.diff(found, prepend=-1))
        slopes = Attention(*_parts(self.slopes))
        slopes.reads[:] = 0
        slopes.reads[found[first]] = np.add.reduceat(dx[order], first)
        slopes.places[:] = dx.reshape(v.shape).sum(axis=0)
        slopes.query[:], slopes.key[:], slopes.value[:] = np.split(x.T @ dmaps, 3, axis=1)
        slopes.output[:], slopes.bias[:] = h.T @ slope, slope.sum(axis=0)
        self._move(pace)

    def _move(self, pace: float) -> None:
        """One step of Adam over all numbers at once."""
        self.steps += 1
        slopes, lift = self.slopes, (1 - 0.99 ** self.steps) ** 0.5
        self.means += np.float32(0.1) * (slopes - self.means)
        slopes *= slopes
        slopes -= self.squares
        slopes *= np.float32(0.01)
        self.squares += slopes
        by = np.sqrt(self.squares)
        by += np.float32(1e-8 * lift)
        np.divide(self.means, by, out=by)
        by *= np.float32(pace * lift / (1 - 0.9 ** self.steps))
        self.numbers -= by


def first_attention(streams: list[np.ndarray], read_of: np.ndarray, class_of: np.ndarray, steps: int = 1000,
                    batch: int = 64, rate: float = 1.5e-2) -> list[np.ndarray]:
    """A first model from random windows of a few texts."""
    rng, trainer = np.random.default_rng(12), Trainer()
    stream = np.concatenate([*streams, np.full(WINDOW + 1, END)])
    for step in range(1, steps + 1 if streams else 1):
        at = rng.integers(0, len(stream) - WINDOW, batch)[:, None] + np.arange(WINDOW + 1)
        trainer.step(read_of[stream[at[:, :-1]]], class_of[stream[at[:, 1:]]], rate * min(1, step / 50) * (1 - step / (steps + 1)))
    return trainer.model


def training_windows(docs: DataFrame, ranks: bytes) -> DataFrame:
    """``(ids)``: windows over the whole of every text, as 16-bit subword ids, many to a row.

    A window begins with the last subword of the one before, or with END, so each subword and each end follows
    something in exactly one window. The last window of a text is filled up with END.
    """

    def cut(batches):
        subwords = Subwords(ranks)
        for _, texts in batches:
            for part in portions(texts, PORTION):
                found, _, places, counts = _distinct(texts[part])
                stream, _, _, begins, _ = _stream(subwords, found, places, counts)
                stream = np.append(END, stream)
                ends = begins[np.cumsum(counts + 1) - 1] + 1
                starts = np.append(0, ends[:-1])
                windows = -(-(ends - starts) // WINDOW)
                number = np.arange(windows.sum()) - np.repeat(np.cumsum(windows) - windows, windows)
                first = np.repeat(starts, windows) + number * WINDOW
                inside = np.minimum(first[:, None] + np.arange(WINDOW + 1), np.repeat(ends, windows)[:, None])
                yield {"ids": [stream[inside].astype(np.uint16).tobytes()]}

    return map_texts(docs, cut, "ids binary")


def improve_attention(windows: DataFrame, model: list[np.ndarray], read_of: np.ndarray, class_of: np.ndarray,
                      batch: int = 32, rate: float = 2e-3) -> list[np.ndarray]:
    """Let every task go on training over its own windows, and average their models by the steps they took.

    A task returns one model, whatever it has read, and Spark adds them up number by number.
    """
    spark = windows.sparkSession
    for turn in range(ROUNDS):
        shared = spark.sparkContext.broadcast((model, read_of, class_of))

        def learn(batches, shared=shared, turn=turn):
            now, read_of, class_of = shared.value
            trainer = Trainer(now)
            for _, rows in batches:
                for row in rows:
                    found = np.frombuffer(row, np.uint16).reshape(-1, WINDOW + 1)[turn::ROUNDS]
                    for low in range(0, len(found), batch):
                        part = found[low:low + batch]
                        trainer.step(read_of[part[:, :-1]], class_of[part[:, 1:]], rate * min(1, (trainer.steps + 1) / 50))
            if trainer.steps:
                yield {"steps": [trainer.steps], "numbers": [trainer.numbers.astype(np.float64) * trainer.steps]}

        found = map_texts(windows.withColumnRenamed("ids", "text"), learn, "steps bigint, numbers array<double>", binary=True)
        summed = (found.select("steps", F.posexplode("numbers")).groupBy("pos")
                  .agg((F.sum("col") / F.sum("steps")).alias("mean")).toPandas().sort_values("pos")["mean"].to_numpy())
        if len(summed):
            model = _parts(summed.astype(np.float32))
        shared.unpersist()
    return model


class LanguageModel(NamedTuple):
    attention: Attention
    #: How each subword is read.
    read_of: np.ndarray
    #: Class of each subword, and the log-probability of the subword within it.
    class_of: np.ndarray
    within: np.ndarray
    #: How often each subword begins a word, and the share of each class that does.
    openings: np.ndarray
    opening_share: np.ndarray
    ranks: bytes
    #: Sorted keys of the frequent words and how often each occurs.
    keys: np.ndarray
    counts: np.ndarray
    #: Words in the training texts, with their ends, and distinct ones among them.
    tokens: int
    types: int


def subword_contexts(windows: DataFrame, class_of: np.ndarray, classes: int) -> np.ndarray:
    """How often each subword (rows) follows each class (columns) in all windows."""

    def each(batches):
        total = np.zeros(SUBWORDS * classes, np.int64)
        for _, rows in batches:
            for row in rows:
                found = np.frombuffer(row, np.uint16).reshape(-1, WINDOW + 1).astype(np.int64)
                total += np.bincount((found[:, 1:] * classes + class_of[found[:, :-1]]).ravel(), minlength=len(total))
        kept = np.flatnonzero(total)
        yield {"place": kept, "n": total[kept]}

    rows = (map_texts(windows.withColumnRenamed("ids", "text"), each, "place int, n bigint", binary=True)
            .groupBy("place").agg(F.sum("n").alias("n")).toPandas())
    context = np.zeros(SUBWORDS * classes)
    context[rows["place"]] = rows["n"]
    return context.reshape(SUBWORDS, classes)


def subword_classes(totals: np.ndarray, windows: DataFrame) -> np.ndarray:
    """A class for each subword: the commonest have their own, the rest go by what they follow.

    The rest are clustered by the common subwords before them in all texts, which tells
    languages and word parts apart.
    """
    common = CLASSES // 2
    order = np.argsort(-totals, kind="stable")
    class_of = np.full(SUBWORDS, common)
    class_of[order[:common]] = np.arange(common)
    class_of[END] = 0
    context = subword_contexts(windows, class_of, common + 1)
    rest = order[common:]
    rest = rest[rest != END]
    shares = np.sqrt((context[rest] + 0.05) / (context[rest].sum(axis=1, keepdims=True) + 0.05 * (common + 1)))
    centres = shares[:CLASSES - common].copy()
    for _ in range(12):
        nearest = (shares @ centres.T).argmax(axis=1)
        for c in range(len(centres)):
            if (nearest == c).any():
                centres[c] = np.average(shares[nearest == c], axis=0, weights=totals[rest][nearest == c] + 0.1)
                centres[c] /= np.linalg.norm(centres[c])
    class_of[rest] = common + nearest
    return class_of


def frequent_words(counts: DataFrame, most: int) -> DataFrame:
    """``(key, n)`` of the commonest words, at most ``most`` of them.

    The cut is a frequency, found from the number of words by order of magnitude, so no task and
    not the driver ranks the vocabulary.
    """
    level = F.floor(F.log2("n") * 64)
    sizes = counts.groupBy(level.alias("level")).count().orderBy(F.desc("level")).collect()
    fitting = np.cumsum([size["count"] for size in sizes]) <= most
    lowest = min((size["level"] for size, fits in zip(sizes, fitting) if fits), default=None)
    return counts.where(level >= lowest if lowest is not None else F.lit(False)).select("key", "n")


def fit(docs: DataFrame, counts: DataFrame, tokenizers: str | None = None, sample: int = 2000,
        frequent: int = 1 << 18) -> LanguageModel:
    """Learn from ``docs``, whose words ``counts`` holds.

    Word and subword frequencies and the classes of subwords cover all of ``docs``, and attention learns
    from every subword of every text. Only the model that this training starts from comes from up to
    ``sample`` documents, picked by a hash of ``doc_id``. Up to ``frequent`` of the commonest words are kept in the
    model, which saves a join for them but changes no score. ``tokenizers`` is the folder of vocabulary
    files, by default ``TOKENIZER_DIR``.
    """
    with open(os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], VOCABULARY), "rb") as file:
        ranks = file.read()
    its_id = free_name(docs, "_doc_id")
    low = docs.select(F.col("doc_id").alias(its_id)).where(low_hash(its_id, sample, docs.count()))
    chosen = low.orderBy(F.xxhash64(its_id), its_id).limit(sample)
    picked = docs.join(F.broadcast(chosen), F.col("doc_id").eqNullSafe(F.col(its_id)), "left_semi")

    def tokens(batches):
        subwords = Subwords(ranks)
        for _, texts in batches:
            yield {"ids": [subwords((text or b"").lower().split())[0].astype(np.int32).tobytes() for text in texts]}

    rows = map_texts(picked, tokens, "ids binary").toPandas()["ids"]
    streams = [np.append(END, np.frombuffer(ids, np.int32)).astype(np.int64) for ids in rows]
    totals, openings = subword_counts(counts, ranks)
    totals += 0.1
    path = scratch_path(docs.sparkSession, "windows")
    training_windows(docs, ranks).write.parquet(path)
    windows = docs.sparkSession.read.parquet(path)
    class_of = subword_classes(totals, windows)
    order = np.argsort(-totals, kind="stable")
    read_of = READ_APART + class_of
    read_of[order[:READ_APART]] = np.arange(READ_APART)
    mass = np.maximum(np.bincount(class_of, totals, CLASSES), 1e-9)
    within = np.log(totals / mass[class_of]).astype(np.float32)
    begins = Subwords(ranks).spaced
    begins[END] = True
    opening_share = (np.bincount(class_of, totals * begins, CLASSES) / mass).astype(np.float32)
    top = frequent_words(counts, frequent).toPandas().sort_values("key")
    size = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    attention = improve_attention(windows, first_attention(streams, read_of, class_of), read_of, class_of)
    return LanguageModel(Attention(*attention), read_of, class_of, within, openings, opening_share, ranks,
                         top["key"].to_numpy(np.int64), top["n"].to_numpy(np.int64), int(size[0]), int(size[1]))


def subword_scores(model: LanguageModel, stream: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Log-probability of each subword of texts in a row, and of a new word beginning there.

    ``sizes`` has the lengths of the texts, ends included.
    """
    classes = model.class_of[stream]
    starts = np.cumsum(sizes) - sizes
    fresh = WINDOW - SHARED
    windows = np.maximum(1, -(-(sizes - SHARED) // fresh))
    text = np.repeat(np.arange(len(sizes)), windows)
    number = np.arange(len(text)) - np.repeat(np.cumsum(windows) - windows, windows)
    scores, opens = np.empty(len(stream)), np.empty(len(stream))
    shown = np.concatenate([model.read_of[[END]], model.read_of[stream[:-1]]])
    shown[starts[1:]] = model.read_of[END]
    sums = np.stack([np.ones(CLASSES, np.float32), model.opening_share], axis=1)
    for low in range(0, len(text), 128):
        part = slice(low, low + 128)
        inside = number[part, None] * fresh + np.arange(WINDOW)
        places = np.minimum(starts[text[part], None] + inside, len(stream) - 1)
        scored = (inside < sizes[text[part], None]) & ((inside % fresh >= SHARED) | (np.arange(WINDOW) >= fresh)
                                                       | (number[part, None] == 0))
        states = attend(model.attention, shown[places])[0][scored]
        logits = states @ model.attention.output
        logits += model.attention.bias - (logits.max() if len(logits) else 0)
        target = places[scored]
        chosen = logits[np.arange(len(target)), classes[target]]
        total, opening = np.log(np.exp(logits, out=logits) @ sums + np.float32(1e-30)).T
        scores[target], opens[target] = chosen - total, opening - total
    return scores + model.within[stream], opens


def base_logs(counts, model: LanguageModel):
    """log10 probability of words by their smoothed frequency alone."""
    return np.log10((counts + 0.1) / (model.tokens + 0.1 * (model.types + 1)))


def score(docs: DataFrame, model: LanguageModel, counts: DataFrame) -> DataFrame:
    """``(doc_id, n_tokens, n_known, base_score, score)`` of every whole text.

    Tokens are words and one end. ``base_score`` sums the log10 of their smoothed frequencies in
    ``counts``, ``score`` is the model's log10 probability of the text. A null text counts as empty.
    """
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast(tuple(model[:1][0]) + tuple(model[1:]))

    def each(batches):
        parts = shared.value
        model = LanguageModel(Attention(*parts[:7]), *parts[7:])
        subwords, row = Subwords(model.ranks), TaskContext.get().partitionId() << 32
        end = int(np.searchsorted(model.keys, END_KEY))
        known_end = end < len(model.keys) and model.keys[end] == END_KEY
        end_count = int(model.counts[end]) if known_end else 0
        for (ids,), texts in batches:
            for part in portions(texts, SCORED):
                found, keys, places, counts = _distinct(texts[part])
                at = np.minimum(np.searchsorted(model.keys, keys), max(0, len(model.keys) - 1))
                frequent = model.keys[at] == keys if len(model.keys) else np.zeros(len(keys), bool)
                n = np.where(frequent, model.counts[at] if len(model.keys) else 0, 0)
                text = np.repeat(np.arange(len(counts)), counts)
                base = np.bincount(text, np.where(frequent, base_logs(n, model), 0)[places], len(counts))
                known = np.bincount(text, frequent[places], len(counts))
                rare = np.flatnonzero(~frequent[places])
                cuts = np.searchsorted(rare, np.cumsum(counts))[:-1]
                scores, spelled, room = _text_scores(model, subwords, found, places, counts, np.where(frequent, n, -1), end_count)
                size = len(counts)
                yield {"row": list(range(row, row + size)), "doc_id": ids[part], "n_tokens": (counts + 1).tolist(),
                       "n_known": (known + known_end).astype(np.int64), "score": scores,
                       "base_score": base + base_logs(end_count, model),
                       "rare": np.split(keys[places[rare]], cuts), "spelled": np.split(spelled[rare], cuts),
                       "room": np.split(room[rare], cuts)}
                row += size

    path = scratch_path(spark, "scores")
    map_texts(docs, each, "row bigint, doc_id bigint, n_tokens bigint, n_known bigint, base_score double, "
                          "score double, rare array<bigint>, spelled array<double>, room array<double>", "doc_id").write.parquet(path)
    scored = spark.read.parquet(path)
    n: Column = F.coalesce("n", F.lit(0))
    # A word spelled out, or gone on with as a whole: the sum of both chances, by their logs.
    whole = F.log(F.lit(WHOLE) * F.col("n") / F.col("w.room"))
    most, least = F.greatest("w.spelled", whole), F.least("w.spelled", whole)
    either = F.when(F.col("n") > 0, most + F.log1p(F.exp(least - most))).otherwise(F.col("w.spelled"))
    rare = (scored.select("row", F.explode(F.arrays_zip("rare", "spelled", "room")).alias("w"))
            .join(counts.select(F.col("key"), "n"), F.col("w.rare") == F.col("key"), "left")
            .groupBy("row").agg(F.sum(F.log10((n + 0.1) / (model.tokens + 0.1 * (model.types + 1)))).alias("rare_base"),
                                F.sum(either / np.log(10).item()).alias("rare_score"), F.count("n").alias("rare_known")))
    return scored.join(rare, "row", "left").select(
        "doc_id", "n_tokens", (F.col("n_known") + F.coalesce("rare_known", F.lit(0))).alias("n_known"),
        (F.col("base_score") + F.coalesce("rare_base", F.lit(0.0))).alias("base_score"),
        (F.col("score") + F.coalesce("rare_score", F.lit(0.0))).alias("score"))


def _stream(subwords: Subwords, found: list[bytes], places: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, ...]:
    """Subwords of texts in a row with an end after each, and their words and ends as ``_text_scores`` needs them."""
    ids, starts = subwords(found)
    lengths = np.diff(starts, append=len(ids))
    # Words and ends in a row: the end of a text is a word with the one subword END.
    ids, starts, lengths = np.append(ids, END), np.append(starts, len(ids)), np.append(lengths, 1)
    row = np.insert(places, np.cumsum(counts), len(found))
    sizes = lengths[row]
    begins = np.cumsum(sizes) - sizes
    return ids[np.arange(int(sizes.sum())) + np.repeat(starts[row] - begins, sizes)], row, sizes, begins, ids[starts]


def _text_scores(model: LanguageModel, subwords: Subwords, found: list[bytes], places: np.ndarray,
                 counts: np.ndarray, n: np.ndarray, ends: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """log10 probability of each text, whose words ``places`` finds among the distinct ones.

    Words with a negative ``n`` count only with how they open. What is missing follows from each word's log-probability
    of being spelled out and from how many words open like it, which are returned too.
    """
    stream, row, sizes, begins, firsts = _stream(subwords, found, places, counts)
    # What follows a word's first subword: how often it completes this word, if that is a known one.
    room = np.maximum(1, model.openings[firsts])
    whole = np.log(WHOLE * np.append(np.maximum(n, 0), ends) / room + 1e-300)
    stops = np.cumsum(counts)
    text_ends = stops + np.arange(len(counts))
    text_starts = text_ends - counts
    scores, opens = subword_scores(model, stream, np.add.reduceat(sizes, text_starts))
    # A word is spelled out when the next one begins; after an end nothing follows.
    closed = np.append(opens[begins[1:]], 0)
    closed[text_ends] = 0
    spelled = np.add.reduceat(scores, begins) - scores[begins] + closed + np.log(1 - WHOLE)
    rest = np.where(np.append(n, 0)[row] < 0, 0, np.logaddexp(spelled, whole[row]))
    total = np.add.reduceat(scores[begins] - opens[begins] + rest, text_starts) / np.log(10)
    words = np.delete(np.arange(len(row)), text_ends)
    return total, spelled[words].astype(float), room[row[words]].astype(float)


def word_counts_of(docs: DataFrame) -> DataFrame:
    """``count_words`` held in the shared folder, since fitting and scoring both read it."""
    return checkpointed(count_words(docs))
