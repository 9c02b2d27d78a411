"""Words, letters and Arrow batches as the text operators read them.

Texts travel to Python as UTF-8 bytes: ``bytes.lower`` changes A-Z only and
``bytes.split`` cuts at space and U+0009 to U+000D, which is what every
operator here means by lower-casing and by a word.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Space and U+0009 to U+000D.
BLANKS = " \t\n\x0b\x0c\r"


def words(text: bytes | None) -> list[bytes]:
    """Lower-cased words of a text; none for null."""
    return text.lower().split() if text else []


#: A random number for each byte, 0 for blanks, and factors for its place in the word.
_VALUES = np.random.default_rng(1).integers(1, 1 << 63, 256, np.uint64)
_VALUES[[ord(c) for c in BLANKS]] = 0
_PLACES = np.random.default_rng(2).integers(0, 1 << 62, 1 << 12, np.uint64) * np.uint64(2) + np.uint64(1)
_CHUNK = 1 << 18


def word_hashes(texts: list[bytes | None]) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of the lower-cased words of all texts in a row, and each text's number of words.

    The same words as ``words`` finds, without a Python object for each: their bytes are
    weighted by value and place and summed over whole arrays.
    """
    joined = b" ".join([text or b"" for text in texts]).lower() + b" "
    hashes, starts, low = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)], 0
    while low < len(joined):
        high = low + _CHUNK
        while high < len(joined) and _VALUES[joined[high - 1]]:  # to the end of a word
            high += 1
        data = np.frombuffer(joined, np.uint8, min(high, len(joined)) - low, low)
        values = _VALUES[data]
        inside = values != 0
        begin = np.flatnonzero(inside & ~np.concatenate([[False], inside[:-1]]))
        if len(begin):
            spans = np.diff(begin, append=len(data))
            places = np.arange(begin[0], len(data)) - np.repeat(begin, spans)
            found = np.add.reduceat(values[begin[0]:] * _PLACES[places & 0xFFF], begin - begin[0])
            found = (found ^ found >> np.uint64(31)) * np.uint64(0x9E3779B97F4A7C15)
            hashes.append(found ^ found >> np.uint64(29))
            starts.append(begin + low)
        low = high
    ends = np.cumsum([len(text or b"") + 1 for text in texts])
    return np.concatenate(hashes), np.diff(np.searchsorted(np.concatenate(starts), ends), prepend=0)


def portions(texts: list[bytes | None], size: int):
    """Slices of a batch with about ``size`` bytes of text each, which bound the memory of array work."""
    start = held = 0
    for i, text in enumerate(texts):
        if held and held + len(text or b"") > size:
            yield slice(start, i)
            start, held = i, 0
        held += len(text or b"")
    if start < len(texts):
        yield slice(start, len(texts))


def free_name(docs: DataFrame, name: str) -> str:
    """``name``, or a longer one if ``docs`` has such a column, in any case."""
    taken = {column.lower() for column in docs.columns}
    while name in taken:
        name += "_"
    return name


def in_sample(doc_id: Column, folds: int, held: int) -> Column:
    """True for documents outside the held-out fold ``crc32(doc_id as text) mod folds = held``."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % folds != held


def low_hash(key: str, most: int, size: Column | int) -> Column:
    """True for rows that may hold one of the ``most`` lowest hashes of ``key`` among ``size`` rows.

    Hashes are evenly spread, so about twice as many rows pass. Ranking only those is little work
    for one task, however many rows there are.
    """
    return (F.xxhash64(key) / F.lit(2.0 ** 64) + 0.5) * size < 2 * most + 100


def pick_of_each(rows: DataFrame, by: str, most: int, key: str = "_doc_id") -> DataFrame:
    """Up to ``most`` rows of each of the few values of ``by``, those with the lowest hashes of ``key``."""
    sizes = rows.groupBy(by).agg(F.count("*").alias("_size"))
    nth = F.row_number().over(Window.partitionBy(by).orderBy(F.xxhash64(key), key))
    return (rows.join(F.broadcast(sizes), by).where(low_hash(key, most, F.col("_size")))
            .withColumn("_nth", nth).where(F.col("_nth") <= most).drop("_size", "_nth"))


class WordIds(dict):
    """Word -> hashed id below ``size``, remembered for up to ``keep`` words."""

    def __init__(self, size: int, keep: int = 400_000):
        super().__init__()
        self.size, self.keep = size, keep

    def __missing__(self, word: bytes) -> int:
        return self.keep_id(word, xxhash.xxh3_64_intdigest(word) % self.size)

    def keep_id(self, word: bytes, found: int) -> int:
        if len(self) >= self.keep:
            self.clear()
        self[word] = found
        return found

    def of(self, found: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, found), np.int64, len(found))


def map_texts(docs: DataFrame, each: Callable[[Iterator[tuple[list, list]]], Iterator[dict]], schema: str,
              *keep: str, binary: bool = False) -> DataFrame:
    """Run ``each`` over a frame's texts in Arrow batches.

    ``each`` gets an iterator of (rows of the kept columns, texts as bytes or None), one pair per
    batch, and yields dicts of column lists that match ``schema``. ``binary`` says that the texts are
    bytes already.
    """
    from pyspark.sql.types import StructType

    columns = docs.select(*keep, (F.col("text") if binary else F.col("text").cast("string").cast("binary")).alias("text"))
    names = StructType.fromDDL(schema).names
    arrow = pa.schema(_arrow_fields(schema))

    def run(batches):
        pairs = (([b.column(i).to_pylist() for i in range(len(keep))], b.column(len(keep)).to_pylist())
                 for b in batches)
        for out in each(pairs):
            yield pa.RecordBatch.from_arrays([pa.array(out[n], arrow.field(n).type) for n in names], schema=arrow)

    return columns.mapInArrow(run, schema)


def _arrow_fields(schema: str) -> list[pa.Field]:
    from pyspark.sql.pandas.types import to_arrow_type
    from pyspark.sql.types import StructType

    return [pa.field(f.name, to_arrow_type(f.dataType)) for f in StructType.fromDDL(schema)]
