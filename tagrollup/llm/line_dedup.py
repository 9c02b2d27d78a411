"""Removal of lines that recur across documents, with an index that grows by batches.

The index is a folder of runs, each a Parquet table of line keys sorted by key with the number
of documents that hold them. A batch drops the keys that the runs already show to be
frequent (a merge anti-join) and stores the rest as a run of its own. When ``fanout`` runs of a
level have gathered, one run of the next level replaces them.
"""

from __future__ import annotations

import uuid
from functools import reduce

import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tagrollup.llm.texts import free_name, map_texts
from tagrollup.session import scratch_path
from tagrollup.sources.fs import exists, partition_values

KEYS = "line_key binary, n_docs bigint"


def line_keys(docs: DataFrame, min_chars: int = 1) -> DataFrame:
    """``(doc_id, line_no, line_key, is_first)`` of every line whose key has ``min_chars`` code points.

    A key is the 128-bit hash of the line, stripped of blanks and with A-Z lower-cased.
    ``is_first`` marks a key's first line in its document, so that summing it counts documents.
    """

    def each(batches):
        digest = xxhash.xxh3_128_digest
        for (ids,), texts in batches:
            out = {"doc_id": [], "line_no": [], "line_key": [], "is_first": []}
            for doc_id, text in zip(ids, texts):
                seen = set()
                for line_no, line in enumerate((text or b"").split(b"\n")):
                    line = line.strip().lower()
                    if not line or len(line) < 4 * min_chars and len(line.decode("utf-8", "replace")) < min_chars:
                        continue
                    key = digest(line)
                    for name, value in zip(out, (doc_id, line_no, key, key not in seen)):
                        out[name].append(value)
                    seen.add(key)
            yield out

    return map_texts(docs, each, "doc_id bigint, line_no int, line_key binary, is_first boolean", "doc_id")


class LineRuns:
    """The index of line keys in ``path``, for keys found in at least ``min_docs`` documents.

    A run's folder is named by the batches it covers, so a compacted run replaces its parts by
    its name alone, and a run without ``_SUCCESS`` was interrupted and does not count. Nothing
    is ever deleted or overwritten.
    """

    def __init__(self, spark: SparkSession, path: str, min_docs: int = 10, fanout: int = 4):
        self.spark, self.path, self.min_docs, self.fanout = spark, path, min_docs, fanout
        found = [(int(a), int(b), name) for name in partition_values(spark, path, "run")
                 for a, b, _ in [name.split("-")]]
        self.next = max((run[1] + 1 for run in found), default=0)
        done = [run for run in found if exists(spark, f"{path}/run={run[2]}/_SUCCESS")]
        self.runs = sorted(r for r in done if not any(
            o[:2] != r[:2] and o[0] <= r[0] and r[1] <= o[1] for o in done))

    def _read(self, runs: list[tuple[int, int, str]]) -> DataFrame:
        tables = [self.spark.read.schema(KEYS).parquet(f"{self.path}/run={name}") for _, _, name in runs]
        return reduce(DataFrame.union, tables) if tables else self.spark.createDataFrame([], KEYS)

    def _write(self, keys: DataFrame, first: int, last: int) -> tuple[int, int, str]:
        name = f"{first}-{last}-{uuid.uuid4().hex[:8]}"
        keys.sortWithinPartitions("line_key").write.parquet(f"{self.path}/run={name}")
        return first, last, name

    def add(self, batch: DataFrame) -> None:
        """Add a batch of ``(line_key, n_docs)`` from documents that no earlier batch held."""
        if self.runs:
            known = self._read(self.runs).where(F.col("n_docs") >= self.min_docs).select("line_key")
            batch = batch.join(known.hint("merge"), "line_key", "left_anti")
        self.runs.append(self._write(batch, self.next, self.next))
        self.next += 1
        span = 1
        while len(level := [r for r in self.runs if r[1] - r[0] + 1 == span]) >= self.fanout:
            merged = self._read(level).groupBy("line_key").agg(F.sum("n_docs").alias("n_docs"))
            self.runs = sorted([r for r in self.runs if r not in level]
                               + [self._write(merged, level[0][0], level[-1][1])])
            span *= self.fanout

    def frequent(self) -> DataFrame:
        """``line_key`` of the lines found in at least ``min_docs`` documents so far."""
        total = self._read(self.runs).groupBy("line_key").agg(F.sum("n_docs").alias("n_docs"))
        return total.where(F.col("n_docs") >= self.min_docs).select("line_key")


@F.pandas_udf(StringType())
def _without(texts: pd.Series, dropped: pd.Series) -> pd.Series:
    """Texts less the numbered lines; null where the text is null."""
    def kept(text, lines):
        gone = set(lines)
        return "\n".join(line for i, line in enumerate(text.split("\n")) if i not in gone)

    return pd.Series([None if text is None else kept(text, lines) for text, lines in zip(texts, dropped)], dtype=object)


def drop_frequent_lines(docs: DataFrame, min_docs: int = 10, min_chars: int = 1, batches: int = 4) -> DataFrame:
    """Drop every line whose key occurs in at least ``min_docs`` documents, from all documents.

    Returns ``docs`` with ``text`` replaced and the columns ``n_lines`` (before) and ``n_dropped``
    added, in place of columns of that name. A null text is one empty line; it and texts that lose
    nothing come back unchanged.
    ``batches`` is the number of arrivals in which the index takes in the corpus. Rows are
    told apart by ``doc_id``; rows that repeat a ``doc_id`` with another text lose the lines
    dropped from either.
    """
    spark = docs.sparkSession
    scratch = scratch_path(spark, "lines")
    line_keys(docs, min_chars).write.parquet(f"{scratch}/lines")
    lines = spark.read.parquet(f"{scratch}/lines")
    arrival = F.pmod(F.xxhash64("doc_id"), F.lit(batches)).alias("arrival")
    (lines.where("is_first").groupBy(arrival, "line_key").agg(F.count("*").alias("n_docs"))
     .write.partitionBy("arrival").parquet(f"{scratch}/counts"))
    counts = spark.read.schema(f"{KEYS}, arrival bigint").parquet(f"{scratch}/counts")
    index = LineRuns(spark, f"{scratch}/index", min_docs)
    for number in range(batches):
        index.add(counts.where(F.col("arrival") == number).select("line_key", "n_docs"))
    its_id, gone = free_name(docs, "_doc_id"), free_name(docs, "_dropped")
    dropped = (lines.join(index.frequent(), "line_key").groupBy(F.col("doc_id").alias(its_id))
               .agg(F.sort_array(F.collect_set("line_no")).alias(gone)))
    joined = docs.join(dropped, F.col("doc_id").eqNullSafe(F.col(its_id)), "left")
    shorter = _without(F.when(F.col(gone).isNotNull(), F.col("text")), gone)  # only changed texts travel
    n_lines = F.length("text") - F.length(F.replace("text", F.lit("\n"), F.lit(""))) + 1
    return joined.withColumns({
        "n_lines": F.coalesce(n_lines, F.lit(1)).cast("bigint"),
        "n_dropped": F.coalesce(F.size(gone), F.lit(0)).cast("bigint"),
        "text": F.coalesce(shorter, "text"),
    }).drop(its_id, gone)
