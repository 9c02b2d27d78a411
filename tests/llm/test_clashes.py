"""Operators that return documents keep columns named like their own helpers."""

import pytest
from pyspark.sql import functions as F

from tagrollup.llm import decontamination, language, line_dedup, mixing, resampling, simhash

NAMES = ("_doc_id", "_DROPPED", "_copy", "_drawn_id", "fingerprint", "component_id", "size", "rank", "score", "lang_pred",
         "line_key", "copies", "item_id", "target", "row", "key", "n")


@pytest.mark.parametrize("step", [
    lambda docs: line_dedup.drop_frequent_lines(docs, min_docs=3).drop("n_lines", "n_dropped"),
    lambda docs: mixing.mixed_documents(docs),
    lambda docs: decontamination.drop_leaks(docs, docs.select(F.col("n").alias("item_id"), "text").limit(0)),
    lambda docs: simhash.keep_one_per_group(docs),
    lambda docs: language.drop_unidentified(docs, language.fit(docs)),
    lambda docs: resampling.resampled_documents(docs, docs, percent=100, min_words=0),
], ids=["lines", "mix", "leaks", "simhash", "language", "resampling"])
def test_clashing_columns_are_kept(spark, step):
    docs = spark.createDataFrame([(i, f"the text number {i} is its own\nand so on {i * 7}", "en", "s") for i in range(12)],
                                 "doc_id bigint, text string, lang string, source string")
    docs = docs.withColumns({name: F.lit(7) for name in NAMES})
    found = step(docs)
    assert found.columns == docs.columns
    rows = found.collect()
    assert rows and all(r[name] == 7 for r in rows for name in NAMES)
