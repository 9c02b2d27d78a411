import corpus_pipeline
from tagrollup.llm import decontamination


def test_the_corpus_keeps_clean_documents_and_the_columns(spark, data_root):
    tables = f"{data_root}/sf0.001"
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    corpus = corpus_pipeline.run(spark, tables)
    assert corpus.columns == docs.columns
    kept = corpus.select("doc_id").distinct().count()
    assert docs.count() * 0.7 < kept <= docs.count() and corpus.count() > kept
    benchmark = spark.read.parquet(f"{tables}/benchmark.parquet")
    assert decontamination.find_leaks(corpus, benchmark).count() == 0
