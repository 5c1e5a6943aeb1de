import corpus_pipeline
from nacflow.llm import packing


def test_stages_keep_the_columns_and_never_add_rows(spark, root):
    docs = spark.read.parquet(f"{root}/documents.parquet")
    columns, count = docs.dtypes, docs.count()
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, root)
        docs = corpus_pipeline.materialize(docs, "test")
        assert docs.dtypes == columns
        left = docs.count()
        assert 0.5 * count < left <= count
        count = left
    pieces = corpus_pipeline.STAGES[-1][1](spark, docs, root).groupBy("sequence_id").sum("length").collect()
    assert sorted(r[1] for r in pieces)[1:] == [packing.WINDOW_TOKENS] * (len(pieces) - 1)


def test_empty_documents_table(spark, root):
    docs = spark.read.parquet(f"{root}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, root).count() == 0
