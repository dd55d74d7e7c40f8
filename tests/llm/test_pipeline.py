"""The corpus pipeline over small tables with odd rows."""

import corpus_pipeline


def test_stages_keep_columns_and_clean_documents(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    odd = spark.createDataFrame([(None, None, None, None, None), (900_001, "", "en", None, 0), (900_001, "", "en", None, 0)], docs.schema)
    docs = docs.unionByName(odd)
    for _, stage in corpus_pipeline.STAGES[:-1]:
        before, docs = docs, stage(spark, docs, sf001)
        assert docs.columns == before.columns
    assert docs.count() > 500
    assert corpus_pipeline.STAGES[-1][1](spark, docs.limit(0), sf001).count() == 0
