import pytest
from pyspark.sql import functions as F

import corpus_pipeline


@pytest.mark.parametrize("table", ["sf0.001", "odd"])
def test_stages_keep_the_columns_and_only_known_documents(spark, folder, table, tmp_path):
    folder = folder.replace("sf0.001", table)
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for number, (_, stage) in enumerate(corpus_pipeline.STAGES):
        result = stage(spark, docs, folder)
        if number < len(corpus_pipeline.STAGES) - 1:
            assert result.columns == docs.columns
        result.write.parquet(f"{tmp_path}/{number}")
        kept = spark.read.parquet(f"{tmp_path}/{number}")
        assert kept.select("doc_id").subtract(docs.select("doc_id")).count() == 0
        assert kept.count() > 0
        docs = kept


def test_stages_accept_an_empty_table(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet").where(F.lit(False))
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, folder).count() == 0
