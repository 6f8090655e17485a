"""The stages one after another."""

import pytest

import corpus_pipeline
from tests.conftest import tables


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_stages_keep_the_columns_and_pass_documents_on(spark, folder):
    docs = spark.read.parquet(f"{tables(folder)}/documents.parquet")
    columns = docs.dtypes
    ids = {r[0] for r in docs.select("doc_id").collect()}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, tables(folder)).cache()
        assert docs.dtypes == columns, name
        left = {r[0] for r in docs.select("doc_id").collect()}
        assert left <= ids
        if name in ("line dedup", "mixing"):
            assert left == ids
        ids = left
    packed = corpus_pipeline.pack(spark, docs, tables(folder))
    assert {r[0] for r in packed.select("doc_id").collect()} == ids
