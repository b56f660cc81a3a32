"""The corpus pipeline: each stage's effect on the next one's input."""

import pytest

import corpus_pipeline
from tests.conftest import data_root


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_stages(spark, folder):
    path = f"{data_root()}/{folder}"
    docs = before = spark.read.parquet(f"{path}/documents.parquet")
    sizes = [docs.count()]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.stored(stage(spark, docs, path), "stage")
        assert docs.schema.names == before.schema.names, name
        assert docs.join(before, "doc_id", "left_anti").count() == 0
        sizes.append(docs.count())
    assert sizes == sorted(sizes, reverse=True) and sizes[-1] > 0.5 * sizes[0] and sizes[2] > sizes[3] > sizes[4]
    pieces = corpus_pipeline.run(spark, path)
    assert {r.doc_id for r in pieces.select("doc_id").distinct().collect()} == {r.doc_id for r in docs.select("doc_id").collect()}
