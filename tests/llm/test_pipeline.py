"""The corpus pipeline on a small table with columns that clash with names used inside."""

import pytest

corpus_pipeline = pytest.importorskip("corpus_pipeline")

EXTRA = {"quality_score": "q", "_bucket": "b", "_id": "i", "_key": "k", "_rows": "r", "_pass": "p", "node": "n"}


def test_all_stages_keep_clashing_columns(spark, sf_mid, tmp_path):
    from pyspark.sql import functions as F
    for name in ("benchmark", "labels"):
        spark.read.parquet(f"{sf_mid}/{name}.parquet").write.parquet(f"{tmp_path}/{name}.parquet")
    docs = spark.read.parquet(f"{sf_mid}/documents.parquet").withColumns({c: F.lit(v) for c, v in EXTRA.items()})
    docs = docs.unionByName(docs.where("doc_id = 1")) \
        .unionByName(docs.where("doc_id = 2").withColumns({"doc_id": F.lit(None).cast("long"), "text": F.lit(None).cast("string")}))
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    stage, kept = spark.read.parquet(f"{tmp_path}/documents.parquet"), []
    for number, (name, function) in enumerate(corpus_pipeline.STAGES):
        result = function(spark, stage, str(tmp_path))
        assert result.columns[:len(docs.columns)] == docs.columns, name
        result.write.parquet(f"{tmp_path}/stage{number}")
        stage = spark.read.parquet(f"{tmp_path}/stage{number}")
        kept.append(stage.select("doc_id", "text").distinct().count())
        assert [r[:] for r in stage.select(*EXTRA).distinct().collect()] == [tuple(EXTRA.values())], name
    assert kept == sorted(kept, reverse=True) and kept[-1] > 300
    originals = {r.doc_id: r.text for r in docs.collect()}
    assert all(originals[r.doc_id] == r.text for r in stage.collect())
