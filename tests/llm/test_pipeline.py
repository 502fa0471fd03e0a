"""The corpus pipeline on the small data folder."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

import corpus_pipeline


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_stages_keep_columns_and_clean_documents(spark, data_root, folder):
    data = str(data_root / folder)
    docs = spark.read.parquet(f"{data}/documents.parquet")
    first = docs
    for name, stage in corpus_pipeline.STAGES[:-1]:
        out = stage(spark, docs, data).cache()
        assert out.columns == docs.columns, name
        assert 0 < out.count() <= docs.count()
        docs = out
    packed = corpus_pipeline.pack(spark, docs, data)
    assert packed.where("start = 0").count() == docs.count()
    assert packed.selectExpr("octet_length(ids) = 4 * length as whole").where("whole").count() == packed.count()
    assert docs.count() > 0.7 * first.select("text").distinct().count()
    assert docs.where("doc_id is not null").groupBy("doc_id").agg(F.count("*").alias("n")).where("n > 1").count() == 0


def test_one_of_many_copies_stays(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.001/documents.parquet").where("doc_id is not null and text is not null")
    # Made-up texts, each copied often within one source; together they hold a third of the rows.
    texts = ["A walk along the river\nends at the old mill.", "Bread needs flour and water,\nsalt and a warm night."]
    n = docs.count() // 4
    copies = spark.createDataFrame([(10**9 + i, texts[i % 2]) for i in range(n * 2)], "doc_id long, text string")
    more = copies.select(*[
        F.col(c).cast(t) if c in ("doc_id", "text") else F.lit("copies").alias(c) if c == "source" else F.lit(None).cast(t).alias(c)
        for c, t in docs.dtypes
    ])
    kept = corpus_pipeline.drop_near_copies(spark, corpus_pipeline.drop_site_lines(spark, docs.unionByName(more), ""), "")
    assert sorted(r.text for r in kept.where("source = 'copies'").collect()) == sorted(texts)


def test_the_whole_run_packs_documents_once(spark, data_root):
    data = f"{data_root}/sf0.001"
    packed = corpus_pipeline.run(spark, data)
    ids = {r.doc_id for r in spark.read.parquet(f"{data}/documents.parquet").select("doc_id").collect()}
    first = [r.doc_id for r in packed.where("start = 0").collect()]
    assert len(first) == len(set(first)) > 0.7 * len(ids) and set(first) <= ids
    whole = packed.groupBy("doc_id", "doc_tokens").agg(F.sum("length").alias("length"))
    assert whole.where("length != doc_tokens").count() == 0
