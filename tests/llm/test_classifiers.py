"""Held-out accuracy on labelled documents, and the edges of the input."""

from pyspark.sql import functions as F

from tidemark.llm.quality import document_quality, score_quality, train_quality
from tidemark.llm.toxicity import document_toxicity, score_toxicity, train_toxicity


def test_toxicity_of_held_out_documents(spark, data_root):
    labels = spark.read.parquet(f"{data_root}/sf0.1/labels.parquet")
    scored = document_toxicity(spark, f"{data_root}/sf0.1").join(labels, "doc_id").where("held_out")
    found = {r.toxic: r.share for r in scored.groupBy("toxic").agg(F.avg("predicted").alias("share")).collect()}
    assert found[1] > 0.85 and found[0] < 0.08


def test_quality_keeps_prose_and_finds_junk(spark, data_root):
    labels = spark.read.parquet(f"{data_root}/sf0.1/labels.parquet")
    scored = document_quality(spark, f"{data_root}/sf0.1").join(labels, "doc_id")
    kept = {r.quality: r.share for r in scored.groupBy("quality").agg(F.avg(F.col("keep").cast("int")).alias("share")).collect()}
    assert kept[1] > 0.99 and kept[0] < 0.1


def test_null_empty_and_no_rows(spark):
    docs = spark.createDataFrame([(1, None, 1), (2, "", 2), (3, "Some plain words. And more of them.", 3)], "doc_id long, text string, known int")
    labels = spark.createDataFrame([(1, None), (2, 0), (3, 1)], "doc_id long, toxic int")
    for table in (docs, docs.limit(0)):
        toxic = score_toxicity(table, "text", train_toxicity(table, labels))
        good = score_quality(table, "text", train_quality(table))
        assert toxic.columns == [*docs.columns, "score"] and toxic.count() == good.count() == table.count()
        assert all(0 <= r.score <= 1 for r in toxic.collect())
        assert all(r.quality == 0 for r in good.where("doc_id < 3").collect())
