"""Folding old batches, and consumers before and after it. The rows are made up for the test."""

import pytest
from pyspark.sql import functions as F
from tidemark.sources.landing import  LandingTable

BATCH = "k long, v string, __rowMarker__ int"
BATCHES = [
    [(1, "a", 0), (2, "b", 0), (None, "n", 0)],
    [(1, None, 2), (3, "c", 4), (9, "bad", 3)],
    [(2, "b3", 1), (1, "again", 0)],
    [(3, None, 2), (4, "d", 0)],
]


def landed(spark, folder, batches=BATCHES):
    lt = LandingTable(spark, folder)
    lt.ensure_descriptor(["k"])
    lt.start_generation()
    for n, batch in enumerate(batches, start=1):
        lt.publish(spark.createDataFrame(batch, BATCH).coalesce(1), cursor=f"c{n}")
    return lt


def held(df):
    return sorted(((r["k"], r["v"]) for r in df.collect()), key=str)


def test_sets_keep_order_and_empty_batches(spark, scratch):
    lt = LandingTable(spark, scratch)
    rows = spark.range(2000).select((F.col("id") % 7).alias("k"), F.col("id").alias("pos"), F.lit(1).alias("batch"))
    lt.publish_set(rows.orderBy(F.rand(1)), "batch", cursors={1: "a", 2: "b"}, order_col="pos")
    feed = lt.read_batches()
    assert [r["pos"] for r in feed.orderBy("_batch_seq", "_row_pos").collect()] == list(range(2000))
    assert list(lt.published()) == [1, 2] and lt.read_batch(2).count() == 0
