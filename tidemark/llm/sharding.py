"""Shards of near-equal size from sampled splitters, with equal texts side by side."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.ranges import sampled_splitters, with_range, with_running_totals
from tidemark.llm.staging import staged


def shard_by_size(
    df: DataFrame, id_col: str, text_col: str, shards: int, range_rows: int = 1_000_000, whole_group: float = 0.002
) -> DataFrame:
    """Deal every row to one of ``shards`` shards whose sizes in bytes are near equal.

    Returns ``id_col``, ``size`` (UTF-8 bytes of the text plus 1), ``text_crc32``,
    ``shard`` and ``slot`` (the row's place in its shard, from 0). Rows are laid
    out by a hash of the text, cut into ranges at splitters sampled by size, and
    ranges that hold far more than their share are divided by text, and by id
    where one text is too large to stay whole.
    Shard borders follow the exact running size, so shards differ by a text or
    by a group of equal texts that takes at most ``whole_group`` of a shard;
    such groups are not split. A null text has size 1. Ids should be unique;
    rows with equal ids are dealt each on their own, in no fixed order.
    """
    text = F.coalesce(text_col, F.lit(""))
    rows = staged(
        df.select(
            F.col(id_col).alias("id"),
            (F.octet_length(text) + F.lit(1)).cast("long").alias("size"),
            F.crc32(text.cast("binary")).alias("text_crc32"),
            F.xxhash64(text).alias("hash"),
        ).withColumn("position", F.col("hash").cast("double")),
        "shard-keys",
    )
    total, n = rows.agg(F.sum("size"), F.count("size")).first()
    total, ranges = total or 0, max(8 * shards, -(-n // range_rows))
    ranged = with_range(rows, "position", sampled_splitters(rows, "position", "size", total, ranges))
    filled = ranged.groupBy("_range").agg(F.count("size").alias("_n"), F.sum("size").alias("_bytes"))
    parts = F.ceil(F.greatest(F.col("_n") * ranges / max(n, 1), F.col("_bytes") * ranges / max(total, 1)) / 2)
    cut = ranged.join(F.broadcast(filled.select("_range", parts.alias("_parts"))), "_range")
    most = total / shards * whole_group
    # At most shards / whole_group texts are that large.
    large = cut.where("_parts > 1").groupBy("hash").agg(F.sum("size").alias("_bytes")).where(F.col("_bytes") > most)
    divided = cut.join(F.broadcast(large.select("hash", F.lit(True).alias("_large"))), "hash", "left").withColumn(
        "_part", F.pmod(F.when(F.col("_large"), F.xxhash64("id")).otherwise(F.xxhash64("hash")), F.col("_parts"))
    )
    order = ["position", "hash", "id"]
    # Written once: both the ranges' totals and the rows' places start from the same division.
    placed = with_running_totals(
        staged(divided.drop("_parts", "_large").withColumn("_one", F.lit(1)), "shard-ranges"),
        ["_range", "_part"], order, {"before": "size", "index": "_one"},
    )
    group = Window.partitionBy("_range", "_part", "hash")
    whole = F.sum("size").over(group) <= most
    at = F.when(whole, F.min("before").over(group)).otherwise(F.col("before"))
    dealt = placed.withColumn("shard", F.least(F.floor(at * shards / max(total, 1)), F.lit(shards - 1)).cast("int"))
    # One row per shard.
    first = F.broadcast(dealt.groupBy("shard").agg(F.min("index").alias("_first")))
    return dealt.join(first, "shard").select(
        F.col("id").alias(id_col), "size", "text_crc32", "shard", (F.col("index") - F.col("_first")).alias("slot")
    )


def sharded_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Deal all documents to eight shards of near-equal bytes."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return shard_by_size(docs, "doc_id", "text", 8).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
