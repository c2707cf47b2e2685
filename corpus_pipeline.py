"""From raw documents to packed training sequences.

Every stage takes all that the one before it kept. Each returns the columns of
``documents``, but the last, which returns the packed pieces.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.jaccard import near_duplicates
from tidemark.llm.packing import pack_documents
from tidemark.llm.quality import score_quality, train_quality
from tidemark.llm.repeats import remove_repeats
from tidemark.llm.staging import staged
from tidemark.llm.tokenizers import tokenizer_file
from tidemark.llm.toxicity import score_toxicity, train_toxicity


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with a toxicity score of 0.3 or more."""
    model = train_toxicity(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return score_toxicity(docs, "text", model, "_toxicity").where("_toxicity < 0.3").drop("_toxicity")


def drop_junk(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are more likely junk than prose, and empty ones."""
    return score_quality(docs, "text", train_quality(docs), "_quality").where("_quality >= 0.5").drop("_quality")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each near-duplicate class."""
    classes = near_duplicates(docs, "doc_id", "text")
    return docs.join(classes.where("doc_id = class_id").select("doc_id"), "doc_id", "left_semi")


def _as_text(kept: str) -> Column:
    """Text of the bytes that are left; a letter that was cut through goes, and with it any U+FFFD of that text."""
    text = F.col(kept).cast("string")
    return F.when(F.is_valid_utf8(text), text).otherwise(F.replace(F.make_valid_utf8(text), F.lit("\ufffd"), F.lit("")))


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages of 50 bytes or more that an earlier document holds; the documents stay."""
    left = remove_repeats(docs, "doc_id", "text").select("doc_id", _as_text("kept").alias("text"))
    whole = docs.drop("text").join(left, "doc_id").withColumn("n_chars", F.char_length("text").cast("long"))
    return whole.select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents into sequences of 4,096 tokens next to similar ones."""
    return pack_documents(docs, "doc_id", "text", tokenizer_file("word_bpe_49k.json"))


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("toxicity", drop_toxic),
    ("quality", drop_junk),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeats),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``, each to the written result of the one before."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
