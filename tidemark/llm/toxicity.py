"""Toxicity scores from confirmed toxic texts and unlabelled ones.

Texts without a toxic label are a mixture, not clean examples. A linear model
over the presence of hashed letter groups is therefore fitted with the
non-negative positive-unlabelled risk: the loss that hidden toxic texts add to
the unlabelled part is estimated from the confirmed ones by the class prior and
taken off, but never below zero. Parts of words carry over to inflected forms
that no example holds.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.chunktable import text_slices
from tidemark.llm.grams import HASH_BITS, present
from tidemark.llm.staging import staged

#: Bytes of text looked at in one go, so that the arrays stay in the processor's cache.
SLICE = 256 << 10


@dataclass(frozen=True)
class ToxicityModel:
    """Weights of the chosen letter groups; ``columns`` gives each hash its weight's number, or -1."""

    columns: np.ndarray
    weights: np.ndarray
    bias: float

    def scores(self, texts: pa.Array) -> np.ndarray:
        text, column = present(texts, self.columns)
        logit = self.bias + np.bincount(text, self.weights[column], len(texts))
        return 1 / (1 + np.exp(-np.clip(logit, -30, 30)))


def fit_positive_unlabelled(
    positive: np.ndarray, unlabelled: np.ndarray, prior: float, steps: int = 600, rate: float = 0.05, decay: float = 1e-3
) -> tuple[np.ndarray, float]:
    """Minimise the non-negative positive-unlabelled logistic risk of a linear model with Adam."""
    x = np.vstack([positive, unlabelled]).astype(np.float32)
    n = len(positive)
    w = np.zeros(x.shape[1] + 1, np.float32)
    m, v = np.zeros_like(w), np.zeros_like(w)
    w[-1] = np.log(prior / (1 - prior))
    for step in range(1, steps + 1):
        z = x @ w[:-1] + w[-1]
        p = 1 / (1 + np.exp(-np.clip(z, -30, 30)))
        loss_if_clean = np.logaddexp(0, z)
        clean_risk = loss_if_clean[n:].mean() - prior * loss_if_clean[:n].mean()
        g = np.empty_like(z)
        if clean_risk >= 0:
            g[:n] = prior * (p[:n] - 1 - p[:n]) / n
            g[n:] = p[n:] / (len(z) - n)
        else:  # the model has begun to fit hidden toxic texts as clean: step back
            g[:n], g[n:] = prior * p[:n] / n, -p[n:] / (len(z) - n)
        grad = np.append(g @ x + decay * w[:-1], g.sum())
        m, v = 0.9 * m + 0.1 * grad, 0.999 * v + 0.001 * grad**2
        w -= rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
    return w[:-1], float(w[-1])


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    toxic_col: str = "toxic",
    allowed: Column | None = None,
    positives: int = 4_000,
    unlabelled: int = 12_000,
    features: int = 1_024,
    least_lift: float = 3.0,
    least_evidence: float = 7.0,
) -> ToxicityModel:
    """Fit a model on toxic rows of ``labels`` and on unlabelled ``docs``.

    At most ``positives`` toxic and ``unlabelled`` other documents are used,
    drawn by a hash of the id from the ids that ``allowed`` (a condition on
    ``id_col``) admits. The class prior is the toxic share of the admitted
    labels. Features are the letter groups most typical of toxic texts: at least
    ``least_lift`` times as frequent there as in all, with a log-likelihood
    ratio of ``least_evidence`` or more. Null ids, texts and labels take no part. Without a toxic example
    the model calls nothing toxic.
    """
    allowed = F.lit(True) if allowed is None else allowed
    admitted = labels.where(allowed & F.col(id_col).isNotNull() & F.col(toxic_col).isNotNull())
    shuffled = F.xxhash64(F.lit(7), id_col)
    share = admitted.agg(F.avg((F.col(toxic_col) == 1).cast("double"))).first()[0] or 0.0
    toxic = admitted.where(F.col(toxic_col) == 1).select(id_col).distinct().orderBy(shuffled).limit(positives)
    others = docs.where(allowed & F.col(id_col).isNotNull()).select(id_col).orderBy(shuffled).limit(unlabelled)
    drawn = toxic.withColumn("known", F.lit(1)).unionByName(others.withColumn("known", F.lit(0)))
    # At most ``positives + unlabelled`` ids are broadcast.
    sample = staged(
        docs.where(F.col(text_col).isNotNull()).select(id_col, F.col(text_col).alias("text"))
        .join(F.broadcast(drawn), id_col).select("known", "text").repartition(4),
        "toxicity-sample",
    )

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        every, seen = np.arange(1 << HASH_BITS), np.zeros((2, 1 << HASH_BITS), np.int64)
        for batch in batches:
            for part in text_slices(batch, most_bytes=SLICE):
                text, column = present(part.column(1), every)
                known = part.column(0).to_numpy()[text]
                for k in (0, 1):
                    seen[k] += np.bincount(column[known == k], minlength=len(every))
        found = np.flatnonzero(seen.any(axis=0))
        yield pa.RecordBatch.from_pydict({"hash": found, "other": seen[0][found], "toxic": seen[1][found]})

    sizes = {r.known: r["count"] for r in sample.groupBy("known").count().collect()}
    columns = np.full(1 << HASH_BITS, -1, np.int16)
    if not sizes.get(1) or not sizes.get(0) or not 0 < share < 1:
        return ToxicityModel(columns, np.zeros(1, np.float32), -30.0 if share < 1 else 30.0)
    # Log-likelihood that a letter group is so much more frequent in toxic texts than in all by more than chance.
    expected = (F.col("toxic") + F.col("other")) * sizes[1] / (sizes[0] + sizes[1])
    evidence = F.col("toxic") * F.ln(F.col("toxic") / expected) - (F.col("toxic") - expected)
    counts = sample.mapInArrow(count, "hash long, other long, toxic long").groupBy("hash").agg(
        F.sum("other").alias("other"), F.sum("toxic").alias("toxic")
    )
    telling = counts.where((F.col("toxic") >= least_lift * expected) & (evidence >= least_evidence))
    best = telling.orderBy(evidence.desc(), "hash").limit(features).collect()
    columns[[r.hash for r in best]] = np.arange(len(best))

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, most_bytes=SLICE):
                table = np.zeros((part.num_rows, len(best)), bool)
                table[present(part.column(1), columns)] = True
                bits = [r.tobytes() for r in np.packbits(table, axis=1)]
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(bits, pa.binary())], ["known", "bits"])

    drawn_rows = sample.mapInArrow(rows, "known int, bits binary").collect()
    tables = [
        np.unpackbits(np.array([np.frombuffer(r.bits, np.uint8) for r in drawn_rows if r.known == k]), axis=1)[:, : len(best)]
        for k in (1, 0)
    ]
    return ToxicityModel(columns, *fit_positive_unlabelled(*tables, prior=share))


def score_toxicity(df: DataFrame, text_col: str, model: ToxicityModel, name: str = "score") -> DataFrame:
    """Add a score from 0 to 1 for every whole text; null counts as empty. Rows and other columns stay."""
    shared = df.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            for_arrow = pa.RecordBatch.from_arrays([pa.nulls(len(texts)), pa.array(texts, pa.string())], ["", "text"])
            yield pd.Series(np.concatenate([shared.value.scores(p.column(1)) for p in text_slices(for_arrow, most_bytes=SLICE)] or [[]]))

    return df.withColumn(name, F.pandas_udf(run, "double")(F.coalesce(text_col, F.lit(""))))


def document_toxicity(spark: SparkSession, sf_dir: str, threshold: float = 0.3) -> DataFrame:
    """Score all documents; a quarter of the ids is held out of the fitting, to measure the scores on."""
    docs, labels = (spark.read.parquet(f"{sf_dir}/{t}.parquet") for t in ("documents", "labels"))
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    model = train_toxicity(docs, labels, allowed=~held_out)
    scored = score_toxicity(docs.select("doc_id", "text"), "text", model)
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted")
    )
