"""Text quality without hand-made labels.

Overlapping heuristic labellers vote on every text. Expectation-maximisation
over the counts of their vote patterns estimates how often each labeller fires
on prose and on junk, which gives every pattern a posterior. A linear scorer
over hashed text shapes then learns the posteriors and judges every text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.chunktable import text_slices
from tidemark.llm.grams import hashed_shapes, surface_signals

#: Signal, whether junk has more of it, and the share from which the labeller fires.
LABELLERS = (
    ("upper", True, 0.25),
    ("symbols", True, 0.015),
    ("odd_words", True, 0.12),
    ("repeats", True, 0.15),
    ("runs", True, 0.05),
    ("stops", False, 0.05),
    ("short_words", False, 0.15),
)
SHAPES, BINS, SLICE = 512, 16, 1 << 20


def votes(signals: dict[str, np.ndarray]) -> np.ndarray:
    """One bit per labeller that takes the text for junk."""
    fired = [signals[s] >= at if more else signals[s] < at for s, more, at in LABELLERS]
    return sum(f.astype(np.int64) << i for i, f in enumerate(fired))


def pattern_posteriors(counts: np.ndarray, steps: int = 200, trust: float = 0.01) -> np.ndarray:
    """Probability of junk for each vote pattern, from how many texts have it.

    Texts are prose or one of several kinds of junk, one kind to start from each
    labeller, because junk of one kind sets off some labellers and never others.
    How often each labeller fires on each class is estimated. First guesses
    count as much as a share ``trust`` of all texts: few votes on prose, and at
    least two labellers on any junk. So a single odd vote does not make junk,
    and a corpus without junk is not split in two.
    """
    n = len(LABELLERS)
    fired = (np.arange(len(counts))[:, None] >> np.arange(n)) & 1
    guess = np.vstack([np.full(n, 0.01), np.where(np.eye(n, dtype=bool), 0.95, 0.4)])
    share = np.array([0.9, *[0.1 / n] * n])
    rates, sizes, weight = guess, share, trust * counts.sum() + 1
    for _ in range(steps):
        like = sizes * np.exp(fired @ np.log(rates.T) + (1 - fired) @ np.log(1 - rates.T))
        classes = like / like.sum(axis=1, keepdims=True)
        held = counts[:, None] * classes
        rates = (held.T @ fired + weight * guess) / (held.sum(axis=0)[:, None] + weight)
        sizes = (held.sum(axis=0) + weight * share) / (counts.sum() + weight)
    return 1 - classes[:, 0]


def features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashed shape frequencies and binned signals of each text, and the labellers' votes."""
    signals = surface_signals(texts)
    bins = np.zeros((len(texts), len(signals), BINS), np.float32)
    for i, values in enumerate(signals.values()):
        bins[np.arange(len(texts)), i, np.minimum(np.sqrt(values) * BINS, BINS - 1).astype(int)] = 1
    shapes = np.sqrt(hashed_shapes(texts, SHAPES))
    return np.hstack([shapes, bins.reshape(len(texts), -1), np.ones((len(texts), 1), np.float32)]), votes(signals)


@dataclass(frozen=True)
class QualityModel:
    """Weights of the linear scorer and, for inspection, each vote pattern's probability of junk."""

    weights: np.ndarray
    junk_by_pattern: np.ndarray

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Probability that each text is good; an empty text has nothing to train on and gets 0."""
        logit = np.clip(features(texts)[0] @ self.weights, -30, 30)
        empty = np.array([not t for t in texts.to_pylist()], bool)
        return np.where(empty, 0.0, 1 / (1 + np.exp(logit)))


def _fit(x: np.ndarray, target: np.ndarray, steps: int = 500, rate: float = 0.05, decay: float = 1e-4) -> np.ndarray:
    w = np.zeros(x.shape[1], np.float32)
    m, v = np.zeros_like(w), np.zeros_like(w)
    for step in range(1, steps + 1):
        error = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30))) - target
        grad = error @ x / len(x) + decay * w
        m, v = 0.9 * m + 0.1 * grad, 0.999 * v + 0.001 * grad**2
        w -= rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
    return w


def train_quality(docs: DataFrame, text_col: str = "text", fit_rows: int = 10_000) -> QualityModel:
    """Estimate the labellers on all texts and fit the scorer on about ``fit_rows`` of them.

    The fitting rows are drawn by a hash of the text, so equal texts are drawn
    together or not at all, and counted once. Null and empty texts take no part.
    """
    texts = docs.where(F.length(text_col) > 0).select(F.col(text_col).alias("text"))

    def vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << len(LABELLERS), np.int64)
        for batch in batches:
            for part in text_slices(batch, 0, SLICE):
                total += np.bincount(votes(surface_signals(part.column(0))), minlength=len(total))
        yield pa.RecordBatch.from_pydict({"pattern": np.arange(len(total)), "n": total})

    # A row per vote pattern, whatever the size of the corpus.
    patterns = texts.mapInArrow(vote, "pattern long, n long").groupBy("pattern").agg(F.sum("n").alias("n")).collect()
    counts = np.zeros(1 << len(LABELLERS))
    counts[[r.pattern for r in patterns]] = [r.n for r in patterns]
    junk = pattern_posteriors(counts)
    if not counts.sum():
        return QualityModel(np.zeros(SHAPES + len(LABELLERS) * BINS + 1, np.float32), junk)

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, 0, SLICE):
                x, pattern = features(part.column(0))
                rows = [r.tobytes() for r in x.astype(np.float16)]
                yield pa.RecordBatch.from_pydict({"x": pa.array(rows, pa.binary()), "pattern": pattern})

    share = min(1.0, fit_rows / counts.sum())
    drawn = texts.where(F.pmod(F.xxhash64("text"), F.lit(1 << 30)) < F.lit(int(share * (1 << 30)))).distinct()
    rows = drawn.mapInArrow(describe, "x binary, pattern long").limit(2 * fit_rows).collect()
    if not rows:  # the few texts of a tiny corpus were all passed over
        rows = texts.limit(fit_rows).mapInArrow(describe, "x binary, pattern long").collect()
    x = np.array([np.frombuffer(r.x, np.float16) for r in rows], np.float32)
    return QualityModel(_fit(x, junk[[r.pattern for r in rows]].astype(np.float32)), junk)


def score_quality(df: DataFrame, text_col: str, model: QualityModel, name: str = "quality") -> DataFrame:
    """Add the probability (0 to 1) that each whole text is good. Null and empty texts get 0."""
    shared = df.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            for_arrow = pa.RecordBatch.from_arrays([pa.array(texts, pa.string())], ["text"])
            parts = text_slices(for_arrow, 0, SLICE)
            yield pd.Series(np.concatenate([shared.value.scores(p.column(0)) for p in parts] or [[]]))

    return df.withColumn(name, F.pandas_udf(run, "double")(F.coalesce(text_col, F.lit(""))))


def document_quality(spark: SparkSession, sf_dir: str, least: float = 0.5) -> DataFrame:
    """Score the quality of all documents and say which to keep."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    scored = score_quality(docs, "text", train_quality(docs))
    return scored.select("doc_id", F.col("quality").alias("score"), (F.col("quality") >= least).alias("keep"))
