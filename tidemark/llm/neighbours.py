"""Nearest neighbours from probed lists with early abandoning of candidates.

Vectors are dealt to lists around centroids and turned by one random rotation,
after which any leading dimensions estimate a whole distance. Inside a list,
distances grow by blocks of dimensions; a candidate whose partial distance is,
by a hypothesis test, too large for the query's current neighbours is given up.
Distances of those that remain are exact and on the original vectors.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.staging import staged

#: Dimensions added at a time, candidates between two updates of the bound, and the test's width.
DIMENSIONS, CANDIDATES, WIDTH = 16, 1024, 2.1


@dataclass(frozen=True)
class ListIndex:
    """Centroids of the lists and the rotation of all vectors."""

    centroids: np.ndarray
    rotation: np.ndarray

    def nearest_lists(self, vectors: np.ndarray, probes: int) -> np.ndarray:
        far = (self.centroids**2).sum(axis=1) - 2 * vectors @ self.centroids.T
        probes = min(probes, len(self.centroids))
        return np.argpartition(far, probes - 1, axis=1)[:, :probes]


def train_index(sample: np.ndarray, lists: int, rounds: int = 8, seed: int = 5) -> ListIndex:
    """Centroids by k-means on ``sample`` and a random rotation."""
    rng = np.random.default_rng(seed)
    centroids = sample[rng.choice(len(sample), min(lists, len(sample)), replace=False)].copy()
    for _ in range(rounds):
        own = ListIndex(centroids, centroids).nearest_lists(sample, 1)[:, 0]
        sums = np.zeros_like(centroids)
        np.add.at(sums, own, sample)
        n = np.bincount(own, minlength=len(centroids))[:, None]
        centroids = np.where(n > 0, sums / np.maximum(n, 1), centroids)
    return ListIndex(centroids, np.linalg.qr(rng.normal(size=(sample.shape[1],) * 2))[0])


def probes_needed(index: ListIndex, sample: np.ndarray, k: int, recall: float, queries: int = 300) -> int:
    """Lists to probe so that a share ``recall`` of the sample's own ``k`` nearest neighbours lie in them."""
    asked = sample[:: max(1, len(sample) // queries)]
    far = (asked**2).sum(axis=1)[:, None] + (sample**2).sum(axis=1) - 2 * asked @ sample.T
    near = np.argsort(far, axis=1)[:, 1 : k + 1]
    order = np.argsort((index.centroids**2).sum(axis=1) - 2 * asked @ index.centroids.T, axis=1)
    turn = np.argsort(order, axis=1)  # when a query comes to each list
    own = index.nearest_lists(sample, 1)[:, 0]
    turns = np.sort(turn[np.arange(len(asked))[:, None], own[near]], axis=None)
    return int(turns[int(np.ceil(recall * len(turns))) - 1]) + 1 if len(turns) else 1


def scan_list(query: np.ndarray, turned: np.ndarray, vectors: np.ndarray, blocks: list[np.ndarray], most: int) -> tuple[np.ndarray, np.ndarray]:
    """Places and exact distances of the ``most`` nearest vectors of a list.

    ``turned`` is the rotated query and ``blocks`` holds the rotated vectors by
    blocks of dimensions.
    """
    places, found, whole, bound = np.empty(0, np.int64), np.empty(0), len(query), np.inf
    for at in range(0, len(vectors), CANDIDATES):
        alive = np.arange(at, min(at + CANDIDATES, len(vectors)))
        partial, seen = np.zeros(len(alive)), 0
        for block in blocks:
            part = turned[seen : seen + block.shape[1]]
            partial += ((block[alive] - part) ** 2).sum(axis=1)
            seen += len(part)
            test = bound if seen == whole else bound * seen / whole * (1 + WIDTH / np.sqrt(seen)) ** 2
            near = partial <= test * (1 + 1e-6) + 1e-12
            alive, partial = alive[near], partial[near]
        exact = ((vectors[alive] - query) ** 2).sum(axis=1)
        places, found = np.concatenate([places, alive]), np.concatenate([found, exact])
        best = np.lexsort((places, found))[:most]
        places, found = places[best], found[best]
        bound = found[-1] if len(found) == most else np.inf
    return places, np.sqrt(found)


def _matrix(column: pa.Array) -> np.ndarray:
    flat = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    values = flat.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return values.reshape(len(flat), -1) if len(flat) else np.empty((0, 1))


def usable(vector: Column) -> Column:
    """Whether a vector has a direction: no null or non-finite component, and one that is not zero."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return vector.isNotNull() & (F.size(vector) > 0) & ~bad & F.exists(vector, lambda x: x != 0)


def nearest_neighbours(
    df: DataFrame,
    id_col: str,
    vector_col: str,
    is_query: Column,
    k: int = 10,
    recall: float = 0.98,
    fit_rows: int = 20_000,
    most_lists: int = 1_024,
    list_rows: int = 20_000,
    query_rows: int = 5_000,
) -> DataFrame:
    """The ``k`` nearest other vectors of every row that ``is_query`` picks.

    Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score`` (Euclidean
    distance in double precision); equal distances rank by id. Every usable
    vector is indexed; centroids are fitted on about ``fit_rows`` of them. A
    query probes as many lists as it takes to reach ``recall`` on the fitting
    rows, measured there against brute force. Equal vectors are
    searched once and keep their ``k + 1`` smallest ids, which is all that a
    result can name. Lists are scanned in parts of about ``list_rows`` vectors
    and ``query_rows`` queries. Ids should be unique; vectors must be of one
    length. Null ids and vectors that are not ``usable`` take no part.
    """
    rows = df.where(F.col(id_col).isNotNull() & usable(F.col(vector_col)))
    rows = rows.select(F.col(id_col).alias("id"), F.col(vector_col).alias("v"), is_query.alias("q"))
    place = F.row_number().over(Window.partitionBy("v").orderBy("id"))
    distinct = staged(
        rows.select("id", "v").withColumn("_n", place).where(F.col("_n") <= k + 1)
        .groupBy("v").agg(F.sort_array(F.collect_list("id")).alias("ids")).withColumn("rep", F.col("ids")[0]),
        "distinct-vectors",
    )
    asked = staged(rows.where("q").select("id", "v").join(distinct.select("v", "rep"), "v").select("id", "rep"), "queries")
    n = distinct.count()
    schema = f"query_id {df.schema[id_col].dataType.simpleString()}, rank int, vec_id {df.schema[id_col].dataType.simpleString()}, score double"
    if not n:
        return df.sparkSession.createDataFrame([], schema)
    drawn = distinct.where(F.pmod(F.xxhash64("rep"), F.lit(1 << 30)) <= int(min(1.0, fit_rows / n) * (1 << 30))).select("v")
    sample = np.array([r.v for r in drawn.limit(2 * fit_rows).collect() or distinct.select("v").limit(fit_rows).collect()])
    index = train_index(sample, min(most_lists, int(np.sqrt(n)) + 1))
    probes = probes_needed(index, sample, k, recall)

    def lists_of(probed: int):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                lists = index.nearest_lists(_matrix(batch.column(1)), probed) if batch.num_rows else np.empty((0, 1), int)
                found = pa.array(lists.tolist(), pa.list_(pa.int32()))
                yield pa.RecordBatch.from_arrays([*batch.columns, found], [*batch.schema.names, "lists"])

        return run

    kind = distinct.schema["rep"].dataType.simpleString()
    fields = f"rep {kind}, v {distinct.schema['v'].dataType.simpleString()}, lists array<int>"
    vectors = distinct.select("rep", "v").mapInArrow(lists_of(1), fields).select("rep", "v", F.col("lists")[0].alias("list"))
    wanted = distinct.join(asked.select("rep").distinct(), "rep", "left_semi").select("rep", "v")
    queries = wanted.mapInArrow(lists_of(probes), fields).select("rep", "v", F.explode("lists").alias("list"))
    vectors, queries = staged(vectors, "listed-vectors"), staged(queries, "listed-queries")

    # One row per list.
    parts = vectors.groupBy("list").agg(F.ceil(F.count("rep") / list_rows).alias("vparts")).join(
        queries.groupBy("list").agg(F.ceil(F.count("rep") / query_rows).alias("qparts")), "list"
    )

    def dealt(side: DataFrame, own: str, other: str) -> DataFrame:
        """Put each row in one part of its own side, next to every part of the other."""
        return side.join(F.broadcast(parts), "list").select(
            "rep", "v", "list",
            F.pmod(F.xxhash64("rep"), F.col(own)).alias(f"{own}_no"),
            F.explode(F.sequence(F.lit(0).cast("long"), F.col(other) - 1)).alias(f"{other}_no"),
        )

    def scan(stored: pa.Table, asking: pa.Table) -> pa.Table:
        stored = stored.sort_by("rep")  # places are then in order of id, which decides between equal distances
        names, originals = stored.column("rep").to_numpy(), _matrix(stored.column("v"))
        turned = originals @ index.rotation
        blocks = [np.ascontiguousarray(turned[:, i : i + DIMENSIONS]) for i in range(0, turned.shape[1], DIMENSIONS)]
        own, near, far = [], [], []
        for name, query in zip(asking.column("rep").to_numpy(), _matrix(asking.column("v")), strict=True):
            places, distances = scan_list(query, query @ index.rotation, originals, blocks, k + 1)
            own.append(np.full(len(places), name))
            near.append(names[places])
            far.append(distances)
        columns = [np.concatenate(x) if x else [] for x in (own, near, far)]
        return pa.table({"query": pa.array(columns[0], pa.int64()), "rep": pa.array(columns[1], pa.int64()), "score": pa.array(columns[2], pa.float64())})

    keys = ["list", "vparts_no", "qparts_no"]
    grouped = dealt(vectors, "vparts", "qparts").groupBy(*keys).cogroup(dealt(queries, "qparts", "vparts").groupBy(*keys))
    found = grouped.applyInArrow(scan, "query long, rep long, score double")
    best = F.row_number().over(Window.partitionBy("query").orderBy("score", "rep"))
    kept = found.withColumn("_n", best).where(F.col("_n") <= k + 1).join(distinct.select("rep", "ids"), "rep")
    answers = (
        kept.select("query", "score", F.explode("ids").alias("vec_id"))
        .withColumn("_n", F.row_number().over(Window.partitionBy("query").orderBy("score", "vec_id"))).where(F.col("_n") <= k + 1)
        .groupBy("query").agg(F.sort_array(F.collect_list(F.struct("score", "vec_id"))).alias("near"))
    )
    others = F.slice(F.filter("near", lambda x: x["vec_id"] != F.col("id")), 1, k)
    ranked = asked.join(answers, asked["rep"] == answers["query"]).select("id", F.posexplode(others).alias("at", "one"))
    return ranked.select(F.col("id").alias("query_id"), (F.col("at") + 1).alias("rank"), "one.vec_id", "one.score")


def embedding_neighbours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The ten nearest embeddings of every hundredth one, among all."""
    rows = spark.read.parquet(f"{sf_dir}/embeddings.parquet")
    return nearest_neighbours(rows, "vec_id", "embedding", F.col("vec_id") % 100 == 0)
