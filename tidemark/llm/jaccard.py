"""Near-duplicate texts: Jaccard similarity of word n-grams by MinHash bands.

Every text has a short signature per band; texts with an equal one meet in that
band. All signatures have the same length: the longest with which a pair at the
threshold meets in some band with the wanted recall. Groups of texts that
met are then compared exactly, as products of 0/1 matrices, and only counts and
group labels leave a task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.chunktable import text_slices
from tidemark.llm.components import connected
from tidemark.llm.staging import staged

SLICE = 1 << 20


def prefix_depth(threshold: float, recall: float, trees: int, deepest: int) -> int:
    """The longest prefix with which a pair at ``threshold`` meets in some tree with probability ``recall``."""
    depth = deepest
    while depth > 1 and 1 - (1 - threshold**depth) ** trees < recall:
        depth -= 1
    return depth


def shingles(texts: pa.Array, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct 64-bit hashes of each text's runs of ``words`` words, sorted by text, and their texts' numbers.

    A shorter text has one run, an empty one none.
    """
    lists = pc.utf8_split_whitespace(pc.utf8_trim_whitespace(texts))
    coded = lists.flatten().dictionary_encode()
    word = pd.util.hash_array(coded.dictionary.to_numpy(zero_copy_only=False), categorize=False)[coded.indices.to_numpy()]
    ends = lists.offsets.to_numpy()[1:] - lists.offsets[0].as_py()
    sizes = np.diff(ends, prepend=0)
    blank = np.array(pc.equal(pc.binary_length(pc.utf8_trim_whitespace(texts)), 0))
    end = np.repeat(ends, sizes)
    at, mix, hashes = np.arange(len(word)), np.uint64(0x9E3779B97F4A7C15), np.zeros(len(word), np.uint64)
    for i in range(words):  # places past the end of a short text add nothing
        inside = at + i < end
        hashes = hashes * mix + np.where(inside, word[np.minimum(at + i, len(word) - 1)], np.uint64(0)) if len(word) else hashes
        hashes ^= hashes >> np.uint64(29)
    owner = np.repeat(np.arange(len(texts)), sizes)
    starts = np.repeat(ends - sizes, sizes)
    real = ((at + words <= end) | (at == starts)) & ~np.repeat(blank, sizes)
    hashes, owner = hashes[real], owner[real]
    order = np.lexsort((hashes, owner))
    hashes, owner = hashes[order], owner[order]
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1])
    return hashes[new], owner[new]


def _signatures(df: DataFrame, words: int, trees: int, depth: int) -> DataFrame:
    """Each text's shingle set as two hashes, and its prefix's hash in every tree."""
    factors = np.random.default_rng(3).integers(1, 1 << 63, trees * depth, dtype=np.uint64) | np.uint64(1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, most_bytes=SLICE):
                hashes, owner = shingles(part.column(1), words)
                first = np.flatnonzero(np.diff(owner, prepend=-1))
                prefix = np.zeros((len(first), trees), np.uint64)
                for i, factor in enumerate(factors if len(first) else []):
                    mixed = hashes * factor
                    least = np.minimum.reduceat(mixed ^ (mixed >> np.uint64(32)), first)
                    column = prefix[:, i // depth]
                    column ^= least
                    column *= np.uint64(0xC2B2AE3D27D4EB4F)
                    column += np.uint64(i)
                total = [np.add.reduceat(x, first).view(np.int64) if len(first) else [] for x in (hashes, hashes * hashes ^ hashes >> np.uint64(7))]
                lists = pa.array(list(prefix.view(np.int64)), pa.list_(pa.int64()))
                yield pa.RecordBatch.from_arrays(
                    [part.column(0).take(pa.array(owner[first])), pa.array(total[0], pa.int64()), pa.array(total[1], pa.int64()), lists],
                    ["id", "set1", "set2", "prefixes"],
                )

    return df.mapInArrow(run, "id long, set1 long, set2 long, prefixes array<long>")


def linked(hashes: np.ndarray, owner: np.ndarray, n: int, threshold: float) -> np.ndarray:
    """Which of ``n`` sets reach the threshold with each other, as an n x n table."""
    sizes = np.bincount(owner, minlength=n)
    values, column, seen = np.unique(hashes, return_inverse=True, return_counts=True)
    shared = np.flatnonzero(seen > 1)
    number = np.full(len(values), -1)
    number[shared] = np.arange(len(shared))
    column = number[column]
    order = np.argsort(column, kind="stable")
    column, rows = column[order], owner[order]
    common = np.zeros((n, n), np.float32)
    for at in range(0, len(shared), 2048):
        part = slice(*np.searchsorted(column, [at, at + 2048]))
        table = np.zeros((n, min(2048, len(shared) - at)), np.float32)
        table[rows[part], column[part] - at] = 1
        common += table @ table.T
    return common >= threshold * (sizes[:, None] + sizes - common) * (1 - 1e-6)


def near_duplicates(
    df: DataFrame,
    id_col: str,
    text_col: str,
    threshold: float = 0.8,
    words: int = 5,
    recall: float = 0.999,
    trees: int = 20,
    deepest: int = 8,
    block: int = 500,
) -> DataFrame:
    """Link texts whose sets of ``words``-word runs have a Jaccard similarity of ``threshold`` or more.

    Returns a row per row of ``df``: ``id_col``, ``class_id`` (the smallest id
    reached by links) and ``n_links`` (other rows linked directly, equal texts
    among them). Ids must be unique integers; rows with a null id are left out.
    Null and blank texts have no links. Groups of more than ``block`` texts are
    compared block by block, every pair of blocks in a task of its own.
    """
    docs = df.where(F.col(id_col).isNotNull()).select(F.col(id_col).cast("long").alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
    signed = staged(_signatures(docs, words, trees, prefix_depth(threshold, recall, trees, deepest)), "signatures")
    # Texts with equal sets are one node that stands for all of them.
    same = signed.groupBy("set1", "set2").agg(F.min("id").alias("node"), F.count("id").alias("copies"), F.min_by("prefixes", "id").alias("prefixes"))
    sets = staged(same, "sets")
    met = staged(sets.select("node", F.posexplode("prefixes").alias("tree", "prefix")), "prefixes")
    least = met.groupBy("tree", "prefix").agg(F.min("node").alias("bucket"), F.count("node").alias("_n")).where("_n > 1")
    groups = connected(met.join(least, ["tree", "prefix"]).select("node", "bucket"))

    sized = groups.groupBy("root").agg(F.ceil(F.count("node") / block).alias("blocks"))
    own = F.pmod(F.xxhash64("node"), F.col("blocks"))
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))
    placed = (
        groups.join(sized, "root").join(sets.select("node", "copies"), "node").withColumn("own", own).withColumn("other", other)
        .select("node", "copies", "root", "own", "blocks", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"))
    )
    texts = docs.join(groups.select(F.col("node").alias("id")), "id", "left_semi")
    compared = placed.join(texts, placed["node"] == texts["id"]).drop("id")

    def compare(rows: pa.Table) -> pa.Table:
        node, copies, side = (rows.column(c).to_numpy() for c in ("node", "copies", "own"))
        low, high = rows.column("low")[0].as_py(), rows.column("high")[0].as_py()
        links = linked(*shingles(rows.column("text").combine_chunks(), words), len(node), threshold)
        np.fill_diagonal(links, False)
        root = node.copy()
        while True:  # smallest node over links inside this task
            reached = np.minimum(root, np.where(links, root, np.iinfo(np.int64).max).min(axis=1))
            if (reached == root).all():
                break
            root = reached
        counted = links & (side[:, None] != side) if low != high else links  # pairs inside a block are counted there
        return pa.table({"node": node, "linked": root, "n": counted @ copies, "blocks": rows.column("blocks")})

    found = staged(
        compared.groupBy("root", "low", "high").applyInArrow(compare, "node long, linked long, n long, blocks long"), "links"
    )
    small = found.where("blocks = 1").select("node", F.col("linked").alias("class_id"))
    parts = found.where("blocks > 1").select("node", F.col("linked").alias("bucket"))
    large = connected(parts).withColumnRenamed("root", "class_id")
    counts = found.groupBy("node").agg(F.sum("n").alias("n"))
    of_set = sets.join(small.unionByName(large), "node", "left").join(counts, "node", "left").select(
        "set1", "set2", F.coalesce("class_id", "node").alias("class_id"), (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links")
    )
    of_text = signed.select("id", "set1", "set2").join(of_set, ["set1", "set2"]).drop("set1", "set2")
    everyone = df.where(F.col(id_col).isNotNull()).select(F.col(id_col).alias("_id"))
    return everyone.join(of_text, everyone["_id"] == of_text["id"], "left").select(
        F.col("_id").alias(id_col), F.coalesce("class_id", "_id").alias("class_id"), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links")
    )


def near_duplicate_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Near-duplicate class and number of links of every document."""
    return near_duplicates(spark.read.parquet(f"{sf_dir}/documents.parquet"), "doc_id", "text")
