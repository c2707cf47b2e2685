"""SimHash fingerprints and groups of documents whose fingerprints are close.

A fingerprint has 64 bits. Cut into ``RADIUS + p`` parts, two fingerprints that
differ in at most ``RADIUS`` bits agree in at least ``p`` of them, so
they meet in one of the buckets made for every choice of ``p`` parts. In a task,
fingerprints stand in blocks of 64, stored bit by bit: one number holds the same
bit of all 64. A fingerprint is compared with a whole block by adding up
differing bits in counters that are as vertical, and a block is left
once all its distances are too great.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.components import connected
from tidemark.llm.staging import staged

RADIUS = 3
_ALL = np.uint64(0xFFFFFFFFFFFFFFFF)
_LANES = np.arange(64, dtype=np.uint64)


def simhash(text: bytes, shingle: int = 3, seed: int = 42, block: int = 1 << 16) -> int:
    """Bits that more than half of the text's word shingles have set in their XXH64.

    A to Z count as lower case, words end at ASCII white space, and repeated
    shingles count each time. A text of fewer words is one shingle, a text
    without words gives 0.
    """
    words = text.lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    spaces = np.flatnonzero(np.frombuffer(line, np.uint8) == 32)
    width = min(shingle, len(words))
    begins = np.concatenate([[0], spaces + 1])[: len(words) - width + 1].tolist()
    ends = np.append(spaces, len(line))[width - 1 :].tolist()
    digest, ones = xxhash.xxh64_intdigest, np.zeros(64, np.int64)
    for at in range(0, len(begins), block):
        pairs = zip(begins[at : at + block], ends[at : at + block])
        hashes = np.fromiter((digest(line[a:b], seed) for a, b in pairs), "<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(ones * 2 > len(begins), bitorder="little").view("<u8")[0])


def with_simhash(df: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """(``id_col``, ``fingerprint`` bigint) of every whole text; a null text counts as empty."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.fromiter((simhash(t.as_py()) for t in batch.column(1)), np.uint64, batch.num_rows)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found.view(np.int64))], ["id", "fingerprint"])

    rows = df.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).cast("binary").alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(run, f"id {kind}, fingerprint bigint").withColumnRenamed("id", id_col)


def bit_planes(prints: np.ndarray) -> np.ndarray:
    """Fingerprints in blocks of 64, turned: row ``b`` holds bit ``b`` of every block's fingerprints."""
    bits = np.unpackbits(prints.view(np.uint8).reshape(-1, 64, 8), axis=2, bitorder="little")
    turned = np.packbits(bits.transpose(2, 0, 1), axis=2, bitorder="little")
    return np.ascontiguousarray(turned).view("<u8")[:, :, 0]


def near_lanes(planes: np.ndarray, lane: int, own: np.ndarray, other: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Compare the fingerprint ``lane`` of the blocks ``own`` with all 64 of the blocks ``other``.

    Returns the positions in ``own`` that have a near one, and a number for each whose bits tell which.
    """
    at = np.arange(len(own))
    ones, twos, over = (np.zeros(len(own), np.uint64) for _ in range(3))
    for b in range(64):
        bit = (planes[b, own[at]] >> np.uint64(lane)) & np.uint64(1)
        differs = planes[b, other[at]] ^ (np.uint64(0) - bit)
        carry = ones & differs
        ones ^= differs
        over |= twos & carry
        twos ^= carry
        if b % 8 == 7:
            open_ = over != _ALL
            if not open_.all():
                at, ones, twos, over = at[open_], ones[open_], twos[open_], over[open_]
            if not len(at):
                break
    return at, ~over


def join_labels(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Give linked rows one label, the smallest row of their group; ``labels`` changes in place."""
    while True:
        x, y = labels[a], labels[b]
        apart = x != y
        if not apart.any():
            return
        a, b, x, y = a[apart], b[apart], x[apart], y[apart]
        np.minimum.at(labels, np.maximum(x, y), np.minimum(x, y))
        while (further := labels[labels]).tobytes() != labels.tobytes():
            labels[:] = further


def near_groups(prints: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The group of every fingerprint: the smallest row that it reaches by near ones.

    Rows are in buckets of the given sizes. All pairs in a bucket are compared;
    small buckets share blocks, so that some pairs of different buckets are too.
    """
    wide = -(-sizes // 64)
    # Buckets of up to 64 rows follow each other without gaps; a greater one starts a block.
    order = np.argsort(sizes <= 64, kind="stable")
    begins = np.cumsum(sizes) - sizes
    rows, firsts, spans, filled = [], [], [], 0
    for k in order[: int((sizes > 64).sum())]:
        rows.append(np.pad(np.arange(begins[k], begins[k] + sizes[k]), (0, int(wide[k] * 64 - sizes[k])), constant_values=-1))
        firsts.append(filled)
        spans.append(int(wide[k]))
        filled += int(wide[k])
    small, lane = [], 0
    for k in order[int((sizes > 64).sum()) :]:
        if lane + sizes[k] > 64:
            small.append(np.full(64 - lane, -1))
            lane = 0
        small.append(np.arange(begins[k], begins[k] + sizes[k]))
        lane += int(sizes[k])
    tail = np.concatenate(small) if small else np.empty(0, np.int64)
    tail = np.pad(tail, (0, -len(tail) % 64), constant_values=-1)
    at = np.concatenate([*rows, tail]).astype(np.int64)
    planes = bit_planes(np.where(at >= 0, prints[at], 0).astype("<u8"))
    blocks = np.arange(filled, len(at) // 64)
    pairs = [np.stack([blocks, blocks])] + [first + np.stack(np.triu_indices(span)) for first, span in zip(firsts, spans, strict=True)]
    labels = np.arange(len(prints))
    for pair in pairs:
        for lane in range(64):
            used = at[pair[0] * 64 + lane] >= 0
            own, other = pair[0][used], pair[1][used]
            hit, near = near_lanes(planes, lane, own, other)
            k, j = np.nonzero((near[:, None] >> _LANES) & np.uint64(1))
            a, b = at[own[hit[k]] * 64 + lane], at[other[hit[k]] * 64 + j]
            real = (b >= 0) & (a != b)
            join_labels(labels, a[real], b[real])
    return labels


def _with_buckets(distinct: DataFrame, most: int) -> DataFrame:
    """Every fingerprint in all its buckets; one of more than ``most`` rows becomes one for each pair of its parts."""
    n = distinct.count()
    same = 1
    while n >> (64 * same // (RADIUS + same)) > 64 and same < 5:
        same += 1
    parts = RADIUS + same
    edges = [64 * i // parts for i in range(parts + 1)]
    bits = [((1 << b) - 1) ^ ((1 << a) - 1) for a, b in zip(edges, edges[1:])]
    masks = [sum(chosen) for chosen in combinations(bits, same)]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    buckets = F.array(*[F.xxhash64(F.lit(i), F.col("fingerprint").bitwiseAND(F.lit(m))) for i, m in enumerate(signed)])
    rows = distinct.select("node", "fingerprint", F.explode(buckets).alias("bucket"))
    great = rows.groupBy("bucket").agg(F.ceil(F.count("*") / most).cast("int").alias("parts")).where("parts > 1")
    part = F.pmod(F.xxhash64(F.lit(7), "fingerprint"), F.col("parts")).cast("int")
    others = F.filter(F.sequence(F.lit(0), F.col("parts") - 1), lambda p: p != part)
    pairs = F.transform(others, lambda p: F.xxhash64("bucket", F.least(p, part), F.greatest(p, part)))
    dealt = F.when(F.col("parts") > 1, pairs).otherwise(F.array("bucket"))
    return rows.join(great, "bucket", "left").select("node", "fingerprint", F.explode(dealt).alias("bucket"))


def near_fingerprints(df: DataFrame, id_col: str, most: int = 4096, together: int = 1 << 16) -> DataFrame:
    """Join fingerprints that differ in at most three bits, directly or through others.

    ``df`` has ``id_col`` and ``fingerprint`` (bigint). Returns both with
    ``component_id``, the smallest id that a row reaches, itself included. Equal
    fingerprints are compared once. A row with a null id gets the component of
    its fingerprint, which is null if only such rows have it. Rows with equal ids
    stay separate rows. ``most`` rows of a bucket are compared in one task
    with as many others; a task holds about ``together`` rows at a time.
    """
    df = df.select(id_col, "fingerprint")
    distinct = staged(df.groupBy("fingerprint").agg(F.min(id_col).alias("node")), "fingerprints")
    kind = distinct.schema["node"].dataType.simpleString()

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []

        def groups(table: pa.Table) -> pa.RecordBatch:
            bucket = table["bucket"].to_numpy()
            starts = np.flatnonzero(np.append(True, bucket[1:] != bucket[:-1]))
            labels = near_groups(table["fingerprint"].to_numpy().view(np.uint64), np.diff(np.append(starts, len(bucket))))
            linked = np.isin(labels, labels[labels != np.arange(len(labels))])
            nodes = table["node"].combine_chunks()
            return pa.RecordBatch.from_arrays(
                [nodes.filter(pa.array(linked)), nodes.take(pa.array(labels[linked]))], ["node", "bucket"]
            )

        for batch in batches:
            held.append(batch)
            if sum(b.num_rows for b in held) >= together:
                table = pa.Table.from_batches(held)
                bucket = table["bucket"].to_numpy()
                whole = int(np.searchsorted(bucket, bucket[-1]))
                if whole:
                    yield groups(table.slice(0, whole))
                held = table.slice(whole).to_batches()
        if held and sum(b.num_rows for b in held):
            yield groups(pa.Table.from_batches(held))

    rows = _with_buckets(distinct.where(F.col("node").isNotNull()), most)
    dealt = rows.repartition("bucket").sortWithinPartitions("bucket")
    roots = connected(dealt.mapInArrow(compare, f"node {kind}, bucket {kind}"))
    named = distinct.join(roots, "node", "left").select("fingerprint", F.coalesce("root", "node").alias("component_id"))
    return df.join(named, "fingerprint").select(id_col, "fingerprint", "component_id")


def near_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The fingerprint of every document and the group of documents with near ones."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    prints = staged(with_simhash(docs, "doc_id", "text"), "simhash")
    found = near_fingerprints(prints, "doc_id")
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
