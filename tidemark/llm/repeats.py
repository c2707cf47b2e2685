"""Removal of long byte strings that an earlier document already holds.

Names of strings are built by prefix doubling: the name of a string is made
from the names of its two halves, at offsets 1, 2, 4 and so on up to the wanted
length. Comparing a name for every byte of a corpus is more than a shuffle can
carry, so the first comparison takes anchors only: in every string of the wanted
length one shorter string, the one with the smallest name, stands for it. Places
whose anchor occurs once are unique and drop out. Places whose whole
surroundings recur in an earlier document are settled. Only the edges of
repeated passages are left, and those are compared place by place.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.chunktable import ragged_take, text_slices
from tidemark.llm.grams import text_bytes
from tidemark.llm.staging import staged

SLICE, HELD = 1 << 20, 1_000_000
_BYTE = np.random.default_rng(9).integers(0, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_LOW = np.uint64(0xFFFFFFFF)


def names(data: np.ndarray, length: int) -> np.ndarray:
    """A 64-bit name for the string of ``length`` bytes at each place that has one."""
    known, size = _BYTE[data], 1
    while size < length:
        step = min(size, length - size)  # the halves may overlap: both lengths are known
        factor = np.uint64(pow(_BASE, size + step, 1 << 64))
        known = known[: max(0, len(known) - step)] * factor + known[step:]
        known ^= known >> np.uint64(32)
        size += step
    return known


def anchored(data: np.ndarray, starts: np.ndarray, length: int, anchor: int) -> tuple[np.ndarray, ...]:
    """Runs of places whose strings share an anchor.

    Per run: text number, first place, number of further places, the anchor's
    name and a name for all bytes that the run's strings cover.
    """
    whole, part = names(data, length), names(data, anchor)
    least = (part & ~_LOW) | np.arange(len(part), dtype=np.uint64)
    size, width = 1, length - anchor + 1
    while size < width:
        step = min(size, width - size)
        least = np.minimum(least[: max(0, len(least) - step)], least[step:])
        size += step
    text = np.repeat(np.arange(len(starts) - 1), np.diff(starts))[: len(whole)]
    at = np.flatnonzero(np.arange(len(whole)) + length <= starts[1:][text])
    own, chosen = text[at], (least[at] & _LOW).astype(np.int64)
    new = np.flatnonzero((np.diff(own, prepend=-1) != 0) | (np.diff(chosen, prepend=-1) != 0))
    first, last = at[new], at[np.append(new[1:], len(at)) - 1] if len(at) else at
    around = (whole[first] * np.uint64(_BASE) ^ whole[last]) * np.uint64(_BASE) + (last - first).astype(np.uint64)
    return own[new], first, last - first, part[chosen[new]], around


def _rows(groups: np.ndarray, columns: dict[str, np.ndarray], keys: tuple[str, ...], fields: pa.Schema) -> pa.RecordBatch:
    """A row for each value of ``groups``, set in ``keys``, with its entries of ``columns`` as lists; other fields are null."""
    order = np.argsort(groups, kind="stable")
    values, at = np.unique(groups[order], return_index=True)
    offsets = pa.array(np.append(at, len(order)).astype(np.int32))
    made = dict.fromkeys(keys, pa.array(values, pa.int32()))
    for name, column in columns.items():
        made[name] = pa.ListArray.from_arrays(offsets, pa.array(column[order], fields.field(name).type.value_type))
    return pa.RecordBatch.from_arrays([made.get(f.name, pa.nulls(len(values), f.type)) for f in fields], schema=fields)


def _flat(table: pa.Table, name: str) -> np.ndarray:
    return table.column(name).combine_chunks().flatten().to_numpy(zero_copy_only=False)


def _first_of(*keys: np.ndarray) -> np.ndarray:
    """For sorted keys, whether an entry begins a new value."""
    new = np.ones(len(keys[0]), bool)
    if len(new):
        new[1:] = np.logical_or.reduce([k[1:] != k[:-1] for k in keys])
    return new


def _prime(least: int) -> int:
    while any(least % i == 0 for i in range(2, int(least**0.5) + 1)):
        least += 1
    return least


#: Messages between steps. ``ask`` numbers the group that compares names, which hands on rows that have a ``part``:
#: answers for that group of texts.
_FIELDS = pa.schema([
    ("ask", pa.int32()), ("part", pa.int32()), ("doc", pa.list_(pa.int64())), ("at", pa.list_(pa.int32())),
    ("more", pa.list_(pa.int8())), ("open", pa.list_(pa.bool_())), ("name", pa.list_(pa.int64())), ("around", pa.list_(pa.int64())), ("anchor", pa.list_(pa.int32())),
])
_MESSAGE = "ask int, part int, doc array<long>, at array<int>, more array<tinyint>, open array<boolean>, name array<long>, around array<long>, anchor array<int>"


def remove_repeats(df: DataFrame, id_col: str, text_col: str, length: int = 50, anchor: int = 20, part_bytes: int = 12 << 20) -> DataFrame:
    """Cut every byte that lies in a string of ``length`` bytes which also starts in a text with a smaller id.

    Returns ``id_col``, ``n_bytes``, ``spans`` (the removed runs as
    ``array<struct<start, end>>``) and ``kept`` (the remaining bytes). Strings
    are judged on the texts as given and never reach across texts; a repeat
    inside one text stays. A null text counts as empty. Ids must be unique
    integers; rows with a null id are left out. Texts are handled in groups of
    about ``part_bytes``; a text must be shorter than 2 GB.
    """
    docs = df.where(F.col(id_col).isNotNull()).select(F.col(id_col).cast("long").alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
    total = docs.agg(F.sum(F.octet_length("text").cast("long"))).first()[0] or 0
    parts = _prime(max(2, -(-total // part_bytes)))
    texts = docs.withColumn("part", F.pmod("id", F.lit(parts)).cast("int"))

    def settle(doc: np.ndarray, at: np.ndarray, more: np.ndarray, is_open: np.ndarray) -> pa.RecordBatch:
        return _rows(doc % parts, {"doc": doc, "at": at, "more": more, "open": is_open}, ("ask", "part"), _FIELDS)

    def find_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, ...]] = []

        def send() -> Iterator[pa.RecordBatch]:
            doc, at, more, name, around = map(np.concatenate, zip(*held, strict=True))
            held.clear()
            order = np.lexsort((doc, around))
            doc, at, more, name, around = (x[order] for x in (doc, at, more, name, around))
            new = _first_of(around)
            earliest = doc[new][np.cumsum(new) - 1]
            known = doc > earliest  # settled here: the same surroundings lie in an earlier text of this task
            yield settle(doc[known], at[known], more[known], np.zeros(known.sum(), bool))
            doc, at, more, name, around = (x[~known] for x in (doc, at, more, name, around))
            back = np.lexsort((at, doc))  # close ids lie together, which compresses well
            # Half of a name will do: texts that share it by chance are only looked at more closely.
            short = (name >> np.uint64(32)).astype(np.uint32).view(np.int32)
            columns = {"doc": doc, "at": at, "more": more, "anchor": short, "around": around.view(np.int64)}
            yield _rows((name[back] % np.uint64(parts)).astype(np.int64), {k: v[back] for k, v in columns.items()}, ("ask",), _FIELDS)

        for batch in batches:
            for piece in text_slices(batch, most_bytes=SLICE):
                data, starts = text_bytes(piece.column(1))
                base = starts[0]
                own, first, more, name, around = anchored(data[base:], starts - base, length, anchor)
                held.append((piece.column(0).to_numpy()[own], first - (starts - base)[own], more, name, around))
                if sum(len(h[0]) for h in held) >= HELD:
                    yield from send()
        if held:
            yield from send()

    def questions(rows: pa.Table) -> tuple[pa.Table, list[pa.RecordBatch]]:
        answered = pc.is_valid(rows.column("part"))
        return rows.filter(pc.invert(answered)), rows.filter(answered).cast(_FIELDS).to_batches()

    def compare_anchors(rows: pa.Table) -> pa.Table:
        asked, answers = questions(rows)
        doc, at, more, name, around = (_flat(asked, c) for c in ("doc", "at", "more", "anchor", "around"))
        order = np.lexsort((doc, around, name))
        doc, at, more, name, around = (x[order] for x in (doc, at, more, name, around))
        new_name, new_around = _first_of(name), _first_of(name, around)
        group = np.cumsum(new_name) - 1
        earliest = doc[new_around][np.cumsum(new_around) - 1]
        kinds = np.bincount(group, new_around)[group] if len(group) else group
        repeated = doc > earliest
        told = repeated | (kinds > 1)
        return pa.Table.from_batches([*answers, settle(doc[told], at[told], more[told], ~repeated[told])])

    def name_edges(key: tuple, rows: pa.Table, told: pa.Table) -> pa.Table:
        where = _flat(told, "open")
        doc, at, more = (_flat(told, c)[where] for c in ("doc", "at", "more"))
        order = np.argsort(doc, kind="stable")
        doc, at, more = doc[order], at[order], more[order].astype(np.int64)
        found: list[tuple[np.ndarray, ...]] = []
        for batch in rows.select(["id", "text"]).combine_chunks().to_batches():
            for i, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                mine = slice(*np.searchsorted(doc, [i, i + 1]))
                if mine.stop > mine.start:
                    places = ragged_take(at[mine].astype(np.int64), more[mine] + 1)
                    whole = names(np.frombuffer(text.as_buffer(), np.uint8), length)
                    found.append((np.full(len(places), i), places, whole[places]))
        if not found:
            return _FIELDS.empty_table()
        doc, at, name = map(np.concatenate, zip(*found, strict=True))
        order = np.lexsort((doc, name))
        doc, at, name = doc[order], at[order], name[order]
        new = _first_of(name)
        known = doc > doc[new][np.cumsum(new) - 1]
        here = settle(doc[known], at[known], np.zeros(known.sum(), np.int8), np.zeros(known.sum(), bool))
        columns = {"doc": doc[~known], "at": at[~known], "name": name[~known].view(np.int64)}
        return pa.Table.from_batches([here, _rows((name[~known] % np.uint64(parts)).astype(np.int64), columns, ("ask",), _FIELDS)])

    def compare_edges(rows: pa.Table) -> pa.Table:
        asked, answers = questions(rows)
        doc, at, name = (_flat(asked, c) for c in ("doc", "at", "name"))
        order = np.lexsort((doc, name))
        doc, at, name = doc[order], at[order], name[order]
        new = _first_of(name)
        later = doc > doc[new][np.cumsum(new) - 1]
        return pa.Table.from_batches([*answers, settle(doc[later], at[later], np.zeros(later.sum(), np.int8), np.zeros(later.sum(), bool))])

    def cut(key: tuple, rows: pa.Table, told: pa.Table) -> pa.Table:
        doc, at, more = (_flat(told, c) for c in ("doc", "at", "more"))
        order = np.argsort(doc, kind="stable")
        doc, at, end = doc[order], at[order], at[order].astype(np.int64) + more[order] + length
        ids, sizes, spans, kept = [], [], [], []
        for i, text in zip(rows.column("id").to_pylist(), rows.column("text").combine_chunks(), strict=True):
            data = text.as_buffer().to_pybytes() if text.as_buffer() else b""
            mine = slice(*np.searchsorted(doc, [i, i + 1]))
            gone = []
            if mine.stop > mine.start:
                change = np.zeros(len(data) + 1, np.int32)
                np.add.at(change, at[mine], 1)
                np.add.at(change, end[mine], -1)
                removed = np.cumsum(change[:-1]) > 0
                edges = np.flatnonzero(np.diff(removed, prepend=False, append=False)).tolist()
                gone = [{"start": a, "end": b} for a, b in zip(edges[::2], edges[1::2], strict=True)]
                left = np.frombuffer(data, np.uint8)[~removed].tobytes()
            ids.append(i)
            sizes.append(len(data))
            spans.append(gone)
            kept.append(left if gone else data)
        kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
        return pa.table({"id": pa.array(ids, pa.int64()), "n_bytes": pa.array(sizes, pa.int64()), "spans": pa.array(spans, kind), "kept": pa.array(kept, pa.binary())})

    anchors = docs.mapInArrow(find_anchors, _MESSAGE).groupBy("ask").applyInArrow(compare_anchors, _MESSAGE)
    answers = staged(anchors.drop("name", "around", "anchor"), "answers")
    by_part = texts.groupBy("part")
    some_open = answers.where(F.exists("open", lambda x: x))
    edges = by_part.cogroup(some_open.groupBy("part")).applyInArrow(name_edges, _MESSAGE)
    last = edges.groupBy("ask").applyInArrow(compare_edges, _MESSAGE).drop("name", "around", "anchor")
    closed = F.filter(F.arrays_zip("doc", "at", "more", "open"), lambda x: ~x["open"])
    removed = (
        answers.unionByName(last).select("part", closed.alias("z"))
        .select("part", F.col("z.doc").alias("doc"), F.col("z.at").alias("at"), F.col("z.more").alias("more"))
    )
    result = by_part.cogroup(removed.groupBy("part")).applyInArrow(cut, "id long, n_bytes long, spans array<struct<start:long,end:long>>, kept binary")
    return result.withColumnRenamed("id", id_col)


def documents_without_repeats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cut strings of 50 bytes that an earlier document holds from all documents, and report what is left."""
    cut = remove_repeats(spark.read.parquet(f"{sf_dir}/documents.parquet"), "doc_id", "text")
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return cut.select(
        "doc_id", "n_bytes", removed.alias("n_removed"), F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256")
    )
