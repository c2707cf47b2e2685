"""Runs of words that repeat with a period, such as loops in generated text.

A run is a stretch of words that equals itself moved by its period, at least
twice as long as the period, and not part of a longer such stretch. Each run of
period ``p`` holds a place from a grid whose step grows with ``p``, so all
periods together take ``n log n`` places. Where the words at a place and one
period later are equal, the grammar of the text tells how far both go on alike.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.chunktable import ragged_take, text_slices
from tidemark.llm.recompression import Grammar


def _words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All words of the texts, parted by ASCII white space, and how many each text has."""
    lists = pc.ascii_split_whitespace(texts)
    words, offsets = lists.flatten(), lists.offsets.to_numpy()
    some = pc.greater(pc.binary_length(words), 0)
    before = np.concatenate([[0], np.cumsum(some.to_numpy(zero_copy_only=False))])
    return words.filter(some), np.diff(before[offsets - offsets[0]])


def find_runs(ids: np.ndarray, counts: np.ndarray, shortest: int, most: int = 1 << 19) -> np.ndarray:
    """Runs of at least ``shortest`` words in each of several texts: rows (place in ``ids``, length, period).

    ``ids`` numbers the words of all texts, ``counts`` tells how many each text
    has. Rows are in order of place, then of period. ``most`` places are looked
    at together.
    """
    order = np.argsort(counts, kind="stable")  # texts too short for a period come first
    sizes = counts[order]
    begins = (np.cumsum(counts) - counts)[order]
    first = np.cumsum(sizes + 1) - sizes  # in the joined sequence; a mark of its own stands before each text and at the end
    total = int(sizes.sum()) + len(sizes) + 1
    joined = np.empty(total, np.int64)
    inside = ragged_take(first, sizes)
    joined[inside] = ids[ragged_take(begins, sizes)]
    marks = np.append(first - 1, total - 1)
    joined[marks] = int(ids.max(initial=-1)) + 1 + np.arange(len(marks))
    grammar = Grammar(joined)
    found = np.empty((0, 3), np.int64)

    def settle(places: list[np.ndarray], periods: list[int]) -> None:
        nonlocal found
        at, period = np.concatenate(places), np.repeat(periods, [len(p) for p in places])
        begin = at - grammar.extension(at, at + period, back=True)
        length = at + period + grammar.extension(at, at + period) - begin
        long = length >= np.maximum(shortest, 2 * period)
        rows = np.concatenate([found, np.stack([begin, length, period], 1)[long]])
        # A run is found at many places, and again with multiples of its period.
        rows = rows[np.lexsort((rows[:, 2], rows[:, 1], rows[:, 0]))]
        fresh = np.ones(len(rows), bool)
        fresh[1:] = (rows[1:, :2] != rows[:-1, :2]).any(1)
        found = rows[fresh]

    places, periods, waiting = [], [], 0
    for period in range(1, int(sizes.max(initial=0)) // 2 + 1):
        text = np.searchsorted(sizes, max(shortest, 2 * period))
        if text == len(sizes):
            break
        step, lo = max(period, shortest - period), first[text]
        hits = np.flatnonzero(joined[lo : total - period : step] == joined[lo + period :: step])
        if len(hits):
            places.append(lo + hits * step)
            periods.append(period)
            waiting += len(hits)
        if waiting > most:
            settle(places, periods)
            places, periods, waiting = [], [], 0
    if places:
        settle(places, periods)
    back = np.searchsorted(first, found[:, 0], "right") - 1
    found[:, 0] += (begins - first)[back]
    return found[np.lexsort((found[:, 2], found[:, 0]))]


def with_runs(df: DataFrame, id_col: str, text_col: str, shortest: int = 12) -> DataFrame:
    """Every whole text's runs, and the text without their repeats.

    Returns (``id_col``, ``n_words``, ``runs array<struct<start, length, period>>``
    by start, then period, ``collapsed``). Words are counted from 0 and end at
    ASCII white space. ``collapsed`` joins by one space the words that are in no
    run after its first period. A null text counts as empty and has no run. Rows
    with equal or null ids stay separate rows; other columns are left out.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch):
                words, counts = _words(part.column(1))
                ids = words.dictionary_encode().indices.to_numpy()
                runs = find_runs(ids, counts, shortest)
                ends = np.cumsum(counts)
                text = np.searchsorted(ends, runs[:, 0], "right")
                cover = np.zeros(len(ids) + 1, np.int64)
                np.add.at(cover, runs[:, 0] + runs[:, 2], 1)
                np.add.at(cover, runs[:, 0] + runs[:, 1], -1)
                kept = np.cumsum(cover[:-1]) == 0
                left = np.concatenate([[0], np.cumsum(kept)])[np.concatenate([[0], ends])]
                collapsed = pa.ListArray.from_arrays(pa.array(left.astype(np.int32)), words.filter(pa.array(kept)))
                runs[:, 0] -= (ends - counts)[text]
                rows = pa.StructArray.from_arrays([pa.array(c) for c in runs.T], ["start", "length", "period"])
                per_text = np.searchsorted(text, np.arange(len(counts) + 1)).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column(0),
                        pa.array(counts.astype(np.int64)),
                        pa.ListArray.from_arrays(pa.array(per_text), rows),
                        pc.binary_join(collapsed, " "),
                    ],
                    ["id", "n_words", "runs", "collapsed"],
                )

    rows = df.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    made = "n_words bigint, runs array<struct<start: bigint, length: bigint, period: bigint>>, collapsed string"
    return rows.mapInArrow(run, f"id {kind}, {made}").withColumnRenamed("id", id_col)


def longest_run(runs: Column) -> Column:
    """The longest of a text's runs; of equally long ones that with the smallest start, then period."""
    order = F.transform(runs, lambda r: F.struct(r["length"].alias("length"), (-r["start"]).alias("s"), (-r["period"]).alias("p")))
    best = F.array_max(order)
    return F.struct((-best["s"]).alias("start"), best["length"].alias("length"), (-best["p"]).alias("period"))


def run_report(df: DataFrame, id_col: str, text_col: str, shortest: int = 12) -> DataFrame:
    """For each text its longest run, and digests of all runs and of the text without their repeats."""
    best = longest_run(F.col("runs"))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return with_runs(df, id_col, text_col, shortest).select(
        id_col,
        F.size("runs").cast("long").alias("n_runs"),
        *[best[c].alias(c) for c in ("start", "length", "period")],
        F.floor(best["length"] * 1000 / best["period"]).cast("long").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
