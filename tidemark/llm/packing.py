"""Pack documents into training sequences next to lexically similar ones.

Tokenized documents are put in an order in which those that share their
weightiest terms follow each other, wherever they were in the corpus, and are
dealt in that order to shards of a bounded number of tokens. Each shard holds a
BM25 inverted index over token ids, weighted by document frequencies of the
whole corpus. A seed document opens a window; the index ranks the unused
documents by likeness to it, and they fill the window. The last one is cut where
the window ends; its rest opens the next window and is its seed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.chunktable import give_back_memory, ragged_take
from tidemark.llm.staging import staged
from tidemark.llm.tokenizers import tokenize, tokenizer_file

#: BM25's saturation of repeated terms and its correction for document length.
K1, B = 1.2, 0.75
_PIECES = pa.schema(
    [("start", pa.int64()), ("length", pa.int64()), ("ids", pa.binary()), ("doc_tokens", pa.int64()),
     ("sequence_id", pa.int64()), ("offset", pa.int64())]
)


def _terms(docs: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Document number, term and count of each distinct term of each document, in that order."""
    ids = np.concatenate(docs)
    bits = int(ids.max()).bit_length()
    # Short keys take half the time to sort.
    kind = np.uint32 if len(docs) << bits <= 1 << 32 else np.uint64
    keys = np.repeat(np.arange(len(docs), dtype=kind) << kind(bits), [len(d) for d in docs]) | ids
    keys.sort()
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
    found = keys[first].astype(np.int64)
    return found >> bits, found & ((1 << bits) - 1), np.diff(first, append=len(keys))


class Bm25:
    """Weights of terms in documents, from how often the whole corpus has them."""

    def __init__(self, frequency: np.ndarray, n_docs: int, n_tokens: int):
        self.frequency, self.n_docs, self.mean_length = frequency, n_docs, n_tokens / max(n_docs, 1)
        self._idf = np.log1p((n_docs - frequency + 0.5) / (frequency + 0.5)).astype(np.float32)

    def weigh(self, docs: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Document number, term and weight of each distinct term of each document, in that order."""
        doc, term, count = _terms(docs)
        share = np.array([len(d) for d in docs])[doc] / self.mean_length
        weight = self._idf[term] * count * (K1 + 1) / (count + K1 * (1 - B + B * share))
        return doc.astype(np.int32), term.astype(np.uint32), weight.astype(np.float32)


def places(docs: list[np.ndarray], bm25: Bm25, shard_tokens: int, depth: int = 3) -> np.ndarray:
    """The ``depth`` terms that a document is ordered by, a row for each document.

    They are its weightiest terms, first of those frequent enough to fill a
    shard: a rarer one would put a few documents next to unrelated ones.
    """
    doc, term, weight = bm25.weigh(docs)
    frequent = bm25.frequency[term] >= min(shard_tokens / bm25.mean_length, bm25.n_docs / 64)
    rank = ((weight * 65536).astype(np.int64) + (frequent.astype(np.int64) << 30)) << 32 | term
    starts = np.searchsorted(doc, np.arange(len(docs)))
    found = np.empty((len(docs), depth), np.int64)
    for i in range(depth):
        found[:, i] = np.maximum.reduceat(rank, starts)
        rank[rank == found[doc, i]] = 0
    return found & 0xFFFFFFFF


class Bm25Shard:
    """An inverted index over some documents that forgets the used ones."""

    def __init__(self, docs: list[np.ndarray], bm25: Bm25):
        parts = [(at, *bm25.weigh(docs[at : at + 1000])) for at in range(0, len(docs), 1000)]
        doc = np.concatenate([d + np.int32(at) for at, d, _, _ in parts])
        self._term = np.concatenate([t for _, _, t, _ in parts])
        weight = np.concatenate([w for *_, w in parts])
        del parts
        self._unused = np.ones(len(docs), bool)
        self._of_doc = np.searchsorted(doc, np.arange(len(docs) + 1))
        order = np.argsort(self._term.astype(np.uint16) if self._term.max() < 65536 else self._term, kind="stable")
        self._docs, self._weights = doc[order], weight[order]
        held = np.bincount(self._term)
        self._of_term = np.concatenate([[0], np.cumsum(held)])
        # Terms of many documents are rows of a matrix, which takes less time than their lists.
        common = np.flatnonzero(held > len(docs) / 8)
        self._row = np.full(len(held), -1, np.int32)
        self._row[common] = np.arange(len(common))
        self._common = np.zeros((len(common), len(docs)), np.float32)
        for row, t in enumerate(common):
            own = slice(self._of_term[t], self._of_term[t + 1])
            self._common[row, self._docs[own]] = self._weights[own]

    def use(self, doc: int) -> None:
        self._unused[doc] = False

    def neighbours(self, seed: int, step: int = 64) -> Iterator[int]:
        """All unused documents that share a term with the seed, by falling BM25 score for all of its terms."""
        terms = self._term[self._of_doc[seed] : self._of_doc[seed + 1]]
        rows = self._row[terms]
        asked = np.zeros(len(self._common), np.float32)
        asked[rows[rows >= 0]] = 1
        terms = terms[rows < 0]
        at = ragged_take(self._of_term[terms], self._of_term[terms + 1] - self._of_term[terms])
        score = np.bincount(self._docs[at], self._weights[at], len(self._unused)) + asked @ self._common
        score *= self._unused
        while True:
            best = np.argpartition(-score, step)[:step] if len(score) > step else np.arange(len(score))
            best = best[score[best] > 0]
            if not len(best):
                return
            yield from best[np.lexsort((best, -score[best]))].tolist()
            score[best] = 0


def fill_windows(lengths: np.ndarray, index: Bm25Shard, window: int) -> Iterator[tuple[int, int, int, int, int]]:
    """Pieces (document, start, length, window number, offset) that hold every token once."""
    number, used, left = 0, 0, np.ones(len(lengths), bool)

    def place(doc: int) -> Iterator[tuple[int, int, int, int, int]]:
        nonlocal number, used
        index.use(doc)
        left[doc], start = False, 0
        while start < lengths[doc]:
            if used == window:
                number, used = number + 1, 0
            length = min(window - used, int(lengths[doc]) - start)
            yield doc, start, length, number, used
            start, used = start + length, used + length

    for first in range(len(lengths)):
        if not left[first]:
            continue
        seed: int | None = first
        yield from place(first)
        while seed is not None and used < window:
            opened, ranked, seed = number, index.neighbours(seed), None
            for doc in ranked:
                yield from place(doc)
                if number > opened or used == window:
                    seed = doc
                    break


def pack_documents(
    df: DataFrame,
    id_col: str,
    text_col: str,
    tokenizer: str,
    end_id: int = 2,
    window: int = 4096,
    shard_tokens: int = 4_000_000,
) -> DataFrame:
    """Pack every document's tokens into sequences of at most ``window`` tokens.

    Returns a row per piece: ``id_col``, ``start`` (the document's tokens
    before it), ``length``, ``ids`` (little-endian 32-bit token ids),
    ``doc_tokens``, ``sequence_id`` and ``offset`` in the sequence. Sequences
    are full but for the last of each shard. A null or empty text holds the end
    id alone; rows with equal ids are packed each on its own; an empty table
    gives no pieces. A shard takes documents until it has ``shard_tokens``.
    """
    tokens = staged(tokenize(df, id_col, text_col, tokenizer, end_id), "tokens")

    def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1, np.int64)
        n_docs = n_tokens = 0
        for batch in batches:
            docs = [np.frombuffer(x, "<u4") for x in batch.column(0).to_pylist()]
            for at in range(0, len(docs), 1000):
                part = docs[at : at + 1000]
                seen = np.bincount(_terms(part)[1], minlength=len(total))
                seen[: len(total)] += total
                total, n_docs, n_tokens = seen, n_docs + len(part), n_tokens + sum(map(len, part))
        term = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"term": np.r_[-2, -1, term], "n": np.r_[n_tokens, n_docs, total[term]]})

    # One row for each entry of the vocabulary, whatever the size of the corpus.
    counts = tokens.select("ids").mapInArrow(count_terms, "term long, n long").groupBy("term").agg(F.sum("n").alias("n"))
    found = {r.term: r.n for r in counts.collect()}
    n_tokens, n_docs = found.pop(-2, 0), found.pop(-1, 0)
    frequency = np.zeros(max(found, default=0) + 1, np.float32)
    frequency[list(found)] = list(found.values())
    bm25 = Bm25(frequency, n_docs, n_tokens)

    def with_place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row = TaskContext.get().partitionId() << 40
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                part = batch.slice(at, 1000)
                terms = places([np.frombuffer(x, "<u4") for x in part.column(1).to_pylist()], bm25, shard_tokens)
                # The row's number comes last, so that any number of like documents can be cut into ranges.
                keys = np.column_stack([terms, np.arange(row, row + len(terms))]).astype(">i8")
                row += len(terms)
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array([k.tobytes() for k in keys], pa.binary())], ["id", "ids", "place"])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequence, names, docs, held = TaskContext.get().partitionId() << 32, [], [], 0

        def shard() -> Iterator[pa.RecordBatch]:
            nonlocal sequence, names, docs, held
            lengths = np.array([len(d) for d in docs])
            index = Bm25Shard(docs, bm25)
            doc, start, length, number, offset = map(np.array, zip(*fill_windows(lengths, index, window), strict=True))
            for at in range(0, len(doc), 2000):
                s = slice(at, at + 2000)
                ids = [docs[d][a : a + n].tobytes() for d, a, n in zip(doc[s], start[s], length[s], strict=True)]
                columns = [start[s], length[s], ids, lengths[doc[s]], sequence + number[s], offset[s]]
                arrays = [pa.array(x, f.type) for x, f in zip(columns, _PIECES, strict=True)]
                yield pa.RecordBatch.from_arrays([pa.array([names[d] for d in doc[s]], kind), *arrays], ["id", *_PIECES.names])
            sequence, names, docs, held = sequence + int(number[-1]) + 1, [], [], 0
            del index
            give_back_memory()

        for batch in batches:
            kind = batch.schema.types[0]
            for name, ids in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                names.append(name)
                docs.append(np.frombuffer(ids, "<u4"))
                held += len(docs[-1])
                if held >= shard_tokens:
                    yield from shard()
        if docs:
            yield from shard()

    fields = "start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"
    kind_of_id = tokens.schema["id"].dataType.simpleString()
    placed = tokens.mapInArrow(with_place, f"id {kind_of_id}, ids binary, place binary")
    ranges = max(1, round(n_tokens / (2 * shard_tokens)))
    ordered = placed.repartitionByRange(ranges, "place").sortWithinPartitions("place").select("id", "ids")
    packed = ordered.mapInArrow(pack, f"id {kind_of_id}, {fields}")
    return packed.withColumnRenamed("id", id_col)


def packed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pack all documents into sequences of 4,096 tokens; each piece with the checksum of its ids."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    pieces = pack_documents(docs, "doc_id", "text", tokenizer_file("word_bpe_49k.json"))
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )
