"""SentencePiece encoding and decoding through a table of distinct marked words.

SentencePiece writes a space as the marker ``▁``. Where no piece of the model
has a marker after another character, no piece can reach into the next marked
word, so a text's ids are those of its marked words in order. Each distinct
word of a task is segmented once by the library; texts are put together by
position.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tidemark.llm.chunktable import ragged_take, spread_ids, text_slices
from tidemark.llm.tokenizers import KnownParts, tokenizer_file

MARK = "▁"
_WORDS = re.compile(f"{MARK}+[^{MARK}]*")
#: Spacing and letters that a normalising model would change.
_PROBE = "  ﬁ Ａ  ①\t é\n x  "


class PieceEncoder:
    """Encodes Arrow text arrays exactly as the library encodes whole texts."""

    def __init__(self, path: str):
        self.model = sentencepiece.SentencePieceProcessor(model_file=path)
        pieces = [self.model.id_to_piece(i) for i in range(self.model.get_piece_size())]
        kept = self.model.normalize(_PROBE) == MARK + _PROBE.replace(" ", MARK)
        self.by_word = kept and MARK in pieces and not any(re.search(f"[^{MARK}]{MARK}", p) for p in pieces)
        self._mark = [self.model.piece_to_id(MARK)]
        self.lines = self.by_word and not any("\n" in p for p in pieces)
        # The library puts one marker before what it gets; the empty word is a marker alone.
        self._known = KnownParts(self._encode_parts)

    def _encode_parts(self, parts: list[str]) -> Iterator[list[int]]:
        for at in range(0, len(parts), 20_000):
            yield from (ids or self._mark for ids in self.model.encode(parts[at : at + 20_000], num_threads=1))

    def _segment(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of marked words end to end and how many each has. A line break is in no piece, so what it parts is looked up by itself."""
        if not self.lines:
            ids, starts, lengths = self._known.ids(words)
            return ids[ragged_take(starts, lengths)], lengths
        parted = pc.split_pattern(words, "\n")
        parts, firsts = parted.flatten(), parted.offsets.to_numpy()[:-1]
        later = np.ones(len(parts), bool)
        later[firsts] = False
        ids, starts, lengths = self._known.ids(pc.if_else(pa.array(later), pc.binary_join_element_wise("\n", parts, ""), parts))
        lengths = lengths - later  # the marker before a line break is not in the text
        return ids[ragged_take(starts + later, lengths)], np.add.reduceat(lengths, firsts) if len(firsts) else lengths

    def _marked_words(self, texts: pa.Array) -> pa.ListArray:
        """Each text's words without their first marker; further markers stay as spaces."""
        words = pc.split_pattern(texts, " ")
        runs = pc.match_substring_regex(texts, f"^$|^ | $|  |{MARK}")
        if not pc.any(runs).as_py():
            return words
        odd = [
            [w[1:].replace(MARK, " ") for w in _WORDS.findall(MARK + t.replace(" ", MARK))] if t else []
            for t in texts.filter(runs).to_pylist()
        ]
        at = runs.to_numpy(zero_copy_only=False)
        order = np.empty(len(texts), np.int64)
        order[~at] = np.arange((~at).sum())
        order[at] = np.arange(at.sum()) + (~at).sum()
        both = pa.concat_arrays([words.filter(pc.invert(runs)), pa.array(odd, words.type)])
        return both.take(pa.array(order))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids and where each text's ids start."""
        if self.by_word:
            words = self._marked_words(texts)
            coded = words.flatten().dictionary_encode()
            return spread_ids(words, coded.indices.to_numpy(), *self._segment(coded.dictionary))
        found = self.model.encode(texts.to_pylist(), num_threads=1)
        return np.array([i for ids in found for i in ids], np.int32), np.cumsum([0, *map(len, found)])


@lru_cache(maxsize=2)
def _encoder(path: str) -> PieceEncoder:
    return PieceEncoder(path)


def encode_pieces(df: DataFrame, id_col: str, text_col: str, model: str, end: bool = True) -> DataFrame:
    """Ids of every whole text: (``id_col``, ``ids array<int>``).

    A null text counts as empty and gives the end id alone. Rows with equal or
    null ids stay separate rows; other columns are left out.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(model)
        last = np.array([encoder.model.eos_id()] if end else [], np.int32)
        for batch in batches:
            for part in text_slices(batch, most_bytes=4 << 20):
                ids, starts = encoder.encode(part.column(1))
                if end:
                    ids = np.insert(ids, starts[1:], last[0])
                    starts = starts + np.arange(len(starts))
                lists = pa.ListArray.from_arrays(pa.array(starts.astype(np.int32)), pa.array(ids, pa.int32()))
                yield pa.RecordBatch.from_arrays([part.column(0), lists], ["id", "ids"])

    rows = df.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(run, f"id {kind}, ids array<int>").withColumnRenamed("id", id_col)


def decode_pieces(df: DataFrame, ids_col: str, model: str, name: str = "decoded") -> DataFrame:
    """Add the text that the library decodes from ``ids_col``; null ids give an empty text."""
    kept = [c for c in df.columns if c != name]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decode = _encoder(model).model.decode
        for batch in batches:
            lists = batch.column(kept.index(ids_col))
            for at in range(0, batch.num_rows, 256):
                part, own = batch.slice(at, 256), lists.slice(at, 256)
                ids = own.flatten().to_numpy(zero_copy_only=False)
                ends = np.cumsum(pc.fill_null(pc.list_value_length(own), 0).to_numpy(zero_copy_only=False))
                texts = [decode(ids[a:b].tolist()) if b > a else "" for a, b in zip([0, *ends[:-1]], ends, strict=True)]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.string())], [*kept, name])

    rows = df.select(*kept)
    return rows.mapInArrow(run, StructType([*rows.schema.fields, StructField(name, StringType())]))


def document_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Encode and decode every document: token count and digests of its ids and of the decoded text."""
    model = tokenizer_file("piece_bpe_32k.model")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    both = decode_pieces(encode_pieces(docs, "doc_id", "text", model), "ids", model)
    return both.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
