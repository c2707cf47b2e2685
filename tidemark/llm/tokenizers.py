"""Word-level byte-pair encoding of whole texts as packed integer arrays."""

from __future__ import annotations

import os
import string
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.chunktable import ragged_take, spread_ids, text_slices

#: Letters that have one form only and one lower-case letter each.
_LETTERS = "[A-Za-zÀ-ÖØ-öø-ÿ]+"


def tokenizer_file(name: str) -> str:
    """A file of the folder that TOKENIZER_DIR names on every machine."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


class KnownParts:
    """Ids of parts of words, kept between the batches of a worker; the first ``most`` parts stay.

    Parts are looked up as whole arrays, since a text in which most words are
    rare would otherwise cost a step of Python for each of them.
    """

    def __init__(self, encode: Callable[[list[str]], Iterable[list[int]]], most: int = 400_000):
        self._encode, self._most = encode, most
        self._parts, self._ids, self._starts = pa.array([], pa.string()), np.zeros(0, np.int32), np.zeros(1, np.int64)

    def ids(self, parts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids of all known parts end to end, and where those of each of ``parts`` start and how many they are."""
        kept = min(len(self._parts), self._most)
        # Known parts are distinct and come first, so they keep their numbers and new ones follow.
        coded = pa.concat_arrays([self._parts[:kept], parts]).dictionary_encode()
        new = list(self._encode(coded.dictionary[kept:].to_pylist()))
        lengths = np.fromiter(map(len, new), np.int64, len(new))
        end = self._starts[kept]
        self._parts = coded.dictionary
        self._ids = np.concatenate([self._ids[:end], np.fromiter(chain.from_iterable(new), np.int32, int(lengths.sum()))])
        self._starts = np.concatenate([self._starts[: kept + 1], end + np.cumsum(lengths)])
        at = coded.indices.to_numpy()[kept:]
        return self._ids, self._starts[at], self._starts[at + 1] - self._starts[at]


def parts_and_ends(words: pa.Array) -> tuple[pa.Array, pa.Array]:
    """Lower-case letters of words and the punctuation after them; other words stay whole, with an empty end.

    The tokenizer sets that punctuation apart too, so a word needs encoding once, whatever follows it.
    """
    core = pc.ascii_rtrim(words, characters=string.punctuation)
    plain = pc.match_substring_regex(core, f"^{_LETTERS}$")
    ends = pc.if_else(plain, pc.replace_substring_regex(words, f"^{_LETTERS}", ""), "")
    return pc.if_else(plain, pc.utf8_lower(core), words), ends


@lru_cache(maxsize=2)
def _encoder(path: str) -> Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
    from tokenizers import Tokenizer

    model = Tokenizer.from_file(path)

    def encode_parts(parts: list[str]) -> Iterator[list[int]]:
        for at in range(0, len(parts), 20_000):
            yield from (e.ids for e in model.encode_batch_fast(parts[at : at + 20_000], add_special_tokens=False))

    known = KnownParts(encode_parts)

    def encode(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of words end to end and how many each has."""
        parts, ends = parts_and_ends(words)
        ids, starts, lengths = known.ids(pa.concat_arrays([parts, ends]))
        # A word's part and its end follow each other.
        starts, lengths = starts.reshape(2, -1).T.ravel(), lengths.reshape(2, -1).T.ravel()
        return ids[ragged_take(starts, lengths)], lengths.reshape(-1, 2).sum(axis=1)

    return encode


def tokenize(df: DataFrame, id_col: str, text_col: str, tokenizer: str, end_id: int) -> DataFrame:
    """Token ids of every whole text: (``id``, ``ids``), ids as little-endian 32-bit integers.

    The tokenizer must drop white space and case, set punctuation apart and keep
    its pieces inside words, so that a text's ids are those of its words. ``end_id`` closes every text; a
    null text counts as empty and holds that id alone.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = _encoder(tokenizer)
        for batch in batches:
            for part in text_slices(batch, most_bytes=8 << 20):
                words = pc.ascii_split_whitespace(part.column(1))
                coded = words.flatten().dictionary_encode()
                ids, starts = spread_ids(words, coded.indices.to_numpy(), *encode(coded.dictionary))
                ids = np.insert(ids, starts[1:], end_id).astype("<u4")
                starts = (starts + np.arange(len(starts))) * 4
                packed = pa.Array.from_buffers(
                    pa.binary(), part.num_rows, [None, pa.py_buffer(starts.astype(np.int32)), pa.py_buffer(ids)]
                )
                yield pa.RecordBatch.from_arrays([part.column(0), packed], ["id", "ids"])

    rows = df.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
    return rows.mapInArrow(run, f"id {rows.schema['id'].dataType.simpleString()}, ids binary")
