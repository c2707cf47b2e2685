"""Encode each distinct chunk of text once and put its ids back by position.

Sub-word tokenizers work inside chunks (words with the white space before
them) and a corpus repeats its chunks, so most of the work of encoding a text
is a lookup.
"""

from __future__ import annotations

import ctypes
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_LIBC = ctypes.CDLL(None)


def ragged_take(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Positions of the runs ``[start, start + length)``, one run after the other."""
    ends = np.cumsum(lengths)
    total = int(ends[-1]) if len(ends) else 0
    return np.arange(total) + np.repeat(starts - (ends - lengths), lengths)


def give_back_memory() -> None:
    """Return freed memory to the system.

    Python workers live on between tasks. What they keep for later is missing for
    the executor's other tasks.
    """
    pa.default_memory_pool().release_unused()
    if hasattr(_LIBC, "malloc_trim"):
        _LIBC.malloc_trim(0)


def text_slices(batch: pa.RecordBatch, column: int = 1, most_bytes: int = 2 << 20) -> Iterator[pa.RecordBatch]:
    """Cut a batch so that a slice holds ``most_bytes`` of text, or a single longer one.

    Memory that work on the slices has freed is given back at the end.
    """
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    part = np.cumsum(sizes, dtype=np.int64) // most_bytes
    cuts = np.flatnonzero(np.diff(part)) + 1
    for a, b in zip([0, *cuts], [*cuts, batch.num_rows], strict=True):
        if b > a:
            yield batch.slice(int(a), int(b - a))
    give_back_memory()


def spread_ids(chunks: pa.ListArray, at: np.ndarray, ids: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All ids of the lists of chunks, and where each list's ids start (one entry more than lists).

    ``at`` is each chunk's number among the distinct ones, whose ``ids`` lie end to end, ``lengths`` of each.
    """
    taken = lengths[at]
    before = np.concatenate([[0], np.cumsum(taken)])
    offsets = chunks.offsets.to_numpy()
    return ids[ragged_take((np.cumsum(lengths) - lengths)[at], taken)], before[offsets - offsets[0]]
