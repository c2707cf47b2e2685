"""Hashed byte n-grams and surface signals of texts, as numpy columns."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: The lengths reach parts of words in ASCII and in two-byte letters.
GRAMS, HASH_BITS = (5, 7), 21
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_LOWER[:32] = 32
_MIX = np.uint64(0x9E3779B97F4A7C15)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The texts' UTF-8 bytes in one array, and where each text starts (one entry more than texts)."""
    flat = texts if texts.offset == 0 else pa.concat_arrays([texts])
    starts = np.frombuffer(flat.buffers()[1], np.int32)[: len(flat) + 1]
    data = flat.buffers()[2]
    return np.frombuffer(data, np.uint8)[: starts[-1]] if data else np.empty(0, np.uint8), starts.astype(np.int64)


def hashed_grams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``GRAMS`` lower-case bytes (white space alike), and the text each lies in."""
    data, starts = text_bytes(texts)
    lower = _LOWER[data].astype(np.uint64)
    owner = np.repeat(np.arange(len(texts), dtype=np.int32), np.diff(starts))
    key, found = np.zeros(len(data), np.uint64), []
    for size in range(1, max(GRAMS) + 1):
        n = max(0, len(data) - size + 1)
        key = key[:n] << np.uint64(8) | lower[size - 1 : size - 1 + n]
        if size in GRAMS:
            inside = owner[:n] == owner[size - 1 : size - 1 + n]
            found.append((((key * _MIX) >> np.uint64(64 - HASH_BITS)).astype(np.int32)[inside], owner[:n][inside]))
    return np.concatenate([h for h, _ in found]), np.concatenate([o for _, o in found])


def present(texts: pa.Array, columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Text and column number of every feature that occurs in a text, once each.

    ``columns`` gives each hash its column, or -1.
    """
    hashes, owner = hashed_grams(texts)
    column = columns[hashes]
    found = column >= 0
    keys = np.unique(owner[found].astype(np.int64) << 32 | column[found])
    return keys >> 32, keys & 0xFFFFFFFF


def share(flags: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Per text, the share of its entries that are set; 0 for a text without entries."""
    before = np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])[starts]
    return np.diff(before) / np.maximum(np.diff(starts), 1)


def surface_signals(texts: pa.Array) -> dict[str, np.ndarray]:
    """Shares, per text, that tell prose from other text, in any language that puts spaces between words."""
    data, starts = text_bytes(texts)
    upper = (data >= 65) & (data <= 90)
    letter = upper | ((data >= 97) & (data <= 122)) | (data >= 128)
    symbol = ~letter & (data > 32) & ~((data >= 48) & (data <= 57))
    common = symbol & np.isin(data, np.frombuffer(b".,;:'\"-()?", np.uint8))
    words = pc.split_pattern(texts, " ")
    codes = words.flatten().dictionary_encode()
    code, at = codes.indices.to_numpy(), words.offsets.to_numpy() - words.offsets[0].as_py()
    again = np.zeros(len(code), bool)
    again[1:] = code[1:] == code[:-1]
    run = np.zeros(len(code), bool)
    run[2:] = again[2:] & again[1:-1]
    odd = pc.match_substring_regex(codes.dictionary, r"[^\pL\pM\pN\s.,;:'\"()?¿¡-]{2}|^\|$").to_numpy(zero_copy_only=False)
    end = pc.match_substring_regex(codes.dictionary, r"[.?!,;:]").to_numpy(zero_copy_only=False)
    short = pc.less_equal(pc.utf8_length(codes.dictionary), 3).to_numpy(zero_copy_only=False)
    return {
        "upper": share(upper, starts) / np.maximum(share(letter, starts), 1e-9),
        "symbols": share(symbol & ~common, starts),
        "odd_words": share(odd[code], at),
        "repeats": share(again, at),
        "runs": share(run, at),
        "stops": share(end[code] & ~odd[code], at),
        "short_words": share(short[code] & ~odd[code], at),
    }


#: Kinds of bytes: 0 white space, 1 lower case, 2 upper case, 3 digit, 4 punctuation of prose, 5 other symbol, 6 non-ASCII.
_KIND = np.full(256, 5, np.int64)
_KIND[:33], _KIND[97:123], _KIND[65:91], _KIND[48:58], _KIND[128:] = 0, 1, 2, 3, 6
_KIND[list(b".,;:'\"-()?")] = 4


def hashed_shapes(texts: pa.Array, columns: int) -> np.ndarray:
    """Per text, the frequencies of its hashed runs of five byte kinds, as rows that sum to 1."""
    data, starts = text_bytes(texts)
    n = max(0, len(data) - 4)
    kind, shape = _KIND[data], np.zeros(n, np.int64)
    for i in range(5):
        shape = shape * 7 + kind[i : i + n]
    owner = np.repeat(np.arange(len(texts)), np.diff(starts))
    inside = owner[:n] == owner[4 : 4 + n]
    keys = owner[:n][inside] * columns + (shape[inside] * 2654435761 >> 7) % columns
    counts = np.bincount(keys, minlength=len(texts) * columns).reshape(len(texts), columns).astype(np.float32)
    return counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
