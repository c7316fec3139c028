"""Words and word hashes of whole Arrow text columns, computed with numpy.

A word is a run of characters other than space, tab, newline, vertical tab,
form feed and carriage return. Its 64-bit hash is a polynomial over its UTF-8
bytes, each first replaced by a random constant; texts are hashed about 128 KB at
a time, so memory does not follow the length of a text.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import functions as F

PIECE = 1 << 17
SEPARATOR = np.zeros(256, dtype=bool)
SEPARATOR[[9, 10, 11, 12, 13, 32]] = True

_BYTE = np.random.default_rng(20).integers(0, 2**64, 256, dtype=np.uint64) | np.uint64(1)
_FOLDED = _BYTE.copy()
_FOLDED[65:91] = _BYTE[97:123]
_BASE = np.uint64(0x9E3779B97F4A7C15)
_powers = np.cumprod(np.full(1 << 12, _BASE))


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the 64 output bits."""
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return h ^ (h >> np.uint64(33))


def _power_table(n: int) -> np.ndarray:
    global _powers
    if n > len(_powers):
        _powers = np.cumprod(np.full(2 * n, _BASE))
    return _powers


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and the offset of each text; null is empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts, "")
    wide = pa.types.is_large_string(texts.type)
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64 if wide else np.int32)[texts.offset : texts.offset + len(texts) + 1]
    return np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8), at.astype(np.int64)


def _pieces(data: np.ndarray, lo: int, hi: int) -> Iterator[tuple[int, int]]:
    """Ranges of about PIECE bytes that end after a separator, so no word is cut."""
    while hi - lo > PIECE:
        gaps = np.flatnonzero(SEPARATOR[data[lo : lo + PIECE]])
        if len(gaps):
            cut = lo + int(gaps[-1]) + 1
        else:
            gaps = np.flatnonzero(SEPARATOR[data[lo + PIECE : hi]])
            cut = lo + PIECE + int(gaps[0]) + 1 if len(gaps) else hi
        yield lo, cut
        lo = cut
    if lo < hi:
        yield lo, hi


def _hash_range(data: np.ndarray, breaks: np.ndarray, table: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and hash of each word of ``data``; a word also ends where a text starts."""
    inside = ~SEPARATOR[data]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    first[breaks] = inside[breaks]
    starts = np.flatnonzero(first)
    if not len(starts):
        return starts, np.zeros(0, np.uint64)
    place = np.arange(len(data)) - np.repeat(np.append(0, starts), np.diff(np.concatenate(([0], starts, [len(data)]))))
    place[~inside] = 0
    value = table[data] * _power_table(int(place.max()) + 1)[place]
    value[~inside] = 0
    return starts, mix(np.add.reduceat(value, starts))


def word_hashes(texts: pa.Array, fold_case: bool) -> Iterator[np.ndarray]:
    """For each text, the hashes of its words in order; ``fold_case`` takes A-Z as a-z."""
    table = _FOLDED if fold_case else _BYTE
    data, at = text_bytes(texts)
    i, n = 0, len(at) - 1
    while i < n:
        j = max(i + 1, int(np.searchsorted(at, at[i] + PIECE, side="right")) - 1)
        if at[j] - at[i] > PIECE:
            parts = [_hash_range(data[lo:hi], np.zeros(0, np.int64), table)[1] for lo, hi in _pieces(data, at[i], at[j])]
            yield np.concatenate(parts)
        else:
            breaks = at[i:j] - at[i]
            starts, hashes = _hash_range(data[at[i] : at[j]], breaks[breaks < at[j] - at[i]], table)
            cuts = np.searchsorted(starts, np.append(breaks, at[j] - at[i]))
            for a, b in zip(cuts[:-1], cuts[1:], strict=True):
                yield hashes[a:b]
        i = j


def hash_of_word(word: str, fold_case: bool) -> int:
    """The hash that ``word_hashes`` gives a single word."""
    return int(next(word_hashes(pa.array([word]), fold_case))[0])


_PLACES = mix(np.arange(1, 65, dtype=np.uint64)) | np.uint64(1)


def window_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """One hash for each window of ``size`` consecutive words, in order."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    total = hashes[:n] * _PLACES[0]
    for k in range(1, size):
        total = total + hashes[k : k + n] * _PLACES[k]
    return mix(total)


def distinct(hashes: np.ndarray) -> np.ndarray:
    """The different values, sorted."""
    hashes = np.sort(hashes)
    return hashes[np.append(True, hashes[1:] != hashes[:-1])] if len(hashes) else hashes


def once_per_row(function: Callable[[pa.Array], pa.Array], kind: str):
    """An Arrow UDF that Spark computes once, also when later steps filter on parts of its result.

    Spark moves such filters below a deterministic UDF, which then runs a second time for them.
    """
    return F.arrow_udf(function, kind).asNondeterministic()
