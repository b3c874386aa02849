"""Words and word shingles of whole text columns as flat numpy arrays.

The UTF-8 bytes of an Arrow string column are read in place: one mask marks the
white space (``\\x20`` and ``\\x09`` to ``\\x0D``), so every other run of bytes
inside a text is a word, and prefix sums of weighted bytes give every word a
64-bit hash at once.  No Python string is made.
"""

from __future__ import annotations

import ctypes
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 21
_ODD = np.uint64(0x9E3779B97F4A7C15)
_SHARE = np.uint64(0xD1B54A32D192ED03)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly over the 64-bit range (a bijection)."""
    x = np.asarray(x, dtype=np.uint64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def release_memory() -> None:
    """Return freed memory to the system, where it allows that.

    Python workers outlive their tasks and would otherwise keep as much as their largest batch took.
    """
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)


def text_slices(texts: pa.Array, most: int = SLICE_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """(first row, end row, bytes, offsets) for runs of rows of about ``most`` bytes.

    Null texts are empty.  A text longer than ``most`` is a run of its own, so
    no text is ever cut.  After the last run, memory that is free again goes back to the system.
    """
    texts = texts.cast(pa.large_string()).fill_null("")
    if len(texts) == 0:
        return
    _, offsets, data = texts.buffers()
    ends = np.frombuffer(offsets, dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    raw = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8)
    row = 0
    while row < len(texts):
        stop = int(np.searchsorted(ends, ends[row] + most, side="right")) - 1
        stop = min(max(stop, row + 1), len(texts))
        yield row, stop, raw[ends[row]:ends[stop]], ends[row:stop + 1] - ends[row]
        row = stop
    del texts, offsets, data, ends, raw
    release_memory()


@lru_cache(maxsize=2)
def _byte_values(fold: bool) -> np.ndarray:
    values = mix(np.arange(1, 257, dtype=np.uint64) * _ODD)
    if fold:
        values[65:91] = values[97:123]
    return values


@lru_cache(maxsize=1)
def _white() -> np.ndarray:
    white = np.zeros(256, dtype=bool)
    white[[0x20, *range(0x09, 0x0E)]] = True
    return white


def _powers(base: np.uint64, n: int) -> np.ndarray:
    steps = np.full(n, base, dtype=np.uint64)
    steps[:1] = 1
    return np.cumprod(steps, dtype=np.uint64)


@lru_cache(maxsize=2)
def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    return _powers(_ODD, n), _powers(np.uint64(pow(int(_ODD), -1, 1 << 64)), n)


def span_hashes(raw: np.ndarray, begins: np.ndarray, stops: np.ndarray, fold: bool = False) -> np.ndarray:
    """64-bit hash of the bytes of each span; with ``fold``, A-Z count as a-z."""
    n = len(raw)
    up, down = _power_tables(max(SLICE_BYTES, 1 << max(n - 1, 1).bit_length()))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_byte_values(fold)[raw] * up[:n], dtype=np.uint64)])
    return mix((sums[stops] - sums[begins]) * down[begins] + (stops - begins).astype(np.uint64))


def word_spans(inside: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Begin and end of each run of marked bytes; no run crosses the end of a text."""
    n = len(inside)
    padded = np.concatenate([[False], inside, [False]])
    starts = inside & ~padded[:-2]
    stops = inside & ~padded[2:]
    edge = ends[1:-1]
    edge = edge[(edge > 0) & (edge < n)]
    starts[edge] = inside[edge]
    stops[edge - 1] = inside[edge - 1]
    return np.flatnonzero(starts), np.flatnonzero(stops) + 1


def word_hashes(raw: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash of each word, with A-Z taken as a-z, and the number of words before each text.

    The second array has one entry more than there are texts.
    """
    begins, stops = word_spans(~_white()[raw], ends)
    return span_hashes(raw, begins, stops, fold=True), np.searchsorted(begins, ends, side="left")


def shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """For each text in order, the sorted hashes of its distinct shingles of ``width`` words.

    A text with fewer words has its whole word sequence as one shingle; a text
    without a word has none.
    """
    for _, _, raw, ends in text_slices(texts):
        words, before = word_hashes(raw, ends)
        rolled = np.zeros(max(0, len(words) - width + 1), np.uint64)
        for k in range(width):
            rolled = rolled * _SHARE + words[k:k + len(rolled)]
        rolled = mix(rolled)
        for lo, hi in zip(before[:-1].tolist(), before[1:].tolist(), strict=True):
            if hi - lo >= width:
                yield np.unique(rolled[lo:hi - width + 1])
            elif hi > lo:
                whole = np.array([hi - lo], np.uint64)
                for k in range(lo, hi):
                    whole = mix(whole * _SHARE + words[k:k + 1])
                yield whole
            else:
                yield np.zeros(0, np.uint64)
