"""Word and shingle hashes of whole texts, computed with numpy over Arrow string buffers.

A word is a run of bytes other than space and the control characters 9 to 13;
the letters A-Z count as lower case. A text's word hashes are 64-bit and depend on
the words alone, so they can be compared between tasks and runs.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_CHUNK = 1 << 21
_BASE = np.uint64(0x9E3779B97F4A7C15)
_SEPARATOR = np.zeros(256, dtype=bool)
_SEPARATOR[[32, *range(9, 14)]] = True


def mix(values: np.ndarray) -> np.ndarray:
    """A 64-bit finaliser: every input bit reaches every output bit."""
    v = values.astype(np.uint64, copy=True)
    v ^= v >> np.uint64(30)
    v *= np.uint64(0xBF58476D1CE4E5B9)
    v ^= v >> np.uint64(27)
    v *= np.uint64(0x94D049BB133111EB)
    v ^= v >> np.uint64(31)
    return v


def _letters() -> np.ndarray:
    folded = np.arange(256, dtype=np.uint64)
    folded[65:91] += np.uint64(32)
    return mix((folded + np.uint64(1)) * _BASE)


_LETTER = _letters()
_POWER = np.cumprod(np.full(1 << 16, _BASE, dtype=np.uint64))


def string_buffer(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and the n + 1 offsets of its rows (null: no bytes)."""
    column = column.cast(pa.large_string()).fill_null("")
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    raw = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return raw[bounds[0] : bounds[-1]], bounds - bounds[0]


def hash_words(raw: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in order, and the n + 1 word offsets of the n rows."""
    hashes, starts = [], []
    low = 0
    while low < len(raw):
        high = min(len(raw), low + _CHUNK)
        while high < len(raw) and not _SEPARATOR[raw[high]]:
            step = np.flatnonzero(_SEPARATOR[raw[high : high + 4096]])
            high = high + int(step[0]) if len(step) else min(len(raw), high + 4096)
        part = raw[low:high]
        gap = _SEPARATOR[part]
        edge = np.zeros(len(part) + 1, dtype=bool)
        edge[0] = edge[-1] = True
        inner = bounds[np.searchsorted(bounds, low) : np.searchsorted(bounds, high, side="right")] - low
        edge[inner] = True
        begins = np.flatnonzero(~gap & (edge[:-1] | np.concatenate(([True], gap[:-1]))))
        ends = np.flatnonzero(~gap & (edge[1:] | np.concatenate((gap[1:], [True])))) + 1
        if len(begins):
            lengths = ends - begins
            place = np.arange(len(part)) - np.repeat(begins, np.diff(np.append(begins, len(part)))) if begins[0] == 0 else None
            if place is None:
                place = np.zeros(len(part), dtype=np.int64)
                place[begins[0] :] = np.arange(begins[0], len(part)) - np.repeat(begins, np.diff(np.append(begins, len(part))))
            value = _LETTER[part] * _POWER[place & 0xFFFF]
            value[gap] = 0
            hashes.append(mix(np.add.reduceat(value, begins) + lengths.astype(np.uint64) * _BASE))
            starts.append(begins + low)
        low = high
    if not hashes:
        return np.zeros(0, np.uint64), np.zeros(len(bounds), np.int64)
    return np.concatenate(hashes), np.searchsorted(np.concatenate(starts), bounds)


def shingles(words: np.ndarray, size: int) -> np.ndarray:
    """Sorted distinct hashes of all runs of ``size`` words; a shorter text is one shingle; no words, none."""
    if not len(words):
        return np.zeros(0, np.uint64)
    width = min(size, len(words))
    count = len(words) - width + 1
    total = np.full(count, width, dtype=np.uint64)
    for i in range(width):
        total *= _BASE
        total += words[i : i + count]
        total ^= total >> np.uint64(32)
    return np.unique(mix(total))


def pieces(batch: pa.RecordBatch, text: str = "text", limit: int = 1 << 19):
    """Slices of a batch whose texts hold at most ``limit`` bytes together (a longer text is a slice of its own)."""
    lengths = np.asarray(pc.binary_length(batch.column(text).cast(pa.large_string())).fill_null(0), dtype=np.int64)
    total, start = 0, 0
    for i, n in enumerate(lengths):
        if total + n > limit and i > start:
            yield batch.slice(start, i - start)
            total, start = 0, i
        total += int(n)
    if start < batch.num_rows:
        yield batch.slice(start)


def shingle_sets(column: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The shingle sets of all rows of a string column: sorted distinct hashes row after row, and n + 1 offsets.

    A text with fewer than ``size`` words is one shingle, a text without words an empty set.
    """
    words, bounds = hash_words(*string_buffer(column))
    counts = np.diff(bounds)
    windows = np.where(counts >= size, counts - size + 1, (counts > 0).astype(np.int64))
    offsets = np.concatenate(([0], np.cumsum(windows)))
    source = np.arange(offsets[-1]) - np.repeat(offsets[:-1] - bounds[:-1], windows)
    padded = np.concatenate((words, np.zeros(size, np.uint64)))
    total = np.full(len(source), size, dtype=np.uint64)
    for i in range(size):
        total = total * _BASE + padded[source + i]
        total ^= total >> np.uint64(32)
    values = mix(total)
    for row in np.flatnonzero((counts > 0) & (counts < size)):
        values[offsets[row]] = shingles(words[bounds[row] : bounds[row + 1]], size)[0]
    for low, high in zip(offsets[:-1], offsets[1:], strict=True):
        values[low:high].sort()
    fresh = np.ones(len(values), dtype=bool)
    fresh[1:] = values[1:] != values[:-1]
    fresh[offsets[:-1][windows > 0]] = True
    kept = np.concatenate(([0], np.cumsum(fresh)))
    return values[fresh], kept[offsets]
