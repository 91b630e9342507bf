"""Words, lines and their hashes in batches of texts, computed with numpy.

A slice is a run of neighbouring texts of an Arrow column: their UTF-8 bytes in
one array and the offsets at which each text starts.  Slices keep temporary
arrays small whatever the batch size; a text longer than the limit is a slice
of its own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20
#: A limit for slices whose arrays stay in the processor's cache.
CACHED_BYTES = 1 << 17

_BYTES = np.arange(256)
#: Words are runs of bytes other than space and the controls 0x09 to 0x0D.
WORD_BYTE = ~((_BYTES == 0x20) | ((_BYTES >= 0x09) & (_BYTES <= 0x0D)))
_CODES = np.random.default_rng(20240229).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 2**64)
_powers: list[np.ndarray] = []


def text_slices(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (first row, bytes, offsets) for runs of rows; offsets start at 0.  Null counts as empty."""
    if column.null_count:
        column = column.fill_null("" if pa.types.is_string(column.type) else b"")
    if not len(column):
        return
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    _, at, data = column.buffers()
    at = np.frombuffer(at, np.int64 if wide else np.int32)[column.offset:column.offset + len(column) + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(at, at[first] + limit, "right")) - 1)
        last = min(last, len(column))
        yield first, data[at[first]:at[last]], at[first:last + 1] - at[first]
        first = last


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    values = values ^ (values >> np.uint64(30))
    values = values * np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


def _power_tables(size: int) -> list[np.ndarray]:
    if not _powers or len(_powers[0]) < size:
        size = max(size, SLICE_BYTES + 1)
        _powers[:] = [np.concatenate([np.ones(1, np.uint64), np.multiply.accumulate(np.full(size - 1, base, np.uint64))])
                      for base in (_BASE, _INVERSE)]
    return _powers


class SpanHasher:
    """64-bit hashes of any byte ranges of one slice, from one pass over its bytes."""

    def __init__(self, data: np.ndarray):
        power, self._inverse = _power_tables(len(data) + 1)
        self._sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_CODES[data] * power[:len(data)], out=self._sums[1:])

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self._sums[ends] - self._sums[starts]) * self._inverse[starts])


def owners(offsets: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """The text that each byte position belongs to."""
    return np.searchsorted(offsets, positions, "right") - 1


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of all words; no word reaches over the end of a text."""
    if not len(data):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = WORD_BYTE[data]
    starts, ends = inside[1:-1] & ~inside[:-2], inside[1:-1] & ~inside[2:]
    cuts = offsets[(offsets > 0) & (offsets < len(data))]
    starts[cuts] = inside[cuts + 1]
    ends[cuts - 1] = inside[cuts]
    return np.flatnonzero(starts), np.flatnonzero(ends) + 1


def shingles(data: np.ndarray, offsets: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """(text, hash) of every run of ``width`` words; a shorter text with words is one shingle."""
    starts, ends = word_spans(data, offsets)
    if not len(starts):
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    words, text = SpanHasher(data)(starts, ends), owners(offsets, starts)
    count = np.bincount(text, minlength=len(offsets) - 1)
    first = np.concatenate([[0], np.cumsum(count)])[text]
    place, total = np.arange(len(text)) - first, count[text]
    padded = np.concatenate([words, np.zeros(width, np.uint64)])
    out = np.zeros(len(text), np.uint64)
    for k in range(width):
        out = out * np.uint64(_BASE) + np.where(place + k < total, padded[k:k + len(text)], np.uint64(0))
    keep = (place + width <= total) | ((place == 0) & (total < width))
    return text[keep], mix(out[keep])
