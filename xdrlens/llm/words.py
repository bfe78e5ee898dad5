"""Hashes of the words of many texts at once, as numpy arrays.

A word is a run of bytes other than the ASCII blanks.  Its hash depends on its
bytes alone, so equal words have equal hashes in every task of every run.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 1 << 20

_BLANK = np.zeros(256, bool)
_BLANK[[32, *range(9, 14)]] = True
_BYTE_VALUES = np.random.default_rng(20260301).integers(1, 1 << 63, 256, np.uint64) | np.uint64(1)
_LOWER_VALUES = _BYTE_VALUES.copy()
_LOWER_VALUES[65:91] = _BYTE_VALUES[97:123]
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_kept: dict[str, object] = {}


def keep_in_worker(name: str, build: Callable[[], object]) -> object:
    """What ``build`` makes, kept for later tasks of this process until they want something of another name.

    Workers run the tasks of all jobs in turn, so each keeps only one such object.
    """
    if name not in _kept:
        _kept.clear()
        _kept[name] = build()
    return _kept[name]


def _base_powers(count: int) -> list[np.ndarray]:
    """Powers of the base and of its inverse, modulo 2**64."""
    powers = keep_in_worker("powers", lambda: [np.ones(1, np.uint64), np.ones(1, np.uint64)])
    if len(powers[0]) < count:
        for i, base in enumerate((_BASE, _BASE_INVERSE)):
            factors = np.full(count, base, np.uint64)
            factors[0] = 1
            powers[i] = np.cumprod(factors, dtype=np.uint64)
    return powers


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all others."""
    values = (values ^ (values >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(29))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(32))


def row_slices(batch: pa.RecordBatch, column: int, most: int = CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into slices whose texts hold about ``most`` bytes; a longer text is a slice of its own."""
    part = np.cumsum(pc.binary_length(batch.column(column)).fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64)) // most
    cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
    for start, stop in zip(cuts, cuts[1:]):
        if stop > start:
            yield batch.slice(start, stop - start)


def word_hashes(texts: pa.Array, lower: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of all texts, and the place of each text's first word (one entry more than texts).

    ``lower`` treats A to Z as a to z.  A null text has no words.
    """
    column = texts.cast(pa.large_binary()).fill_null(b"")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]]
    offsets = offsets - offsets[0]
    inner = ~_BLANK[data]
    first, last = inner.copy(), inner.copy()
    first[1:] &= ~inner[:-1]
    last[:-1] &= ~inner[1:]
    filled = offsets[:-1] < offsets[1:]
    for marks, at in ((first, offsets[:-1][filled]), (last, offsets[1:][filled] - 1)):
        marks[at] = inner[at]
    starts, stops = np.flatnonzero(first), np.flatnonzero(last) + 1
    hashes = np.empty(len(starts), np.uint64)
    values = _LOWER_VALUES if lower else _BYTE_VALUES
    at = 0
    while at < len(starts):
        end = max(at + 1, int(np.searchsorted(starts, starts[at] + CHUNK_BYTES)))
        low, high = starts[at], stops[end - 1]
        power, inverse = _base_powers(high - low + 1)
        sums = np.zeros(high - low + 1, np.uint64)
        np.cumsum(values[data[low:high]] * power[: high - low], out=sums[1:])
        hashes[at:end] = (sums[stops[at:end] - low] - sums[starts[at:end] - low]) * inverse[starts[at:end] - low]
        at = end
    return mix(hashes), np.searchsorted(starts, offsets)


def run_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """Hash of every run of ``length`` consecutive word hashes."""
    count = max(len(words) - length + 1, 0)
    total = np.zeros(count, np.uint64)
    for i in range(length):
        total = total * np.uint64(_BASE) + words[i : i + count]
    return mix(total)
