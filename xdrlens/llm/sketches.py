"""Count-min sketches over keys that tasks derive from rows.

Every task counts its own keys in a fixed number of cells, and the tasks' sketches
are added up cell by cell, block by block, on the executors.  A count read from
the merged sketch is never below the true one, so a filter on it loses nothing.
The merged sketch has a fixed size and may be sent to every task; it travels compressed.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

BLOCK_CELLS = 1 << 20


def key_cells(keys: np.ndarray, log_cells: int, row: int) -> np.ndarray:
    """The cell of each 64-bit key in one row of the sketch."""
    return ((keys * np.uint64((0xD1342543DE82EF95, 0xAF251AF3B0F025B5)[row])) >> np.uint64(64 - log_cells)).astype(np.int64) + (row << log_cells)


class Sketch:
    """Merged counts of up to 255 per cell, or one bit per cell: seen at least twice."""

    def __init__(self, cells: np.ndarray, log_cells: int, rows: int, bits: bool):
        self.cells, self.log_cells, self.rows, self.bits = cells, log_cells, rows, bits

    def __getstate__(self) -> dict:
        return vars(self) | {"cells": zlib.compress(self.cells, 1)}

    def __setstate__(self, state: dict) -> None:
        vars(self).update(state | {"cells": np.frombuffer(zlib.decompress(state["cells"]), np.uint8)})

    def read(self, keys: np.ndarray) -> np.ndarray:
        """An upper bound of each key's count; with bits, whether it may have been seen twice."""
        found = None
        for row in range(self.rows):
            at = key_cells(keys, self.log_cells, row)
            value = (self.cells[at >> 3] >> (7 - (at & 7)).astype(np.uint8)) & 1 if self.bits else self.cells[at]
            found = value if found is None else np.minimum(found, value)
        return found.astype(bool) if self.bits else found


def sketch_keys(df: DataFrame, keys: Callable[[pa.RecordBatch], Iterator[np.ndarray]], log_cells: int, rows: int = 1, bits: bool = True) -> Sketch:
    """Count the 64-bit keys that ``keys`` yields for each Arrow batch of ``df``.

    The sketch has ``rows`` times 2**``log_cells`` cells.
    """
    total = rows << log_cells
    block_cells = min(BLOCK_CELLS, 1 << log_cells)
    size = block_cells // 8 if bits else block_cells

    def add(held: np.ndarray, own: np.ndarray) -> None:
        if bits:
            seen, again = held.reshape(2, -1), own.reshape(2, -1)
            seen[1] |= again[1] | (seen[0] & again[0])
            seen[0] |= again[0]
        else:
            held += np.minimum(own, 255 - held)

    def note(cells: np.ndarray, at: np.ndarray, times: np.ndarray) -> None:
        """Count keys in cells; with bits, ``cells`` has a row for what was seen and one for what was seen again."""
        if not bits:
            cells[0, at] = np.minimum(cells[0, at] + times, 255)
            return
        mask = np.uint8(128) >> (at & 7).astype(np.uint8)
        places, starts = np.unique(at >> 3, return_index=True)
        if len(places):
            once, twice = np.bitwise_or.reduceat(mask, starts), np.bitwise_or.reduceat(np.where(times > 1, mask, np.uint8(0)), starts)
            cells[1, places] |= twice | (cells[0, places] & once)
            cells[0, places] |= once

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cells = np.zeros((2, total // 8) if bits else (1, total), np.uint8)
        for batch in batches:
            for found in keys(batch):
                for row in range(rows):
                    note(cells, *np.unique(key_cells(found, log_cells, row), return_counts=True))
        for block in range(total // block_cells):
            own = cells[:, block * size : (block + 1) * size]
            if own[0].any():
                yield pa.RecordBatch.from_arrays([pa.array([block], pa.int32()), pa.array([zlib.compress(np.ascontiguousarray(own), 1)], pa.binary())], ["block", "cells"])

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for block, packed in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                own = np.frombuffer(zlib.decompress(packed), np.uint8)
                add(sums.setdefault(block, np.zeros(len(own), np.uint8)), own)
        for block, held in sums.items():
            yield pa.RecordBatch.from_arrays([pa.array([block], pa.int32()), pa.array([zlib.compress(held.reshape(2, -1)[1] if bits else held, 1)], pa.binary())], ["block", "cells"])

    schema = "block int, cells binary"
    merged = np.zeros(total // 8 if bits else total, np.uint8)
    for row in df.mapInArrow(count, schema).repartition("block").mapInArrow(merge, schema).collect():
        merged[row.block * size : (row.block + 1) * size] = np.frombuffer(zlib.decompress(row.cells), np.uint8)
    return Sketch(merged, log_cells, rows, bits)
