"""K-means from several spread-out starts, which all advance in the same passes over the rows.

Start s of m takes its centres where the rows, in a fixed order, reach the share (2s + 1) / 2m: the
first centre at that share of the row count, each further one at that share of the summed squared
distances to the nearest centre so far.  Far rows weigh more, so centres spread out, and other starts
take other rows.  No random numbers are involved, so a rerun gives the same fits.

A running sum over all rows would need one task.  Here the sum is taken over ranges of places, and
the range in which the share is reached is cut again, until it is a single row.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from xdrlens.operators.clustering import usable_points
from xdrlens.operators.ordering import global_position
from xdrlens.operators.shared_fits import Fit, advance, nearest_centres

RANGES = 1000
SAME_COST = 1e-9


def _range_sums(ranked: DataFrame, features: Sequence[str], low: Sequence[int], size: int, step: int, centres: Sequence[Sequence[Sequence[float]]]) -> DataFrame:
    """Per start, squared distances to its nearest centre, summed over parts of ``step`` places from ``low`` on."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = -(-size // step)
        rows, squares = np.zeros((2, len(low), parts))
        for batch in batches:
            place, *columns = [c.to_numpy(zero_copy_only=False) for c in batch.columns]
            for s, (first, own) in enumerate(zip(low, centres, strict=True)):
                inside = (place >= first) & (place < first + size)
                if inside.any():
                    part = (place[inside] - first) // step
                    _, least, _ = nearest_centres([c[inside] for c in columns], np.array(own, float))
                    at = part.min()  # a batch spans few parts
                    held = np.bincount(part - at)
                    rows[s, at : at + len(held)] += held
                    squares[s, at : at + len(held)] += np.bincount(part - at, least)
        start, part = np.nonzero(rows)
        yield pa.RecordBatch.from_arrays([pa.array(start, pa.int32()), pa.array(part, pa.int32()), pa.array(squares[start, part])], ["start", "part", "square"])

    wanted = ranked.where(F.col("__place").between(min(low), max(low) + size - 1))
    found = wanted.select("__place", *[F.col(f).cast("double") for f in features]).mapInArrow(run, "start int, part int, square double")
    return found.groupBy("start", "part").agg(F.sum("square").alias("square"))


def _rows_at(ranked: DataFrame, features: Sequence[str], places: Sequence[int]) -> list[list[float]]:
    """The rows at some places."""
    at = {r["__place"]: [float(r[f]) for f in features] for r in ranked.where(F.col("__place").isin(list(places))).select("__place", *features).collect()}
    return [at[place] for place in places]


def _reaching_rows(ranked: DataFrame, features: Sequence[str], rows: int, centres: Sequence[Sequence[Sequence[float]]]) -> list[list[float]]:
    """Per start, the first row where the running sum of squared distances reaches its share of the total.

    ``__place`` numbers the rows from 0.  Each pass cuts the range of every start into RANGES parts.
    """
    low, size, before, goal = [0] * len(centres), rows, [0.0] * len(centres), [None] * len(centres)
    while True:
        step = -(-size // RANGES)
        found = _range_sums(ranked, features, low, size, step, centres).orderBy("start", "part").collect()
        for s in range(len(centres)):
            own = [r for r in found if r["start"] == s]
            if goal[s] is None:
                goal[s] = sum(r["square"] for r in own) * (2 * s + 1) / (2 * len(centres))
            # Rounding may leave the sum of a range just short of the goal: then its last row with any distance reaches it.
            reached = max((r for r in own if r["square"] > 0), key=lambda r: r["part"], default=own[0])
            total = before[s]
            for r in own:
                if total + r["square"] >= goal[s]:
                    reached = r
                    break
                total += r["square"]
            else:
                total = before[s] + sum(r["square"] for r in own if r["part"] < reached["part"])
            low[s], before[s] = low[s] + reached["part"] * step, total
        if step == 1:
            return _rows_at(ranked, features, low)
        size = step


def fit_from_starts(df: DataFrame, features: Sequence[str], k: int, order: str, starts: int = 10) -> list[Fit]:
    """Fits of k centres to the complete rows of ``df``, one per start; ``order`` is unique."""
    points = usable_points(df, features).select(*features, order)
    ranked = global_position(points, [F.asc(order)], "__place").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        rows, spread = ranked.agg(F.count(F.lit(1)), sum((F.sum(F.abs(f)) for f in features), F.lit(0.0))).first()
        if not rows:
            raise ValueError("k-means needs at least one complete row")
        if not spread < float("inf"):
            raise ValueError("k-means needs finite features, found an infinite or NaN value")
        firsts = [(2 * s + 1) * rows // (2 * starts) for s in range(starts)]
        centres = [[row] for row in _rows_at(ranked, features, firsts)]
        for _ in range(k - 1):
            for own, row in zip(centres, _reaching_rows(ranked, features, rows, centres), strict=True):
                own.append(row)
        fits = {s: Fit(own, [], []) for s, own in enumerate(centres)}
        while not all(fit.settled for fit in fits.values()):
            advance(ranked, features, fits)
        return [fits[s] for s in range(starts)]
    finally:
        ranked.unpersist()


def cheapest(fits: Sequence[Fit]) -> int:
    """Number of the fit with the lowest cost, the first of those that differ by rounding alone."""
    costs = [sum(fit.costs) for fit in fits]
    return next(s for s, cost in enumerate(costs) if cost <= min(costs) * (1 + SAME_COST))
