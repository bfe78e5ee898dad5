"""Several k-means fits over the same rows, which advance together in each pass.

Fits start from bands of equal size: rows in order of their signed feature sum are cut into k
parts of n / k rows, and the means of the parts are the first centres.  A pass assigns every
row to its nearest centre in each fit and sends one row per fit and centre.  A fit whose
centres stay as they are leaves the following passes.

Most rounds of a fit move its centres by very little, and then only rows on the border between
two clusters can change sides.  A pass therefore also counts rows by their margin, the lead of
the nearest centre over the second.  While centres have moved by less than half a margin, a row
with that margin stays where it is.  So a bounded number of border rows is taken out, and the
fit goes on with these and the sums of all others, round by round as before, until its centres
have moved too far or no row changes.  The next pass reads all rows again.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from xdrlens.functions.distance import squared_distance
from xdrlens.operators.clustering import Clustering, signed_sum, usable_points
from xdrlens.operators.ordering import global_position

TOLERANCE = 1e-12
BORDER_ROWS = 1 << 17  # the most rows that a fit takes out between two passes
MARGINS = 80  # classes of margins, each half as wide again as the one below


@dataclass
class Fit:
    """Centres with the rows nearest to each and their summed squared distance."""

    centres: list[list[float]]
    sizes: list[int]
    costs: list[float]
    rounds: int = 0
    settled: bool = False
    stable: bool = False  # no border row changed in the last round between two passes

    def clustering(self, features: Sequence[str], signs: Sequence[float]) -> Clustering:
        """The fit with its centres ordered from least to most."""
        return Clustering(list(features), self.centres, self.sizes, sum(self.costs), self.rounds, list(signs)).ordered()


def equal_band_starts(ranked: DataFrame, place: str, rows: int, features: Sequence[str], counts: Sequence[int]) -> dict[int, list[list[float]]]:
    """Per number of centres, the feature means of its bands of rows, by ``place`` from 0."""
    bands = F.array(*[F.struct(F.lit(k).alias("fit"), F.expr(f"{place} * {k} div {rows}").cast("int").alias("band")) for k in counts])
    means = ranked.select(*features, F.inline(bands)).groupBy("fit", "band").agg(*[F.avg(f).alias(f) for f in features]).collect()
    return {k: [[r[f] for f in features] for r in sorted(means, key=lambda r: r["band"]) if r["fit"] == k] for k in counts}


def _width(centres: np.ndarray) -> float:
    """The largest distance between two centres."""
    return float(np.sqrt(((centres[:, None] - centres[None]) ** 2).sum(2)).max())


def nearest_centres(columns: Sequence[np.ndarray], centres: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Per row, the nearest centre (lowest number on ties) and the squared distances to it and to the second."""
    near, least, second = np.zeros(len(columns[0]), np.int64), np.inf, np.full(len(columns[0]), np.inf)
    for i, centre in enumerate(centres):
        square = sum((x - v) * (x - v) for x, v in zip(columns, centre, strict=True))
        if i:
            near = np.where(square < least, i, near)
            second = np.minimum(second, np.maximum(least, square))
        least = np.minimum(least, square)
    return near, least, second


def _margin_class(least: np.ndarray, second: np.ndarray, width: float) -> np.ndarray:
    """Class of each row's margin, from its two smallest squared distances: below ``_reach`` of it."""
    if not width:  # one centre, or several at one place
        return np.where(np.isinf(second), MARGINS - 1, 0)
    share = (np.sqrt(second) - np.sqrt(least)) / width
    exponent = (np.maximum(share * share, 1e-30).view(np.int64) >> 52) - 1022  # as frexp gives it, in a fraction of the time
    return np.clip(exponent + (MARGINS - 2), 0, MARGINS - 1)


def _reach(margin_class: int, width: float) -> float:
    """Rows of higher classes lead by at least this much."""
    return width * 2.0 ** ((margin_class + 2 - MARGINS) / 2) if margin_class < MARGINS - 1 else math.inf


def _survey(points: DataFrame, features: Sequence[str], fits: dict[int, Fit]) -> dict[int, np.ndarray]:
    """One pass: per fit an array [centre, margin class] of row count, summed squared distance and feature sums."""
    centres = {k: np.array(fit.centres, float) for k, fit in fits.items()}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = {k: np.zeros((2 + len(features), len(c) * MARGINS)) for k, c in centres.items()}
        for batch in batches:
            columns = [c.to_numpy(zero_copy_only=False) for c in batch.columns]
            for k, own in centres.items():
                near, least, second = nearest_centres(columns, own)
                place = near * MARGINS + _margin_class(least, second, _width(own))
                for held, weights in zip(sums[k], (None, least, *columns), strict=True):
                    held += np.bincount(place, weights, len(held))
        for k, held in sums.items():
            used = np.flatnonzero(held[0])
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(used), k), pa.int32()), pa.array(used, pa.int32()), *[pa.array(h[used]) for h in held]], names)

    names = ["fit", "place", *[f"s{i}" for i in range(2 + len(features))]]
    schema = "fit int, place int, " + ", ".join(f"{n} double" for n in names[2:])
    doubles = points.select([F.col(f).cast("double") for f in features])
    found = {k: np.zeros((len(c) * MARGINS, 2 + len(features))) for k, c in centres.items()}
    for r in doubles.mapInArrow(run, schema).groupBy("fit", "place").agg(*[F.sum(n).alias(n) for n in names[2:]]).collect():
        found[r["fit"]][r["place"]] = r[2:]
    return {k: held.reshape(len(centres[k]), MARGINS, -1) for k, held in found.items()}


def _means(sums: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Means of the rows of each centre, from rows (count, squares, feature sums); a centre without rows stays."""
    return np.where(sums[:, :1] > 0, sums[:, 2:] / np.maximum(sums[:, :1], 1), centres)


def _moved(old: np.ndarray, new: np.ndarray) -> float:
    return float(np.sqrt(((old - new) ** 2).sum(1)).max())


def _settle_borders(points: DataFrame, features: Sequence[str], open_: dict[int, tuple[np.ndarray, np.ndarray, int]]) -> dict[int, tuple[list, list, int, bool]]:
    """Further rounds of each fit, from its centres, its sums by margin, and the highest margin class of its border rows.

    Returns centres, sizes, rounds, and whether the last round changed no row.
    """

    def border(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = [c.to_numpy(zero_copy_only=False) for c in batch.columns]
            for k, (centres, _, most) in open_.items():
                rows = np.flatnonzero(_margin_class(*nearest_centres(columns, centres)[1:], _width(centres)) <= most)
                if len(rows):
                    yield pa.RecordBatch.from_arrays([pa.array(np.full(len(rows), k), pa.int32()), *[pa.array(c[rows]) for c in columns]], ["fit", *names])

    def rounds(key: tuple, frame: pd.DataFrame) -> pd.DataFrame:
        first, sums, most = open_[key[0]]
        columns, fixed = [frame[n].to_numpy() for n in names], sums[:, most + 1 :].sum(1)
        centres, before, count, stable = _means(sums.sum(1), first), None, 0, False
        while _moved(first, centres) < 0.499 * _reach(most, _width(first)):
            near, least, _ = nearest_centres(columns, centres)
            stable = before is not None and bool((near == before).all())
            if stable:
                break
            own = np.stack([np.bincount(near, w, len(centres)) for w in (None, least, *columns)], 1)
            centres, before, count = _means(fixed + own, centres), near, count + 1
            sizes = (fixed + own)[:, 0]
        return pd.DataFrame({"fit": [key[0]], "centres": [centres.ravel()], "sizes": [sizes], "rounds": [count], "stable": [stable]})

    names = [f"x{i}" for i in range(len(features))]
    doubles = points.select([F.col(f).cast("double") for f in features])
    rows = doubles.mapInArrow(border, "fit int, " + ", ".join(f"{n} double" for n in names))
    done = rows.groupBy("fit").applyInPandas(rounds, "fit int, centres array<double>, sizes array<double>, rounds int, stable boolean").collect()
    return {r["fit"]: (np.reshape(r["centres"], (-1, len(features))).tolist(), [int(n) for n in r["sizes"]], r["rounds"], r["stable"]) for r in done}


def advance(points: DataFrame, features: Sequence[str], fits: dict[int, Fit]) -> None:
    """One pass: assign every row in each open fit, then move the centres to the means of their rows.

    Fits whose centres hardly move go on with their border rows.
    """
    borders = {}
    for k, sums in _survey(points, features, {k: fit for k, fit in fits.items() if not fit.settled}).items():
        fit, first, total = fits[k], np.array(fits[k].centres, float), sums.sum(1)
        new = _means(total, first)
        if not np.isfinite(new).all():
            raise ValueError("k-means needs finite features, found an infinite or NaN value")
        sizes, costs = [int(n) for n in total[:, 0]], total[:, 1].tolist()
        same = bool(np.abs(new - first).max() <= TOLERANCE * np.abs(new).max())
        # Sums over very many rows differ in their last digits, so equal sizes and cost end a fit too.
        same = same or (sizes == fit.sizes and (fit.stable or math.isclose(sum(costs), sum(fit.costs), rel_tol=TOLERANCE)))
        fits[k] = Fit(new.tolist(), sizes, costs, fit.rounds + 1, same)
        most = int(np.searchsorted(sums[:, :, 0].sum(0).cumsum(), BORDER_ROWS, "right")) - 1
        if not same and most >= 0 and _moved(first, new) < 0.499 * _reach(most, _width(first)):
            borders[k] = first, sums, most
    if borders:
        for k, (centres, sizes, rounds, stable) in _settle_borders(points, features, borders).items():
            fits[k] = Fit(centres, sizes, fits[k].costs, fits[k].rounds + rounds, False, stable)


def fit_from_equal_bands(df: DataFrame, features: Sequence[str], counts: Sequence[int], signs: Sequence[float], tie: str) -> tuple[dict[int, Fit], DataFrame]:
    """Fits with each number of centres in ``counts``, and the persisted rows they were fitted to.

    Rows with equal feature sums are ordered by ``tie``.  Numbers above that of the rows are left out.
    """
    points = usable_points(df, features).select(*features, tie, signed_sum(features, signs).alias("__sum"))
    ranked = global_position(points, [F.asc("__sum"), F.asc(tie)], "__place").persist(StorageLevel.MEMORY_AND_DISK)
    rows = ranked.count()
    starts = equal_band_starts(ranked, "__place", max(rows, 1), features, [k for k in counts if k <= rows])
    fits = {k: Fit(centres, [], []) for k, centres in starts.items()}
    while not all(fit.settled for fit in fits.values()):
        advance(ranked, features, fits)
    return fits, ranked


def silhouettes(points: DataFrame, features: Sequence[str], fits: dict[int, Fit]) -> dict[int, float]:
    """Mean silhouette of each fit with squared distances.

    The mean squared distance from a row to a cluster follows from the cluster's centre, size
    and cost, so rows are compared with clusters instead of each other.
    """

    def of_row(fit: Fit) -> Column:
        held = [(c, n, cost) for c, n, cost in zip(fit.centres, fit.sizes, fit.costs, strict=True) if n]
        squares = [squared_distance(features, c) for c, _, _ in held]
        own = F.array_min(F.array(*[F.struct(s.alias("square"), F.lit(i).alias("centre")) for i, s in enumerate(squares)]))["centre"]
        result = F.lit(0.0)
        for i, (_, n, cost) in enumerate(held):
            if n > 1 and len(held) > 1:
                inside = (squares[i] * F.lit(float(n)) + F.lit(cost)) / F.lit(float(n - 1))
                outside = F.least(*[squares[j] + F.lit(other_cost / m) for j, (_, m, other_cost) in enumerate(held) if j != i], F.lit(float("inf")))
                most = F.greatest(inside, outside)
                result = F.when(own == i, F.when(most > 0, (outside - inside) / most).otherwise(0.0)).otherwise(result)
        return result

    row = points.agg(*[F.avg(of_row(fit)).alias(str(k)) for k, fit in fits.items()]).first() if fits else {}
    return {k: row[str(k)] for k in fits}
