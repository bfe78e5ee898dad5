"""Fits from several starts against plain numpy, and the publishing of whole model sets."""

import numpy as np
import pytest

from xdrlens.operators import multi_start
from xdrlens.operators.multi_start import cheapest, fit_from_starts
from xdrlens.operators.shared_fits import Fit
from xdrlens.sources.models import read_models


def _fit(points, k, start, starts=10):
    """Summed squared distance and smallest cluster of the fit from one start; rows are in order."""
    centres = points[[(2 * start + 1) * len(points) // (2 * starts)]]
    while len(centres) < k:
        reach = ((points[:, None] - centres[None]) ** 2).sum(2).min(1).cumsum()
        centres = np.r_[centres, points[[np.searchsorted(reach, (2 * start + 1) * reach[-1] / (2 * starts))]]]
    before = None
    while True:
        squares = ((points[:, None] - centres[None]) ** 2).sum(2)
        nearest = squares.argmin(1)
        if before is not None and (nearest == before).all():
            return squares.min(1).sum(), np.bincount(nearest, minlength=k).min()
        before = nearest
        centres = np.array([points[nearest == c].mean(0) if (nearest == c).any() else centres[c] for c in range(k)])


def test_distances_are_summed_by_ranges_of_places(spark):
    points = np.random.default_rng(4).random((500, 2))
    rows = spark.createDataFrame([(i, *map(float, p)) for i, p in enumerate(points)], "__place long, x double, y double").repartitionByRange(3, "__place")
    low, size, step, centres = [0, 130], 250, 7, [[[0.1, 0.2]], [[0.5, 0.5], [0.9, 0.1]]]
    got = {(r.start, r.part): r.square for r in multi_start._range_sums(rows, ["x", "y"], low, size, step, centres).collect()}
    want = {}
    for s, first in enumerate(low):
        squares = ((points[:, None] - np.array(centres[s])[None]) ** 2).sum(2).min(1)[first : first + size]
        want |= {(s, at // step): squares[at : at + step].sum() for at in range(0, size, step)}
    assert got.keys() == want.keys() and np.allclose([got[k] for k in want], list(want.values()))


def test_equal_rows_and_costs_that_tie(spark):
    same = fit_from_starts(spark.createDataFrame([(2.0, i) for i in range(5)], "x double, id long"), ["x"], 2, "id", 3)
    assert [(f.centres, f.sizes) for f in same] == [([[2.0], [2.0]], [5, 0])] * 3
    assert cheapest([Fit([], [], [2.0]), Fit([], [], [1.0 + 1e-12]), Fit([], [], [1.0])]) == 1
    with pytest.raises(ValueError, match="at least one"):
        fit_from_starts(spark.createDataFrame([(None, 1)], "x double, id long"), ["x"], 2, "id")


def test_far_rows_are_found_in_more_rows_than_one_pass_can_tell_apart(spark):
    rows = np.r_[np.zeros(2500), np.full(2, 100.0), np.ones(2500)]
    fits = fit_from_starts(spark.createDataFrame([(float(x), i) for i, x in enumerate(rows)], "x double, id long"), ["x"], 3, "id", 4)
    want = [_fit(rows[:, None], 3, s, 4) for s in range(4)]
    assert np.allclose([sum(f.costs) for f in fits], [c for c, _ in want]) and [min(f.sizes) for f in fits] == [n for _, n in want]


def test_few_rows_are_fitted_in_two_passes(spark, monkeypatch):
    rows = np.sort(np.random.default_rng(6).exponential(size=400))
    passes, advance = [], multi_start.advance
    monkeypatch.setattr(multi_start, "advance", lambda *a: (passes.append(1), advance(*a)))
    fits = fit_from_starts(spark.createDataFrame([(float(x), i) for i, x in enumerate(rows)], "x double, id long"), ["x"], 3, "id", 4)
    want = [_fit(rows[:, None], 3, s, 4) for s in range(4)]
    assert np.allclose([sum(f.costs) for f in fits], [c for c, _ in want]) and [min(f.sizes) for f in fits] == [n for _, n in want]
    assert len(passes) == 2 < max(f.rounds for f in fits)
