"""Fits from equal bands, silhouettes, retraining and version changes, against plain numpy."""

import datetime as dt

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from xdrlens.operators import shared_fits
from xdrlens.operators.outliers import positive_values, quartiles
from xdrlens.operators.running_totals import running_totals
from xdrlens.operators.shared_fits import fit_from_equal_bands, silhouettes
from xdrlens.sources.models import read_models


def _fit(points, order, k):
    """Centres, nearest centres and squared distances of k-means from k equal bands."""
    points = points[order]
    band = np.arange(len(points)) * k // len(points)
    centres, before = np.array([points[band == b].mean(0) for b in range(k)]), None
    while True:
        squares = ((points[:, None] - centres[None]) ** 2).sum(2)
        nearest = squares.argmin(1)
        if before is not None and (nearest == before).all():
            return centres, nearest, squares.min(1)
        before = nearest
        centres = np.array([points[nearest == c].mean(0) if (nearest == c).any() else centres[c] for c in range(k)])


def _silhouette(points, nearest):
    """Mean silhouette from all pairs of rows."""
    squares, out = ((points[:, None] - points[None]) ** 2).sum(2), []
    for i, own in enumerate(nearest):
        mates = (nearest == own) & (np.arange(len(points)) != i)
        others = [squares[i, nearest == c].mean() for c in set(nearest) - {own}]
        a, b = squares[i, mates].mean() if mates.any() else 0, min(others, default=0)
        out.append((b - a) / max(a, b) if mates.any() and others and max(a, b) > 0 else 0)
    return np.mean(out)


def test_equal_rows_and_more_centres_than_rows(spark):
    rows = spark.createDataFrame([(1.0, i) for i in range(6)] + [(None, 9)], "x double, id long")
    fits, points = fit_from_equal_bands(rows, ["x"], [2, 6, 7], [1.0], "id")
    assert sorted(fits) == [2, 6] and fits[2].sizes == [6, 0] and sum(fits[6].sizes) == 6
    assert silhouettes(points, ["x"], fits) == {2: 0.0, 6: 0.0}


def test_border_rows_save_passes_and_give_the_same_fit(spark, monkeypatch):
    points = np.sort(np.random.default_rng(4).exponential(size=3000))
    rows = spark.createDataFrame([(float(x), i) for i, x in enumerate(points)], "x double, id long")
    monkeypatch.setattr(shared_fits, "BORDER_ROWS", 600)
    passes, advance = [], shared_fits.advance
    monkeypatch.setattr(shared_fits, "advance", lambda *a: (passes.append(1), advance(*a)))
    fit = fit_from_equal_bands(rows, ["x"], [5], [1.0], "id")[0][5]
    centres, nearest, squares = _fit(points[:, None], np.arange(3000), 5)
    assert np.allclose(fit.centres, centres) and fit.sizes == np.bincount(nearest).tolist() and np.isclose(sum(fit.costs), squares.sum())
    assert fit.rounds > len(passes) + 5


def test_running_totals_of_a_key_cut_into_blocks(spark, tmp_path):
    rows = [("hot" if i % 3 else f"k{i % 7}", i * 37 % 1009, float(i), i % 11) for i in range(1000)]
    df = spark.createDataFrame(rows, "key string, at int, x double, last int")
    keep = lambda table, name: (table.write.parquet(str(tmp_path / name)), spark.read.parquet(str(tmp_path / name)))[1]
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        got = running_totals(df, "key", ["at"], ["x"], ["last"], keep)
        blocks = spark.read.parquet(str(tmp_path / "blocks")).where("key = 'hot'").select("__block").distinct().count()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    table = pd.DataFrame(rows, columns=df.columns).sort_values("at")
    want = table.assign(x=table.groupby("key").x.cumsum(), last=table.groupby("key")["last"].cummax())
    assert {tuple(r) for r in got.collect()} == set(want.itertuples(index=False, name=None)) and blocks > 2


def test_quartiles_of_skewed_repeated_and_single_values(spark):
    draw = np.random.default_rng(2)
    columns = {"wide": np.exp(draw.normal(size=400) * 9), "same": np.full(400, 7.0), "few": draw.integers(-2, 4, 400).astype(float), "tiny": np.r_[np.full(399, np.nan), 5e-324], "close": 1 + draw.integers(0, 99, 400) * 2.0**-52, "none": np.zeros(400)}
    df = spark.createDataFrame(pd.DataFrame(columns))
    want = {}
    for name, values in columns.items():
        held = np.sort(values[values > 0])
        if len(held):
            want[name] = {q: held[int(np.ceil(share * len(held))) - 1] for q, share in (("q1", 0.25), ("q3", 0.75))}
    assert quartiles(positive_values(df, list(columns))) == want
    scaled = df.select([(F.col(c) * 1024.0).alias(c) for c in ("wide", "few")])
    assert quartiles(positive_values(scaled, ["wide", "few"])) == {c: {q: v * 1024 for q, v in want[c].items()} for c in ("wide", "few")}
