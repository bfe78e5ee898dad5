"""k-means: fixed points, the ten-round band start against numpy, ordering and scoring."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from xdrlens.plans import saved_models, scoring

BAND = 0.43


def lloyd_numpy(x, signs, k, rounds, ids):
    """Ten rounds of Lloyd's algorithm from the band start, written directly in numpy."""
    s = x @ np.asarray(signs, dtype=float)
    m, d = s.mean(), s.std()
    if k == 3:
        band = np.where(s < m - BAND * d, 0, np.where(s > m + BAND * d, 2, 1))
    else:
        band = np.where(s < m, 0, 1)
    centres = [x[band == j].mean(axis=0) if (band == j).any() else None for j in range(k)]
    for j in range(k):
        if centres[j] is None:
            others = np.array([c for c in centres if c is not None])
            near = ((x[:, None, :] - others[None, :, :]) ** 2).sum(-1).min(1)
            top = near.max()
            cand = [i for i in range(len(x)) if near[i] == top]
            centres[j] = x[min(cand, key=lambda i: ids[i])]
    centres = np.array(centres)
    for _ in range(rounds):
        dist = ((x[:, None, :] - centres[None, :, :]) ** 2).sum(-1)
        lab = dist.argmin(1)
        sizes = np.bincount(lab, minlength=k)
        centres = np.array([x[lab == j].mean(axis=0) if sizes[j] else centres[j] for j in range(k)])
    return centres, sizes


def _check_lloyd(spark_frame, features, signs, k, id_col, expected_rows):
    pdf = expected_rows.toPandas().dropna(subset=features)
    x = pdf[features].to_numpy(dtype=float)
    want_c, want_n = lloyd_numpy(x, signs, k, 10, list(pdf[id_col]))
    got = spark_frame.orderBy("cluster").collect()
    for j, r in enumerate(got):
        assert r["size"] == want_n[j]
        for i, f in enumerate(features):
            assert r[list(r.asDict())[1 + i]] == pytest.approx(want_c[j][i], rel=1e-9, abs=1e-15)


def test_engagement_lloyd_matches_numpy(spark, sf01):
    from xdrlens.plans.sessions import normalize_engagement

    _check_lloyd(scoring.engagement_clusters_lloyd(spark, sf01), scoring.ENG_SCALED, [1, 1, 1], 3, "msisdn", normalize_engagement(spark, sf01))


def test_experience_lloyd_matches_numpy(spark, sf01):
    from xdrlens.plans.sessions import normalize_experience

    _check_lloyd(scoring.experience_clusters_lloyd(spark, sf01), scoring.EXP_SCALED, [-1, 1, -1], 3, "session_id", normalize_experience(spark, sf01))


def test_satisfaction_lloyd_matches_numpy(spark, sf01):
    req = scoring.satisfaction_training(spark.read.parquet(f"{sf01}/score_requests.parquet"))
    _check_lloyd(scoring.satisfaction_clusters_lloyd(spark, sf01), ["engagement_score", "experience_score"], [1, 1], 2, "request_id", req)


def _fixed_point(points, centres):
    dist = ((points[:, None, :] - centres[None, :, :]) ** 2).sum(-1)
    lab = dist.argmin(1)
    for j in range(len(centres)):
        assert (lab == j).any(), "empty cluster"
        np.testing.assert_allclose(points[lab == j].mean(axis=0), centres[j], rtol=1e-9, atol=1e-15)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_fits_are_fixed_points_in_order(spark, data_root, scale):
    from xdrlens.plans.sessions import normalize_engagement, normalize_experience

    folder = f"{data_root}/{scale}"
    cases = [
        (scoring.engagement_clusters(spark, folder), normalize_engagement(spark, folder), scoring.ENG_SCALED, [1, 1, 1]),
        (scoring.experience_clusters(spark, folder), normalize_experience(spark, folder), scoring.EXP_SCALED, [-1, 1, -1]),
    ]
    for centres_df, rows, feats, signs in cases:
        pts = rows.toPandas().dropna(subset=feats)[feats].to_numpy(dtype=float)
        got = centres_df.orderBy("cluster").toPandas()
        centres = got[[c for c in got.columns if c.endswith("_centre")]].to_numpy()
        _fixed_point(pts, centres)
        sums = centres @ np.asarray(signs, dtype=float)
        assert list(sums) == sorted(sums)
        assert got["size"].sum() == len(pts)


def test_scores_are_distances_to_cluster_zero(spark, sf01):
    scored = scoring.score_subscribers(spark, sf01)
    centres = scoring.engagement_clusters(spark, sf01).orderBy("cluster").collect()
    c0 = [centres[0][f + "_centre"] for f in ["dur_ms", "total_traffic", "session_count"]]
    rows = scored.select(*scoring.ENG_SCALED, "engagement_score").where(F.col("engagement_score").isNotNull()).limit(200).collect()
    for r in rows:
        want = np.sqrt(sum((r[f] - c) ** 2 for f, c in zip(scoring.ENG_SCALED, c0, strict=True)))
        assert r["engagement_score"] == pytest.approx(want, rel=1e-9)
    keyed = spark.read.parquet(f"{sf01}/xdr_sessions.parquet").where(F.col("msisdn").isNotNull()).count()
    assert scored.count() == keyed


def test_end_to_end_labels_are_nearest_centre(spark, sf01):
    out = scoring.satisfaction_end_to_end(spark, sf01).toPandas()
    saved = scoring.read_models(spark, scoring.models_root(spark, sf01, "satisfaction_end_to_end")).where("model_name = 'satisfaction' and version = '001'")
    centres = np.array([r["centre"] for r in saved.orderBy("cluster").collect()])
    both = out.dropna(subset=["engagement_score", "experience_score"])
    pts = both[["engagement_score", "experience_score"]].to_numpy()
    lab = ((pts[:, None, :] - centres[None, :, :]) ** 2).sum(-1).argmin(1)
    assert (lab == both["satisfaction"].to_numpy()).all()
    assert centres[1].sum() > centres[0].sum()
    assert out["msisdn"].notna().all()


def test_fitted_models_score_the_same_sessions_alike(spark, sf001):
    fitted = scoring.satisfaction_end_to_end(spark, sf001).toPandas().set_index("session_id").sort_index()
    scoring.segment_satisfaction(spark, sf001)  # fits other rows and must leave the models alone
    models = scoring.models_root(spark, sf001, "satisfaction_end_to_end")
    served = saved_models.score_sessions_with_saved_models(spark, sf001, models=models).toPandas().set_index("session_id").sort_index()
    assert list(served.index) == list(fitted.index)
    for column in ("engagement_score", "experience_score", "satisfaction"):
        assert np.allclose(served[column].astype(float), fitted[column].astype(float), rtol=1e-9, equal_nan=True)


@pytest.mark.parametrize("job", [scoring.satisfaction_clusters, scoring.segment_satisfaction])
def test_request_fits_have_a_model_name_of_their_own(spark, sf001, job):
    job(spark, sf001)
    saved = scoring.read_models(spark, scoring.models_root(spark, sf001, job.__name__))
    assert {r["model_name"] for r in saved.select("model_name").distinct().collect()} == {"satisfaction_requests"}


def test_infinite_features_are_a_clear_error(spark):
    points = spark.createDataFrame([(1.0,), (float("inf"),), (2.0,)], "dur_ms double")
    with pytest.raises(ValueError, match="finite"):
        scoring.fit_kmeans(points, ["dur_ms"], 2)
