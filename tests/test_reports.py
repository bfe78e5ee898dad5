"""Reports without reference SQL, checked against brute-force pandas or exact counts."""

import datetime as dt

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from xdrlens.operators.quality import parse_session_time
from xdrlens.operators.scoring import centre_drift
from xdrlens.plans import ingest, saved_models, sessions
from xdrlens.schema import MEASURES


def _parse(text):
    if text is None:
        return None
    for fmt in ("%m/%d/%Y %H:%M", "%Y-%m-%d %H:%M:%S"):
        try:
            return dt.datetime.strptime(text, fmt)
        except ValueError:
            pass
    return None


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_late_records_match_pandas(spark, data_root, scale):
    folder = f"{data_root}/{scale}"
    raw = pd.read_parquet(f"{folder}/xdr_sessions.parquet", columns=["end_time", "delivered_at"])
    raw["end"] = raw["end_time"].map(_parse)
    raw["day"] = raw["delivered_at"].dt.date
    got = {r["delivery_day"]: r for r in sessions.late_records_report(spark, folder).collect()}
    assert len(got) == raw["day"].nunique()
    for day, g in raw.groupby("day"):
        ends = g["end"]
        readable = ends.notna()
        delay = (g["delivered_at"][readable] - pd.to_datetime(ends[readable])).dt.total_seconds()
        late = delay > 3600
        r = got[day]
        assert r["sessions"] == len(g)
        assert r["unreadable"] == int((~readable).sum())
        assert r["late"] == int(late.sum())
        if late.any():
            assert r["max_delay_hours"] == pytest.approx(delay[late].max() / 3600, rel=1e-12)
        else:
            assert r["max_delay_hours"] is None


def test_distinct_estimates_within_bounds(spark, sf01):
    raw = pd.read_parquet(f"{sf01}/xdr_sessions.parquet", columns=["msisdn", "imei", "last_location"])
    one = sessions.approx_subscriber_count(spark, sf01).first()
    assert abs(one["subscribers_estimate"] - raw["msisdn"].nunique()) <= 0.02 * raw["msisdn"].nunique()
    assert abs(one["handsets_estimate"] - raw["imei"].nunique()) <= 0.02 * raw["imei"].nunique()
    assert one["sessions"] == len(raw)
    truth = raw.groupby("last_location", dropna=False)["msisdn"].nunique()
    sizes = raw.groupby("last_location", dropna=False).size()
    for r in sessions.approx_distinct_subscribers_by_location(spark, sf01).collect():
        key = r["last_location"] if r["last_location"] is not None else np.nan
        want = truth[key] if r["last_location"] is not None else truth[truth.index.isna()].iloc[0]
        assert abs(r["subscribers_estimate"] - want) <= 0.05 * want
        if want == 0:
            assert r["subscribers_estimate"] == 0
        n = sizes[key] if r["last_location"] is not None else sizes[sizes.index.isna()].iloc[0]
        assert r["sessions"] == n


def _rank_ok(values, q, got):
    values = np.sort(values)
    n = len(values)
    lo = np.searchsorted(values, got, side="left") + 1
    hi = np.searchsorted(values, got, side="right")
    assert got in values
    assert lo / n - 0.01 <= q <= hi / n + 0.01


def test_measure_quantiles_within_rank_error(spark, sf01):
    raw = pd.read_parquet(f"{sf01}/xdr_sessions.parquet", columns=MEASURES)
    for r in sessions.approx_measure_quantiles(spark, sf01).collect():
        vals = raw[r["measure"]].dropna().to_numpy()
        assert r["present"] == len(vals)
        for q, col in ((0.25, "p25"), (0.5, "p50"), (0.75, "p75"), (0.99, "p99")):
            _rank_ok(vals, q, r[col])


def test_engagement_percentiles_within_rank_error(spark, sf01):
    eng = sessions.engagement_features(spark, sf01).toPandas()
    for r in sessions.approx_engagement_percentiles(spark, sf01).collect():
        vals = eng[r["feature"]].to_numpy()
        assert r["subscribers"] == len(vals)
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            _rank_ok(vals, q, r[col])


def test_csv_export_round_trip(spark, sf01):
    back = ingest.export_clean_sessions_csv(spark, sf01)
    clean = sessions.clean_sessions_frame(spark, sf01)
    assert back.schema == clean.schema or back.columns == clean.columns
    assert back.count() == clean.count()
    assert back.exceptAll(clean).count() == 0 and clean.exceptAll(back).count() == 0


def test_sessions_scored_with_saved_models(spark, sf01):
    out = saved_models.score_sessions_with_saved_models(spark, sf01).toPandas()
    eng = saved_models.engagement_score_saved_model(spark, sf01).toPandas().set_index("msisdn")
    exp = saved_models.experience_score_saved_model(spark, sf01).toPandas().set_index("session_id")
    keyed = spark.read.parquet(f"{sf01}/xdr_sessions.parquet").where(F.col("msisdn").isNotNull()).count()
    assert len(out) == keyed
    models = pd.read_parquet(f"{sf01}/model_centres.parquet")
    sat = models[(models.model_name == "satisfaction") & (models.version == "001")].sort_values("cluster")
    centres = np.array([list(c) for c in sat["centre"]])
    for r in out.head(500).itertuples():
        assert r.engagement_score == pytest.approx(eng.loc[r.msisdn, "engagement_score"])
        want_exp = exp.loc[r.session_id, "experience_score"]
        if pd.isna(want_exp):
            assert pd.isna(r.experience_score) and pd.isna(r.satisfaction)
            continue
        assert r.experience_score == pytest.approx(want_exp)
        d = ((centres - np.array([r.engagement_score, r.experience_score])) ** 2).sum(1)
        assert r.satisfaction == sat["cluster"].iloc[int(d.argmin())]


def test_satisfaction_shares_add_up(spark, sf01):
    scored = saved_models.score_sessions_with_saved_models(spark, sf01).toPandas().dropna(subset=["satisfaction"])
    share = saved_models.subscriber_satisfaction_share(spark, sf01).toPandas().set_index("msisdn")
    models = pd.read_parquet(f"{sf01}/model_centres.parquet").query("model_name == 'satisfaction' and version == '001'")
    satisfied = models["cluster"].iloc[int(models["centre"].map(sum).argmax())]
    scored["satisfaction"] = (scored["satisfaction"] == satisfied).astype(int)
    want = scored.groupby("msisdn")["satisfaction"].agg(["count", "sum"])
    assert len(share) == len(want)
    for msisdn, r in want.iterrows():
        assert share.loc[msisdn, "labelled_sessions"] == r["count"]
        assert share.loc[msisdn, "satisfied_sessions"] == r["sum"]
    makers = saved_models.handset_satisfaction_summary(spark, sf01).toPandas()
    assert makers["sessions"].sum() == len(scored)


def test_late_records_count_once_in_either_total(spark, sf01):
    impact = sessions.late_record_impact(spark, sf01).toPandas().set_index("msisdn")
    want = sessions.engagement_features(spark, sf01).toPandas().set_index("msisdn").loc[impact.index]
    assert np.allclose(impact["dur_ms"], want["dur_ms"]) and (impact["session_count"] == want["session_count"]).all()
    in_time = impact[impact.late_sessions == 0]
    assert 0 < len(in_time) < len(impact)
    assert (in_time["dur_ms"] == in_time["dur_ms_on_time"]).all() and (impact["dur_ms_on_time"] <= impact["dur_ms"]).all()


def test_session_times_ignore_the_time_zone(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:  # 02:30 on this day does not exist in New York
        rows = spark.createDataFrame([("3/8/2026 02:30",), ("2026-03-08 02:30:00",), ("soon",), (None,)], "t string")
        assert [r[0] for r in rows.select(parse_session_time(rows.t).cast("string")).collect()] == ["2026-03-08 02:30:00"] * 2 + [None] * 2
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_centre_drift_compares_on_the_earlier_scale(spark):
    rows = [("m", "1", 4, ["a", "b"], [1.0, 0.0], [2.0, 1.0], 1), ("m", "2", 9, ["b", "a"], [0.0, 1.0], [1.0, 4.0], 2), ("m", "2", 8, ["b", "a"], [5.0, 1.0], [1.0, 4.0], 2)]
    centres = spark.createDataFrame(rows, "model_name string, version string, cluster int, feature_names array<string>, centre array<double>, norms array<double>, trained_at int")
    assert sorted(map(tuple, centre_drift(centres).collect())) == [("m", "1", "2", 0, 4, 9, 1.0), ("m", "1", "2", 1, None, 8, None)]


def test_related_jobs_leave_each_others_tables(spark, sf001):
    features, loaded = sessions.engagement_features(spark, sf001), ingest.load_sessions(spark, sf001)
    before = features.count(), loaded.count()
    for job in (sessions.engagement_norms, sessions.normalize_engagement, sessions.rank_subscribers, ingest.quarantine_bad_lines):
        job(spark, sf001).count()
    assert (features.count(), loaded.count()) == before
