"""Row-median fill, features, scaling and ranking on a small hand-worked table."""

import math

import pytest
from pyspark.sql import functions as F

from xdrlens.operators.cleaning import impute_column_mean, impute_row_median
from xdrlens.operators.features import engagement_features, experience_features
from xdrlens.operators.scaling import column_l2_norms, normalize_columns
from xdrlens.schema import ENGAGEMENT_FEATURES, MEASURES

NAN = float("nan")
# Five sessions worked by hand; None is a missing value.
ROWS = [
    (0, "A", 10.0, 100.0, 20.0, 4.0, 2.0, 50.0, 5.0, 8.0, 1.0),
    (1, "A", None, 200.0, 40.0, 6.0, 2.0, 60.0, 10.0, 4.0, 2.0),
    (2, "B", 24.0, 300.0, 180.0, None, NAN, 30.0, 3.0, 9.0, 7.0),
    (3, None, 5.0, 50.0, 5.0, 1.0, 1.0, 10.0, 1.0, 0.0, 0.0),
    (4, "C", None, None, None, NAN, None, None, None, None, None),
]
SCHEMA = "session_id bigint, msisdn string, " + ", ".join(f"{m} double" for m in MEASURES)


@pytest.fixture()
def five(spark):
    return spark.createDataFrame(ROWS, SCHEMA)


def test_row_median_fill(five):
    out = {r["session_id"]: r for r in impute_row_median(five).collect()}
    assert out[1]["dur_ms"] == 8.0
    assert out[2]["rtt_dl_ms"] == 24.0 and out[2]["rtt_ul_ms"] == 24.0
    assert all(out[4][m] is None for m in MEASURES)
    assert out[0]["dur_ms"] == 10.0


def test_row_median_with_row_number_among_measures(five):
    numbered = five.withColumn("row_ordinal", F.col("session_id").cast("double"))
    out = {r["session_id"]: r for r in impute_row_median(numbered, [*MEASURES, "row_ordinal"]).collect()}
    assert out[1]["dur_ms"] == 6.0
    assert out[2]["rtt_dl_ms"] == 16.5
    assert out[4]["dur_ms"] == 4.0


def test_no_nan_survives_fill(five):
    out = impute_row_median(five).collect()
    assert not any(isinstance(r[m], float) and math.isnan(r[m]) for r in out for m in MEASURES)


def test_engagement_features_by_hand(five):
    eng = {r["msisdn"]: r for r in engagement_features(impute_row_median(five)).collect()}
    assert set(eng) == {"A", "B", "C"}
    assert (eng["A"]["dur_ms"], eng["A"]["total_traffic"], eng["A"]["session_count"]) == (18.0, 360.0, 2)
    assert (eng["B"]["dur_ms"], eng["B"]["total_traffic"], eng["B"]["session_count"]) == (24.0, 480.0, 1)
    assert (eng["C"]["dur_ms"], eng["C"]["total_traffic"], eng["C"]["session_count"]) == (0.0, 0.0, 0)


def test_experience_features_by_hand(five):
    exp = {r["session_id"]: r for r in experience_features(impute_row_median(five)).collect()}
    assert (exp[0]["rtt_ms"], exp[0]["tp_kbps"], exp[0]["retrans_bytes"]) == (6.0, 55.0, 9.0)
    assert (exp[1]["rtt_ms"], exp[1]["tp_kbps"], exp[1]["retrans_bytes"]) == (8.0, 70.0, 6.0)
    assert (exp[2]["rtt_ms"], exp[2]["tp_kbps"], exp[2]["retrans_bytes"]) == (48.0, 33.0, 16.0)
    assert exp[3]["msisdn"] is None and exp[3]["rtt_ms"] == 2.0
    assert exp[4]["rtt_ms"] is None


def test_normalised_engagement_by_hand(five):
    eng = engagement_features(impute_row_median(five))
    scaled = {r["msisdn"]: r for r in normalize_columns(eng, ENGAGEMENT_FEATURES, column_l2_norms(eng, ENGAGEMENT_FEATURES), keep=["msisdn"]).collect()}
    assert scaled["B"]["dur_ms_scaled"] == pytest.approx(0.8)
    assert scaled["A"]["session_count_scaled"] == pytest.approx(0.894427, abs=1e-6)
    assert scaled["C"]["total_traffic_scaled"] == 0.0


def test_zero_column_scales_to_zero(spark):
    df = spark.createDataFrame([("a", 0.0, 1.0), ("b", 0.0, 2.0)], "k string, x double, y double")
    out = normalize_columns(df, ["x", "y"], column_l2_norms(df, ["x", "y"]), keep=["k"]).collect()
    assert [r["x_scaled"] for r in out] == [0.0, 0.0]
    assert sum(r["y_scaled"] ** 2 for r in out) == pytest.approx(1.0)


def test_column_mean_fill(five):
    out = {r["session_id"]: r for r in impute_column_mean(five).collect()}
    assert out[1]["dur_ms"] == pytest.approx((10 + 24 + 5) / 3)
    assert out[2]["rtt_ul_ms"] == pytest.approx((2 + 2 + 1) / 3)
