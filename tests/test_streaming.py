"""Streams fed in parts with a stop in between end equal to the batch jobs."""

import tempfile

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.compare import assert_same_rows
from xdrlens.operators.cleaning import impute_row_median
from xdrlens.operators.dedupe import keep_first
from xdrlens.operators.features import engagement_features
from xdrlens.plans import saved_models, sessions
from xdrlens.schema import SESSION_COLUMNS
from xdrlens.sources.export_lines import load_sessions, quarantine_lines
from xdrlens.streaming.dedupe_ingest import land_sessions_once
from xdrlens.streaming.delivery_volume import log_of_days, update_hourly_volume
from xdrlens.streaming.engagement_totals import update_engagement_totals
from xdrlens.streaming.line_ingest import QUARANTINE_SCHEMA, ingest_lines
from xdrlens.streaming.keyed_table import current_rows, update_rows
from xdrlens.streaming.scoring_streams import label_request_stream, score_experience_stream
from xdrlens.streaming.subscriber_satisfaction import update_subscriber_satisfaction


def _parts(df, column, n):
    """Split ``df`` into ``n`` parts in ``column`` order."""
    ranked = df.withColumn("__r", F.ntile(n).over(Window.orderBy(column, *df.columns[:1])))
    return [ranked.where(F.col("__r") == i + 1).drop("__r") for i in range(n)]


def _feed(parts, source, start, stop):
    """Deliver parts ``start`` to ``stop - 1`` as new files in the source folder."""
    for i in range(start, stop):
        parts[i].coalesce(1).write.parquet(f"{source}/part={i:03d}")


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="xdrlens-stream-")


def _two_runs(parts, scratch, run):
    source = f"{scratch}/source"
    _feed(parts, source, 0, 2)
    run(source)
    _feed(parts, source, 2, len(parts))
    return run(source)


def test_engagement_totals_resume(spark, sf01, scratch):
    raw = spark.read.parquet(f"{sf01}/xdr_sessions.parquet")
    parts = _parts(raw, "session_id", 4)
    out = _two_runs(parts, scratch, lambda src: update_engagement_totals(spark, src, f"{scratch}/t", 1))
    expected = engagement_features(impute_row_median(raw.select(*SESSION_COLUMNS))).join(
        raw.groupBy("msisdn").agg(F.max("delivered_at").alias("last_delivered_at")), "msisdn"
    )
    assert_same_rows(out, expected.toPandas(), "msisdn")


def test_dedupe_ingest_resume(spark, sf01, scratch):
    raw = spark.read.parquet(f"{sf01}/xdr_sessions.parquet").select(*SESSION_COLUMNS)
    parts = _parts(raw, "delivered_at", 4)
    out = _two_runs(parts, scratch, lambda src: land_sessions_once(spark, src, f"{scratch}/t", 1))
    expected = keep_first(raw, "session_id", "delivered_at")
    assert_same_rows(out, expected.toPandas(), "session_id")


def test_hourly_volume_resume(spark, sf01, scratch):
    raw = spark.read.parquet(f"{sf01}/xdr_sessions.parquet")
    parts = _parts(raw, "session_id", 3)
    out = _two_runs(parts, scratch, lambda src: update_hourly_volume(spark, src, f"{scratch}/t", 1))
    hour = F.date_trunc("hour", "delivered_at").cast("timestamp_ntz")
    ok = F.col("total_dl_bytes").isNotNull() & ~F.isnan("total_dl_bytes") & F.col("total_ul_bytes").isNotNull() & ~F.isnan("total_ul_bytes")
    expected = raw.groupBy(hour.alias("delivery_hour")).agg(
        F.count("*").alias("sessions"),
        F.countDistinct("msisdn").alias("subscribers"),
        F.coalesce(F.sum(F.when(ok, F.col("total_dl_bytes") + F.col("total_ul_bytes"))), F.lit(0.0)).alias("total_traffic"),
    )
    assert_same_rows(out, expected.toPandas(), "delivery_hour")
    day = out.select(F.date_format("delivery_hour", "yyyyMMdd")).first()[0]
    log = log_of_days(spark, f"{scratch}/t/hourly_log", [day])
    filters = log._jdf.queryExecution().executedPlan().toString().split("PartitionFilters: [")[1].split("PushedFilters")[0]
    assert "day_key" in filters and day in filters


def test_experience_scoring_stream(spark, sf01, scratch):
    raw = spark.read.parquet(f"{sf01}/xdr_sessions.parquet")
    models = spark.read.parquet(f"{sf01}/model_centres.parquet")
    parts = _parts(raw, "session_id", 3)
    out = _two_runs(parts, scratch, lambda src: score_experience_stream(spark, src, models, f"{scratch}/t", "001", 1))
    expected = saved_models.experience_score_saved_model(spark, sf01).join(raw.select("session_id", "delivered_at"), "session_id")
    assert_same_rows(out, expected.toPandas(), "session_id")


def test_satisfaction_scoring_stream(spark, sf01, scratch):
    raw = spark.read.parquet(f"{sf01}/score_requests.parquet")
    models = spark.read.parquet(f"{sf01}/model_centres.parquet")
    parts = _parts(raw, "request_id", 3)
    out = _two_runs(parts, scratch, lambda src: label_request_stream(spark, src, models, f"{scratch}/t", 1))
    expected = saved_models.predict_satisfaction(spark, sf01).join(raw.select("request_id", "requested_at"), "request_id")
    assert_same_rows(out, expected.toPandas(), "request_id")


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_subscriber_satisfaction_in_any_order(spark, data_root, scale, scratch):
    folder = f"{data_root}/{scale}"
    raw = spark.read.parquet(f"{folder}/xdr_sessions.parquet")
    models = spark.read.parquet(f"{folder}/model_centres.parquet")
    parts = [p.drop("mixed") for p in _parts(raw.withColumn("mixed", F.xxhash64("session_id")), "mixed", 4)]
    out = _two_runs(parts, scratch, lambda src: update_subscriber_satisfaction(spark, src, models, f"{scratch}/t", "001", 1, snapshot_every=3))
    assert spark.read.parquet(f"{scratch}/t/subscribers/listed").count() == 1

    placed = saved_models.experience_score_saved_model(spark, folder).where("experience_score IS NOT NULL").join(raw.select("session_id", "delivered_at"), "session_id")
    latest = placed.toPandas().sort_values(["delivered_at", "session_id"]).groupby("msisdn").tail(1)
    expected = saved_models.engagement_score_saved_model(spark, folder).toPandas().merge(latest, on="msisdn", how="left")
    own = models.where("model_name = 'satisfaction' AND version = '001'").orderBy("cluster").toPandas()
    centres = [dict(zip(names, centre, strict=True)) for names, centre in zip(own.feature_names, own.centre, strict=True)]
    best = max(range(len(centres)), key=lambda i: sum(centres[i].values()))

    def satisfied(row):
        if row.isna()[["engagement_score", "experience_score"]].any():
            return None
        return min(range(len(centres)), key=lambda i: sum((row[f] - v) ** 2 for f, v in centres[i].items())) == best

    expected["satisfied"] = expected.apply(satisfied, axis=1).astype(object)
    expected["session_id"] = expected.session_id.astype("Int64")
    assert_same_rows(out, expected[out.columns], "msisdn")


def test_snapshots_hold_the_latest_rows(spark, scratch):
    schema = "k string, x int, batch_id int"
    assert current_rows(spark, f"{scratch}/t", "k", schema).count() == 0
    batches = [[("a", 1), ("b", 1)], [("a", 2)], [], [("c", 3)], [("b", 4)]]
    for i, rows in [*enumerate(batches[:2]), (1, batches[1]), *list(enumerate(batches))[2:]]:  # batch 1 is repeated after its snapshot
        update_rows(spark.createDataFrame(rows, "k string, x int"), f"{scratch}/t", "k", i, snapshot_every=2)
    assert {tuple(r) for r in current_rows(spark, f"{scratch}/t", "k", schema).collect()} == {("a", 2), ("b", 4), ("c", 3)}


def test_line_ingest_holds_lines_until_header(spark, sf01, scratch):
    lines = spark.read.parquet(f"{sf01}/session_csv_lines.parquet")
    # Data lines first, headers last: every line must wait for its header.
    body = lines.where(F.col("line_no") != 1)
    parts = _parts(body, "line_id", 2) + [lines.where(F.col("line_no") == 1)]
    out = _two_runs(parts, scratch, lambda src: ingest_lines(spark, src, f"{scratch}/t", 1))
    assert_same_rows(out, load_sessions(lines).toPandas(), ["file_name", "line_no"])
    quarantine = spark.read.schema(QUARANTINE_SCHEMA).parquet(f"{scratch}/t/quarantine").drop("batch_id")
    assert_same_rows(quarantine, quarantine_lines(lines).toPandas(), ["file_name", "line_no"])


def test_registered_streams_match_batch(spark, sf01):
    from xdrlens.streaming.engagement_totals import streaming_engagement_totals

    out = streaming_engagement_totals(spark, sf01).drop("last_delivered_at")
    assert_same_rows(out, sessions.engagement_features(spark, sf01).toPandas(), "msisdn")
