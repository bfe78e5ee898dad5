"""Jobs over session records: filling, features, scaling, ranking and reports.

Every job reads ``xdr_sessions`` from the folder it is given.  Jobs whose
result is a table other jobs build on (clean sessions, engagement,
experience) write it to their output folder and return it read back.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from xdrlens.operators import quality, summaries
from xdrlens.operators.cleaning import impute_column_mean as fill_column_mean
from xdrlens.operators.cleaning import impute_row_median
from xdrlens.operators.dedupe import keep_first
from xdrlens.operators.features import (
    engagement_features as engagement_of,
)
from xdrlens.operators.features import (
    experience_features as experience_of,
)
from xdrlens.operators.features import (
    subscriber_experience_averages as experience_averages_of,
)
from xdrlens.operators.ordering import global_position
from xdrlens.operators.recovery import recover_numbers
from xdrlens.operators.scaling import column_l2_norms, normalize_columns
from xdrlens.plans.outputs import stage
from xdrlens.schema import ENGAGEMENT_FEATURES, EXPERIENCE_FEATURES, KEY, MEASURES, SESSION_COLUMNS
from xdrlens.sources.tables import read_sessions


def clean_sessions_frame(spark: SparkSession, folder: str) -> DataFrame:
    """Sessions with every missing measure filled by the row median (lazy, not written)."""
    return impute_row_median(read_sessions(spark, folder).select(*SESSION_COLUMNS))


def engagement_frame(spark: SparkSession, folder: str) -> DataFrame:
    """Per-subscriber engagement features (lazy)."""
    return engagement_of(clean_sessions_frame(spark, folder))


def experience_frame(spark: SparkSession, folder: str) -> DataFrame:
    """Per-session experience features (lazy)."""
    return experience_of(clean_sessions_frame(spark, folder))


def clean_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Fill missing measures with the row median; write the clean sessions table."""
    return stage(clean_sessions_frame(spark, folder), folder, "clean_sessions", "clean_sessions")


def recover_subscriber_numbers(spark: SparkSession, folder: str) -> DataFrame:
    """Give sessions without a subscriber number the one their SIM has elsewhere; write the sessions with their ``status``."""
    keep = lambda table, name: stage(table, folder, "recover_subscriber_numbers", name)
    recovered = recover_numbers(read_sessions(spark, folder).select(*SESSION_COLUMNS), keep)
    return keep(recovered, "sessions").select("session_id", KEY, "status")


def engagement_features(spark: SparkSession, folder: str, job: str = "engagement_features") -> DataFrame:
    """Duration, traffic and session count per subscriber; write the engagement table to the job's folder."""
    return stage(engagement_frame(spark, folder), folder, job, "engagement")


def experience_features(spark: SparkSession, folder: str, job: str = "experience_features") -> DataFrame:
    """Round-trip time, throughput and retransmission per session; write the experience table to the job's folder."""
    return stage(experience_frame(spark, folder), folder, job, "experience")


def impute_column_mean(spark: SparkSession, folder: str) -> DataFrame:
    """Fill missing measures with their column means over all sessions."""
    sessions = read_sessions(spark, folder).select("session_id", KEY, *MEASURES)
    return fill_column_mean(sessions)


def mean_filled_engagement(spark: SparkSession, folder: str) -> DataFrame:
    """Engagement totals per subscriber after filling with column means."""
    sessions = read_sessions(spark, folder).select("session_id", KEY, *MEASURES)
    return engagement_of(fill_column_mean(sessions))


def _norm_row(spark: SparkSession, norms: dict[str, float], features: list[str]) -> DataFrame:
    values = tuple(float(norms[f]) for f in features)
    return spark.createDataFrame([values], ", ".join(f"{f}_norm double" for f in features))


def engagement_norms(spark: SparkSession, folder: str) -> DataFrame:
    """Column L2 norms of the engagement features over all subscribers."""
    eng = engagement_features(spark, folder, "engagement_norms")
    return _norm_row(spark, column_l2_norms(eng, ENGAGEMENT_FEATURES), ENGAGEMENT_FEATURES)


def experience_norms(spark: SparkSession, folder: str) -> DataFrame:
    """Column L2 norms of the experience features over complete sessions."""
    exp = experience_features(spark, folder, "experience_norms")
    return _norm_row(spark, column_l2_norms(exp, EXPERIENCE_FEATURES), EXPERIENCE_FEATURES)


def normalize_engagement(spark: SparkSession, folder: str) -> DataFrame:
    """Engagement features divided by their column norms, one row per subscriber."""
    eng = engagement_features(spark, folder, "normalize_engagement")
    return normalize_columns(eng, ENGAGEMENT_FEATURES, column_l2_norms(eng, ENGAGEMENT_FEATURES), keep=[KEY])


def normalize_experience(spark: SparkSession, folder: str) -> DataFrame:
    """Experience features divided by their column norms, one row per session."""
    exp = experience_features(spark, folder, "normalize_experience")
    return normalize_columns(
        exp, EXPERIENCE_FEATURES, column_l2_norms(exp, EXPERIENCE_FEATURES), keep=["session_id", KEY]
    )


def rank_subscribers(spark: SparkSession, folder: str) -> DataFrame:
    """1-based rank of every subscriber by duration, traffic and session count, heaviest first."""
    eng = engagement_features(spark, folder, "rank_subscribers")

    def rank_by(metric: str, name: str) -> DataFrame:
        return global_position(eng.select(KEY, metric), [F.desc(metric), F.asc(KEY)], name, start=1).select(KEY, name)

    # The three numberings are independent chains of small jobs; run them side by side.
    metrics = (("dur_ms", "duration_rank"), ("total_traffic", "traffic_rank"), ("session_count", "frequency_rank"))
    with ThreadPoolExecutor(max_workers=len(metrics)) as pool:
        futures = {name: pool.submit(rank_by, metric, name) for metric, name in metrics}
        ranks = {name: f.result() for name, f in futures.items()}
    out = ranks["duration_rank"].join(ranks["traffic_rank"], KEY).join(ranks["frequency_rank"], KEY)
    return out.select(KEY, "duration_rank", "traffic_rank", "frequency_rank")


def session_row_ordinal(spark: SparkSession, folder: str) -> DataFrame:
    """0-based position of every session in session_id order."""
    ids = read_sessions(spark, folder).select("session_id")
    return global_position(ids, [F.asc("session_id")], "row_ordinal", start=0)


def subscriber_experience_averages(spark: SparkSession, folder: str) -> DataFrame:
    """Mean experience features per subscriber, for a one-to-one join with engagement."""
    return experience_averages_of(clean_sessions_frame(spark, folder))


def subscriber_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Engagement totals, average throughput, main handset and cells per subscriber."""
    return summaries.subscriber_profile(clean_sessions_frame(spark, folder))


def handset_experience_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Experience and usage per handset maker and model."""
    return summaries.handset_experience_summary(clean_sessions_frame(spark, folder))


def location_traffic_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Traffic, subscribers and throughput per last cell location."""
    return summaries.location_traffic_summary(clean_sessions_frame(spark, folder))


def top_subscribers_by_traffic(spark: SparkSession, folder: str) -> DataFrame:
    """The ten subscribers with the most traffic."""
    return summaries.top_subscribers_by_traffic(engagement_frame(spark, folder))


def top_handsets_by_subscribers(spark: SparkSession, folder: str) -> DataFrame:
    """The ten handset models with the most distinct subscribers."""
    return summaries.top_handsets_by_subscribers(read_sessions(spark, folder))


def approx_distinct_subscribers_by_location(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct subscribers per cell location."""
    return summaries.approx_distinct_by_location(read_sessions(spark, folder))


def approx_subscriber_count(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct subscribers and handsets over all records."""
    return summaries.approx_subscriber_count(read_sessions(spark, folder))


def approx_measure_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate quartiles and 99th percentile of every raw measure."""
    return quality.approx_measure_quantiles(read_sessions(spark, folder))


def approx_engagement_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate percentiles of per-subscriber traffic and duration."""
    eng = engagement_frame(spark, folder)
    probs = F.array(F.lit(0.5), F.lit(0.9), F.lit(0.99))
    wide = eng.agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("total_traffic", probs, 10000).alias("t"),
        F.percentile_approx("dur_ms", probs, 10000).alias("d"),
    )
    return wide.selectExpr("stack(2, 'total_traffic', n, t, 'dur_ms', n, d) AS (feature, subscribers, q)").select(
        "feature",
        F.col("subscribers").cast("bigint"),
        F.get("q", 0).alias("p50"),
        F.get("q", 1).alias("p90"),
        F.get("q", 2).alias("p99"),
    )


def session_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Missing, invalid and extreme values per raw measure."""
    return quality.session_quality_report(read_sessions(spark, folder))


def late_records_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per delivery day, records that landed more than an hour after their session ended."""
    return quality.late_records_report(read_sessions(spark, folder))


def multi_handset_subscribers(spark: SparkSession, folder: str) -> DataFrame:
    """Subscribers seen on more than one handset."""
    return summaries.multi_handset_subscribers(read_sessions(spark, folder))


def dedupe_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Sessions without re-sent copies: the first delivered record of each group of copies."""
    return keep_first(read_sessions(spark, folder).select(*SESSION_COLUMNS), "session_id", "delivered_at")


def engagement_features_deduped(spark: SparkSession, folder: str) -> DataFrame:
    """Engagement totals per subscriber after removing re-sent copies."""
    return engagement_of(impute_row_median(dedupe_sessions(spark, folder)))


def late_record_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Engagement totals per subscriber with and without records that landed more than a day late."""
    return quality.late_record_impact(clean_sessions_frame(spark, folder))
