"""Scoring arriving records with saved models: sessions by experience, requests by satisfaction.

Both are stateless streams: the saved model is read once when the query
starts and enters the plan as constants (experience) or as a small
broadcast table of centres per version (satisfaction, a stream-static
join).  Results go to a Parquet file sink, whose commit log gives each
micro-batch exactly once across restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from xdrlens.operators.cleaning import impute_row_median
from xdrlens.operators.features import experience_columns
from xdrlens.operators.scoring import label_by_version
from xdrlens.plans.outputs import output_dir
from xdrlens.plans.saved_models import DEFAULT_VERSION, score_with_model
from xdrlens.schema import EXPERIENCE_FEATURES, KEY, SATISFACTION_FEATURES, SESSION_COLUMNS
from xdrlens.sources.tables import MODEL_CENTRES, SCORE_REQUESTS, SESSIONS, table_path
from xdrlens.streaming.runner import parquet_stream, run_until_caught_up

EXPERIENCE_OUTPUT = ["session_id", KEY, "experience_cluster", "experience_score", "delivered_at"]
SATISFACTION_OUTPUT = ["request_id", KEY, "satisfaction", "requested_at"]


def score_experience_stream(
    spark: SparkSession, source: str, models: DataFrame, target: str, version: str = DEFAULT_VERSION, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Append experience clusters and scores of newly arrived sessions to the sink under ``target``."""
    clean = impute_row_median(parquet_stream(spark, source, max_files_per_trigger).select(*SESSION_COLUMNS))
    features = clean.select("session_id", KEY, "delivered_at", *[v.alias(k) for k, v in experience_columns().items()])
    scored = score_with_model(features, models, "experience", version, EXPERIENCE_FEATURES, "experience_cluster", "experience_score")
    sink = f"{target}/scored"
    writer = scored.select(*EXPERIENCE_OUTPUT).writeStream.format("parquet").option("path", sink)
    run_until_caught_up(writer, f"{target}/checkpoint")
    return spark.read.parquet(sink)


def label_request_stream(
    spark: SparkSession, source: str, models: DataFrame, target: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Append satisfaction labels of newly arrived score requests to the sink under ``target``."""
    requests = parquet_stream(spark, source, max_files_per_trigger)
    labelled = label_by_version(requests, models, "satisfaction", SATISFACTION_FEATURES, "model_version", "satisfaction")
    sink = f"{target}/labels"
    writer = labelled.select(*SATISFACTION_OUTPUT).writeStream.format("parquet").option("path", sink)
    run_until_caught_up(writer, f"{target}/checkpoint")
    return spark.read.parquet(sink)


def streaming_experience_scoring(spark: SparkSession, folder: str) -> DataFrame:
    """Experience cluster and score of every session, scored by a resumable stream."""
    models = spark.read.parquet(table_path(folder, MODEL_CENTRES))
    target = output_dir(spark, folder, "streaming_experience_scoring")
    return score_experience_stream(spark, table_path(folder, SESSIONS), models, target)


def streaming_satisfaction_scoring(spark: SparkSession, folder: str) -> DataFrame:
    """Satisfaction label of every score request, labelled by a resumable stream."""
    models = spark.read.parquet(table_path(folder, MODEL_CENTRES))
    target = output_dir(spark, folder, "streaming_satisfaction_scoring")
    return label_request_stream(spark, table_path(folder, SCORE_REQUESTS), models, target)
