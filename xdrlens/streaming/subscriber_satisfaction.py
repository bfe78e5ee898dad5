"""Each subscriber's current satisfaction, kept up to date as sessions land.

Spark's state store holds engagement totals and the latest session with an experience score per
subscriber.  Neither depends on the order in which sessions arrive, and no watermark drops late ones.
After each batch the subscribers it touched are scored with the saved models and updated in the table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from xdrlens.operators.cleaning import impute_row_median
from xdrlens.operators.features import drop_null_keys, engagement_aggregates, experience_columns
from xdrlens.plans.outputs import output_dir
from xdrlens.plans.saved_models import DEFAULT_VERSION, is_satisfied, saved_centres, score_with_model
from xdrlens.schema import ENGAGEMENT_FEATURES, EXPERIENCE_FEATURES, KEY, SESSION_COLUMNS
from xdrlens.sources.tables import SESSIONS, table_path
from xdrlens.streaming.keyed_table import SNAPSHOT_EVERY, current_rows, update_rows
from xdrlens.streaming.runner import parquet_stream, run_until_caught_up

TABLE_SCHEMA = "msisdn string, session_id bigint, delivered_at timestamp_ntz, engagement_score double, experience_score double, satisfied boolean, batch_id int"


def update_subscriber_satisfaction(
    spark: SparkSession, source: str, centres: DataFrame, target: str, version: str = DEFAULT_VERSION, max_files_per_trigger: int | None = None, snapshot_every: int = SNAPSHOT_EVERY
) -> DataFrame:
    """Process newly arrived session files of ``source`` into the table under ``target``; return the table."""
    clean = drop_null_keys(impute_row_median(parquet_stream(spark, source, max_files_per_trigger).select(*SESSION_COLUMNS)))
    scored = score_with_model(clean.withColumns(experience_columns()), centres, "experience", version, EXPERIENCE_FEATURES, "__cluster", "experience_score")
    latest = F.max(F.when(F.col("experience_score").isNotNull(), F.struct("delivered_at", "session_id", "experience_score")))
    state = scored.groupBy(KEY).agg(*engagement_aggregates(), latest.alias("latest"))

    def update(batch: DataFrame, batch_id: int) -> None:
        rows = score_with_model(batch, centres, "engagement", version, ENGAGEMENT_FEATURES, "__cluster", "engagement_score").select(KEY, "latest.session_id", "latest.delivered_at", "engagement_score", "latest.experience_score")
        satisfied = is_satisfied(centres, version, "engagement_score", "experience_score")
        update_rows(rows.withColumn("satisfied", satisfied), f"{target}/subscribers", KEY, batch_id, snapshot_every)

    run_until_caught_up(state.writeStream.outputMode("update").foreachBatch(update), f"{target}/checkpoint")
    return current_rows(spark, f"{target}/subscribers", KEY, TABLE_SCHEMA)


def streaming_subscriber_satisfaction(spark: SparkSession, folder: str, version: str = DEFAULT_VERSION, models: str | None = None) -> DataFrame:
    """Current session, scores and satisfaction of every subscriber, maintained by a resumable stream."""
    target = output_dir(spark, folder, f"streaming_subscriber_satisfaction/{version}")
    return update_subscriber_satisfaction(spark, table_path(folder, SESSIONS), saved_centres(spark, folder, models), target, version)
