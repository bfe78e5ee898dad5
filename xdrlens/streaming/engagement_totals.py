"""Per-subscriber engagement totals kept current as session records arrive.

The stream fills each record's measures (a stateless projection) and feeds a
streaming aggregation keyed by subscriber; Spark keeps the running sums in
its checkpointed state store, and no watermark is set, so late records are
never dropped.  In update mode each micro-batch emits the new totals of the
subscribers it touched, which replace their earlier rows in the totals table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from xdrlens.operators.cleaning import impute_row_median
from xdrlens.operators.features import drop_null_keys, engagement_aggregates
from xdrlens.plans.outputs import output_dir
from xdrlens.schema import KEY, SESSION_COLUMNS
from xdrlens.sources.tables import SESSIONS, table_path
from xdrlens.streaming.keyed_table import current_rows, update_rows
from xdrlens.streaming.runner import parquet_stream, run_until_caught_up

TOTALS_SCHEMA = "msisdn string, dur_ms double, total_traffic double, session_count bigint, last_delivered_at timestamp_ntz, batch_id int"


def running_totals(sessions: DataFrame) -> DataFrame:
    """Streaming aggregate of engagement totals and last delivery time per subscriber."""
    clean = impute_row_median(sessions.select(*SESSION_COLUMNS))
    return drop_null_keys(clean).groupBy(KEY).agg(*engagement_aggregates(), F.max("delivered_at").alias("last_delivered_at"))


def update_engagement_totals(spark: SparkSession, source: str, target: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Process newly arrived session files into the totals table under ``target``; return current totals."""
    table = f"{target}/totals"
    stream = running_totals(parquet_stream(spark, source, max_files_per_trigger))
    writer = stream.writeStream.outputMode("update").foreachBatch(lambda df, i: update_rows(df, table, KEY, i))
    run_until_caught_up(writer, f"{target}/checkpoint")
    return current_rows(spark, table, KEY, TOTALS_SCHEMA)


def streaming_engagement_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Engagement totals per subscriber, maintained by a resumable stream over the session table."""
    target = output_dir(spark, folder, "streaming_engagement_totals")
    return update_engagement_totals(spark, table_path(folder, SESSIONS), target)
