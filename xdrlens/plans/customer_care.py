"""Jobs that find poor network experience: subscribers to contact and cells to look at."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from xdrlens.operators.cleaning import impute_row_median
from xdrlens.operators.dedupe import keep_first
from xdrlens.operators.features import experience_columns
from xdrlens.operators.scoring import least_of
from xdrlens.operators.streaks import longest_runs
from xdrlens.plans.outputs import stage
from xdrlens.plans.saved_models import DEFAULT_VERSION, saved_centres, score_with_model
from xdrlens.schema import EXPERIENCE_FEATURES, KEY, SESSION_COLUMNS
from xdrlens.sources.models import load_model, reorder
from xdrlens.sources.tables import read_sessions


def _judge(sessions: DataFrame, centres: DataFrame, version: str, keep: list[str], folder: str, job: str) -> DataFrame:
    """Sessions that a saved experience model can place, with ``poor``: whether the least centre is the nearest."""
    features = impute_row_median(sessions).select(*keep, *[v.alias(c) for c, v in experience_columns().items()])
    # Stored, since the distances use each feature many times: with the fills inside, their code would be too large to compile.
    features = stage(features, folder, job, "features")
    ids, names, coords, _ = load_model(centres, "experience", version)
    least = ids[least_of(ids, [reorder(c, names, EXPERIENCE_FEATURES) for c in coords], EXPERIENCE_FEATURES)]
    placed = score_with_model(features, centres, "experience", version, EXPERIENCE_FEATURES, "__cluster", "__score")
    return placed.where(F.col("__cluster").isNotNull()).select(*keep, (F.col("__cluster") == least).alias("poor"))


def poor_session_streaks(spark: SparkSession, folder: str, version: str = DEFAULT_VERSION, models: str | None = None) -> DataFrame:
    """Per subscriber, how many of the latest sessions in a row were poor, and the longest such run so far.

    Re-sent copies of a session count once.
    """
    once = keep_first(read_sessions(spark, folder).select(*SESSION_COLUMNS), "session_id", "delivered_at")
    judged = _judge(once.where(F.col(KEY).isNotNull()), saved_centres(spark, folder, models), version, [KEY, "delivered_at", "session_id"], folder, "poor_session_streaks")
    runs = longest_runs(judged, KEY, ["delivered_at", "session_id"], "poor", lambda table, name: stage(table, folder, "poor_session_streaks", name))
    return runs.withColumnRenamed("rows", "sessions")


def location_experience_gap(spark: SparkSession, folder: str, version: str = DEFAULT_VERSION, models: str | None = None) -> DataFrame:
    """Per cell, its poor sessions next to the number that the handsets used there would lead one to expect.

    A handset's rate is its share of poor sessions over all cells.  Sessions are counted by cell and
    handset once; everything else works on these counts.
    """
    judged = _judge(read_sessions(spark, folder).select(*SESSION_COLUMNS), saved_centres(spark, folder, models), version, ["last_location", "handset_type"], folder, "location_experience_gap")
    counts = judged.groupBy("last_location", "handset_type").agg(F.count(F.lit(1)).alias("sessions"), F.count_if("poor").alias("poor"))
    counts = stage(counts, folder, "location_experience_gap", "counts")
    rates = counts.groupBy(F.col("handset_type").alias("handset")).agg((F.sum("poor") / F.sum("sessions")).alias("rate"))
    cells = counts.join(rates, F.col("handset_type").eqNullSafe(F.col("handset"))).groupBy("last_location")
    totals = cells.agg(F.sum("sessions").alias("sessions"), F.sum("poor").alias("poor"), F.sum(F.col("sessions") * F.col("rate")).alias("expected_poor"))
    return totals.withColumn("ratio", F.when(F.col("expected_poor") > 0, F.col("poor") / F.col("expected_poor")))
