"""Jobs that explain labels and watch the records: engagement as known at a moment, and outliers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from xdrlens.operators.features import total_traffic
from xdrlens.operators.outliers import far_above
from xdrlens.operators.running_totals import running_totals
from xdrlens.plans.outputs import stage
from xdrlens.plans.sessions import clean_sessions_frame
from xdrlens.schema import KEY, MEASURES
from xdrlens.sources.tables import read_score_requests, read_sessions


def engagement_at_request_time(spark: SparkSession, folder: str) -> DataFrame:
    """Per score request, the subscriber's engagement totals over the sessions delivered until then.

    Sessions and requests are put in one order per subscriber, and each request reads the running totals at its place.
    """
    features = {"dur_ms": F.col("dur_ms"), "total_traffic": total_traffic(), "session_count": F.col("dur_ms").isNotNull().cast("bigint"), "last_delivered_at": F.col("delivered_at")}
    sessions = clean_sessions_frame(spark, folder).where(F.col(KEY).isNotNull())
    known = sessions.select(KEY, F.col("delivered_at").alias("at"), F.lit(0).alias("kind"), F.col("session_id").alias("id"), *[v.alias(c) for c, v in features.items()])
    requests = read_score_requests(spark, folder)
    kinds = {f.name: f.dataType for f in known.schema}
    blank = [F.lit(None).cast(kinds[c]).alias(c) for c in features]
    # At the same moment sessions come first: a request knows what was delivered at or before its time.
    asked = requests.where(F.col(KEY).isNotNull()).select(KEY, F.col("requested_at").cast(kinds["at"]).alias("at"), F.lit(1).alias("kind"), F.col("request_id").alias("id"), *blank)
    keep = lambda table, name: stage(table, folder, "engagement_at_request_time", name)
    totals = running_totals(known.unionByName(asked), KEY, ["at", "kind", "id"], ["dur_ms", "total_traffic", "session_count"], ["last_delivered_at"], keep)
    unknown = requests.where(F.col(KEY).isNull()).select(KEY, F.col("requested_at").alias("at"), F.col("request_id").alias("id"), *blank)
    answered = totals.where("kind = 1").drop("kind").unionByName(unknown)
    zero = lambda c: F.coalesce(F.col(c), F.lit(0).cast(kinds[c])).alias(c)
    return answered.select(F.col("id").alias("request_id"), KEY, F.col("at").alias("requested_at"), zero("dur_ms"), zero("total_traffic"), zero("session_count"), "last_delivered_at")


def flag_outlier_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Session measures far above the usual range of their column, with that column's limit."""
    return far_above(read_sessions(spark, folder), MEASURES, ["session_id", KEY]).select("session_id", "measure", KEY, "value", "upper_limit")
