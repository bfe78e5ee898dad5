"""Grouped reports over filled sessions: per handset, per cell, per subscriber.

All reports are single grouped aggregates (partial aggregation before the
shuffle).  Distinct subscriber counts are exact ``count(DISTINCT ...)``,
which Spark plans as a two-level aggregate; approximate variants merge
DataSketches HLL sketches, which are exact for small sets.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from xdrlens.operators.features import drop_null_keys, engagement_aggregates, experience_columns, total_traffic
from xdrlens.schema import KEY


def handset_experience_summary(clean: DataFrame) -> DataFrame:
    """Sessions, subscribers, average experience and traffic per handset maker and model."""
    exp = experience_columns()
    return clean.groupBy("handset_manufacturer", "handset_type").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.countDistinct(KEY).alias("subscribers"),
        F.avg(exp["tp_kbps"]).alias("avg_tp_kbps"),
        F.avg(exp["rtt_ms"]).alias("avg_rtt_ms"),
        F.avg(exp["retrans_bytes"]).alias("avg_retrans_bytes"),
        F.coalesce(F.sum(total_traffic()), F.lit(0.0)).alias("total_traffic"),
    )


def location_traffic_summary(clean: DataFrame) -> DataFrame:
    """Sessions, subscribers, traffic and average throughput per last cell location."""
    exp = experience_columns()
    return clean.groupBy("last_location").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.countDistinct(KEY).alias("subscribers"),
        F.coalesce(F.sum(total_traffic()), F.lit(0.0)).alias("total_traffic"),
        F.avg(exp["tp_kbps"]).alias("avg_tp_kbps"),
    )


def distinct_estimate(column: str, lg_k: int) -> Column:
    """Distinct non-null values as a DataSketches HLL estimate, 0 for none.

    The sketch counts small sets exactly (coupon mode) and switches to HLL
    registers when it fills; relative standard error is about
    ``1.04 / sqrt(2 ** lg_k)``.  Sketches merge across tasks, so a group's
    estimate never needs its rows in one place.
    """
    return F.coalesce(F.round(F.hll_sketch_estimate(F.hll_sketch_agg(F.col(column), lg_k))), F.lit(0)).cast("bigint")


def approx_distinct_by_location(sessions: DataFrame, lg_k: int = 14) -> DataFrame:
    """Estimated distinct subscribers per cell (about 0.8% standard error) with exact session counts."""
    return sessions.groupBy("last_location").agg(
        distinct_estimate(KEY, lg_k).alias("subscribers_estimate"),
        F.count(F.lit(1)).alias("sessions"),
    )


def approx_subscriber_count(sessions: DataFrame, lg_k: int = 16) -> DataFrame:
    """Estimated distinct subscribers and handsets (about 0.4% standard error), with the exact row count."""
    return sessions.agg(
        distinct_estimate(KEY, lg_k).alias("subscribers_estimate"),
        distinct_estimate("imei", lg_k).alias("handsets_estimate"),
        F.count(F.lit(1)).alias("sessions"),
    )


def subscriber_profile(clean: DataFrame) -> DataFrame:
    """Engagement totals, average throughput, main handset and cells used per subscriber.

    The main handset needs a count per (subscriber, handset); that aggregate
    is reduced to one row per subscriber with ``min(struct(-count, handset))``
    and joined one-to-one to the main aggregate on the subscriber key.
    """
    keyed = drop_null_keys(clean)
    exp = experience_columns()
    # Most frequent handset: the smallest (-count, handset) pair, so ties go to the smallest text.
    main = (
        keyed.where(F.col("handset_type").isNotNull())
        .groupBy(KEY, "handset_type")
        .agg(F.count(F.lit(1)).alias("n"))
        .groupBy(KEY)
        .agg(F.min(F.struct((-F.col("n")).alias("neg_n"), F.col("handset_type").alias("h"))).alias("best"))
        .select(KEY, F.col("best.h").alias("main_handset"))
    )
    totals = keyed.groupBy(KEY).agg(
        *engagement_aggregates(),
        F.avg(exp["tp_kbps"]).alias("avg_tp_kbps"),
        F.countDistinct("last_location").alias("cells"),
    )
    return totals.join(main, KEY, "left").select(
        KEY, "dur_ms", "total_traffic", "session_count", "avg_tp_kbps", "main_handset", "cells"
    )


def multi_handset_subscribers(sessions: DataFrame) -> DataFrame:
    """Subscribers seen on two or more distinct handsets (IMEI)."""
    return (
        drop_null_keys(sessions)
        .groupBy(KEY)
        .agg(
            F.countDistinct("imei").alias("handsets"),
            F.count(F.lit(1)).alias("sessions"),
            F.min("imei").alias("first_imei"),
        )
        .where(F.col("handsets") >= 2)
    )


def top_subscribers_by_traffic(engagement: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` subscribers with the most traffic, ties by key; a top-k report.

    ``orderBy(...).limit(n)`` plans as TakeOrderedAndProject: each task keeps
    its own top n and only those reach the final sort.
    """
    top = engagement.orderBy(F.desc("total_traffic"), F.asc(KEY)).limit(n)
    w = Window.orderBy(F.desc("total_traffic"), F.asc(KEY))
    return top.select(
        F.row_number().over(w).cast("int").alias("position"), KEY, "total_traffic", "session_count"
    )


def top_handsets_by_subscribers(sessions: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` handset models used by the most distinct subscribers; a top-k report."""
    per_model = (
        sessions.where(F.col("handset_type").isNotNull())
        .groupBy("handset_type")
        .agg(F.countDistinct(KEY).alias("subscribers"), F.count(F.lit(1)).alias("sessions"))
    )
    top = per_model.orderBy(F.desc("subscribers"), F.asc("handset_type")).limit(n)
    w = Window.orderBy(F.desc("subscribers"), F.asc("handset_type"))
    return top.select(F.row_number().over(w).cast("int").alias("position"), "handset_type", "subscribers", "sessions")
