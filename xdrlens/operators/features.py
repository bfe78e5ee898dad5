"""Engagement features per subscriber and network-experience features per session."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from xdrlens.functions.measures import sum_of, sum_or_zero
from xdrlens.schema import KEY


def total_traffic():
    """Download plus upload bytes of a session."""
    return sum_of("total_dl_bytes", "total_ul_bytes")


def total_rtt():
    """Downlink plus uplink round-trip time (a sum, not an average)."""
    return sum_of("rtt_dl_ms", "rtt_ul_ms")


def total_throughput():
    """Downlink plus uplink bearer throughput (a sum, not an average)."""
    return sum_of("tp_dl_kbps", "tp_ul_kbps")


def total_retransmission():
    """Downlink plus uplink retransmitted TCP bytes."""
    return sum_of("retrans_dl_bytes", "retrans_ul_bytes")


def drop_null_keys(df: DataFrame, key: str = KEY) -> DataFrame:
    """Rows that have a subscriber key; Spark would otherwise keep a NULL group."""
    return df.where(F.col(key).isNotNull())


def engagement_aggregates() -> list:
    """Duration sum, traffic sum and session count, as aggregate expressions."""
    return [
        sum_or_zero(F.col("dur_ms")).alias("dur_ms"),
        sum_or_zero(total_traffic()).alias("total_traffic"),
        F.count("dur_ms").alias("session_count"),
    ]


def engagement_features(clean: DataFrame, key: str = KEY) -> DataFrame:
    """Total duration, total traffic and session count per subscriber.

    One hash aggregate with map-side partial sums, so a subscriber holding a
    large share of all sessions costs one partial row per task, not a hot
    shuffle partition.  The count is of non-null durations; sums over nothing
    are 0.
    """
    return (
        drop_null_keys(clean, key)
        .groupBy(key)
        .agg(*engagement_aggregates())
    )


def experience_columns() -> dict:
    """The three per-session experience features as expressions."""
    return {"rtt_ms": total_rtt(), "tp_kbps": total_throughput(), "retrans_bytes": total_retransmission()}


def experience_features(clean: DataFrame, key: str = KEY, id_col: str = "session_id") -> DataFrame:
    """Round-trip time, throughput and retransmitted bytes per session (a projection)."""
    cols = experience_columns()
    return clean.select(id_col, key, *[v.alias(k) for k, v in cols.items()])


def subscriber_experience_averages(clean: DataFrame, key: str = KEY) -> DataFrame:
    """Mean experience features per subscriber, so experience joins engagement one to one."""
    exp = experience_features(clean, key)
    return (
        drop_null_keys(exp, key)
        .groupBy(key)
        .agg(
            F.avg("rtt_ms").alias("avg_rtt_ms"),
            F.avg("tp_kbps").alias("avg_tp_kbps"),
            F.avg("retrans_bytes").alias("avg_retrans_bytes"),
            F.count(F.lit(1)).alias("sessions"),
        )
    )
