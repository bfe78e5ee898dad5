"""Data-quality reports over raw session records and delivery timing.

Each report is one pass: a global or per-day aggregate whose partial results
are combined before any shuffle.  Per-measure reports build one wide row of
counters and turn it into one row per measure with ``stack``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from xdrlens.operators.features import drop_null_keys, engagement_aggregates, sum_or_zero, total_traffic
from xdrlens.schema import KEY, MEASURES

# The two written forms of session start and end times.
SLASHED_TIME = r"^(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{2})$"
ISO_TIME = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"


def _present(c: str) -> Column:
    return F.col(c).isNotNull() & ~F.isnan(F.col(c))


def _long_form(wide: DataFrame, names: list[str], fields: list[str]) -> DataFrame:
    """Turn the ``<measure>__<field>`` columns of one row into one row per measure."""
    rows = ", ".join(f"'{m}', " + ", ".join(f"`{m}__{f}`" for f in fields) for m in names)
    return wide.selectExpr("*", f"stack({len(names)}, {rows}) AS (measure, {', '.join(fields)})")


def session_quality_report(sessions: DataFrame) -> DataFrame:
    """Per measure: rows, NULLs, NaNs, negatives, min, max and fully empty rows."""
    empty = F.lit(True)
    for m in MEASURES:
        empty = empty & ~_present(m)
    aggs = [F.count(F.lit(1)).alias("__rows"), F.count(F.when(empty, 1)).alias("__empty")]
    for m in MEASURES:
        v = F.when(_present(m), F.col(m))
        aggs += [
            F.count(F.when(F.col(m).isNull(), 1)).alias(f"{m}__nulls"),
            F.count(F.when(F.isnan(F.col(m)), 1)).alias(f"{m}__nans"),
            F.count(F.when(_present(m) & (F.col(m) < 0), 1)).alias(f"{m}__negatives"),
            F.min(v).alias(f"{m}__min_value"),
            F.max(v).alias(f"{m}__max_value"),
        ]
    wide = sessions.agg(*aggs)
    long = _long_form(wide, MEASURES, ["nulls", "nans", "negatives", "min_value", "max_value"])
    return long.select(
        "measure",
        F.col("__rows").cast("bigint").alias("rows"),
        F.col("nulls").cast("bigint"),
        F.col("nans").cast("bigint"),
        F.col("negatives").cast("bigint"),
        F.col("min_value").cast("double"),
        F.col("max_value").cast("double"),
        F.col("__empty").cast("bigint").alias("empty_rows"),
    )


def approx_measure_quantiles(sessions: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per measure: exact count of present values and approximate p25, p50, p75, p99.

    ``percentile_approx`` keeps a mergeable Greenwald-Khanna summary per task;
    its rank error is at most 1/accuracy of the count.
    """
    probs = F.array(*[F.lit(p) for p in (0.25, 0.5, 0.75, 0.99)])
    aggs = []
    for m in MEASURES:
        v = F.when(_present(m), F.col(m))
        aggs += [F.count(v).alias(f"{m}__present"), F.percentile_approx(v, probs, accuracy).alias(f"{m}__q")]
    wide = sessions.agg(*aggs)
    long = _long_form(wide, MEASURES, ["present", "q"])
    return long.select(
        "measure",
        F.col("present").cast("bigint"),
        *[F.get(F.col("q"), i).alias(n) for i, n in enumerate(["p25", "p50", "p75", "p99"])],
    )


def parse_session_time(text: Column) -> Column:
    """Session time text in either written form, NULL when unreadable; no time zone takes part."""
    iso = F.regexp_replace(text, SLASHED_TIME, "$3-$1-$2 $4:$5:00")
    return F.when(text.rlike(SLASHED_TIME) | text.rlike(ISO_TIME), iso).try_cast("timestamp_ntz")


def late_records_report(sessions: DataFrame, late_minutes: int = 60) -> DataFrame:
    """Per delivery day: sessions, late arrivals, unreadable end times and the largest delay."""
    end = parse_session_time(F.col("end_time"))
    delay_us = F.timestamp_diff("MICROSECOND", end, F.col("delivered_at"))
    late = end.isNotNull() & (delay_us > F.lit(late_minutes * 60 * 1_000_000))
    return sessions.groupBy(F.to_date("delivered_at").alias("delivery_day")).agg(
        F.count(F.lit(1)).alias("sessions"),
        F.count(F.when(late, 1)).alias("late"),
        F.count(F.when(end.isNull(), 1)).alias("unreadable"),
        F.max(F.when(late, delay_us / F.lit(3_600_000_000.0))).alias("max_delay_hours"),
    )


def late_record_impact(clean: DataFrame, late_hours: int = 24) -> DataFrame:
    """Engagement totals per subscriber, over all sessions and over those that landed in time.

    ``clean`` has filled measures.  A session is late when it landed more than ``late_hours``
    after its end; one without a readable end is not.
    """
    delay_us = F.timestamp_diff("MICROSECOND", parse_session_time(F.col("end_time")), F.col("delivered_at"))
    late = F.coalesce(delay_us > F.lit(late_hours * 3_600_000_000), F.lit(False))
    traffic, on_time = total_traffic(), lambda value: F.when(~F.col("__late"), value)
    return drop_null_keys(clean).withColumn("__late", late).groupBy(KEY).agg(
        *engagement_aggregates(),
        sum_or_zero(on_time(F.col("dur_ms"))).alias("dur_ms_on_time"),
        sum_or_zero(on_time(traffic)).alias("total_traffic_on_time"),
        F.count(on_time(F.col("dur_ms"))).alias("session_count_on_time"),
        F.count_if("__late").alias("late_sessions"),
    )
