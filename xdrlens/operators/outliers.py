"""Exact quartiles of many columns at once, without sorting.

A quartile is found by counting: the values between two limits are dealt into a fixed number of
ranges, and the range that holds the wanted place gives the next limits.  Every pass counts
for all columns and quartiles together and sends one row per range to the driver.  Limits
are taken from the values, so each pass narrows them until they are equal.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

RANGES = 512
SHARES = {"q1": 0.25, "q3": 0.75}


def positive_values(df: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()) -> DataFrame:
    """Rows (measure, value) for all values above 0 of ``columns``; NULL and NaN are left out."""
    pairs = F.array(*[F.struct(F.lit(c).alias("measure"), F.col(c).alias("value")) for c in columns])
    return df.select(*keep, F.inline(F.filter(pairs, lambda p: (p["value"] > 0) & ~F.isnan(p["value"]))))


def _range_of(value: Column, low: Column, high: Column) -> Column:
    """Number of the value's range between the limits: of equal ratio while they are far apart, then of equal width."""
    far = high > 2 * low
    share = F.when(far, (F.log(value) - F.log(low)) / (F.log(high) - F.log(low))).otherwise((value - low) / (high - low))
    return F.when(value >= high, RANGES - 1).otherwise(F.least(F.floor(share * RANGES), F.lit(RANGES - 2))).cast("int")


def quartiles(values: DataFrame) -> dict[str, dict[str, float]]:
    """Per measure, the smallest values that at least 25% and 75% of its values do not exceed, from rows (measure, value)."""
    stats = values.groupBy("measure").agg(F.count(F.lit(1)).alias("n"), F.min("value").alias("low"), F.max("value").alias("high")).collect()
    found: dict[str, dict[str, float]] = {r["measure"]: {} for r in stats}
    # Per measure and quartile: its place among the values between the limits, and the limits.
    open_ = {(r["measure"], q): (math.ceil(share * r["n"]), r["low"], r["high"]) for r in stats for q, share in SHARES.items()}
    while True:
        for (measure, q), (_, low, high) in list(open_.items()):
            if low == high:
                found[measure][q] = low
                del open_[measure, q]
        if not open_:
            return found
        limits = F.array(*[F.struct(F.lit(m).alias("of"), F.lit(q).alias("q"), F.lit(low).alias("low"), F.lit(high).alias("high")) for (m, q), (_, low, high) in open_.items()])
        inside = F.filter(limits, lambda l: (l["of"] == F.col("measure")) & F.col("value").between(l["low"], l["high"]))
        counted = values.select("measure", "value", F.inline(inside)).groupBy("measure", "q", _range_of(F.col("value"), F.col("low"), F.col("high")).alias("range"))
        ranges = counted.agg(F.count(F.lit(1)).alias("n"), F.min("value").alias("low"), F.max("value").alias("high")).collect()
        for key, (place, _, _) in open_.items():
            for r in sorted((r for r in ranges if (r["measure"], r["q"]) == key), key=lambda r: r["range"]):
                if place <= r["n"]:
                    open_[key] = place, r["low"], r["high"]
                    break
                place -= r["n"]


def far_above(df: DataFrame, columns: Sequence[str], keep: Sequence[str]) -> DataFrame:
    """Rows (keep, measure, value, upper_limit) for values more than three quartile distances above the upper quartile, on a log scale."""
    limits = {m: q["q3"] * (q["q3"] / q["q1"]) ** 3 for m, q in quartiles(positive_values(df, columns)).items()}
    limit = F.coalesce(*[F.when(F.col("measure") == m, F.lit(v)) for m, v in limits.items()], F.lit(None).cast("double"))
    return positive_values(df, columns, keep).withColumn("upper_limit", limit).where("value > upper_limit")
