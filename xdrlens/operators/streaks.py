"""Unbroken runs of marked rows per key, however many rows one key has."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from xdrlens.operators.running_totals import running_totals


def longest_runs(rows: DataFrame, key: str, order: Sequence[str], mark: str, keep: Callable[[DataFrame, str], DataFrame]) -> DataFrame:
    """Per key: its rows, the run of marked rows at its end, and its longest run, the earliest on ties.

    ``order`` starts with the time that dates a run and must be total within a key; ``mark`` is never NULL.
    The number of unmarked rows so far is the same for all rows of a run, so it names the run.
    """
    time = order[0]
    named = running_totals(rows.select(key, *order, mark, (~F.col(mark)).cast("bigint").alias("run")), key, order, ["run"], [], keep)
    marked_time = F.when(F.col(mark), F.col(time))
    runs = named.groupBy(key, "run").agg(F.count(F.lit(1)).alias("rows"), F.count_if(mark).alias("length"), F.min(marked_time).alias("from"), F.max(marked_time).alias("to"))
    longest = F.max(F.struct("length", (-F.col("run")).alias("earlier"), "from", "to"))
    per_key = runs.groupBy(key).agg(F.sum("rows").alias("rows"), F.max_by("length", "run").alias("current_run"), longest.alias("longest"))
    return per_key.select(key, "rows", "current_run", F.col("longest.length").alias("longest_run"), F.col("longest.from").alias("longest_from"), F.col("longest.to").alias("longest_to"))
