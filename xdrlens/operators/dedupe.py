"""Removing re-sent copies of records.

Copies are rows equal in every column but their id and arrival time.  The
kept row of each group is found with one grouped aggregate over the record
columns: ``min(struct(arrival, id))`` is combined map-side, so each task
sends one partial row per distinct record and a hot subscriber does not make
a hot partition (the grouping key is the whole record, not the subscriber).
Spark's grouping treats NULL as equal to NULL and NaN as equal to NaN.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def keep_first(df: DataFrame, id_col: str, time_col: str, record_cols: Sequence[str] | None = None) -> DataFrame:
    """One row per group of copies: earliest ``time_col``, lowest ``id_col`` on ties.

    Columns keep their order and values.
    """
    record_cols = [c for c in df.columns if c not in (id_col, time_col)] if record_cols is None else list(record_cols)
    kept = df.groupBy(*record_cols).agg(F.min(F.struct(F.col(time_col).alias("t"), F.col(id_col).alias("i"))).alias("__kept"))
    out = kept.withColumn(time_col, F.col("__kept.t")).withColumn(id_col, F.col("__kept.i"))
    return out.select(*df.columns)
