"""Filling missing measures: row median (the default) and column mean."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from xdrlens.functions.measures import median_of_sorted, nan_to_null, present_count, sorted_with_nulls_first
from xdrlens.schema import MEASURES

_SORTED = "__xdr_sorted_measures"
_PRESENT = "__xdr_present_measures"
_MEDIAN = "__xdr_row_median"


def drop_non_measures(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Drop the named identifying columns, failing when one is absent."""
    missing = [n for n in names if n not in df.columns]
    if missing:
        raise ValueError(f"columns not found: {missing}")
    return df.drop(*names)


def impute_row_median(df: DataFrame, measures: Sequence[str] = MEASURES) -> DataFrame:
    """Fill each NULL or NaN measure with the median of the row's other present measures.

    Measures of different units are mixed on purpose: the fill value is taken
    across the row, not down the column.  A row without any present measure
    keeps all measures NULL.  Every other column is left as it is, and no row
    is added or dropped, so the step runs as one projection without a shuffle.
    """
    out = nan_to_null(df, measures)
    out = out.withColumns({_SORTED: sorted_with_nulls_first(measures), _PRESENT: present_count(measures)})
    out = out.withColumn(_MEDIAN, median_of_sorted(F.col(_SORTED), F.col(_PRESENT), len(measures)))
    out = out.withColumns({m: F.coalesce(F.col(m), F.col(_MEDIAN)) for m in measures})
    return out.drop(_SORTED, _PRESENT, _MEDIAN)


def column_means(df: DataFrame, measures: Sequence[str] = MEASURES) -> dict[str, float | None]:
    """Mean of each measure's present values over the whole table (one small aggregate)."""
    clean = nan_to_null(df.select(*measures), measures)
    row = clean.agg(*[F.avg(m).alias(m) for m in measures]).first()
    return {m: row[m] for m in measures}


def impute_column_mean(df: DataFrame, measures: Sequence[str] = MEASURES, means: dict | None = None) -> DataFrame:
    """Fill each NULL or NaN measure with its column's mean over all rows.

    The means come from one global aggregate (partial sums per task, one row
    to the driver) and are written into the projection as constants.
    """
    means = column_means(df, measures) if means is None else means
    out = nan_to_null(df, measures)
    return out.withColumns(
        {m: F.coalesce(F.col(m), F.lit(means[m]).cast("double")) for m in measures}
    )
