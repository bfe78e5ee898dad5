"""Column expressions over session measures: missing values, row medians and sums.

All helpers return :class:`pyspark.sql.Column` objects, so they stay inside the
JVM and take part in whole-stage code generation where Spark allows it.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def missing_as_null(column: str | Column) -> Column:
    """The value, with NaN turned into NULL (NaN means missing in session records)."""
    c = F.col(column) if isinstance(column, str) else column
    return F.nanvl(c.cast("double"), F.lit(None).cast("double"))


def nan_to_null(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Replace NaN by NULL in the given double columns."""
    return df.withColumns({c: missing_as_null(c) for c in columns})


def sorted_with_nulls_first(columns: Iterable[str]) -> Column:
    """Ascending array of a row's values among ``columns``, NULLs first.

    ``sort_array`` stays inside generated code, unlike a lambda filter.
    """
    return F.sort_array(F.array(*[F.col(c) for c in columns]), asc=True)


def present_count(columns: Iterable[str]) -> Column:
    """Number of non-null values among ``columns`` in the row."""
    total = None
    for c in columns:
        term = F.col(c).isNotNull().cast("int")
        total = term if total is None else total + term
    return total


def median_of_sorted(sorted_values: Column, present: Column, width: int) -> Column:
    """Median of the present values of an ascending array with its NULLs first.

    ``present`` values sit at the end of the ``width``-long array; the median
    is the mean of the two middle ones for an even count, NULL for none.
    """
    first = F.lit(width) - present
    low = F.get(sorted_values, first + F.floor((present - 1) / 2).cast("int"))
    high = F.get(sorted_values, first + F.floor(present / 2).cast("int"))
    return F.when(present > 0, (low + high) / 2.0)


def sum_of(left: str, right: str) -> Column:
    """Down plus up; NULL when either part is NULL."""
    return F.col(left) + F.col(right)


def sum_or_zero(column: Column) -> Column:
    """SUM that gives 0 rather than NULL over no values."""
    return F.coalesce(F.sum(column), F.lit(0.0))
