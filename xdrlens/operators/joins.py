"""A join that splits hot keys.

The heaviest keys come from a key-count table; their number is bounded by the
share of rows that makes a key hot.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SALTS = 64


def hot_keys(counts: DataFrame, key: str, count_col: str, total: int, share: float = 0.001) -> list:
    """Keys that hold more than ``share`` of all ``total`` rows: fewer than ``1 / share``."""
    threshold = max(1, int(total * share))
    return [r[0] for r in counts.where(F.col(count_col) > threshold).select(key).collect()]


def split_hot_join(
    large: DataFrame,
    lookup: DataFrame,
    key: str,
    hot: Sequence,
    row_id: str,
    how: str = "inner",
) -> DataFrame:
    """Join a large table to a one-row-per-key lookup table, spreading hot keys over many tasks.

    Both sides are read once.  A hot key's rows are dealt out over SALTS partitions by
    ``row_id``, and its lookup row is repeated for each; other keys join as usual.
    """
    if not hot:
        return large.join(lookup, key, how)
    is_hot = F.col(key).isin(list(hot))
    salt = F.when(is_hot, F.pmod(F.xxhash64(row_id), F.lit(SALTS)).cast("int")).otherwise(0)
    salts = F.when(is_hot, F.sequence(F.lit(0), F.lit(SALTS - 1))).otherwise(F.array(F.lit(0)))
    return large.withColumn("__salt", salt).join(lookup.withColumn("__salt", F.explode(salts)), [key, "__salt"], how).drop("__salt")
