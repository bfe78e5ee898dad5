"""Running totals per key, however many rows one key has.

A window over a key puts all of its rows in one task.  Here rows are dealt out in ranges of key
and order, so a heavy key is cut into blocks of bounded size.  Each block sums its own rows,
and the sums of a key's earlier blocks, a small table, are added on top.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def running_totals(rows: DataFrame, key: str, order: Sequence[str], sums: Sequence[str], latest: Sequence[str], keep: Callable[[DataFrame, str], DataFrame]) -> DataFrame:
    """Replace each of ``sums`` by its total, and each of ``latest`` by its maximum, over the key's rows up to this one.

    ``order`` must be total within a key.  ``keep`` stores a table and reads it back, so that the blocks stay as they are.
    """
    ranged = rows.repartitionByRange(key, *order)
    blocks = keep(ranged.withColumn("__block", F.spark_partition_id()), "blocks")
    merged = {**dict.fromkeys(sums, F.sum), **dict.fromkeys(latest, F.max)}
    per_block = blocks.groupBy(key, "__block").agg(*[merge(c).alias(c) for c, merge in merged.items()])
    earlier = Window.partitionBy(key).orderBy("__block").rowsBetween(Window.unboundedPreceding, -1)
    carried = per_block.select(F.col(key).alias("__key"), F.col("__block").alias("__of"), *[merge(c).over(earlier).alias(f"__{c}") for c, merge in merged.items()])
    so_far = Window.partitionBy(key, "__block").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    own = blocks.withColumns({c: merge(c).over(so_far) for c, merge in merged.items()})
    both = own.join(carried, (F.col(key) == F.col("__key")) & (F.col("__block") == F.col("__of")))
    total = lambda c: F.coalesce(F.col(c) + F.col(f"__{c}"), c, f"__{c}")
    joined = {**{c: total(c) for c in sums}, **{c: F.greatest(c, f"__{c}") for c in latest}}
    return both.withColumns(joined).select(*rows.columns)
