"""Global row positions without funnelling all rows through one task.

``row_number()`` over an unpartitioned window sorts every row in a single
task.  Instead the rows are range-partitioned on the order columns and sorted
within each partition; ``monotonically_increasing_id`` then numbers rows in
order inside every partition, and a per-partition row count (one small row
per partition to the driver) gives each partition its starting offset.  The
numbered frame is checkpointed first, so the counts and the final numbering
read the same partitioning even if a task is re-run.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from xdrlens.session import ensure_checkpoint_dir

_LOW_BITS = (1 << 33) - 1


def global_position(df: DataFrame, order: Sequence[Column], name: str = "position", start: int = 0, partitions: int | None = None) -> DataFrame:
    """Add ``name``: the row's position in ``order`` (which must be a total order), from ``start``."""
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    # Without a number, adaptive execution merges ranges that are small.
    ranged = df.repartitionByRange(partitions, *order) if partitions else df.repartitionByRange(*order).sortWithinPartitions(*order)
    numbered = ranged.withColumn("__mid", F.monotonically_increasing_id()).checkpoint(eager=True)
    part = F.shiftright(F.col("__mid"), 33)
    counts = numbered.groupBy(part.alias("p")).agg(F.count(F.lit(1)).alias("n")).collect()
    offsets: dict[int, int] = {}
    running = start
    for r in sorted(counts, key=lambda r: r["p"]):
        offsets[int(r["p"])] = running
        running += int(r["n"])
    if not offsets:
        return numbered.drop("__mid").withColumn(name, F.lit(None).cast("bigint"))
    table = F.create_map(*[x for p, o in offsets.items() for x in (F.lit(p), F.lit(o))])
    pos = (F.col("__mid").bitwiseAND(F.lit(_LOW_BITS)) + table[part]).cast("bigint")
    return numbered.withColumn(name, pos).drop("__mid")


def sort_subscribers(table: DataFrame, metric: str, key: str = "msisdn") -> DataFrame:
    """Subscribers ordered by ``metric``, heaviest first, ties by key in byte order.

    A global sort: Spark range-partitions on the sort key (sampling the
    boundaries first), so no task holds more than its range.
    """
    return table.orderBy(F.desc(metric), F.asc(key))
