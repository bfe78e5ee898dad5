"""A table with one row per key that a stream keeps up to date.

Every batch adds the new rows of the keys it touched.  The current row of a key is the one of the latest
batch.  So that reading stays cheap, every so many batches the current rows are stored as a snapshot,
and later reads start from it.  A snapshot counts once it is listed, which is a single new file.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from xdrlens.sources.tables import is_directory
from xdrlens.streaming.runner import write_batch

SNAPSHOT_EVERY = 50
LIST_SCHEMA = "batch_id int, folder string"


def update_rows(rows: DataFrame, path: str, key: str, batch_id: int, snapshot_every: int = SNAPSHOT_EVERY) -> None:
    """Make ``rows`` the current rows of their keys.  A repeated batch replaces its earlier attempt."""
    write_batch(rows, f"{path}/changes", batch_id)
    if (batch_id + 1) % snapshot_every == 0:
        spark, folder = rows.sparkSession, uuid.uuid4().hex
        current_rows(spark, path, key, rows.withColumn("batch_id", F.lit(batch_id)).schema).write.parquet(f"{path}/snapshots/{folder}")
        spark.createDataFrame([(batch_id, folder)], LIST_SCHEMA).coalesce(1).write.mode("append").parquet(f"{path}/listed")


def current_rows(spark: SparkSession, path: str, key: str, schema: StructType | str) -> DataFrame:
    """The latest row of every key.  ``schema`` is that of the rows with their ``batch_id``."""
    changes = f"{path}/changes"
    rows = spark.read.schema(schema).parquet(changes) if is_directory(spark, changes) else spark.createDataFrame([], schema)
    if is_directory(spark, f"{path}/listed"):
        newest = spark.read.schema(LIST_SCHEMA).parquet(f"{path}/listed").agg(F.max(F.struct("batch_id", "folder"))).first()[0]
        # The snapshot's own batch is read again: if it was repeated, its rows are the same.
        stored = spark.read.parquet(f"{path}/snapshots/{newest.folder}").withColumn("batch_id", F.lit(newest.batch_id - 1))
        rows = rows.where(F.col("batch_id") >= newest.batch_id).unionByName(stored)
    values = [c for c in rows.columns if c not in (key, "batch_id")]
    latest = rows.groupBy(key).agg(F.max_by(F.struct(*values), "batch_id").alias("row"))
    return latest.select(key, *[F.col(f"row.{c}").alias(c) for c in values])
