"""Shared pieces of the streaming jobs: sources, checkpoints and batch sinks.

Every stream reads a folder (or a single Parquet file) with the file source,
which records which files it has consumed in the query's checkpoint, so a
restarted query resumes where it stopped.  Sinks are made idempotent per
micro-batch: each batch writes its rows into its own ``batch_id`` partition
with dynamic partition overwrite, so a batch replayed after a failure
replaces its own earlier attempt instead of adding to it.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from xdrlens.sources.tables import is_directory


def parquet_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files of ``path``; a single file is watched through its folder."""
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if is_directory(spark, path):
        return reader.parquet(path)
    parent, name = posixpath.split(path.rstrip("/"))
    return reader.option("pathGlobFilter", name).parquet(parent)


# State of streaming aggregations grows with the number of keys (subscribers,
# distinct records); RocksDB keeps it on local disk instead of executor heap.
STATE_STORE_CONF = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def use_rocksdb_state(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB unless the session names another provider."""
    current = spark.conf.get(STATE_STORE_CONF, None)
    if current is None or current.endswith("HDFSBackedStateStoreProvider"):
        spark.conf.set(STATE_STORE_CONF, ROCKSDB_PROVIDER)


def run_until_caught_up(writer: DataStreamWriter, checkpoint: str) -> None:
    """Run the query over everything available now, then stop (resumable from ``checkpoint``)."""
    use_rocksdb_state(SparkSession.active())
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def write_batch(df: DataFrame, path: str, batch_id: int, partition_by: list[str] | None = None) -> None:
    """Write one micro-batch's rows into its own ``batch_id`` partition, replacing a replayed attempt."""
    parts = [*(partition_by or []), "batch_id"]
    (
        df.withColumn("batch_id", F.lit(int(batch_id)))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*parts)
        .parquet(path)
    )


def read_batches(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame:
    """All batch partitions written so far (an empty frame of ``schema`` before the first batch)."""
    if not is_directory(spark, path):
        if schema is None:
            raise ValueError(f"nothing written yet at {path}")
        return spark.createDataFrame([], schema)
    return spark.read.parquet(path)
