"""Landing session records once, dropping re-sent copies as they arrive.

A streaming aggregation keyed by the whole record (every column but the id
and arrival time) keeps, in the state store, the first arrival of each
record and the batch time it was first seen.  Spark evaluates
``current_timestamp()`` once per micro-batch and records it in the offset
log, so a replayed batch sees the same value.  In update mode a batch emits
every record it touched; only records first seen in this batch (first and
last batch time equal) are new, and those are appended to the landed table
with all their columns.  Within a batch the kept copy is the earliest
delivered, lowest id on ties.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from xdrlens.plans.outputs import output_dir
from xdrlens.schema import SESSION_COLUMNS, SESSION_SCHEMA
from xdrlens.sources.tables import SESSIONS, table_path
from xdrlens.streaming.runner import parquet_stream, read_batches, run_until_caught_up, write_batch

RECORD_COLUMNS = [c for c in SESSION_COLUMNS if c not in ("session_id", "delivered_at")]


def first_arrivals(sessions: DataFrame) -> DataFrame:
    """Streaming aggregate: per record, the kept copy and the first and last batch time it was seen."""
    stamped = sessions.withColumn("__seen", F.current_timestamp())
    return stamped.groupBy(*RECORD_COLUMNS).agg(
        F.min(F.struct(F.col("delivered_at").alias("t"), F.col("session_id").alias("i"))).alias("kept"),
        F.min("__seen").alias("first_seen"),
        F.max("__seen").alias("last_seen"),
    )


def _land(batch: DataFrame, path: str, batch_id: int) -> None:
    new = batch.where(F.col("first_seen") == F.col("last_seen"))
    rows = new.withColumn("session_id", F.col("kept.i")).withColumn("delivered_at", F.col("kept.t"))
    write_batch(rows.select(*SESSION_COLUMNS), path, batch_id)


def land_sessions_once(spark: SparkSession, source: str, target: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Append each new record of ``source`` to the landed table under ``target``; return the landed table."""
    landed = f"{target}/landed"
    stream = first_arrivals(parquet_stream(spark, source, max_files_per_trigger))
    writer = stream.writeStream.outputMode("update").foreachBatch(lambda df, i: _land(df, landed, i))
    run_until_caught_up(writer, f"{target}/checkpoint")
    return read_batches(spark, landed, SESSION_SCHEMA).select(*SESSION_COLUMNS)


def streaming_dedupe_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """The landed session table, each record once, built by a resumable stream."""
    target = output_dir(spark, folder, "streaming_dedupe_ingest")
    return land_sessions_once(spark, table_path(folder, SESSIONS), target).select(
        "session_id", "bearer_id", "msisdn", "delivered_at"
    )
