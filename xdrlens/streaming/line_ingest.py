"""Incremental loading of export lines into the staged sessions table.

Lines are streamed from the export line table.  Each micro-batch

1. records the headers it carries (one row per file) in the header log;
2. takes its own data lines together with the lines held back by the
   previous batch, and joins them to every header seen so far;
3. appends the valid lines to the staged sessions table and the invalid ones
   to the quarantine table;
4. holds back lines whose file header has not arrived yet.

Every table is partitioned by ``batch_id`` and written with dynamic partition
overwrite, and the held-back lines of batch n are read only by batch n + 1,
so a batch replayed after a failure reproduces its own output exactly.  The
file source's checkpoint records which input files were consumed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from xdrlens.plans.outputs import output_dir
from xdrlens.schema import EXPORT_LINE_SCHEMA, MEASURES
from xdrlens.sources.export_lines import bind_columns, classified_lines, header_table, load_sessions
from xdrlens.sources.tables import EXPORT_LINES, table_path
from xdrlens.streaming.runner import is_directory, parquet_stream, run_until_caught_up, write_batch

LINE_COLUMNS = ["line_id", "file_name", "line_no", "line"]
STAGED_COLUMNS = [
    "file_name", "line_no", "bearer_id", "imsi", "msisdn", "imei", "start_time", "end_time", "last_location",
    "handset_manufacturer", "handset_type", "dur_ms", "total_dl_bytes", "total_ul_bytes", "rtt_dl_ms",
    "rtt_ul_ms", "tp_dl_kbps", "tp_ul_kbps", "retrans_dl_bytes", "retrans_ul_bytes",
]

HEADER_LOG_SCHEMA = "file_name string, bom boolean, __positions array<int>, header_reordered boolean, batch_id int"
HELD_SCHEMA = "line_id bigint, file_name string, line_no int, line string, batch_id int"
STAGED_SCHEMA = ", ".join(
    [f"{c} {'double' if c in MEASURES else 'int' if c == 'line_no' else 'string'}" for c in STAGED_COLUMNS] + ["batch_id int"]
)
QUARANTINE_SCHEMA = "file_name string, line_no int, line string, reason string, batch_id int"


class LineIngest:
    """Paths of one incremental load: header log, held lines, staged sessions and quarantine."""

    def __init__(self, target: str):
        self.headers = f"{target}/headers"
        self.held = f"{target}/held"
        self.staged = f"{target}/staged_sessions"
        self.quarantine = f"{target}/quarantine"
        self.checkpoint = f"{target}/checkpoint"

    def process(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch = batch.select(*LINE_COLUMNS).persist()
        try:
            write_batch(header_table(batch), self.headers, batch_id)
            headers = spark.read.schema(HEADER_LOG_SCHEMA).parquet(self.headers).where(F.col("batch_id") <= batch_id).drop("batch_id")
            pending = batch.where(F.col("line_no") != 1)
            if batch_id > 0 and is_directory(spark, self.held):
                held = spark.read.schema(HELD_SCHEMA).parquet(self.held).where(F.col("batch_id") == batch_id - 1).select(*LINE_COLUMNS)
                pending = pending.unionByName(held)
            known = pending.join(headers.select("file_name"), "file_name", "left_semi")
            waiting = pending.join(headers.select("file_name"), "file_name", "left_anti")
            classified = classified_lines(known, headers).persist()
            write_batch(bind_columns(classified), self.staged, batch_id)
            bad = classified.where(F.col("status").isin("field_count", "bad_number"))
            write_batch(bad.select("file_name", "line_no", "line", F.col("status").alias("reason")), self.quarantine, batch_id)
            write_batch(waiting, self.held, batch_id)
            classified.unpersist()
        finally:
            batch.unpersist()


def ingest_lines(spark: SparkSession, source: str, target: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Load newly arrived export lines of ``source`` into the tables under ``target``; return the staged table."""
    job = LineIngest(target)
    stream = parquet_stream(spark, source, max_files_per_trigger)
    run_until_caught_up(stream.writeStream.foreachBatch(job.process), job.checkpoint)
    if not is_directory(spark, job.staged):
        return load_sessions(spark.createDataFrame([], EXPORT_LINE_SCHEMA))
    return spark.read.schema(STAGED_SCHEMA).parquet(job.staged).select(*STAGED_COLUMNS)


def incremental_session_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """The staged sessions table built by a resumable stream over the export lines."""
    target = output_dir(spark, folder, "incremental_session_ingest")
    return ingest_lines(spark, table_path(folder, EXPORT_LINES), target)
