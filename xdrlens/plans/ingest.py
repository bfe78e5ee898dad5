"""Jobs over raw export lines: load, quarantine, per-file summary, CSV export."""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from xdrlens.operators.cleaning import impute_row_median
from xdrlens.plans.outputs import output_dir, stage
from xdrlens.plans.sessions import clean_sessions_frame
from xdrlens.schema import MEASURES, SESSION_COLUMNS
from xdrlens.sources.csv_files import read_session_csv, write_session_csv
from xdrlens.sources.export_lines import REJECTED, bind_columns, classified_lines, load_summary
from xdrlens.sources.open_exports import classified_records, file_headers, filled_measures, read_export_files, rejected_lines
from xdrlens.sources.tables import OPEN_EXPORT_LINES, read_export_lines, read_table


def _rejected(classified: DataFrame) -> DataFrame:
    """Lines that cannot be loaded, with the reason."""
    return classified.where(F.col("status").isin(*REJECTED)).select("file_name", "line_no", "line", F.col("status").alias("reason"))


def load_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Typed session rows of every valid export line; invalid lines go to quarantine."""
    classified = classified_lines(read_export_lines(spark, folder))
    output_dir(spark, folder, "load_sessions")  # settles the shared folder before both writes use it
    with ThreadPoolExecutor(max_workers=2) as pool:
        staged = pool.submit(stage, bind_columns(classified), folder, "load_sessions", "staged_sessions")
        quarantine = pool.submit(stage, _rejected(classified), folder, "load_sessions", "quarantine")
        quarantine.result()
        return staged.result()


def quarantine_bad_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Export lines that cannot be loaded, with the reason; written to the job's own folder."""
    return stage(_rejected(classified_lines(read_export_lines(spark, folder))), folder, "quarantine_bad_lines", "quarantine")


def clean_session_csv(spark: SparkSession, path: str, not_measures: Sequence[str] = ()) -> DataFrame:
    """Sessions of raw CSV files with every measure filled by the row median.

    Every column beyond the known ones counts as a measure, unless ``not_measures`` names its header.
    """
    sessions = read_session_csv(spark, path, extra_measures=True, leave_out=not_measures)
    return impute_row_median(sessions, [*MEASURES, *[c for c in sessions.columns if c not in SESSION_COLUMNS]])


def clean_open_exports(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Every measure of raw CSV exports with differing columns, missing ones filled with their record's median.

    Reads the table of export lines, or the CSV files under ``path``.  Writes the cleaned
    measures and, beside them, rejected lines and files with the reason.
    """
    lines = read_table(spark, folder, OPEN_EXPORT_LINES) if path is None else read_export_files(spark, path)
    headers = file_headers(lines)
    records = classified_records(lines, headers)
    output_dir(spark, folder, "clean_open_exports")  # settles the shared folder before both writes use it
    with ThreadPoolExecutor(max_workers=2) as pool:
        measures = pool.submit(stage, filled_measures(records), folder, "clean_open_exports", "measures")
        quarantine = pool.submit(stage, rejected_lines(records, headers), folder, "clean_open_exports", "quarantine")
        quarantine.result()
        return measures.result()


def csv_load_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per export file: lines loaded, quarantined and blank, and header flags."""
    return load_summary(read_export_lines(spark, folder))


def export_clean_sessions_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Write filled sessions as CSV with the source headers and return the file read back."""
    path = f"{output_dir(spark, folder, 'export_clean_sessions_csv')}/clean_sessions_csv"
    write_session_csv(clean_sessions_frame(spark, folder), path)
    return read_session_csv(spark, path)
