"""Reading and writing the session, model and request tables.

Every job receives the folder that holds its input tables and reads them
lazily, so Spark prunes columns and pushes filters into the Parquet scan.
Outputs are written as Parquet with ``mode("overwrite")`` and read back, which
both replaces earlier output and cuts the lineage of long jobs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SESSIONS = "xdr_sessions"
EXPORT_LINES = "session_csv_lines"
OPEN_EXPORT_LINES = "open_csv_lines"
MODEL_CENTRES = "model_centres"
SCORE_REQUESTS = "score_requests"


def table_path(folder: str, name: str) -> str:
    """Location of a named table inside a folder of Parquet tables."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def is_directory(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder on the file system or object store that holds it."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory()


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Lazily read one named Parquet table from a folder."""
    return spark.read.parquet(table_path(folder, name))


def read_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Raw session records, one row per delivered record."""
    return read_table(spark, folder, SESSIONS)


def read_export_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Raw export file lines, one row per text line."""
    return read_table(spark, folder, EXPORT_LINES)


def read_model_centres(spark: SparkSession, folder: str) -> DataFrame:
    """Saved cluster models, one row per centre.

    A model has a few rows per version, so the table is read as stored:
    spreading it over all cores would only add a shuffle to every lookup.
    """
    return spark.read.parquet(table_path(folder, MODEL_CENTRES))


def read_score_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Score pairs sent for satisfaction labelling."""
    return read_table(spark, folder, SCORE_REQUESTS)


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as Parquet, replacing what was there, and return the stored table.

    With ``partition_by`` only the partitions present in ``df`` are replaced
    (the session runs with dynamic partition overwrite).
    """
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)
