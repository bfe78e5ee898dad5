"""Where jobs write their tables, and the read-back that replaces lineage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from xdrlens.session import apply_job_conf, job_folder
from xdrlens.sources.tables import write_table


def output_dir(spark: SparkSession, folder: str, job: str) -> str:
    """Folder of one job's tables over one input folder, inside the shared folder."""
    return job_folder(spark, folder, job)


def stage(df: DataFrame, folder: str, job: str, table: str) -> DataFrame:
    """Write ``df`` as the job's ``table`` (replacing earlier output) and return it read back."""
    spark = df.sparkSession
    apply_job_conf(spark)
    return write_table(df, f"{output_dir(spark, folder, job)}/{table}")
