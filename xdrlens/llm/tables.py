"""Input tables and intermediate storage of the document jobs."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from xdrlens.session import shared_folder
from xdrlens.sources.tables import table_path

# A word is a run of characters other than the ASCII blanks.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents: doc_id, text, lang, source, n_chars."""
    return spark.read.parquet(table_path(folder, "documents"))


def stored(df: DataFrame) -> DataFrame:
    """Write ``df`` to a fresh folder that the cluster shares and return it read back.

    This ends the lineage: a lost executor costs a re-read, not a recomputation.
    """
    path = f"{shared_folder(df.sparkSession)}/xdrlens-stages/{uuid.uuid4().hex}"
    df.write.parquet(path)
    table = df.sparkSession.read.schema(df.schema).parquet(path)
    table.stored_at = path
    return table


def discard(*tables: DataFrame) -> None:
    """Delete tables that ``stored`` returned and nothing reads any more."""
    for table in tables:
        spark = table.sparkSession
        path = spark._jvm.org.apache.hadoop.fs.Path(table.stored_at)
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def row_key(*columns: str) -> Column:
    """One number per distinct row content, so rows that share an id stay apart."""
    return F.xxhash64(*[F.col(c) for c in columns])
