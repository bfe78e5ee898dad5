"""Models that are published together, so that readers never mix models of different fits.

A set is written to a folder of its own, which never changes.  Only then is one row naming it added
to the list of published sets.  That row is a single new file, so a reader sees the whole set or
none of it, and a job that stops before leaves everything published as it was.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

LIST_SCHEMA = "version string, set_id string, published_at timestamp_ntz"


def published_list(root: str) -> str:
    """Folder of the list of published sets."""
    return f"{root}/published"


def publish_models(models: DataFrame, version: str, root: str) -> None:
    """Store model rows of one version and make them that version's current set."""
    set_id = uuid.uuid4().hex
    models.coalesce(1).write.parquet(f"{root}/sets/{set_id}")
    now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    entry = models.sparkSession.createDataFrame([(version, set_id, now)], LIST_SCHEMA)
    entry.coalesce(1).write.mode("append").parquet(published_list(root))


def read_published(spark: SparkSession, root: str) -> DataFrame:
    """Model rows of the latest published set of every version."""
    entries = spark.read.schema(LIST_SCHEMA).parquet(published_list(root))
    latest = entries.groupBy("version").agg(F.max(F.struct("published_at", "set_id"))["set_id"].alias("set_id")).collect()
    return spark.read.parquet(*[f"{root}/sets/{r.set_id}" for r in latest])
