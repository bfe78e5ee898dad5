"""Saved cluster models: one row per centre, stored under a name and a version.

A model is k rows of ``model_name``, ``version``, ``cluster``,
``feature_names``, ``centre``, ``norms`` and ``trained_at``.  Models are
written as a Parquet table partitioned by name and version, so saving a model
again replaces only that name and version and leaves the others in place.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from xdrlens.operators.clustering import Clustering
from xdrlens.sources.model_sets import published_list, read_published
from xdrlens.sources.tables import is_directory

MODEL_SCHEMA = T.StructType(
    [
        T.StructField("model_name", T.StringType(), False),
        T.StructField("version", T.StringType(), False),
        T.StructField("cluster", T.IntegerType(), False),
        T.StructField("feature_names", T.ArrayType(T.StringType(), False), False),
        T.StructField("centre", T.ArrayType(T.DoubleType(), False), False),
        T.StructField("norms", T.ArrayType(T.DoubleType(), False), True),
        T.StructField("trained_at", T.TimestampNTZType(), False),
    ]
)

MODEL_COLUMNS = ["model_name", "version", "cluster", "feature_names", "centre", "norms"]


def model_rows(
    spark: SparkSession,
    name: str,
    version: str,
    clustering: Clustering,
    norms: dict[str, float] | None = None,
) -> DataFrame:
    """The k rows of one fitted model, clusters as numbered in ``clustering``."""
    return rows_of_models(spark, [(name, version, clustering, norms)])


def rows_of_models(spark: SparkSession, models: Sequence[tuple[str, str, Clustering, dict[str, float] | None]]) -> DataFrame:
    """The rows of several fitted models, each given by name, version, clustering and norms."""
    now = _dt.datetime.now().replace(microsecond=0)
    rows = [
        (name, version, i, list(fit.features), [float(v) for v in c], [float(norms[f]) for f in fit.features] if norms is not None else None, now)
        for name, version, fit, norms in models
        for i, c in enumerate(fit.centres)
    ]
    return spark.createDataFrame(rows, MODEL_SCHEMA)


def save_models(models: DataFrame, root: str) -> None:
    """Write model rows under ``root``, replacing only the names and versions present."""
    (
        models.withColumn("name", F.col("model_name"))
        .withColumn("ver", F.col("version"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("name", "ver")
        .parquet(root)
    )


def read_models(spark: SparkSession, root: str) -> DataFrame:
    """All saved model rows under ``root``; where sets were published, those of the current sets."""
    if is_directory(spark, published_list(root)):
        return read_published(spark, root)
    return spark.read.parquet(root).drop("name", "ver")


def load_model(centres: DataFrame, name: str, version: str) -> tuple[list[int], list[str], list[list[float]], list[float] | None]:
    """Stored clusters, feature names, centres and norms of one model version.

    A model has a few rows, so this collect is bounded.
    """
    rows = (
        centres.where((F.col("model_name") == name) & (F.col("version") == version))
        .select("cluster", "feature_names", "centre", "norms")
        .collect()
    )
    rows = sorted(rows, key=lambda r: r["cluster"])
    if not rows:
        raise ValueError(f"no saved model {name!r} version {version!r}")
    return (
        [int(r["cluster"]) for r in rows],
        list(rows[0]["feature_names"]),
        [list(map(float, r["centre"])) for r in rows],
        list(map(float, rows[0]["norms"])) if rows[0]["norms"] is not None else None,
    )


def reorder(values: Sequence[float], stored_names: Sequence[str], features: Sequence[str]) -> list[float]:
    """Values reordered from the stored feature order to ``features``."""
    pos = {n: i for i, n in enumerate(stored_names)}
    return [float(values[pos[f]]) for f in features]
