"""Scoring rows against fitted or saved centres.

Centres are a handful of constants, so they are written into the projection
as literals: one pass over the rows, no join.  Where the centres depend on a
value carried by each row (the model version of a score request), the saved
models are reshaped into one row per version holding all centres, and that
small table is joined by a size-checked broadcast.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from xdrlens.functions.distance import all_present, distance_to, nearest_in_array, nearest_of
from xdrlens.functions.measures import missing_as_null
from xdrlens.schema import signs_for


def score_columns(
    features: Sequence[str],
    centres: Sequence[Sequence[float]],
    least: Sequence[float],
    cluster_name: str,
    score_name: str,
    ids: Sequence[int] | None = None,
) -> dict[str, Column]:
    """Nearest-centre id and distance to the least centre, NULL for incomplete rows."""
    ids = list(range(len(centres))) if ids is None else list(ids)
    ok = all_present(features)
    return {
        cluster_name: nearest_of(list(features), [list(c) for c in centres], ids),
        score_name: F.when(ok, distance_to(list(features), list(least))),
    }


def coordinates_in(feature_names: Column, centre: Column, features: Sequence[str]) -> Column:
    """The centre's coordinates reordered to ``features`` by stored feature name."""
    return F.array(*[F.get(centre, F.array_position(feature_names, f).cast("int") - 1) for f in features])


def models_by_version(centres: DataFrame, model_name: str, features: Sequence[str]) -> DataFrame:
    """One row per version of a model: ``version`` and ``centres``, an array of ``struct(cluster, coords)``."""
    rows = centres.where(F.col("model_name") == model_name).select(
        "version",
        F.struct(
            F.col("cluster").alias("cluster"),
            coordinates_in(F.col("feature_names"), F.col("centre"), features).alias("coords"),
        ).alias("c"),
    )
    return rows.groupBy("version").agg(F.array_sort(F.collect_list("c")).alias("centres"))


def label_by_version(
    requests: DataFrame,
    centres: DataFrame,
    model_name: str,
    features: Sequence[str],
    version_col: str,
    label: str,
) -> DataFrame:
    """Add the stored cluster of the nearest centre of each row's requested model version.

    NULL when a feature is NULL or NaN, the version is NULL, or the model has no
    such version.  Ties go to the lowest stored cluster.
    """
    models = models_by_version(centres, model_name, features).withColumnRenamed("version", "__version")
    point = [missing_as_null(f) for f in features]
    joined = requests.join(models, requests[version_col] == models["__version"], "left")
    ok = F.lit(True)
    for p in point:
        ok = ok & p.isNotNull()
    labelled = F.when(ok & F.col("centres").isNotNull(), nearest_in_array(point, F.col("centres")))
    return joined.withColumn(label, labelled.cast("int")).drop("__version", "centres")


def least_centre_table(centres: DataFrame) -> DataFrame:
    """Per saved model version: the centre with the smallest signed coordinate sum.

    Coordinates of negative-direction features (round-trip time, retransmission)
    count negative.  Ties: lowest coordinates in feature order, then lowest
    cluster.  A small grouped aggregate over the model table.
    """
    signed = _signed_sum()
    ranked = centres.select(
        "model_name",
        "version",
        F.struct(signed.alias("signed_sum"), F.col("centre").alias("centre"), F.col("cluster").alias("cluster")).alias("k"),
    )
    return ranked.groupBy("model_name", "version").agg(
        F.min("k").alias("k"), F.count(F.lit(1)).alias("centres")
    ).select(
        "model_name",
        "version",
        F.col("k.cluster").cast("int").alias("least_cluster"),
        F.col("k.signed_sum").alias("signed_sum"),
        F.col("centres").cast("bigint"),
    )


def _signed_sum() -> Column:
    negative = F.array(*[F.lit(n) for n in _negative_names()])
    return F.aggregate(
        F.arrays_zip(F.col("feature_names").alias("n"), F.col("centre").alias("v")),
        F.lit(0.0),
        lambda acc, x: acc + F.when(F.array_contains(negative, x["n"]), -x["v"]).otherwise(x["v"]),
    )


def centre_drift(centres: DataFrame) -> DataFrame:
    """Per model, pair of successive versions and level: the distance between the two centres.

    Centres of a version are ordered by signed coordinate sum.  They are stored in units of
    their own version's norms, so the later one is first put on the earlier one's scale.
    """
    version = centres.groupBy("model_name", "version").agg(F.max("trained_at").alias("at"))
    by_age = Window.partitionBy("model_name").orderBy("at", "version")
    pairs = version.select("model_name", F.lag("version").over(by_age).alias("from_version"), F.col("version").alias("to_version")).where("from_version is not null")
    order = Window.partitionBy("model_name", "version").orderBy(_signed_sum(), "centre", "cluster")
    norms = F.coalesce("norms", F.transform("centre", lambda v: F.lit(1.0)))
    usable = F.transform(norms, lambda v: F.coalesce(F.nullif(v, F.lit(0.0)), F.lit(1.0)))
    point = F.array_sort(F.arrays_zip(F.col("feature_names").alias("n"), F.col("centre").alias("v"), usable.alias("s")))
    levels = centres.select("model_name", "version", (F.row_number().over(order) - 1).alias("level"), F.col("cluster").cast("int").alias("cluster"), point.alias("point"))
    ends = [
        pairs.join(levels, (pairs["model_name"] == levels["model_name"]) & (pairs[f"{end}_version"] == levels["version"])).select(
            pairs["model_name"], "from_version", "to_version", "level", F.col("cluster").alias(f"{end}_cluster"), F.col("point").alias(f"{end}_point")
        )
        for end in ("from", "to")
    ]
    both = ends[0].join(ends[1], ["model_name", "from_version", "to_version", "level"], "full")
    squares = F.zip_with("from_point", "to_point", lambda a, b: F.pow(b["v"] * b["s"] / a["s"] - a["v"], F.lit(2.0)))
    names = lambda side: F.transform(side, lambda x: x["n"])
    distance = F.when(names("from_point") == names("to_point"), F.sqrt(F.aggregate(squares, F.lit(0.0), lambda total, x: total + x)))
    return both.select("model_name", "from_version", "to_version", "level", "from_cluster", "to_cluster", distance.alias("distance"))


def _negative_names() -> list[str]:
    from xdrlens.schema import NEGATIVE_FEATURES

    return sorted(NEGATIVE_FEATURES)


def least_of(ids: Sequence[int], centres: Sequence[Sequence[float]], features: Sequence[str]) -> int:
    """Position of the centre with the smallest signed sum, ties to the lowest stored id."""
    signs = signs_for(list(features))
    keyed = [(sum(s * v for s, v in zip(signs, c, strict=True)), i, pos) for pos, (i, c) in enumerate(zip(ids, centres, strict=True))]
    return min(keyed)[2]
