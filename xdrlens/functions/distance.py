"""Distance and nearest-centre expressions with centres given as constants or columns.

Centres are small (k rows of d doubles), so scoring writes them into the plan as
literals: no join, no broadcast, one projection per row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def all_present(features: Sequence[str]) -> Column:
    """TRUE when every feature of the row is non-null."""
    cond = F.lit(True)
    for f in features:
        cond = cond & F.col(f).isNotNull()
    return cond


def squared_distance(features: Sequence[str], centre: Sequence[float]) -> Column:
    """Squared Euclidean distance from the row to one constant centre."""
    terms = [(F.col(f) - F.lit(float(v))) * (F.col(f) - F.lit(float(v))) for f, v in zip(features, centre, strict=True)]
    total = terms[0]
    for t in terms[1:]:
        total = total + t
    return total


def distance_to(features: Sequence[str], centre: Sequence[float]) -> Column:
    """Euclidean distance from the row to one constant centre."""
    return F.sqrt(squared_distance(features, centre))


def nearest_index(features: Sequence[str], centres: Sequence[Sequence[float]]) -> Column:
    """0-based position of the nearest centre, the lowest position on ties.

    NULL when a feature is NULL.
    """
    dists = F.array(*[squared_distance(features, c) for c in centres])
    pos = F.array_position(dists, F.array_min(dists)) - 1
    return F.when(all_present(features), pos.cast("int"))


def nearest_of(features: Sequence[str], centres: Sequence[Sequence[float]], ids: Sequence[int]) -> Column:
    """Stored id of the nearest centre, the lowest id on ties (``ids`` must be ascending)."""
    idx = nearest_index(features, centres)
    return F.when(idx.isNotNull(), F.element_at(F.array(*[F.lit(int(i)) for i in ids]), idx + 1))


def nearest_in_array(point: Sequence[Column], centres: Column) -> Column:
    """Cluster of the nearest entry of an array column of ``struct(cluster, coords)``.

    ``coords`` is an array aligned with ``point``.  Ties go to the lowest
    cluster.  Used where the centres differ per row, such as a model version
    carried by each request.
    """

    def dist(c: Column) -> Column:
        total = None
        for i, p in enumerate(point):
            d = (p - F.get(c["coords"], i)) * (p - F.get(c["coords"], i))
            total = d if total is None else total + d
        return F.struct(total.alias("d"), c["cluster"].alias("cluster"))

    best = F.array_min(F.transform(centres, dist))
    return best["cluster"]
