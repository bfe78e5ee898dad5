"""Column L2 norms and per-column scaling of feature tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from xdrlens.functions.distance import all_present


def column_l2_norms(df: DataFrame, features: Sequence[str], complete_only: bool = True) -> dict[str, float]:
    """Square root of each feature's sum of squares, over rows with every feature present.

    One global aggregate: each task sends one partial row, the driver gets one row.
    """
    rows = df.where(all_present(features)) if complete_only else df
    sq = [F.sqrt(F.coalesce(F.sum(F.col(f).cast("double") * F.col(f).cast("double")), F.lit(0.0))).alias(f) for f in features]
    row = rows.agg(*sq).first()
    return {f: float(row[f]) for f in features}


def normalize_columns(
    df: DataFrame,
    features: Sequence[str],
    norms: dict[str, float],
    suffix: str = "_scaled",
    keep: Sequence[str] = (),
) -> DataFrame:
    """Divide every feature by its column norm; a zero norm leaves zeros.

    Scaling is per column, not per row (unlike MLlib's ``Normalizer``).  A row
    with any NULL feature gets NULL for all of them.  Norms are constants in the
    projection, so no join or broadcast is needed.
    """
    ok = all_present(features)
    scaled = {
        f + suffix: F.when(ok, F.col(f) / F.lit(norms[f] if norms[f] != 0.0 else 1.0)) for f in features
    }
    return df.select(*keep, *[v.alias(k) for k, v in scaled.items()])
