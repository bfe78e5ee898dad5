"""Jobs that score with saved models, without refitting.

Saved models are read from a ``model_centres`` table.  For a fixed version
the model's k rows are collected (a bounded, tiny read) and written into the
plan as constants.  Where each row names its own version (score requests),
the models are reshaped into one row per version and joined.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from xdrlens.functions.distance import distance_to, nearest_of
from xdrlens.functions.measures import missing_as_null
from xdrlens.operators.dedupe import keep_first
from xdrlens.operators.features import engagement_features as engagement_of
from xdrlens.operators.features import experience_columns
from xdrlens.operators.joins import hot_keys, split_hot_join
from xdrlens.operators.scoring import centre_drift, label_by_version, least_centre_table, least_of
from xdrlens.plans.outputs import stage
from xdrlens.plans.sessions import clean_sessions_frame
from xdrlens.schema import ENGAGEMENT_FEATURES, EXPERIENCE_FEATURES, KEY, SATISFACTION_FEATURES
from xdrlens.sources.models import load_model, read_models, reorder
from xdrlens.sources.tables import read_model_centres, read_score_requests

DEFAULT_VERSION = "001"


def saved_centres(spark: SparkSession, folder: str, models: str | None) -> DataFrame:
    """Centres saved in the folder ``models``, or the input table of centres without one."""
    return read_model_centres(spark, folder) if models is None else read_models(spark, models)


def least_centre(spark: SparkSession, folder: str) -> DataFrame:
    """Per saved model version: the least centre, its signed sum and the model's centre count."""
    return least_centre_table(read_model_centres(spark, folder))


def score_with_model(df: DataFrame, centres_table: DataFrame, name: str, version: str, features, cluster: str, score: str) -> DataFrame:
    """Divide features by the stored norms, then add the nearest stored cluster and the distance to the least centre."""
    ids, names, centres, norms = load_model(centres_table, name, version)
    coords = [reorder(c, names, features) for c in centres]
    scale = reorder(norms, names, features) if norms is not None else [1.0] * len(features)
    scaled = df.withColumns(
        {f"__{f}": F.col(f) / F.lit(s if s != 0.0 else 1.0) for f, s in zip(features, scale, strict=True)}
    )
    tmp = [f"__{f}" for f in features]
    least = coords[least_of(ids, coords, features)]
    ok = F.lit(True)
    for t in tmp:
        ok = ok & F.col(t).isNotNull()
    return scaled.withColumns(
        {cluster: nearest_of(tmp, coords, ids).cast("int"), score: F.when(ok, distance_to(tmp, least))}
    ).drop(*tmp)


def is_satisfied(centres: DataFrame, version: str, engagement: str, experience: str) -> Column:
    """Whether the nearest satisfaction centre of a version is the one with the largest coordinate sum; NULL without both scores."""
    ids, names, coords, _ = load_model(centres, "satisfaction", version)
    coords = [reorder(c, names, SATISFACTION_FEATURES) for c in coords]
    best = max(range(len(ids)), key=lambda i: (sum(coords[i]), -ids[i]))
    return nearest_of([engagement, experience], coords, ids) == ids[best]


def engagement_scores(spark: SparkSession, folder: str, version: str = DEFAULT_VERSION, models: str | None = None) -> DataFrame:
    eng = engagement_of(clean_sessions_frame(spark, folder))
    return score_with_model(
        eng, saved_centres(spark, folder, models), "engagement", version, ENGAGEMENT_FEATURES, "engagement_cluster", "engagement_score"
    )


def experience_scores(spark: SparkSession, folder: str, version: str = DEFAULT_VERSION, models: str | None = None) -> DataFrame:
    exp = _experience_with_maker(spark, folder)
    return score_with_model(
        exp, saved_centres(spark, folder, models), "experience", version, EXPERIENCE_FEATURES, "experience_cluster", "experience_score"
    )


def _experience_with_maker(spark: SparkSession, folder: str) -> DataFrame:
    """Per-session experience features with the handset maker and delivery time carried along."""
    clean = clean_sessions_frame(spark, folder)
    cols = experience_columns()
    return clean.select("session_id", KEY, "handset_manufacturer", "delivered_at", *[v.alias(k) for k, v in cols.items()])


def engagement_score_saved_model(spark: SparkSession, folder: str, version: str = DEFAULT_VERSION, models: str | None = None) -> DataFrame:
    """Engagement cluster and score per subscriber from a saved engagement model."""
    return engagement_scores(spark, folder, version, models).select(KEY, "engagement_cluster", "engagement_score")


def experience_score_saved_model(spark: SparkSession, folder: str, version: str = DEFAULT_VERSION, models: str | None = None) -> DataFrame:
    """Experience cluster and score per session from a saved experience model."""
    return experience_scores(spark, folder, version, models).select("session_id", KEY, "experience_cluster", "experience_score")


def engagement_cluster_sizes_saved_model(spark: SparkSession, folder: str, version: str = DEFAULT_VERSION) -> DataFrame:
    """Subscribers per stored engagement cluster, empty clusters included, with their share."""
    scored = engagement_scores(spark, folder, version)
    ids, *_ = load_model(read_model_centres(spark, folder), "engagement", version)
    clusters = spark.createDataFrame([(int(i),) for i in ids], "cluster int")
    counts = scored.groupBy(F.col("engagement_cluster").alias("cluster")).agg(F.count(F.lit(1)).alias("subscribers"))
    total = F.sum("subscribers").over(Window.partitionBy())
    out = clusters.join(F.broadcast(counts), "cluster", "left").select(
        "cluster", F.coalesce("subscribers", F.lit(0)).cast("bigint").alias("subscribers")
    )
    return out.select("cluster", "subscribers", (F.col("subscribers") / total).alias("share"))


def experience_cluster_share_by_handset(spark: SparkSession, folder: str, version: str = DEFAULT_VERSION) -> DataFrame:
    """Share of each handset maker's clustered sessions in each stored experience cluster."""
    scored = experience_scores(spark, folder, version).where(F.col("experience_cluster").isNotNull())
    counts = scored.groupBy("handset_manufacturer", F.col("experience_cluster").alias("cluster")).agg(
        F.count(F.lit(1)).alias("sessions")
    )
    maker_total = F.sum("sessions").over(Window.partitionBy("handset_manufacturer"))
    return counts.select("handset_manufacturer", "cluster", "sessions", (F.col("sessions") / maker_total).alias("share"))


def predicted_requests(spark: SparkSession, folder: str, models: str | None = None) -> DataFrame:
    """Score requests with the label of their requested satisfaction model version."""
    requests = read_score_requests(spark, folder)
    return label_by_version(
        requests, saved_centres(spark, folder, models), "satisfaction", SATISFACTION_FEATURES, "model_version", "satisfaction"
    )


def predict_satisfaction(spark: SparkSession, folder: str, models: str | None = None) -> DataFrame:
    """Satisfaction label of every score request from the saved model it asks for."""
    return predicted_requests(spark, folder, models).select("request_id", KEY, "satisfaction")


def satisfaction_segment_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Requests, subscribers and average scores per model version and predicted segment."""
    labelled = predicted_requests(spark, folder)
    return labelled.groupBy("model_version", "satisfaction").agg(
        F.count(F.lit(1)).alias("requests"),
        F.countDistinct(KEY).alias("subscribers"),
        F.avg(missing_as_null("engagement_score")).alias("avg_engagement_score"),
        F.avg(missing_as_null("experience_score")).alias("avg_experience_score"),
    )


def latest_satisfaction_per_subscriber(spark: SparkSession, folder: str) -> DataFrame:
    """Each subscriber's most recent satisfaction label (latest request, highest id on ties)."""
    labelled = predicted_requests(spark, folder).where(F.col(KEY).isNotNull() & F.col("satisfaction").isNotNull())
    latest = labelled.groupBy(KEY).agg(
        F.max(F.struct("requested_at", "request_id", "satisfaction")).alias("r")
    )
    return latest.select(KEY, "r.request_id", "r.requested_at", F.col("r.satisfaction").cast("int").alias("satisfaction"))


def dedupe_score_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Score requests without repeats: the earliest of each group, lowest id on ties."""
    requests = read_score_requests(spark, folder)
    return keep_first(requests, "request_id", "requested_at")


def score_sessions_with_saved_models(spark: SparkSession, folder: str, version: str = DEFAULT_VERSION, models: str | None = None) -> DataFrame:
    """Satisfaction per session from the three saved models of one version, without refitting.

    ``models`` names a folder that a fitting job saved its models in.
    """
    return _labelled_sessions(spark, folder, version, "score_sessions_with_saved_models", models).select(
        "session_id", KEY, "engagement_score", "experience_score", "satisfaction"
    )


def _labelled_sessions(spark: SparkSession, folder: str, version: str, job: str, models: str | None = None) -> DataFrame:
    """Sessions with a key, both saved-model scores, the satisfaction label and the handset maker.

    The per-subscriber engagement scores are written once to the job's folder:
    the size check, the hot-key scan and the join then read that small table
    instead of aggregating all sessions three times.
    """
    centres_table = saved_centres(spark, folder, models)
    eng = stage(
        engagement_scores(spark, folder, version, models).select(KEY, "engagement_score", "session_count"), folder, job, "engagement_scores"
    )
    exp = experience_scores(spark, folder, version, models).where(F.col(KEY).isNotNull()).select(
        "session_id", KEY, "handset_manufacturer", "experience_score"
    )
    total = eng.agg(F.sum("session_count").alias("n")).first()["n"] or 0
    pairs = split_hot_join(exp, eng, KEY, hot_keys(eng, KEY, "session_count", int(total)), "session_id")
    ids, names, centres, _ = load_model(centres_table, "satisfaction", version)
    coords = [reorder(c, names, SATISFACTION_FEATURES) for c in centres]
    return pairs.select(
        "session_id",
        KEY,
        "handset_manufacturer",
        "engagement_score",
        "experience_score",
        nearest_of(SATISFACTION_FEATURES, coords, ids).cast("int").alias("satisfaction"),
    )


def _satisfied_cluster(spark: SparkSession, folder: str, version: str) -> int:
    """Stored id of the satisfied segment: the centre with the largest score sum."""
    ids, _, centres, _ = load_model(read_model_centres(spark, folder), "satisfaction", version)
    return max(zip(map(sum, centres), ids, strict=True))[1]


def subscriber_satisfaction_share(spark: SparkSession, folder: str, version: str = DEFAULT_VERSION) -> DataFrame:
    """Per subscriber: labelled sessions, satisfied sessions and their share, from the saved models.

    One subscriber's sessions can fall in both segments, so a single label per
    subscriber hides how mixed their experience is.  Sessions whose scores
    are incomplete carry no label and are left out of the share.
    """
    scored = _labelled_sessions(spark, folder, version, "subscriber_satisfaction_share")
    labelled = scored.where(F.col("satisfaction").isNotNull())
    out = labelled.groupBy(KEY).agg(
        F.count(F.lit(1)).alias("labelled_sessions"),
        F.count_if(F.col("satisfaction") == _satisfied_cluster(spark, folder, version)).alias("satisfied_sessions"),
    )
    return out.select(
        KEY, "labelled_sessions", "satisfied_sessions", (F.col("satisfied_sessions") / F.col("labelled_sessions")).alias("satisfied_share")
    )


def handset_satisfaction_summary(spark: SparkSession, folder: str, version: str = DEFAULT_VERSION) -> DataFrame:
    """Per handset maker: labelled sessions, the satisfied share and mean scores, from the saved models."""
    labelled = _labelled_sessions(spark, folder, version, "handset_satisfaction_summary").where(F.col("satisfaction").isNotNull())
    return labelled.groupBy("handset_manufacturer").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.countDistinct(KEY).alias("subscribers"),
        F.avg((F.col("satisfaction") == _satisfied_cluster(spark, folder, version)).cast("double")).alias("satisfied_share"),
        F.avg("engagement_score").alias("avg_engagement_score"),
        F.avg("experience_score").alias("avg_experience_score"),
    )


def score_drift_by_version(spark: SparkSession, folder: str) -> DataFrame:
    """How far each ordered centre of a model moved between successive saved versions."""
    return centre_drift(read_model_centres(spark, folder))
