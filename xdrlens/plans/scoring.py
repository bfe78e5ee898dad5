"""Fitting and scoring jobs: engagement, experience and satisfaction models.

The chain follows the project's five steps: fill, build features, scale,
cluster and score both feature tables, pair subscribers with their sessions,
then split the score pairs into two satisfaction segments.  Each stage's
table is written to the job's folder and read back, so later stages (and the
iterative fits) start from stored data rather than a long lineage.  Fitted
centres are small; they travel to the driver (k rows per round) and back into
the plan as literals.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from xdrlens.functions.measures import missing_as_null
from xdrlens.operators.clustering import Clustering, fit_kmeans
from xdrlens.operators.features import engagement_features as engagement_of
from xdrlens.operators.features import experience_features as experience_of
from xdrlens.operators.joins import hot_keys, split_hot_join
from xdrlens.operators.scaling import column_l2_norms, normalize_columns
from xdrlens.operators.scoring import score_columns
from xdrlens.plans.outputs import output_dir, stage
from xdrlens.plans.sessions import clean_sessions_frame
from xdrlens.operators.cleaning import impute_row_median
from xdrlens.schema import ENGAGEMENT_FEATURES, EXPERIENCE_FEATURES, KEY, SATISFACTION_FEATURES, SESSION_COLUMNS, signs_for
from xdrlens.sources.models import model_rows, read_models, save_models
from xdrlens.sources.tables import read_score_requests, read_sessions

DEFAULT_VERSION = "001"
# Models fitted to score requests; "satisfaction" names those fitted to subscriber-session pairs.
REQUEST_MODEL = "satisfaction_requests"
ENG_SCALED = [f + "_scaled" for f in ENGAGEMENT_FEATURES]
EXP_SCALED = [f + "_scaled" for f in EXPERIENCE_FEATURES]


def models_root(spark: SparkSession, folder: str, job: str) -> str:
    """Folder of the models that one job fitted from one input folder; no other job writes there."""
    return f"{output_dir(spark, folder, job)}/models"


def _fit_table(scaled: DataFrame, scaled_features, features, k: int, rounds: int | None, id_col: str | None) -> Clustering:
    """Fit k centres over the scaled columns, with signs taken from the base feature names."""
    fit = fit_kmeans(scaled, scaled_features, k, rounds=rounds, signs=signs_for(features), id_col=id_col)
    return fit if rounds is not None else fit.ordered()


def _rename_features(fit: Clustering, features) -> Clustering:
    return Clustering(list(features), fit.centres, fit.sizes, fit.cost, fit.rounds, fit.signs)


def scaled_engagement(spark: SparkSession, folder: str, job: str, keep=(KEY,), clean: DataFrame | None = None) -> tuple[DataFrame, dict]:
    """Staged engagement table scaled by its column norms, and the norms."""
    clean = clean_sessions_frame(spark, folder) if clean is None else clean
    eng = stage(engagement_of(clean), folder, job, "engagement")
    norms = column_l2_norms(eng, ENGAGEMENT_FEATURES)
    return normalize_columns(eng, ENGAGEMENT_FEATURES, norms, keep=list(keep)), norms


def scaled_experience(spark: SparkSession, folder: str, job: str, clean: DataFrame | None = None) -> tuple[DataFrame, dict]:
    """Staged experience table scaled by its column norms, and the norms."""
    clean = clean_sessions_frame(spark, folder) if clean is None else clean
    exp = stage(experience_of(clean), folder, job, "experience")
    norms = column_l2_norms(exp, EXPERIENCE_FEATURES)
    return normalize_columns(exp, EXPERIENCE_FEATURES, norms, keep=["session_id", KEY]), norms


def _cluster_job(scaled, scaled_features, features, k, rounds, id_col):
    fit = _fit_table(scaled, scaled_features, features, k, rounds, id_col)
    return fit, _rename_features(fit, features)


def engagement_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Three engagement centres at a fixed point, ordered least to most; saved with the norms."""
    scaled, norms = scaled_engagement(spark, folder, "engagement_clusters")
    fit, named = _cluster_job(scaled, ENG_SCALED, ENGAGEMENT_FEATURES, 3, None, KEY)
    save_models(model_rows(spark, "engagement", DEFAULT_VERSION, named, norms), models_root(spark, folder, "engagement_clusters"))
    return named.to_frame(spark)


def experience_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Three experience centres at a fixed point, ordered least to most; saved with the norms."""
    scaled, norms = scaled_experience(spark, folder, "experience_clusters")
    fit, named = _cluster_job(scaled, EXP_SCALED, EXPERIENCE_FEATURES, 3, None, "session_id")
    save_models(model_rows(spark, "experience", DEFAULT_VERSION, named, norms), models_root(spark, folder, "experience_clusters"))
    return named.to_frame(spark)


def satisfaction_training(requests: DataFrame) -> DataFrame:
    """Requests with both scores present (NaN counts as missing), scores unscaled."""
    return requests.withColumns({f: missing_as_null(f) for f in SATISFACTION_FEATURES})


def satisfaction_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Two satisfaction centres over score pairs at a fixed point; cluster 1 has the larger sum."""
    train = satisfaction_training(read_score_requests(spark, folder))
    fit = fit_kmeans(train, SATISFACTION_FEATURES, 2, id_col="request_id").ordered()
    save_models(model_rows(spark, REQUEST_MODEL, DEFAULT_VERSION, fit), models_root(spark, folder, "satisfaction_clusters"))
    return fit.to_frame(spark)


def engagement_clusters_lloyd(spark: SparkSession, folder: str) -> DataFrame:
    """Ten Lloyd rounds from the band start over scaled engagement features."""
    scaled, _ = scaled_engagement(spark, folder, "engagement_clusters_lloyd")
    fit, named = _cluster_job(scaled, ENG_SCALED, ENGAGEMENT_FEATURES, 3, 10, KEY)
    return named.to_frame(spark, with_cost=False)


def experience_clusters_lloyd(spark: SparkSession, folder: str) -> DataFrame:
    """Ten Lloyd rounds from the band start over scaled experience features."""
    scaled, _ = scaled_experience(spark, folder, "experience_clusters_lloyd")
    fit, named = _cluster_job(scaled, EXP_SCALED, EXPERIENCE_FEATURES, 3, 10, "session_id")
    return named.to_frame(spark, with_cost=False)


def satisfaction_clusters_lloyd(spark: SparkSession, folder: str) -> DataFrame:
    """Ten Lloyd rounds from the mean split over score pairs."""
    train = satisfaction_training(read_score_requests(spark, folder))
    fit = fit_kmeans(train, SATISFACTION_FEATURES, 2, rounds=10, id_col="request_id")
    return fit.to_frame(spark, with_cost=False)


def score_table(scaled: DataFrame, fit: Clustering, scaled_features, cluster_name: str, score_name: str) -> DataFrame:
    """Add the nearest ordered cluster and the distance to cluster 0 (the least)."""
    return scaled.withColumns(score_columns(scaled_features, fit.centres, fit.centres[0], cluster_name, score_name))


def pair_scores(eng_scored: DataFrame, exp_scored: DataFrame) -> DataFrame:
    """Pair each subscriber's engagement row with its sessions' experience rows.

    A test line or heavy user can own a large share of all sessions; those
    few keys (found from the engagement table's session counts, a bounded
    list) are joined by broadcast, the rest by a shuffle join.
    """
    total = eng_scored.agg(F.sum("session_count").alias("n")).first()["n"] or 0
    hot = hot_keys(eng_scored, KEY, "session_count", int(total))
    return split_hot_join(exp_scored, eng_scored, KEY, hot, "session_id")


SCORED_COLUMNS = [
    KEY,
    "session_id",
    *ENG_SCALED,
    "engagement_cluster",
    "engagement_score",
    *EXP_SCALED,
    "experience_cluster",
    "experience_score",
]


def _score_stage(
    spark: SparkSession, folder: str, job: str, version: str, clean: DataFrame | None = None
) -> tuple[DataFrame, Clustering, Clustering, dict, dict]:
    """Scale, fit, score and pair both tables; save both models; write the scored table.

    The engagement and experience sides share nothing until the pairing join,
    so they run side by side: each fit is a chain of short jobs, and the
    cluster runs the other side's jobs in the gaps.
    """

    def engagement_side():
        scaled, norms = scaled_engagement(spark, folder, job, keep=(KEY, "session_count"), clean=clean)
        return scaled, norms, _fit_table(scaled, ENG_SCALED, ENGAGEMENT_FEATURES, 3, None, KEY)

    def experience_side():
        scaled, norms = scaled_experience(spark, folder, job, clean=clean)
        return scaled, norms, _fit_table(scaled, EXP_SCALED, EXPERIENCE_FEATURES, 3, None, "session_id")

    output_dir(spark, folder, job)  # settles the shared folder before both sides use it
    with ThreadPoolExecutor(max_workers=2) as pool:
        eng_side, exp_side = pool.submit(engagement_side), pool.submit(experience_side)
        eng_scaled, eng_norms, eng_fit = eng_side.result()
        exp_scaled, exp_norms, exp_fit = exp_side.result()
    eng_named = _rename_features(eng_fit, ENGAGEMENT_FEATURES)
    exp_named = _rename_features(exp_fit, EXPERIENCE_FEATURES)
    models = model_rows(spark, "engagement", version, eng_named, eng_norms).unionByName(
        model_rows(spark, "experience", version, exp_named, exp_norms)
    )
    save_models(models, models_root(spark, folder, job))
    eng_scored = score_table(eng_scaled, eng_fit, ENG_SCALED, "engagement_cluster", "engagement_score")
    exp_scored = score_table(exp_scaled, exp_fit, EXP_SCALED, "experience_cluster", "experience_score")
    scored = stage(pair_scores(eng_scored, exp_scored).select(*SCORED_COLUMNS), folder, job, "scored")
    return scored, eng_named, exp_named, eng_norms, exp_norms


def score_subscribers(spark: SparkSession, folder: str, version: str = DEFAULT_VERSION) -> DataFrame:
    """Scaled features, clusters and scores of every (subscriber, session) pair."""
    return _score_stage(spark, folder, "score_subscribers", version)[0]


def label_with(fit: Clustering, df: DataFrame, features=SATISFACTION_FEATURES, label: str = "satisfaction") -> DataFrame:
    """Nearest ordered satisfaction centre; NULL when a score is missing."""
    cols = score_columns(list(features), fit.centres, fit.centres[0], label, "__unused")
    return df.withColumn(label, cols[label].cast("int"))


def segment_satisfaction(spark: SparkSession, folder: str, version: str = DEFAULT_VERSION) -> DataFrame:
    """Two satisfaction segments over score requests; saves the model and reports key and label."""
    requests = read_score_requests(spark, folder)
    train = satisfaction_training(requests)
    fit = fit_kmeans(train, SATISFACTION_FEATURES, 2, id_col="request_id").ordered()
    save_models(model_rows(spark, REQUEST_MODEL, version, fit), models_root(spark, folder, "segment_satisfaction"))
    return label_with(fit, train).select("request_id", KEY, "satisfaction")


def _end_to_end(spark: SparkSession, folder: str, job: str, version: str) -> DataFrame:
    raw = read_sessions(spark, folder).select(*SESSION_COLUMNS)
    output_dir(spark, folder, job)  # settles the shared folder before both writes use it
    # The staged copy and the filled table both come straight from the source scan.
    with ThreadPoolExecutor(max_workers=2) as pool:
        staged = pool.submit(stage, raw, folder, job, "staged")
        filled = pool.submit(stage, impute_row_median(raw), folder, job, "clean")
        staged.result()
        clean = filled.result()
    scored, *_ = _score_stage(spark, folder, job, version, clean=clean)
    pairs = scored.select(KEY, "session_id", "engagement_score", "experience_score")
    fit = fit_kmeans(pairs, SATISFACTION_FEATURES, 2, id_col="session_id").ordered()
    save_models(model_rows(spark, "satisfaction", version, fit), models_root(spark, folder, job))
    return stage(label_with(fit, pairs), folder, job, "satisfaction")


def satisfaction_end_to_end(spark: SparkSession, folder: str, version: str = DEFAULT_VERSION) -> DataFrame:
    """Raw sessions to a satisfaction label per (subscriber, session) pair, writing every stage."""
    return _end_to_end(spark, folder, "satisfaction_end_to_end", version)


def save_cluster_models(spark: SparkSession, folder: str, version: str = DEFAULT_VERSION) -> DataFrame:
    """Fit all three models as the end-to-end run does and return the stored rows of ``version``."""
    _end_to_end(spark, folder, "save_cluster_models", version)
    stored = read_models(spark, models_root(spark, folder, "save_cluster_models"))
    return stored.where(F.col("version") == version).select(
        "model_name", "version", "cluster", "feature_names", "centre", "norms"
    )


def as_coded_satisfaction(spark: SparkSession, folder: str) -> DataFrame:
    """The project's run exactly as its code wires it, for comparison with the repaired run.

    Three accidents are reproduced: the file row number (0-based position in
    session_id order) takes part in the row median; the engagement table's
    row number, which is its rank by total duration, becomes a fourth
    clustering feature; and the engagement table is passed as both the
    engagement and the experience input, so the two scores are equal and the
    join gives one row per subscriber.
    """
    from xdrlens.operators.ordering import global_position
    from xdrlens.schema import MEASURES

    raw = read_sessions(spark, folder).select(*SESSION_COLUMNS)
    numbered = global_position(raw, [F.asc("session_id")], "row_ordinal")
    numbered = numbered.withColumn("row_ordinal", F.col("row_ordinal").cast("double"))
    clean = impute_row_median(numbered, [*MEASURES, "row_ordinal"])
    eng = engagement_of(clean)
    eng = global_position(eng, [F.desc("dur_ms"), F.asc(KEY)], "file_row").withColumn("file_row", F.col("file_row").cast("double"))
    eng = stage(eng, folder, "as_coded_satisfaction", "engagement")
    features = [*ENGAGEMENT_FEATURES, "file_row"]
    norms = column_l2_norms(eng, features)
    scaled = normalize_columns(eng, features, norms, keep=[KEY])
    scaled_features = [f + "_scaled" for f in features]
    fit = fit_kmeans(scaled, scaled_features, 3, signs=[1.0] * len(features), id_col=KEY).ordered()
    scored = score_table(scaled, fit, scaled_features, "cluster", "score")
    left = scored.select(KEY, F.col("score").alias("engagement_score"))
    right = scored.select(KEY, F.col("score").alias("experience_score"))
    pairs = left.join(right, KEY)
    sat = fit_kmeans(pairs, SATISFACTION_FEATURES, 2, id_col=KEY).ordered()
    return label_with(sat, pairs).select(KEY, "engagement_score", "experience_score", "satisfaction")
