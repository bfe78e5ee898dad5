"""Spark jobs against the reference SQL, run on DuckDB over the same tables."""

import pytest

from tests.compare import assert_same_rows
from tests.conftest import duck_for
from xdrlens.plans import reference_sql as R
from xdrlens.plans import audits, ingest, saved_models, scoring, sessions

CASES = [
    ("clean_sessions", sessions.clean_sessions, R.CLEAN_SESSIONS_SQL, "session_id"),
    ("engagement_features", sessions.engagement_features, R.ENGAGEMENT_FEATURES_SQL, "msisdn"),
    ("experience_features", sessions.experience_features, R.EXPERIENCE_FEATURES_SQL, "session_id"),
    ("impute_column_mean", sessions.impute_column_mean, R.COLUMN_MEAN_FILL_SQL, "session_id"),
    ("mean_filled_engagement", sessions.mean_filled_engagement, R.MEAN_FILLED_ENGAGEMENT_SQL, "msisdn"),
    ("engagement_norms", sessions.engagement_norms, R.ENGAGEMENT_NORMS_SQL, "dur_ms_norm"),
    ("experience_norms", sessions.experience_norms, R.EXPERIENCE_NORMS_SQL, "rtt_ms_norm"),
    ("normalize_engagement", sessions.normalize_engagement, R.NORMALIZED_ENGAGEMENT_SQL, "msisdn"),
    ("normalize_experience", sessions.normalize_experience, R.NORMALIZED_EXPERIENCE_SQL, "session_id"),
    ("rank_subscribers", sessions.rank_subscribers, R.SUBSCRIBER_RANKS_SQL, "msisdn"),
    ("session_row_ordinal", sessions.session_row_ordinal, R.ROW_ORDINAL_SQL, "session_id"),
    ("subscriber_experience_averages", sessions.subscriber_experience_averages, R.SUBSCRIBER_EXPERIENCE_AVERAGES_SQL, "msisdn"),
    ("subscriber_profile", sessions.subscriber_profile, R.SUBSCRIBER_PROFILE_SQL, "msisdn"),
    ("handset_experience_summary", sessions.handset_experience_summary, R.HANDSET_EXPERIENCE_SUMMARY_SQL, ["handset_manufacturer", "handset_type"]),
    ("location_traffic_summary", sessions.location_traffic_summary, R.LOCATION_TRAFFIC_SUMMARY_SQL, "last_location"),
    ("top_subscribers_by_traffic", sessions.top_subscribers_by_traffic, R.TOP_SUBSCRIBERS_BY_TRAFFIC_SQL, "position"),
    ("top_handsets_by_subscribers", sessions.top_handsets_by_subscribers, R.TOP_HANDSETS_BY_SUBSCRIBERS_SQL, "position"),
    ("session_quality_report", sessions.session_quality_report, R.SESSION_QUALITY_REPORT_SQL, "measure"),
    ("multi_handset_subscribers", sessions.multi_handset_subscribers, R.MULTI_HANDSET_SUBSCRIBERS_SQL, "msisdn"),
    ("dedupe_sessions", sessions.dedupe_sessions, R.FIRST_DELIVERED_SESSIONS_SQL, "session_id"),
    ("engagement_features_deduped", sessions.engagement_features_deduped, R.DEDUPED_ENGAGEMENT_SQL, "msisdn"),
    ("dedupe_score_requests", saved_models.dedupe_score_requests, R.FIRST_SCORE_REQUESTS_SQL, "request_id"),
    ("least_centre", saved_models.least_centre, R.LEAST_CENTRE_SQL, ["model_name", "version"]),
    ("predict_satisfaction", saved_models.predict_satisfaction, R.PREDICTED_SATISFACTION_SQL, "request_id"),
    ("satisfaction_segment_summary", saved_models.satisfaction_segment_summary, R.SATISFACTION_SEGMENT_SUMMARY_SQL, ["model_version", "satisfaction"]),
    ("latest_satisfaction_per_subscriber", saved_models.latest_satisfaction_per_subscriber, R.LATEST_SATISFACTION_SQL, "msisdn"),
    ("engagement_score_saved_model", saved_models.engagement_score_saved_model, R.ENGAGEMENT_SAVED_SCORES_SQL, "msisdn"),
    ("experience_score_saved_model", saved_models.experience_score_saved_model, R.EXPERIENCE_SAVED_SCORES_SQL, "session_id"),
    ("engagement_cluster_sizes_saved_model", saved_models.engagement_cluster_sizes_saved_model, R.ENGAGEMENT_CLUSTER_SIZES_SQL, "cluster"),
    ("experience_cluster_share_by_handset", saved_models.experience_cluster_share_by_handset, R.EXPERIENCE_SHARE_BY_MAKER_SQL, ["handset_manufacturer", "cluster"]),
    ("score_sessions_with_saved_models", saved_models.score_sessions_with_saved_models, R.SESSION_SATISFACTION_SQL, "session_id"),
    ("late_records_report", sessions.late_records_report, R.LATE_RECORDS_SQL, "delivery_day"),
    ("engagement_at_request_time", audits.engagement_at_request_time, R.ENGAGEMENT_AT_REQUEST_SQL, "request_id"),
    ("flag_outlier_sessions", audits.flag_outlier_sessions, R.OUTLIER_SESSIONS_SQL, ["session_id", "measure"]),
    ("load_sessions", ingest.load_sessions, R.LOADED_SESSIONS_SQL, ["file_name", "line_no"]),
    ("quarantine_bad_lines", ingest.quarantine_bad_lines, R.QUARANTINED_LINES_SQL, ["file_name", "line_no"]),
    ("csv_load_summary", ingest.csv_load_summary, R.EXPORT_LOAD_SUMMARY_SQL, "file_name"),
    ("engagement_clusters_lloyd", scoring.engagement_clusters_lloyd, R.ENGAGEMENT_LLOYD_SQL, "cluster"),
    ("experience_clusters_lloyd", scoring.experience_clusters_lloyd, R.EXPERIENCE_LLOYD_SQL, "cluster"),
    ("satisfaction_clusters_lloyd", scoring.satisfaction_clusters_lloyd, R.SATISFACTION_LLOYD_SQL, "cluster"),
    ("engagement_clusters", scoring.engagement_clusters, R.ENGAGEMENT_FIXED_POINT_SQL, "cluster"),
    ("experience_clusters", scoring.experience_clusters, R.EXPERIENCE_FIXED_POINT_SQL, "cluster"),
    ("satisfaction_clusters", scoring.satisfaction_clusters, R.SATISFACTION_FIXED_POINT_SQL, "cluster"),
    ("score_subscribers", scoring.score_subscribers, R.SCORED_PAIRS_SQL, "session_id"),
    ("satisfaction_end_to_end", scoring.satisfaction_end_to_end, R.SESSION_SATISFACTION_END_TO_END_SQL, "session_id"),
    ("segment_satisfaction", scoring.segment_satisfaction, R.REQUEST_SEGMENTS_SQL, "request_id"),
    ("subscriber_satisfaction_share", saved_models.subscriber_satisfaction_share, R.SUBSCRIBER_SATISFACTION_SHARE_SQL, "msisdn"),
    ("handset_satisfaction_summary", saved_models.handset_satisfaction_summary, R.HANDSET_SATISFACTION_SUMMARY_SQL, "handset_manufacturer"),
    ("as_coded_satisfaction", scoring.as_coded_satisfaction, R.AS_CODED_SATISFACTION_SQL, "msisdn"),
    ("save_cluster_models", scoring.save_cluster_models, R.SAVED_MODEL_ROWS_SQL, ["model_name", "cluster"]),
]


@pytest.mark.parametrize("name,job,sql,key", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_job_matches_reference_sql(spark, data_root, name, job, sql, key, scale):
    folder = f"{data_root}/{scale}"
    expected = duck_for(folder).execute(sql).df()
    assert_same_rows(job(spark, folder), expected, key)
