"""Reference SQL for the deterministic jobs, in a portable dialect (runs on DuckDB).

Each constant states in plain SQL what one job returns, over the input
tables registered as views under their own names (``xdr_sessions``,
``score_requests``, ``model_centres``).  The test suite runs these
statements on DuckDB and compares the rows with the Spark jobs; they are
specifications for testing, not an execution path.
"""

from __future__ import annotations

from xdrlens.schema import MEASURES

_NAN_FREE = ",\n    ".join(f"CASE WHEN isnan({m}) THEN NULL ELSE {m} END AS {m}" for m in MEASURES)
_LIST = ", ".join(MEASURES)
_FILLED = ",\n    ".join(f"coalesce({m}, med) AS {m}" for m in MEASURES)

# Sessions with NaN turned into NULL and every NULL measure filled by the row median.
FILLED_SESSIONS_CTE = f"""
nan_free AS (
  SELECT * EXCLUDE ({_LIST}),
    {_NAN_FREE}
  FROM xdr_sessions
),
with_median AS (
  SELECT *, list_median(list_filter([{_LIST}], lambda x: x IS NOT NULL)) AS med FROM nan_free
),
filled AS (
  SELECT session_id, bearer_id, start_time, end_time, imsi, msisdn, imei, last_location,
    handset_manufacturer, handset_type,
    {_FILLED},
    delivered_at
  FROM with_median
)"""

ENGAGEMENT_CTE = """
engagement AS (
  SELECT msisdn,
    coalesce(sum(dur_ms), 0.0) AS dur_ms,
    coalesce(sum(total_dl_bytes + total_ul_bytes), 0.0) AS total_traffic,
    count(dur_ms) AS session_count
  FROM filled WHERE msisdn IS NOT NULL GROUP BY msisdn
)"""

EXPERIENCE_CTE = """
experience AS (
  SELECT session_id, msisdn,
    rtt_dl_ms + rtt_ul_ms AS rtt_ms,
    tp_dl_kbps + tp_ul_kbps AS tp_kbps,
    retrans_dl_bytes + retrans_ul_bytes AS retrans_bytes
  FROM filled
)"""

CLEAN_SESSIONS_SQL = f"WITH {FILLED_SESSIONS_CTE}\nSELECT * FROM filled"

ENGAGEMENT_FEATURES_SQL = f"WITH {FILLED_SESSIONS_CTE},{ENGAGEMENT_CTE}\nSELECT * FROM engagement"

EXPERIENCE_FEATURES_SQL = f"WITH {FILLED_SESSIONS_CTE},{EXPERIENCE_CTE}\nSELECT * FROM experience"

_MEAN_FILLED = ",\n    ".join(f"coalesce({m}, (SELECT avg({m}) FROM nan_free)) AS {m}" for m in MEASURES)

COLUMN_MEAN_FILL_SQL = f"""WITH {FILLED_SESSIONS_CTE.split(',' + chr(10) + 'with_median')[0]}
SELECT session_id, msisdn,
    {_MEAN_FILLED}
FROM nan_free"""

MEAN_FILLED_ENGAGEMENT_SQL = f"""WITH filled AS ({COLUMN_MEAN_FILL_SQL})
SELECT msisdn,
  coalesce(sum(dur_ms), 0.0) AS dur_ms,
  coalesce(sum(total_dl_bytes + total_ul_bytes), 0.0) AS total_traffic,
  count(dur_ms) AS session_count
FROM filled WHERE msisdn IS NOT NULL GROUP BY msisdn"""

ENGAGEMENT_AT_REQUEST_SQL = f"""WITH {FILLED_SESSIONS_CTE}
SELECT r.request_id, r.msisdn, r.requested_at,
  coalesce(sum(f.dur_ms), 0.0) AS dur_ms,
  coalesce(sum(f.total_dl_bytes + f.total_ul_bytes), 0.0) AS total_traffic,
  count(f.dur_ms) AS session_count,
  max(f.delivered_at) AS last_delivered_at
FROM score_requests r LEFT JOIN filled f ON f.msisdn = r.msisdn AND f.delivered_at <= r.requested_at
GROUP BY r.request_id, r.msisdn, r.requested_at"""

OUTLIER_SESSIONS_SQL = f"""WITH positive AS (
  UNPIVOT (SELECT session_id, msisdn AS key, {_LIST} FROM xdr_sessions) ON {_LIST} INTO NAME measure VALUE value
), placed AS (
  SELECT *, row_number() OVER (PARTITION BY measure ORDER BY value) AS place, count(*) OVER (PARTITION BY measure) AS n
  FROM positive WHERE value > 0 AND NOT isnan(value)
), quartiles AS (
  SELECT measure, min(value) FILTER (place * 4 >= n) AS q1, min(value) FILTER (place * 4 >= 3 * n) AS q3 FROM placed GROUP BY measure
)
SELECT session_id, measure, key AS msisdn, value, q3 * pow(q3 / q1, 3) AS upper_limit
FROM placed JOIN quartiles USING (measure) WHERE value > q3 * pow(q3 / q1, 3)"""

ENGAGEMENT_NORMS_SQL = f"""WITH {FILLED_SESSIONS_CTE},{ENGAGEMENT_CTE}
SELECT sqrt(sum(dur_ms * dur_ms)) AS dur_ms_norm,
  sqrt(sum(total_traffic * total_traffic)) AS total_traffic_norm,
  sqrt(sum(CAST(session_count AS DOUBLE) * session_count)) AS session_count_norm
FROM engagement"""

EXPERIENCE_NORMS_SQL = f"""WITH {FILLED_SESSIONS_CTE},{EXPERIENCE_CTE}
SELECT sqrt(sum(rtt_ms * rtt_ms)) AS rtt_ms_norm,
  sqrt(sum(tp_kbps * tp_kbps)) AS tp_kbps_norm,
  sqrt(sum(retrans_bytes * retrans_bytes)) AS retrans_bytes_norm
FROM experience
WHERE rtt_ms IS NOT NULL AND tp_kbps IS NOT NULL AND retrans_bytes IS NOT NULL"""

NORMALIZED_ENGAGEMENT_SQL = f"""WITH {FILLED_SESSIONS_CTE},{ENGAGEMENT_CTE},
norms AS (
  SELECT sqrt(sum(dur_ms * dur_ms)) AS a, sqrt(sum(total_traffic * total_traffic)) AS b,
    sqrt(sum(CAST(session_count AS DOUBLE) * session_count)) AS c
  FROM engagement
)
SELECT msisdn,
  dur_ms / (CASE WHEN a = 0 THEN 1 ELSE a END) AS dur_ms_scaled,
  total_traffic / (CASE WHEN b = 0 THEN 1 ELSE b END) AS total_traffic_scaled,
  session_count / (CASE WHEN c = 0 THEN 1 ELSE c END) AS session_count_scaled
FROM engagement, norms"""

NORMALIZED_EXPERIENCE_SQL = f"""WITH {FILLED_SESSIONS_CTE},{EXPERIENCE_CTE},
norms AS (
  SELECT sqrt(sum(rtt_ms * rtt_ms)) AS a, sqrt(sum(tp_kbps * tp_kbps)) AS b,
    sqrt(sum(retrans_bytes * retrans_bytes)) AS c
  FROM experience
  WHERE rtt_ms IS NOT NULL AND tp_kbps IS NOT NULL AND retrans_bytes IS NOT NULL
),
complete AS (
  SELECT *, rtt_ms IS NOT NULL AND tp_kbps IS NOT NULL AND retrans_bytes IS NOT NULL AS ok FROM experience
)
SELECT session_id, msisdn,
  CASE WHEN ok THEN rtt_ms / (CASE WHEN a = 0 THEN 1 ELSE a END) END AS rtt_ms_scaled,
  CASE WHEN ok THEN tp_kbps / (CASE WHEN b = 0 THEN 1 ELSE b END) END AS tp_kbps_scaled,
  CASE WHEN ok THEN retrans_bytes / (CASE WHEN c = 0 THEN 1 ELSE c END) END AS retrans_bytes_scaled
FROM complete, norms"""

SUBSCRIBER_RANKS_SQL = f"""WITH {FILLED_SESSIONS_CTE},{ENGAGEMENT_CTE}
SELECT msisdn,
  row_number() OVER (ORDER BY dur_ms DESC, msisdn COLLATE C ASC) AS duration_rank,
  row_number() OVER (ORDER BY total_traffic DESC, msisdn COLLATE C ASC) AS traffic_rank,
  row_number() OVER (ORDER BY session_count DESC, msisdn COLLATE C ASC) AS frequency_rank
FROM engagement"""

ROW_ORDINAL_SQL = """SELECT session_id, row_number() OVER (ORDER BY session_id) - 1 AS row_ordinal FROM xdr_sessions"""

SUBSCRIBER_EXPERIENCE_AVERAGES_SQL = f"""WITH {FILLED_SESSIONS_CTE},{EXPERIENCE_CTE}
SELECT msisdn, avg(rtt_ms) AS avg_rtt_ms, avg(tp_kbps) AS avg_tp_kbps, avg(retrans_bytes) AS avg_retrans_bytes,
  count(*) AS sessions
FROM experience WHERE msisdn IS NOT NULL GROUP BY msisdn"""

SUBSCRIBER_PROFILE_SQL = f"""WITH {FILLED_SESSIONS_CTE},{ENGAGEMENT_CTE},
handsets AS (
  SELECT msisdn, handset_type, count(*) AS n FROM filled
  WHERE msisdn IS NOT NULL AND handset_type IS NOT NULL GROUP BY msisdn, handset_type
),
main AS (
  SELECT msisdn, handset_type AS main_handset FROM (
    SELECT *, row_number() OVER (PARTITION BY msisdn ORDER BY n DESC, handset_type COLLATE C) AS r FROM handsets
  ) WHERE r = 1
),
other AS (
  SELECT msisdn, avg(tp_dl_kbps + tp_ul_kbps) AS avg_tp_kbps, count(DISTINCT last_location) AS cells
  FROM filled WHERE msisdn IS NOT NULL GROUP BY msisdn
)
SELECT e.msisdn, e.dur_ms, e.total_traffic, e.session_count, o.avg_tp_kbps, m.main_handset, o.cells
FROM engagement e JOIN other o USING (msisdn) LEFT JOIN main m USING (msisdn)"""

HANDSET_EXPERIENCE_SUMMARY_SQL = f"""WITH {FILLED_SESSIONS_CTE}
SELECT handset_manufacturer, handset_type, count(*) AS sessions, count(DISTINCT msisdn) AS subscribers,
  avg(tp_dl_kbps + tp_ul_kbps) AS avg_tp_kbps, avg(rtt_dl_ms + rtt_ul_ms) AS avg_rtt_ms,
  avg(retrans_dl_bytes + retrans_ul_bytes) AS avg_retrans_bytes,
  coalesce(sum(total_dl_bytes + total_ul_bytes), 0.0) AS total_traffic
FROM filled GROUP BY handset_manufacturer, handset_type"""

LOCATION_TRAFFIC_SUMMARY_SQL = f"""WITH {FILLED_SESSIONS_CTE}
SELECT last_location, count(*) AS sessions, count(DISTINCT msisdn) AS subscribers,
  coalesce(sum(total_dl_bytes + total_ul_bytes), 0.0) AS total_traffic,
  avg(tp_dl_kbps + tp_ul_kbps) AS avg_tp_kbps
FROM filled GROUP BY last_location"""

TOP_SUBSCRIBERS_BY_TRAFFIC_SQL = f"""WITH {FILLED_SESSIONS_CTE},{ENGAGEMENT_CTE}
SELECT CAST(row_number() OVER (ORDER BY total_traffic DESC, msisdn COLLATE C) AS INTEGER) AS position,
  msisdn, total_traffic, session_count
FROM engagement ORDER BY total_traffic DESC, msisdn COLLATE C LIMIT 10"""

TOP_HANDSETS_BY_SUBSCRIBERS_SQL = """WITH models AS (
  SELECT handset_type, count(DISTINCT msisdn) AS subscribers, count(*) AS sessions
  FROM xdr_sessions WHERE handset_type IS NOT NULL GROUP BY handset_type
)
SELECT CAST(row_number() OVER (ORDER BY subscribers DESC, handset_type COLLATE C) AS INTEGER) AS position,
  handset_type, subscribers, sessions
FROM models ORDER BY subscribers DESC, handset_type COLLATE C LIMIT 10"""

_QUALITY_ROWS = "\nUNION ALL\n".join(
    f"""SELECT '{m}' AS measure, count(*) AS rows,
  count(*) FILTER (WHERE {m} IS NULL) AS nulls,
  count(*) FILTER (WHERE isnan({m})) AS nans,
  count(*) FILTER (WHERE NOT isnan({m}) AND {m} < 0) AS negatives,
  min({m}) FILTER (WHERE NOT isnan({m})) AS min_value,
  max({m}) FILTER (WHERE NOT isnan({m})) AS max_value,
  (SELECT count(*) FROM xdr_sessions WHERE {' AND '.join(f'({x} IS NULL OR isnan({x}))' for x in MEASURES)}) AS empty_rows
FROM xdr_sessions"""
    for m in MEASURES
)

SESSION_QUALITY_REPORT_SQL = _QUALITY_ROWS

MULTI_HANDSET_SUBSCRIBERS_SQL = """SELECT msisdn, count(DISTINCT imei) AS handsets, count(*) AS sessions, min(imei COLLATE C) AS first_imei
FROM xdr_sessions WHERE msisdn IS NOT NULL GROUP BY msisdn HAVING count(DISTINCT imei) >= 2"""

_RECORD = "bearer_id, start_time, end_time, imsi, msisdn, imei, last_location, handset_manufacturer, handset_type, " + _LIST

FIRST_DELIVERED_SESSIONS_SQL = f"""SELECT * EXCLUDE (r) FROM (
  SELECT *, row_number() OVER (PARTITION BY {_RECORD} ORDER BY delivered_at, session_id) AS r FROM xdr_sessions
) WHERE r = 1"""

DEDUPED_ENGAGEMENT_SQL = (
    f"WITH first_delivered AS ({FIRST_DELIVERED_SESSIONS_SQL}),"
    + FILLED_SESSIONS_CTE.replace("FROM xdr_sessions", "FROM first_delivered")
    + f",{ENGAGEMENT_CTE}\nSELECT * FROM engagement"
)

FIRST_SCORE_REQUESTS_SQL = """SELECT * EXCLUDE (r) FROM (
  SELECT *, row_number() OVER (PARTITION BY msisdn, engagement_score, experience_score, model_version
                               ORDER BY requested_at, request_id) AS r FROM score_requests
) WHERE r = 1"""

LEAST_CENTRE_SQL = """WITH signed AS (
  SELECT model_name, version, cluster, centre,
    list_sum(list_transform(list_zip(feature_names, centre),
      lambda p: CASE WHEN p[1] IN ('rtt_ms', 'retrans_bytes') THEN -p[2] ELSE p[2] END)) AS signed_sum
  FROM model_centres
)
SELECT model_name, version,
  CAST(arg_min(cluster, (signed_sum, centre, cluster)) AS INTEGER) AS least_cluster,
  min(signed_sum) AS signed_sum, count(*) AS centres
FROM signed GROUP BY model_name, version"""

# Score requests with NaN scores turned into NULL.
NAN_FREE_REQUESTS_SQL = """SELECT * EXCLUDE (engagement_score, experience_score),
    CASE WHEN isnan(engagement_score) OR CAST(engagement_score AS VARCHAR) = 'nan' THEN NULL
      ELSE engagement_score END AS engagement_score,
    CASE WHEN isnan(experience_score) OR CAST(experience_score AS VARCHAR) = 'nan' THEN NULL
      ELSE experience_score END AS experience_score
  FROM score_requests"""

# Satisfaction label of each request from the model version it names.
PREDICTED_REQUESTS_CTE = f"""
sat_centres AS (
  SELECT version, cluster,
    centre[list_position(feature_names, 'engagement_score')] AS ce,
    centre[list_position(feature_names, 'experience_score')] AS cx
  FROM model_centres WHERE model_name = 'satisfaction'
),
clean_requests AS ({NAN_FREE_REQUESTS_SQL}),
distances AS (
  SELECT r.request_id, c.cluster,
    (r.engagement_score - c.ce) * (r.engagement_score - c.ce) + (r.experience_score - c.cx) * (r.experience_score - c.cx) AS d
  FROM clean_requests r JOIN sat_centres c ON r.model_version = c.version
  WHERE r.engagement_score IS NOT NULL AND r.experience_score IS NOT NULL
),
labels AS (
  SELECT request_id, CAST(arg_min(cluster, (d, cluster)) AS INTEGER) AS satisfaction FROM distances GROUP BY request_id
),
predicted AS (
  SELECT r.*, l.satisfaction FROM clean_requests r LEFT JOIN labels l USING (request_id)
)"""

PREDICTED_SATISFACTION_SQL = f"WITH {PREDICTED_REQUESTS_CTE}\nSELECT request_id, msisdn, satisfaction FROM predicted"

SATISFACTION_SEGMENT_SUMMARY_SQL = f"""WITH {PREDICTED_REQUESTS_CTE}
SELECT model_version, satisfaction, count(*) AS requests, count(DISTINCT msisdn) AS subscribers,
  avg(engagement_score) AS avg_engagement_score, avg(experience_score) AS avg_experience_score
FROM predicted GROUP BY model_version, satisfaction"""

LATEST_SATISFACTION_SQL = f"""WITH {PREDICTED_REQUESTS_CTE}
SELECT msisdn, request_id, requested_at, satisfaction FROM (
  SELECT *, row_number() OVER (PARTITION BY msisdn ORDER BY requested_at DESC, request_id DESC) AS r
  FROM predicted WHERE msisdn IS NOT NULL AND satisfaction IS NOT NULL
) WHERE r = 1"""


def _saved_model_cte(name: str, features: list[str], signs: list[int], version: str) -> str:
    coords = ",\n    ".join(f"centre[list_position(feature_names, '{f}')] AS c_{f}" for f in features)
    norms = ",\n    ".join(f"norms[list_position(feature_names, '{f}')] AS n_{f}" for f in features)
    signed = " + ".join(f"({s}) * c_{f}" for f, s in zip(features, signs, strict=True))
    return f"""
{name}_model AS (
  SELECT cluster,
    {coords},
    {norms}
  FROM model_centres WHERE model_name = '{name}' AND version = '{version}'
),
{name}_least AS (
  SELECT * FROM {name}_model ORDER BY {signed}, cluster LIMIT 1
)"""


def _scored(name: str, table: str, keys: str, features: list[str], version: str, signs: list[int]) -> str:
    scaled = ", ".join(f"t.{f} / (SELECT CASE WHEN max(n_{f}) = 0 THEN 1 ELSE max(n_{f}) END FROM {name}_model) AS s_{f}" for f in features)

    def dist(alias: str) -> str:
        return " + ".join(f"(s_{f} - {alias}.c_{f}) * (s_{f} - {alias}.c_{f})" for f in features)

    ok = " AND ".join(f"s_{f} IS NOT NULL" for f in features)
    id_key = keys.split(",")[0].replace("t.", "").strip()
    return f"""{_saved_model_cte(name, features, signs, version)},
{name}_scaled AS (SELECT {keys}, {scaled} FROM {table} t),
{name}_nearest AS (
  SELECT s.{id_key}, CAST(arg_min(m.cluster, ({dist('m')}, m.cluster)) AS INTEGER) AS cluster
  FROM {name}_scaled s, {name}_model m WHERE {ok} GROUP BY s.{id_key}
),
{name}_scored AS (
  SELECT s.*, n.cluster AS {name}_cluster,
    CASE WHEN {ok} THEN sqrt({dist('l')}) END AS {name}_score
  FROM {name}_scaled s LEFT JOIN {name}_nearest n USING ({id_key}), {name}_least l
)"""


def engagement_saved_scores_sql(version: str = "001") -> str:
    """Engagement cluster and score per subscriber from the saved model ``version``."""
    body = _scored("engagement", "engagement", "t.msisdn", ["dur_ms", "total_traffic", "session_count"], version, [1, 1, 1])
    return f"WITH {FILLED_SESSIONS_CTE},{ENGAGEMENT_CTE},{body}\nSELECT msisdn, engagement_cluster, engagement_score FROM engagement_scored"


def experience_saved_scores_sql(version: str = "001") -> str:
    """Experience cluster and score per session from the saved model ``version``."""
    body = _scored("experience", "experience", "t.session_id, t.msisdn", ["rtt_ms", "tp_kbps", "retrans_bytes"], version, [-1, 1, -1])
    return f"WITH {FILLED_SESSIONS_CTE},{EXPERIENCE_CTE},{body}\nSELECT session_id, msisdn, experience_cluster, experience_score FROM experience_scored"


ENGAGEMENT_SAVED_SCORES_SQL = engagement_saved_scores_sql()
EXPERIENCE_SAVED_SCORES_SQL = experience_saved_scores_sql()

RUNNING_ENGAGEMENT_TOTALS_SQL = f"""WITH {FILLED_SESSIONS_CTE},{ENGAGEMENT_CTE}
SELECT e.*, l.last_delivered_at FROM engagement e JOIN (
  SELECT msisdn, max(delivered_at) AS last_delivered_at FROM xdr_sessions WHERE msisdn IS NOT NULL GROUP BY msisdn
) l USING (msisdn)"""

LANDED_ONCE_SQL = f"""SELECT session_id, bearer_id, msisdn, delivered_at FROM ({FIRST_DELIVERED_SESSIONS_SQL})"""

STREAMED_EXPERIENCE_SCORES_SQL = f"""SELECT s.*, x.delivered_at FROM ({EXPERIENCE_SAVED_SCORES_SQL}) s
JOIN xdr_sessions x USING (session_id)"""

STREAMED_SATISFACTION_LABELS_SQL = f"""SELECT p.*, r.requested_at FROM ({PREDICTED_SATISFACTION_SQL}) p
JOIN score_requests r USING (request_id)"""

HOURLY_DELIVERY_VOLUME_SQL = """SELECT date_trunc('hour', delivered_at) AS delivery_hour, count(*) AS sessions,
  count(DISTINCT msisdn) AS subscribers,
  coalesce(sum(total_dl_bytes + total_ul_bytes) FILTER (
    WHERE NOT isnan(total_dl_bytes) AND NOT isnan(total_ul_bytes)), 0.0) AS total_traffic
FROM xdr_sessions GROUP BY 1"""

ENGAGEMENT_CLUSTER_SIZES_SQL = f"""WITH scored AS ({ENGAGEMENT_SAVED_SCORES_SQL}),
clusters AS (SELECT cluster FROM model_centres WHERE model_name = 'engagement' AND version = '001'),
counts AS (SELECT engagement_cluster AS cluster, count(*) AS n FROM scored GROUP BY 1)
SELECT c.cluster, coalesce(n, 0) AS subscribers, coalesce(n, 0) / (SELECT count(*) FROM scored) AS share
FROM clusters c LEFT JOIN counts USING (cluster)"""

EXPERIENCE_SHARE_BY_MAKER_SQL = f"""WITH scored AS ({EXPERIENCE_SAVED_SCORES_SQL}),
made AS (
  SELECT x.handset_manufacturer, s.experience_cluster AS cluster
  FROM scored s JOIN xdr_sessions x USING (session_id) WHERE s.experience_cluster IS NOT NULL
),
counts AS (SELECT handset_manufacturer, cluster, count(*) AS sessions FROM made GROUP BY ALL)
SELECT handset_manufacturer, cluster, sessions,
  sessions / sum(sessions) OVER (PARTITION BY handset_manufacturer) AS share
FROM counts"""

SESSION_SATISFACTION_SQL = f"""WITH eng AS ({ENGAGEMENT_SAVED_SCORES_SQL}),
exp AS ({EXPERIENCE_SAVED_SCORES_SQL}),
sat AS (
  SELECT cluster, centre[list_position(feature_names, 'engagement_score')] AS ce,
    centre[list_position(feature_names, 'experience_score')] AS cx
  FROM model_centres WHERE model_name = 'satisfaction' AND version = '001'
),
pairs AS (
  SELECT x.session_id, x.msisdn, e.engagement_score, x.experience_score
  FROM exp x JOIN eng e USING (msisdn) WHERE x.msisdn IS NOT NULL
),
labels AS (
  SELECT p.session_id, CAST(arg_min(s.cluster, ((p.engagement_score - s.ce) * (p.engagement_score - s.ce)
    + (p.experience_score - s.cx) * (p.experience_score - s.cx), s.cluster)) AS INTEGER) AS satisfaction
  FROM pairs p, sat s WHERE p.engagement_score IS NOT NULL AND p.experience_score IS NOT NULL
  GROUP BY p.session_id
)
SELECT p.*, l.satisfaction FROM pairs p LEFT JOIN labels l USING (session_id)"""

LATE_RECORDS_SQL = """WITH parsed AS (
  SELECT delivered_at,
    coalesce(try_strptime(end_time, '%m/%d/%Y %H:%M'), try_strptime(end_time, '%Y-%m-%d %H:%M:%S')) AS ended
  FROM xdr_sessions
),
delays AS (
  SELECT CAST(delivered_at AS DATE) AS delivery_day, ended,
    epoch_us(delivered_at) - epoch_us(ended) AS delay_us
  FROM parsed
)
SELECT delivery_day, count(*) AS sessions,
  count(*) FILTER (WHERE ended IS NOT NULL AND delay_us > 3600000000) AS late,
  count(*) FILTER (WHERE ended IS NULL) AS unreadable,
  max(delay_us / 3600000000.0) FILTER (WHERE ended IS NOT NULL AND delay_us > 3600000000) AS max_delay_hours
FROM delays GROUP BY delivery_day"""


def _export_lines_cte() -> str:
    """Export lines split into fields and classified, bound to each file's header by name."""
    from xdrlens.functions.csv_fields import BYTE_ORDER_MARK, FIELD_PATTERN, NUMBER_PATTERN
    from xdrlens.schema import HEADER_NAMES

    def unquote(expr: str) -> str:
        return (
            f"list_transform({expr}, lambda f: CASE WHEN starts_with(f, '\"') "
            f"THEN replace(regexp_replace(f, '^\"|\"$', '', 'g'), '\"\"', '\"') ELSE f END)"
        )

    fields = FIELD_PATTERN.replace("*+", "*")  # this engine never backtracks and has no possessive repeats
    split = unquote(f"regexp_extract_all(',' || {{}}, '{fields}', 1)")
    positions = ", ".join(f"list_position(names, '{h}')" for h in HEADER_NAMES)
    measure_ok = " AND ".join(
        f"(fields[positions[{i + 1}]] IN ('', 'NA', 'NaN', 'null') OR regexp_full_match(fields[positions[{i + 1}]], '{NUMBER_PATTERN[1:-1]}'))"
        for i in range(9, 18)
    )
    return f"""
headers AS (
  SELECT file_name, starts_with(line, '{BYTE_ORDER_MARK}') AS bom,
    {split.format(f"regexp_replace(line, '^{BYTE_ORDER_MARK}', '')")} AS names
  FROM session_csv_lines WHERE line_no = 1
),
bound AS (
  SELECT file_name, bom, names, [{positions}] AS positions FROM headers
),
body AS (
  SELECT l.file_name, l.line_no, l.line, b.positions,
    CASE WHEN l.line <> '' THEN {split.format("l.line")} END AS fields
  FROM session_csv_lines l JOIN bound b USING (file_name) WHERE l.line_no <> 1
),
classified AS (
  SELECT *, CASE WHEN line = '' THEN 'blank'
    WHEN len(fields) <> 18 THEN 'field_count'
    WHEN NOT coalesce({measure_ok}, false) THEN 'bad_number'
    ELSE 'loaded' END AS status
  FROM body
)"""


def _loaded_columns() -> str:
    from xdrlens.schema import EXPORT_COLUMNS, MEASURES

    cols = []
    for i, c in enumerate(EXPORT_COLUMNS):
        v = f"fields[positions[{i + 1}]]"
        if c in MEASURES:
            cols.append(f"CASE WHEN {v} IN ('', 'NA', 'NaN', 'null') THEN NULL ELSE CAST({v} AS DOUBLE) END AS {c}")
        else:
            cols.append(f"nullif({v}, '') AS {c}")
    return ",\n  ".join(cols)


LOADED_SESSIONS_SQL = f"WITH {_export_lines_cte()}\nSELECT file_name, line_no,\n  {_loaded_columns()}\nFROM classified WHERE status = 'loaded'"

QUARANTINED_LINES_SQL = (
    f"WITH {_export_lines_cte()}\nSELECT file_name, line_no, line, status AS reason FROM classified "
    "WHERE status IN ('field_count', 'bad_number')"
)


def _load_summary_sql() -> str:
    from xdrlens.schema import HEADER_NAMES

    expected = ", ".join(f"'{h}'" for h in HEADER_NAMES)
    return f"""WITH {_export_lines_cte()}
SELECT b.file_name,
  count(*) FILTER (WHERE status = 'loaded') AS loaded,
  count(*) FILTER (WHERE status IN ('field_count', 'bad_number')) AS quarantined,
  count(*) FILTER (WHERE status = 'blank') AS blank,
  b.names <> [{expected}] AS header_reordered,
  b.bom
FROM bound b LEFT JOIN classified c USING (file_name)
GROUP BY b.file_name, b.names, b.bom"""


EXPORT_LOAD_SUMMARY_SQL = _load_summary_sql()


def _lloyd_sql(points_sql: str, id_col: str, features: list[str], signs: list[int], k: int, rounds: int = 10) -> str:
    """Fixed-round Lloyd fit from the band start, unrolled into one CTE per round.

    Each centre enters the distance expressions as a scalar subquery, so a
    round is one pass over the points with k constant centres.
    """
    signed = " + ".join(f"({s}) * {f}" for f, s in zip(features, signs, strict=True))
    if k == 3:
        band = "CASE WHEN s < m - 0.43 * d THEN 0 WHEN s > m + 0.43 * d THEN 2 ELSE 1 END"
    else:
        band = "CASE WHEN s < m THEN 0 ELSE 1 END"
    avgs = ", ".join(f"avg({f}) AS {f}" for f in features)
    feats = ", ".join(features)

    def coord(table: str, j: int, f: str) -> str:
        return f"(SELECT {f} FROM {table} WHERE c = {j})"

    def dist(table: str, j: int) -> str:
        return " + ".join(f"({f} - {coord(table, j, f)}) * ({f} - {coord(table, j, f)})" for f in features)

    def nearest(table: str) -> str:
        ds = [f"coalesce({dist(table, j)}, 'infinity'::DOUBLE)" for j in range(k)]
        return f"CAST(list_position([{', '.join(ds)}], list_min([{', '.join(ds)}])) - 1 AS INTEGER)"

    ctes = [
        f"pts AS MATERIALIZED (SELECT {id_col} AS id, {feats}, {signed} AS s FROM ({points_sql}) "
        f"WHERE {' AND '.join(f'{f} IS NOT NULL' for f in features)})",
        "st AS (SELECT avg(s) AS m, stddev_pop(s) AS d FROM pts)",
        f"banded AS (SELECT pts.*, {band} AS b FROM pts, st)",
        f"start0 AS (SELECT b AS c, {avgs} FROM banded GROUP BY b)",
    ]
    for j in range(k):
        prev = f"start{j}"
        far = (
            f"(SELECT id, min(({' + '.join(f'(p.{f} - q.{f}) * (p.{f} - q.{f})' for f in features)})) AS near "
            f"FROM pts p, {prev} q GROUP BY id)"
        )
        ctes.append(
            f"start{j + 1} AS (SELECT * FROM {prev} UNION ALL "
            f"SELECT {j} AS c, {', '.join('p.' + f for f in features)} FROM pts p JOIN "
            f"(SELECT id FROM {far} ORDER BY near DESC, id LIMIT 1) w USING (id) "
            f"WHERE NOT EXISTS (SELECT 1 FROM {prev} WHERE c = {j}))"
        )
    ctes.append(f"cent0 AS (SELECT * FROM start{k})")
    for r in range(1, rounds + 1):
        prev = f"cent{r - 1}"
        ctes.append(f"a{r} AS MATERIALIZED (SELECT id, {feats}, {nearest(prev)} AS c FROM pts)")
        keep = ", ".join(f"coalesce(m.{f}, p.{f}) AS {f}" for f in features)
        ctes.append(f"cent{r} AS MATERIALIZED (SELECT p.c, {keep} FROM {prev} p LEFT JOIN (SELECT c, {avgs} FROM a{r} GROUP BY c) m USING (c))")
    centres = ", ".join(f"x.{f} AS {f.removesuffix('_scaled')}_centre" for f in features)
    return (
        "WITH " + ",\n".join(ctes) + f"\nSELECT CAST(x.c AS INTEGER) AS cluster, {centres}, "
        f"coalesce(n, 0) AS size FROM cent{rounds} x LEFT JOIN (SELECT c, count(*) AS n FROM a{rounds} GROUP BY c) z USING (c)"
    )


ENGAGEMENT_LLOYD_SQL = _lloyd_sql(
    NORMALIZED_ENGAGEMENT_SQL, "msisdn", ["dur_ms_scaled", "total_traffic_scaled", "session_count_scaled"], [1, 1, 1], 3
)
EXPERIENCE_LLOYD_SQL = _lloyd_sql(
    NORMALIZED_EXPERIENCE_SQL, "session_id", ["rtt_ms_scaled", "tp_kbps_scaled", "retrans_bytes_scaled"], [-1, 1, -1], 3
)
SATISFACTION_LLOYD_SQL = _lloyd_sql(
    NAN_FREE_REQUESTS_SQL,
    "request_id",
    ["engagement_score", "experience_score"],
    [1, 1],
    2,
)


def _fixed_point_sql(points_sql: str, id_col: str, features: list[str], signs: list[int], k: int, rounds: int) -> str:
    """Lloyd from the band start run for ``rounds`` rounds (past convergence), centres ordered
    by ascending signed sum, with each cluster's size and the total squared distance."""
    body = _lloyd_sql(points_sql, id_col, features, signs, k, rounds)
    signed = " + ".join(f"({s}) * {f.removesuffix('_scaled')}_centre" for f, s in zip(features, signs, strict=True))
    coords = ", ".join(f"{f.removesuffix('_scaled')}_centre" for f in features)
    cost = " + ".join(f"(p.{f} - c.{f.removesuffix('_scaled')}_centre) * (p.{f} - c.{f.removesuffix('_scaled')}_centre)" for f in features)
    return f"""WITH fit AS ({body}),
ordered AS (
  SELECT *, CAST(row_number() OVER (ORDER BY {signed}, {coords}) - 1 AS INTEGER) AS rank FROM fit
),
pts AS (SELECT * FROM ({points_sql}) WHERE {' AND '.join(f'{f} IS NOT NULL' for f in features)}),
costs AS (
  SELECT sum(d) AS cost FROM (SELECT min({cost}) AS d FROM pts p, ordered c GROUP BY p.{id_col})
)
SELECT rank AS cluster, {coords}, size, cost FROM ordered, costs"""


ENGAGEMENT_FIXED_POINT_SQL = _fixed_point_sql(
    NORMALIZED_ENGAGEMENT_SQL, "msisdn", ["dur_ms_scaled", "total_traffic_scaled", "session_count_scaled"], [1, 1, 1], 3, 40
)
EXPERIENCE_FIXED_POINT_SQL = _fixed_point_sql(
    NORMALIZED_EXPERIENCE_SQL, "session_id", ["rtt_ms_scaled", "tp_kbps_scaled", "retrans_bytes_scaled"], [-1, 1, -1], 3, 40
)
SATISFACTION_FIXED_POINT_SQL = _fixed_point_sql(
    NAN_FREE_REQUESTS_SQL, "request_id", ["engagement_score", "experience_score"], [1, 1], 2, 40
)


def _ordered_fit_sql(points_sql: str, id_col: str, features: list[str], signs: list[int], k: int, rounds: int = 40) -> str:
    """Centres of the fixed-point fit, numbered by ascending signed sum, one column per feature."""
    body = _lloyd_sql(points_sql, id_col, features, signs, k, rounds)
    signed = " + ".join(f"({s}) * {f.removesuffix('_scaled')}_centre" for f, s in zip(features, signs, strict=True))
    coords = ", ".join(f"{f.removesuffix('_scaled')}_centre" for f in features)
    return f"""SELECT CAST(row_number() OVER (ORDER BY {signed}, {coords}) - 1 AS INTEGER) AS cluster, {coords}
FROM ({body})"""


def _score_cols(centres: str, features: list[str], k: int, cluster: str, score: str) -> str:
    """Nearest ordered cluster and distance to cluster 0, NULL for incomplete rows."""

    def coord(j: int, f: str) -> str:
        return f"(SELECT {f.removesuffix('_scaled')}_centre FROM {centres} WHERE cluster = {j})"

    def dist(j: int) -> str:
        return " + ".join(f"({f} - {coord(j, f)}) * ({f} - {coord(j, f)})" for f in features)

    ok = " AND ".join(f"{f} IS NOT NULL" for f in features)
    ds = ", ".join(dist(j) for j in range(k))
    return (
        f"CASE WHEN {ok} THEN CAST(list_position([{ds}], list_min([{ds}])) - 1 AS INTEGER) END AS {cluster}, "
        f"CASE WHEN {ok} THEN sqrt({dist(0)}) END AS {score}"
    )


_ENG_SCALED = ["dur_ms_scaled", "total_traffic_scaled", "session_count_scaled"]
_EXP_SCALED = ["rtt_ms_scaled", "tp_kbps_scaled", "retrans_bytes_scaled"]
_SAT = ["engagement_score", "experience_score"]

SCORED_PAIRS_SQL = f"""WITH eng_pts AS MATERIALIZED ({NORMALIZED_ENGAGEMENT_SQL}),
exp_pts AS MATERIALIZED ({NORMALIZED_EXPERIENCE_SQL}),
eng_c AS MATERIALIZED ({_ordered_fit_sql("SELECT * FROM eng_pts", "msisdn", _ENG_SCALED, [1, 1, 1], 3)}),
exp_c AS MATERIALIZED ({_ordered_fit_sql("SELECT * FROM exp_pts", "session_id", _EXP_SCALED, [-1, 1, -1], 3)}),
eng_s AS (SELECT msisdn, {", ".join(_ENG_SCALED)}, {_score_cols("eng_c", _ENG_SCALED, 3, "engagement_cluster", "engagement_score")} FROM eng_pts),
exp_s AS (SELECT session_id, msisdn, {", ".join(_EXP_SCALED)}, {_score_cols("exp_c", _EXP_SCALED, 3, "experience_cluster", "experience_score")} FROM exp_pts)
SELECT e.msisdn, x.session_id, {", ".join("e." + f for f in _ENG_SCALED)}, e.engagement_cluster, e.engagement_score,
  {", ".join("x." + f for f in _EXP_SCALED)}, x.experience_cluster, x.experience_score
FROM eng_s e JOIN exp_s x ON e.msisdn = x.msisdn"""

SESSION_SATISFACTION_END_TO_END_SQL = f"""WITH pairs AS MATERIALIZED (
  SELECT msisdn, session_id, engagement_score, experience_score FROM ({SCORED_PAIRS_SQL})
),
sat_c AS MATERIALIZED ({_ordered_fit_sql("SELECT * FROM pairs", "session_id", _SAT, [1, 1], 2)})
SELECT * EXCLUDE (unused_distance) FROM (
  SELECT msisdn, session_id, engagement_score, experience_score,
    {_score_cols("sat_c", _SAT, 2, "satisfaction", "unused_distance")}
  FROM pairs
)"""

REQUEST_SEGMENTS_SQL = f"""WITH reqs AS MATERIALIZED ({NAN_FREE_REQUESTS_SQL}),
sat_c AS MATERIALIZED ({_ordered_fit_sql("SELECT * FROM reqs", "request_id", _SAT, [1, 1], 2)})
SELECT * EXCLUDE (unused_distance) FROM (
  SELECT request_id, msisdn, {_score_cols("sat_c", _SAT, 2, "satisfaction", "unused_distance")} FROM reqs
)"""

SAVED_MODEL_ROWS_SQL = f"""WITH eng_pts AS MATERIALIZED ({NORMALIZED_ENGAGEMENT_SQL}),
exp_pts AS MATERIALIZED ({NORMALIZED_EXPERIENCE_SQL}),
eng_c AS MATERIALIZED ({_ordered_fit_sql("SELECT * FROM eng_pts", "msisdn", _ENG_SCALED, [1, 1, 1], 3)}),
exp_c AS MATERIALIZED ({_ordered_fit_sql("SELECT * FROM exp_pts", "session_id", _EXP_SCALED, [-1, 1, -1], 3)}),
pairs AS MATERIALIZED (SELECT msisdn, session_id, engagement_score, experience_score FROM ({SCORED_PAIRS_SQL})),
sat_c AS MATERIALIZED ({_ordered_fit_sql("SELECT * FROM pairs", "session_id", _SAT, [1, 1], 2)}),
eng_n AS ({ENGAGEMENT_NORMS_SQL}),
exp_n AS ({EXPERIENCE_NORMS_SQL})
SELECT 'engagement' AS model_name, '001' AS version, cluster, ['dur_ms', 'total_traffic', 'session_count'] AS feature_names,
  [dur_ms_centre, total_traffic_centre, session_count_centre] AS centre,
  (SELECT [dur_ms_norm, total_traffic_norm, session_count_norm] FROM eng_n) AS norms
FROM eng_c
UNION ALL
SELECT 'experience', '001', cluster, ['rtt_ms', 'tp_kbps', 'retrans_bytes'],
  [rtt_ms_centre, tp_kbps_centre, retrans_bytes_centre],
  (SELECT [rtt_ms_norm, tp_kbps_norm, retrans_bytes_norm] FROM exp_n)
FROM exp_c
UNION ALL
SELECT 'satisfaction', '001', cluster, ['engagement_score', 'experience_score'],
  [engagement_score_centre, experience_score_centre], NULL
FROM sat_c"""

_SATISFIED = """(SELECT cluster FROM model_centres WHERE model_name = 'satisfaction' AND version = '001'
  ORDER BY list_sum(centre) DESC LIMIT 1)"""

SUBSCRIBER_SATISFACTION_SHARE_SQL = f"""SELECT msisdn, count(*) AS labelled_sessions,
  count(*) FILTER (WHERE satisfaction = {_SATISFIED}) AS satisfied_sessions,
  count(*) FILTER (WHERE satisfaction = {_SATISFIED}) / count(*) AS satisfied_share
FROM ({SESSION_SATISFACTION_SQL}) WHERE satisfaction IS NOT NULL GROUP BY msisdn"""

HANDSET_SATISFACTION_SUMMARY_SQL = f"""SELECT x.handset_manufacturer, count(*) AS sessions, count(DISTINCT s.msisdn) AS subscribers,
  avg(CAST(s.satisfaction = {_SATISFIED} AS DOUBLE)) AS satisfied_share,
  avg(s.engagement_score) AS avg_engagement_score, avg(s.experience_score) AS avg_experience_score
FROM ({SESSION_SATISFACTION_SQL}) s JOIN xdr_sessions x USING (session_id)
WHERE s.satisfaction IS NOT NULL GROUP BY x.handset_manufacturer"""

RECOVERED_NUMBERS_SQL = """WITH sims AS (
  SELECT imsi, count(DISTINCT msisdn) AS numbers, min(msisdn) AS number FROM xdr_sessions WHERE imsi IS NOT NULL GROUP BY imsi
)
SELECT session_id,
  CASE WHEN s.msisdn IS NOT NULL THEN s.msisdn WHEN numbers = 1 THEN number END AS msisdn,
  CASE WHEN s.msisdn IS NOT NULL THEN 'given' WHEN numbers = 1 THEN 'recovered' WHEN numbers > 1 THEN 'ambiguous' ELSE 'unknown' END AS status
FROM xdr_sessions s LEFT JOIN sims USING (imsi)"""

_LEAST_EXPERIENCE = f"""(SELECT least_cluster FROM ({LEAST_CENTRE_SQL}) WHERE model_name = 'experience' AND version = '001')"""

POOR_SESSION_STREAKS_SQL = f"""WITH judged AS (
  SELECT k.msisdn, k.session_id, k.delivered_at, x.experience_cluster = {_LEAST_EXPERIENCE} AS poor
  FROM ({FIRST_DELIVERED_SESSIONS_SQL}) k JOIN ({EXPERIENCE_SAVED_SCORES_SQL}) x USING (session_id)
  WHERE k.msisdn IS NOT NULL AND x.experience_cluster IS NOT NULL
),
named AS (
  SELECT *, count(*) FILTER (NOT poor) OVER (PARTITION BY msisdn ORDER BY delivered_at, session_id ROWS UNBOUNDED PRECEDING) AS run FROM judged
),
runs AS (
  SELECT msisdn, run, count(*) AS n, count(*) FILTER (poor) AS length,
    min(delivered_at) FILTER (poor) AS f, max(delivered_at) FILTER (poor) AS t
  FROM named GROUP BY msisdn, run
)
SELECT msisdn, sum(n)::BIGINT AS sessions, arg_max(length, run) AS current_run, max(length) AS longest_run,
  first(f ORDER BY length DESC, run) AS longest_from, first(t ORDER BY length DESC, run) AS longest_to
FROM runs GROUP BY msisdn"""

LOCATION_EXPERIENCE_GAP_SQL = f"""WITH judged AS (
  SELECT s.last_location, s.handset_type, (x.experience_cluster = {_LEAST_EXPERIENCE})::INT AS poor
  FROM xdr_sessions s JOIN ({EXPERIENCE_SAVED_SCORES_SQL}) x USING (session_id) WHERE x.experience_cluster IS NOT NULL
),
expected AS (SELECT *, avg(poor) OVER (PARTITION BY handset_type) AS rate FROM judged)
SELECT last_location, count(*) AS sessions, sum(poor)::BIGINT AS poor, sum(rate) AS expected_poor,
  CASE WHEN sum(rate) > 0 THEN sum(poor) / sum(rate) END AS ratio
FROM expected GROUP BY last_location"""

_CODED_LIST = f"{_LIST}, row_ordinal"
_CODED_ENG = [*_ENG_SCALED, "file_row_scaled"]

# The run as its code wires it: the 0-based row number in session_id order joins
# the row median, the engagement rank by duration becomes a fourth feature, and
# the engagement scores stand in for both scores of each pair.
AS_CODED_SATISFACTION_SQL = f"""WITH nan_free AS (
  SELECT * EXCLUDE ({_LIST}),
    {_NAN_FREE},
    CAST(row_number() OVER (ORDER BY session_id) - 1 AS DOUBLE) AS row_ordinal
  FROM xdr_sessions
),
with_median AS (
  SELECT *, list_median(list_filter([{_CODED_LIST}], lambda x: x IS NOT NULL)) AS med FROM nan_free
),
filled AS (SELECT msisdn, {_FILLED} FROM with_median),
{ENGAGEMENT_CTE.strip()},
ranked AS (
  SELECT *, CAST(row_number() OVER (ORDER BY dur_ms DESC, msisdn) - 1 AS DOUBLE) AS file_row FROM engagement
),
norms AS (
  SELECT sqrt(sum(dur_ms * dur_ms)) AS a, sqrt(sum(total_traffic * total_traffic)) AS b,
    sqrt(sum(CAST(session_count AS DOUBLE) * session_count)) AS c, sqrt(sum(file_row * file_row)) AS d
  FROM ranked
),
pts AS MATERIALIZED (
  SELECT msisdn,
    dur_ms / (CASE WHEN a = 0 THEN 1 ELSE a END) AS dur_ms_scaled,
    total_traffic / (CASE WHEN b = 0 THEN 1 ELSE b END) AS total_traffic_scaled,
    session_count / (CASE WHEN c = 0 THEN 1 ELSE c END) AS session_count_scaled,
    file_row / (CASE WHEN d = 0 THEN 1 ELSE d END) AS file_row_scaled
  FROM ranked, norms
),
eng_c AS MATERIALIZED ({_ordered_fit_sql("SELECT * FROM pts", "msisdn", _CODED_ENG, [1, 1, 1, 1], 3)}),
scored AS (SELECT msisdn, {_score_cols("eng_c", _CODED_ENG, 3, "unused_cluster", "score")} FROM pts),
pairs AS MATERIALIZED (SELECT msisdn, score AS engagement_score, score AS experience_score FROM scored),
sat_c AS MATERIALIZED ({_ordered_fit_sql("SELECT * FROM pairs", "msisdn", _SAT, [1, 1], 2)})
SELECT * EXCLUDE (unused_distance) FROM (
  SELECT msisdn, engagement_score, experience_score,
    {_score_cols("sat_c", _SAT, 2, "satisfaction", "unused_distance")}
  FROM pairs
)"""
