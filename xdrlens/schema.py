"""Column names, measure lists and the source header mapping of session records."""

from __future__ import annotations

from pyspark.sql import types as T

KEY = "msisdn"

# Identifying and descriptive columns: never imputed, never used in arithmetic.
IDENTIFIER_COLUMNS = [
    "bearer_id",
    "start_time",
    "end_time",
    "imsi",
    "msisdn",
    "imei",
    "last_location",
    "handset_manufacturer",
    "handset_type",
]

# The nine measures, in record order.
MEASURES = [
    "dur_ms",
    "total_dl_bytes",
    "total_ul_bytes",
    "rtt_dl_ms",
    "rtt_ul_ms",
    "tp_dl_kbps",
    "tp_ul_kbps",
    "retrans_dl_bytes",
    "retrans_ul_bytes",
]

# Column order of the session table as it lands.
SESSION_COLUMNS = ["session_id", *IDENTIFIER_COLUMNS, *MEASURES, "delivered_at"]

# Export file headers and the canonical column each one maps to, in the
# documented export order.
SOURCE_HEADERS = [
    ("Bearer Id", "bearer_id"),
    ("IMSI", "imsi"),
    ("MSISDN/Number", "msisdn"),
    ("IMEI", "imei"),
    ("Start", "start_time"),
    ("End", "end_time"),
    ("Last Location Name", "last_location"),
    ("Handset Manufacturer", "handset_manufacturer"),
    ("Handset Type", "handset_type"),
    ("Dur. (ms)", "dur_ms"),
    ("Total DL (Bytes)", "total_dl_bytes"),
    ("Total UL (Bytes)", "total_ul_bytes"),
    ("Avg RTT DL (ms)", "rtt_dl_ms"),
    ("Avg RTT UL (ms)", "rtt_ul_ms"),
    ("Avg Bearer TP DL (kbps)", "tp_dl_kbps"),
    ("Avg Bearer TP UL (kbps)", "tp_ul_kbps"),
    ("TCP DL Retrans. Vol (Bytes)", "retrans_dl_bytes"),
    ("TCP UL Retrans. Vol (Bytes)", "retrans_ul_bytes"),
]
HEADER_NAMES = [h for h, _ in SOURCE_HEADERS]
EXPORT_COLUMNS = [c for _, c in SOURCE_HEADERS]
EXPORT_TEXT_COLUMNS = [c for c in EXPORT_COLUMNS if c not in MEASURES]

# Feature lists of the three models.
ENGAGEMENT_FEATURES = ["dur_ms", "total_traffic", "session_count"]
EXPERIENCE_FEATURES = ["rtt_ms", "tp_kbps", "retrans_bytes"]
SATISFACTION_FEATURES = ["engagement_score", "experience_score"]

# Features where a larger value means a worse experience.  They count negative
# in the signed sum that orders centres from least to most.
NEGATIVE_FEATURES = frozenset({"rtt_ms", "retrans_bytes"})


def signs_for(features: list[str] | tuple[str, ...]) -> list[float]:
    """Sign of each feature in the signed coordinate sum that orders centres."""
    return [-1.0 if f in NEGATIVE_FEATURES else 1.0 for f in features]


SESSION_SCHEMA = T.StructType(
    [T.StructField("session_id", T.LongType())]
    + [T.StructField(c, T.StringType()) for c in IDENTIFIER_COLUMNS]
    + [T.StructField(c, T.DoubleType()) for c in MEASURES]
    + [T.StructField("delivered_at", T.TimestampNTZType())]
)

EXPORT_LINE_SCHEMA = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("line", T.StringType()),
    ]
)

SCORE_REQUEST_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("msisdn", T.StringType()),
        T.StructField("engagement_score", T.DoubleType()),
        T.StructField("experience_score", T.DoubleType()),
        T.StructField("model_version", T.StringType()),
        T.StructField("requested_at", T.TimestampNTZType()),
    ]
)
