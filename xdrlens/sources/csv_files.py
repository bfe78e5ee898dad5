"""Session tables as CSV files with the source column headers.

Files carry ``session_id``, the 18 source headers and ``delivered_at``.  They
are read as text and bound to columns by header name, never by position, so
reordered or extra columns cannot shift values, and identifiers keep every
digit and leading zero.  NULL is written as an empty field and empty text as a
quoted empty field; a field holding a comma or quote is quoted, with quotes
doubled inside.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from xdrlens.functions.csv_fields import MISSING_TOKENS
from xdrlens.operators.cleaning import drop_non_measures
from xdrlens.schema import MEASURES, SESSION_COLUMNS, SOURCE_HEADERS

# Timestamps keep all six fractional digits in both directions.
TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"

# Stands for a quoted empty field while a file is read; a private-use character that no text holds.
EMPTY_TEXT = "\ue000"

CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "emptyValue": '""',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
    "timestampNTZFormat": TIMESTAMP_FORMAT,
}

_HEADER_OF = dict((c, h) for h, c in SOURCE_HEADERS)


def file_columns() -> list[tuple[str, str]]:
    """(canonical name, file header) for every column of a session CSV file, in file order."""
    return [("session_id", "session_id"), *[(c, h) for h, c in SOURCE_HEADERS], ("delivered_at", "delivered_at")]


def write_session_csv(df: DataFrame, path: str) -> None:
    """Write session rows as CSV under ``path``, replacing earlier output."""
    cols = [F.col(c).alias(h) for c, h in file_columns()]
    df.select(*cols).write.mode("overwrite").options(**CSV_OPTIONS).csv(path)


def _measure(field: Column) -> Column:
    return F.when(~field.isin(EMPTY_TEXT, *MISSING_TOKENS), field.cast("double"))


def read_session_csv(spark: SparkSession, path: str, extra_measures: bool = False, leave_out: Sequence[str] = ()) -> DataFrame:
    """Read session CSV files back, binding columns by header name.

    An empty field, ``NA``, ``NaN`` and ``null`` are missing measures.  Others must
    parse as numbers: a text value raises an error under ANSI
    casting rather than turning silently into NULL.  With ``extra_measures``
    every further column is kept as a double measure after the known ones,
    so it can take part in the row median; a dot in its name becomes ``_``.
    Columns whose headers ``leave_out`` names are dropped first.

    Raw exports lack the two columns that are no source headers: without
    ``session_id`` rows are numbered (unique, not gapless) in file order, and
    without ``delivered_at`` it is NULL.
    """
    raw = spark.read.options(**CSV_OPTIONS).options(inferSchema="false", multiLine="true", emptyValue=EMPTY_TEXT).csv(path)
    raw = drop_non_measures(raw, leave_out)
    known = {h for _, h in file_columns()}
    extra = [c for c in raw.columns if c not in known] if extra_measures else []
    missing = [h for h, _ in SOURCE_HEADERS if h not in raw.columns]
    if missing:
        raise ValueError(f"CSV lacks columns: {missing}")
    out = []
    for c, h in file_columns():
        v = F.col(f"`{h}`") if h in raw.columns else F.lit(None)
        if c == "session_id" and h not in raw.columns:
            v = F.monotonically_increasing_id()
        elif c in MEASURES:
            v = _measure(v)
        elif c == "session_id":
            v = v.cast("bigint")
        elif c == "delivered_at":
            v = F.to_timestamp_ntz(v, F.lit(TIMESTAMP_FORMAT))
        else:
            v = F.when(v == EMPTY_TEXT, "").otherwise(v)
        out.append(v.alias(c))
    extras = [_measure(F.col(f"`{c}`")).alias(c.replace(".", "_")) for c in extra]
    return raw.select(*out, *extras).select(*SESSION_COLUMNS, *[c.replace(".", "_") for c in extra])
