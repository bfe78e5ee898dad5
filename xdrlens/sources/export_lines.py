"""Loading raw CSV export lines into typed session rows.

Export files arrive as a table of text lines (``file_name``, ``line_no``,
``line``).  Line 1 of each file is its header, which names the 18 source
columns in any order; every other line is a record in that file's column
order.  Records are split with a JVM regular expression (see
:mod:`xdrlens.functions.csv_fields`) and bound to columns by header name.

The per-file header table is tiny next to the lines (one row per file), so it
is joined with a size-checked broadcast; past the bound it falls back to a
shuffle join that adaptive execution can split when one file is huge.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from xdrlens.functions.csv_fields import (
    BYTE_ORDER_MARK,
    is_missing_token,
    is_number_token,
    measure_value,
    split_values,
    strip_bom,
    text_value,
)
from xdrlens.schema import EXPORT_COLUMNS, HEADER_NAMES, MEASURES, SOURCE_HEADERS

FIELD_COUNT = len(SOURCE_HEADERS)

# Status of lines that cannot be loaded.
REJECTED = ("no_header", "field_count", "bad_number")
_FIELDS = "__fields"
_POS = "__positions"


def header_table(lines: DataFrame) -> DataFrame:
    """One row per file: its header names, their positions and flags.

    ``__positions`` holds, for each canonical column in export order, the
    1-based field position named by the header (0 when the name is absent).
    """
    header = lines.where(F.col("line_no") == 1).select(
        "file_name",
        F.col("line").startswith(BYTE_ORDER_MARK).alias("bom"),
        split_values(strip_bom(F.col("line"))).alias("header_names"),
    )
    positions = F.array(*[F.array_position(F.col("header_names"), name).cast("int") for name in HEADER_NAMES])
    expected = F.array(*[F.lit(n) for n in HEADER_NAMES])
    return header.select(
        "file_name",
        "bom",
        positions.alias(_POS),
        (F.col("header_names") != expected).alias("header_reordered"),
    )


def _is_blank(line):
    return F.length(line) == 0


def classified_lines(lines: DataFrame, headers: DataFrame | None = None) -> DataFrame:
    """Every non-header line with its split fields, header positions and status.

    ``status`` is ``blank``, ``loaded``, ``no_header``, ``field_count`` or ``bad_number``.
    With given ``headers``, lines of other files are left out: the streaming
    loader holds them back until their header arrives.
    """
    how = "left" if headers is None else "inner"
    headers = header_table(lines) if headers is None else headers
    body = lines.where(F.col("line_no") != 1)
    joined = body.join(headers.select("file_name", _POS), "file_name", how)
    fields = split_values(F.col("line"))
    staged = joined.withColumn(_FIELDS, F.when(~_is_blank(F.col("line")), fields))
    measure_ok = F.lit(True)
    for m in MEASURES:
        value = _field(m)
        measure_ok = measure_ok & (is_missing_token(value) | is_number_token(value))
    status = (
        F.when(_is_blank(F.col("line")), F.lit("blank"))
        .when(F.col(_POS).isNull(), F.lit("no_header"))
        .when(F.size(F.col(_FIELDS)) != FIELD_COUNT, F.lit("field_count"))
        .when(~F.coalesce(measure_ok, F.lit(False)), F.lit("bad_number"))
        .otherwise(F.lit("loaded"))
    )
    return staged.withColumn("status", status)


def _field(column: str):
    """Value of a canonical column, taken from the position its file's header gives it."""
    idx = EXPORT_COLUMNS.index(column)
    pos = F.get(F.col(_POS), idx)
    return F.get(F.col(_FIELDS), pos - 1)


def bind_columns(classified: DataFrame) -> DataFrame:
    """Typed session rows of the loaded lines, bound by header name."""
    loaded = classified.where(F.col("status") == "loaded")
    cols = []
    for c in EXPORT_COLUMNS:
        value = _field(c)
        cols.append((measure_value(value) if c in MEASURES else text_value(value)).alias(c))
    return loaded.select("file_name", "line_no", *cols)


def load_sessions(lines: DataFrame) -> DataFrame:
    """Valid export lines as typed session rows keyed by ``file_name`` and ``line_no``."""
    return bind_columns(classified_lines(lines))


def quarantine_lines(lines: DataFrame) -> DataFrame:
    """Non-header, non-blank lines that cannot be loaded, with the reason and original text."""
    return (
        classified_lines(lines)
        .where(F.col("status").isin(*REJECTED))
        .select("file_name", "line_no", "line", F.col("status").alias("reason"))
    )


def load_summary(lines: DataFrame) -> DataFrame:
    """Per file: lines loaded, quarantined and skipped as blank, plus header flags."""
    headers = header_table(lines)
    counts = (
        classified_lines(lines, headers)
        .groupBy("file_name")
        .agg(
            F.count(F.when(F.col("status") == "loaded", 1)).alias("loaded"),
            F.count(F.when(F.col("status").isin(*REJECTED), 1)).alias("quarantined"),
            F.count(F.when(F.col("status") == "blank", 1)).alias("blank"),
        )
    )
    return (
        headers.join(counts, "file_name", "left")
        .select(
            "file_name",
            F.coalesce("loaded", F.lit(0)).cast("bigint").alias("loaded"),
            F.coalesce("quarantined", F.lit(0)).cast("bigint").alias("quarantined"),
            F.coalesce("blank", F.lit(0)).cast("bigint").alias("blank"),
            "header_reordered",
            "bom",
        )
    )
