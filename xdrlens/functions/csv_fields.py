"""Standard CSV field splitting of one text line, as Spark expressions.

A line is split in the JVM with one regular expression: every field is taken
together with the comma before it (a comma is put in front of the line), so
no match is ever empty.  A field is a closed quoted field (doubled quotes
inside, anything up to the next comma after it), an unclosed quoted field
running to the end of the line, or unquoted text.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Possessive repeats neither backtrack nor use stack space for long fields.
QUOTED_PATTERN = '"(?:[^"]|"")*+'
FIELD_PATTERN = f',({QUOTED_PATTERN}"[^,]*|{QUOTED_PATTERN}$|[^,"][^,]*|)'

# Text that stands for a missing measure in the export files.
MISSING_TOKENS = ["", "NA", "NaN", "null"]

# A decimal number with optional sign, fraction and exponent.
NUMBER_PATTERN = r"^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?$"

BYTE_ORDER_MARK = "﻿"


def split_fields(line: Column) -> Column:
    """Array of the raw (still quoted) fields of a CSV line."""
    return F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(FIELD_PATTERN), 1)


def unquote(field: Column) -> Column:
    """Field value: enclosing quotes removed, doubled quotes made single, text after the closing quote kept."""
    inner = F.replace(F.regexp_extract(field, f"^({QUOTED_PATTERN})", 1).substr(F.lit(2), F.length(field)), F.lit('""'), F.lit('"'))
    return F.when(field.startswith('"'), F.concat(inner, F.regexp_replace(field, f'^{QUOTED_PATTERN}"?', ""))).otherwise(field)


def split_values(line: Column) -> Column:
    """Array of the unquoted field values of a CSV line."""
    return F.transform(split_fields(line), unquote)


def strip_bom(line: Column) -> Column:
    """The line without a leading byte-order mark."""
    return F.regexp_replace(line, "^" + BYTE_ORDER_MARK, "")


def is_missing_token(value: Column) -> Column:
    """TRUE when a measure field stands for a missing value."""
    return value.isin(*MISSING_TOKENS)


def is_number_token(value: Column) -> Column:
    """TRUE when a measure field is a decimal number."""
    return value.rlike(NUMBER_PATTERN)


def measure_value(value: Column) -> Column:
    """Double value of a measure field; NULL for a missing-value token."""
    return F.when(~is_missing_token(value), value.cast("double"))


def text_value(value: Column) -> Column:
    """Text field as written; an empty field is NULL."""
    return F.when(value != "", value)
