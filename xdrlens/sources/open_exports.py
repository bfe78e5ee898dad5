"""Raw CSV exports whose measures differ from file to file.

Every header column is a measure except nine identifying ones.  Each line is paired with
the header of its own file and becomes one row per measure, so files with different columns
share one table, and new measures need no change of schema.

Lines that are no valid record and files with an unusable header are set aside with a reason.
The header table has a row per file; Spark broadcasts it only while it is small, and
splits a file that holds a large share of all lines over several tasks otherwise.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from xdrlens.functions.csv_fields import QUOTED_PATTERN, is_missing_token, is_number_token, measure_value, split_fields, split_values, strip_bom, text_value, unquote
from xdrlens.schema import MEASURES, SOURCE_HEADERS

IDENTIFYING_HEADERS = [header for header, column in SOURCE_HEADERS if column not in MEASURES]
KEY_HEADER = "MSISDN/Number"


def read_export_files(spark: SparkSession, path: str) -> DataFrame:
    """Lines (file_name, line_no, line) of the text files under ``path``, numbered from 1 in each file.

    Large files are read in several pieces; a piece's numbers go on from those before it.
    """
    lines = spark.read.text(path).select(
        F.col("_metadata.file_path").alias("file_name"), F.col("_metadata.file_block_start").alias("block"), F.monotonically_increasing_id().alias("place"), F.col("value").alias("line")
    )
    blocks = lines.groupBy("file_name", "block").agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("lines"))
    before = F.coalesce(F.sum("lines").over(Window.partitionBy("file_name").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    starts = blocks.select("file_name", "block", (before - F.col("first") + 1).alias("shift"))
    return lines.join(starts, ["file_name", "block"]).select("file_name", (F.col("place") + F.col("shift")).cast("int").alias("line_no"), "line")


def file_headers(lines: DataFrame) -> DataFrame:
    """One row per file: its header line, the column names and, if it cannot be used, the reason."""
    headers = lines.groupBy("file_name").agg(F.max(F.when(F.col("line_no") == 1, F.col("line"))).alias("line"))
    named = headers.withColumn("names", split_values(strip_bom(F.col("line"))))
    required = F.array(*[F.lit(h) for h in IDENTIFYING_HEADERS])
    reason = (
        F.when(F.col("line").isNull(), "no_header")
        .when(F.size(F.array_except(required, "names")) > 0, "missing_column")
        .when(F.size(F.array_distinct("names")) < F.size("names"), "repeated_column")
    )
    return named.withColumn("reason", reason)


def _left_open(field: Column) -> Column:
    return field.startswith('"') & ~field.rlike(f'^{QUOTED_PATTERN}"')


def classified_records(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Every record line of usable files with its values, its measures and, if it is invalid, the reason."""
    body = lines.where((F.col("line_no") != 1) & (F.length("line") > 0))
    usable = headers.where("reason is null").select("file_name", "names")
    split = body.join(usable, "file_name").withColumn("fields", split_fields(F.col("line")))
    split = split.withColumn("values", F.transform("fields", unquote))
    pairs = F.arrays_zip(F.col("names").alias("measure"), F.col("values").alias("text"))
    measures = F.filter(pairs, lambda pair: ~pair["measure"].isin(IDENTIFYING_HEADERS))
    split = split.withColumn("measures", F.when(F.size("fields") == F.size("names"), measures))
    reason = (
        F.when(F.exists("fields", _left_open), "open_quote")
        .when(F.col("measures").isNull(), "field_count")
        .when(F.exists("measures", lambda m: ~(is_missing_token(m["text"]) | is_number_token(m["text"]))), "bad_number")
    )
    return split.withColumn("reason", reason)


def filled_measures(records: DataFrame) -> DataFrame:
    """One row per valid record and measure; a missing one gets the median of the record's present measures."""
    valid = records.where("reason is null").withColumn("present", F.sort_array(F.array_compact(F.transform("measures", lambda m: measure_value(m["text"])))))
    middle = lambda shift: F.get("present", F.floor((F.size("present") - shift) / 2).cast("int"))
    valid = valid.withColumn("median", F.when(F.size("present") > 0, (middle(1) + middle(0)) / 2))
    key = text_value(F.get("values", F.array_position("names", KEY_HEADER).cast("int") - 1))
    rows = valid.select("file_name", "line_no", key.alias("msisdn"), "median", F.inline("measures"))
    value = measure_value(F.col("text"))
    return rows.select("file_name", "line_no", "msisdn", "measure", F.coalesce(value, "median").alias("value"), value.isNull().alias("was_missing"))


def rejected_lines(records: DataFrame, headers: DataFrame) -> DataFrame:
    """Invalid lines, and the header of each rejected file (null if it has none), with the reason."""
    files = headers.where("reason is not null").select("file_name", F.lit(1).alias("line_no"), "line", "reason")
    return records.where("reason is not null").select("file_name", "line_no", "line", "reason").unionByName(files)
