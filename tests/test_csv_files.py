"""Session CSV files: binding by header name, identifiers, missing values and bad text."""

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from xdrlens.operators.cleaning import impute_row_median
from xdrlens.plans.ingest import clean_session_csv
from xdrlens.schema import MEASURES, SESSION_COLUMNS, SOURCE_HEADERS
from xdrlens.sources.csv_files import file_columns, read_session_csv, write_session_csv


def _write_text(tmp_path, header, rows):
    folder = tmp_path / "csv"
    folder.mkdir()
    (folder / "part.csv").write_text("\n".join([",".join(header), *[",".join(r) for r in rows]]) + "\n")
    return str(folder)


def _row(values):
    return [values.get(h, "") for h in values["__order"]]


def test_reordered_columns_and_extra_measure(spark, tmp_path):
    header = [h for _, h in file_columns()][::-1] + ["Extra (n)"]
    vals = {h: "1" for h in header}
    vals.update({"MSISDN/Number": "00012345678", "Bearer Id": "12345678901234567890", "Dur. (ms)": "", "delivered_at": "2026-03-01 00:00:00.000001"})
    vals["Handset Type"] = '"Model 7, ""Pro"""'
    path = _write_text(tmp_path, header, [[vals[h] for h in header]])
    df = read_session_csv(spark, path, extra_measures=True)
    assert df.columns == [*SESSION_COLUMNS, "Extra (n)"]
    row = df.first()
    assert row["msisdn"] == "00012345678" and row["bearer_id"] == "12345678901234567890"
    assert row["handset_type"] == 'Model 7, "Pro"'
    assert row["dur_ms"] is None
    filled = impute_row_median(df, [*MEASURES, "Extra (n)"]).first()
    assert filled["dur_ms"] == 1.0


def test_text_in_a_measure_is_an_error(spark, tmp_path):
    header = [h for _, h in file_columns()]
    vals = {h: "1" for h in header}
    vals["Total DL (Bytes)"] = "abc"
    vals["delivered_at"] = "2026-03-01 00:00:00.000000"
    path = _write_text(tmp_path, header, [[vals[h] for h in header]])
    with pytest.raises(PySparkException):
        read_session_csv(spark, path).collect()


def test_written_headers_are_the_source_names(spark, tmp_path, sf001):
    sessions = spark.read.parquet(f"{sf001}/xdr_sessions.parquet").limit(5)
    path = str(tmp_path / "out")
    write_session_csv(impute_row_median(sessions.select(*SESSION_COLUMNS)), path)
    header = spark.read.text(path).where(F.col("value").startswith("session_id")).first()["value"]
    assert header.split(",")[1:19] == [h for h, _ in SOURCE_HEADERS]


def test_null_is_an_empty_field_and_differs_from_empty_text(spark, sf001, tmp_path):
    sessions = spark.read.parquet(f"{sf001}/xdr_sessions.parquet").select(*SESSION_COLUMNS).limit(3)
    sessions = sessions.withColumns({"imei": F.lit(None).cast("string"), "imsi": F.lit(""), "dur_ms": F.lit(None).cast("double")})
    path = str(tmp_path / "out")
    write_session_csv(sessions, path)
    assert not spark.read.text(path).where(F.col("value").contains("\\N")).count()
    line = spark.read.text(path).where(~F.col("value").startswith("session_id")).first()["value"]
    assert ',"",' in line and ",," in line
    key = lambda row: row["session_id"]
    assert sorted(read_session_csv(spark, path).collect(), key=key) == sorted(sessions.collect(), key=key)


@pytest.mark.parametrize("mark", ["NA", "NaN", "null", ""])
def test_missing_marks_of_raw_exports(spark, tmp_path, mark):
    header = [h for h, _ in SOURCE_HEADERS] + ["Packet loss (%)"]
    vals = {h: "4" for h in header} | {"Dur. (ms)": mark, "Packet loss (%)": mark}
    row = clean_session_csv(spark, _write_text(tmp_path, header, [[vals[h] for h in header]])).first()
    assert row["dur_ms"] == row["Packet loss (%)"] == 4.0


def test_raw_export_with_further_columns(spark, tmp_path):
    header = [h for h, _ in SOURCE_HEADERS] + ["Dur. (ms).1", "Cell name"]
    vals = {h: "2" for h in header} | {"Dur. (ms)": "", "Dur. (ms).1": "", "Cell name": "north"}
    path = _write_text(tmp_path, header, [[vals[h] for h in header]] * 2)
    rows = clean_session_csv(spark, path, not_measures=["Cell name"]).collect()
    assert len({r["session_id"] for r in rows}) == 2
    for row in rows:
        assert row["delivered_at"] is None and "Cell name" not in row
        assert row["dur_ms"] == row["Dur_ (ms)_1"] == 2.0
    with pytest.raises(ValueError, match="not found"):
        clean_session_csv(spark, path, not_measures=["absent"])
