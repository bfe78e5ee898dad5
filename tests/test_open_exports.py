"""Raw exports with differing columns, against Python's csv module."""

import csv
import re
import statistics

import pytest

from xdrlens.plans.ingest import clean_open_exports
from xdrlens.schema import SOURCE_HEADERS
from xdrlens.sources.open_exports import IDENTIFYING_HEADERS, read_export_files
from xdrlens.sources.tables import read_table

NUMBER = re.compile(r"[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?")
MISSING = {"", "NA", "NaN", "null"}


def _plain(lines):
    """Expected measures and the reasons of rejected lines, from (file_name, line_no, line)."""
    headers = {f: next(csv.reader([t.removeprefix("﻿")])) for f, n, t in lines if n == 1}
    rows, rejected = {}, {}
    for file, number, text in lines:
        header = headers.get(file)
        if header is None:
            rejected[file, 1] = "no_header"
        elif not set(IDENTIFYING_HEADERS) <= set(header):
            rejected[file, 1] = "missing_column"
        elif len(set(header)) < len(header):
            rejected[file, 1] = "repeated_column"
        elif number > 1 and text:
            try:
                fields = next(csv.reader([text], strict=False))
                next(csv.reader([text + "\n"], strict=True))
            except csv.Error:
                rejected[file, number] = "open_quote"
                continue
            held = dict(zip(header, fields))
            measures = {h: v for h, v in held.items() if h not in IDENTIFYING_HEADERS}
            if len(fields) != len(header):
                rejected[file, number] = "field_count"
            elif any(v not in MISSING and not NUMBER.fullmatch(v) for v in measures.values()):
                rejected[file, number] = "bad_number"
            else:
                present = [float(v) for v in measures.values() if v not in MISSING]
                median = statistics.median(present) if present else None
                for h, v in measures.items():
                    rows[file, number, h] = (held["MSISDN/Number"] or None, median if v in MISSING else float(v), v in MISSING)
    return rows, rejected


def _compare(spark, folder, lines, path=None):
    rows, rejected = _plain(lines)
    got = clean_open_exports(spark, folder, path)
    quarantine = spark.read.parquet(got.inputFiles()[0].rsplit("/", 2)[0] + "/quarantine")
    assert {tuple(r[:2]): r["reason"] for r in quarantine.select("file_name", "line_no", "reason").collect()} == rejected
    found = {(r.file_name, r.line_no, r.measure): (r.msisdn, r.value, r.was_missing) for r in got.collect()}
    assert found == rows and got.count() == len(rows)
    return rows, rejected


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_table_of_lines(spark, data_root, scale):
    lines = [tuple(r) for r in read_table(spark, f"{data_root}/{scale}", "open_csv_lines").select("file_name", "line_no", "line").collect()]
    rows, rejected = _compare(spark, f"{data_root}/{scale}", lines)
    assert len(rows) > 100 and rejected


def test_files_with_every_fault(spark, tmp_path):
    header = [h for h, _ in SOURCE_HEADERS]
    record = ["x"] * 9 + ["1", "NA", "NaN", "null", "", "2.5", "1e3", "-4", "+.5"]
    extra = record + ["7", '"3"']
    files = {
        "good.csv": ["﻿" + ",".join([*header, "Packet loss (%)", '"Peak, kbps"']), ",".join(extra), "", ",".join(record), ",".join(extra).replace("x,x", '"a ""b"", c",x', 1), ",".join(extra[:-1] + ['"3']), ",".join(extra).replace("2.5", "abc"), ",".join(["x"] * 9 + ["NA"] * 11)],
        "lacks.csv": [",".join(header[1:]), ",".join(record[1:])],
        "repeats.csv": [",".join([*header, header[-1]]), ",".join([*record, "1"])],
    }
    for name, texts in files.items():
        (tmp_path / name).write_text("\n".join(texts) + "\n", encoding="utf-8")
    lines = [(f"file:{tmp_path}/{name}", n, t) for name, texts in files.items() for n, t in enumerate(texts, 1)]
    rows, rejected = _compare(spark, str(tmp_path), lines, str(tmp_path))
    assert set(rejected.values()) == {"missing_column", "repeated_column", "field_count", "open_quote", "bad_number"}
    assert any(value is None for _, value, _ in rows.values())


def test_lines_of_a_file_read_in_pieces_are_numbered_on(spark, tmp_path):
    texts = [f"line {i} " + "x" * (i % 50) for i in range(5000)]
    (tmp_path / "long.csv").write_text("\n".join(texts))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")
    try:
        lines = read_export_files(spark, str(tmp_path / "long.csv"))
        found = sorted((r.line_no, r.line) for r in lines.collect())
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert found == list(enumerate(texts, 1))


def test_a_file_without_a_first_line_is_set_aside(spark, tmp_path):
    rows = [(1, "a.csv", 2, "1,2"), (2, "a.csv", 3, "3,4")]
    spark.createDataFrame(rows, "line_id long, file_name string, line_no int, line string").write.parquet(str(tmp_path / "open_csv_lines.parquet"))
    _compare(spark, str(tmp_path), [r[1:] for r in rows])
