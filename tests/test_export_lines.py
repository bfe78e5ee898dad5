"""Loading export lines, checked against Python's csv module on made-up lines."""

import csv
import re

from pyspark.sql import functions as F

from xdrlens.functions.csv_fields import split_values
from xdrlens.schema import EXPORT_COLUMNS, HEADER_NAMES, MEASURES
from xdrlens.sources.export_lines import load_sessions, load_summary, quarantine_lines

NUMBER = re.compile(r"^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?$")
MISSING = {"", "NA", "NaN", "null"}

# Made-up export files: one in source order, one reordered with a byte-order mark.
ORDER_B = HEADER_NAMES[::-1]


def _record(values_by_name, order):
    out = []
    for h in order:
        v = values_by_name[h]
        out.append('"' + v.replace('"', '""') + '"' if ("," in v or '"' in v) else v)
    return ",".join(out)


def _values(i):
    vals = {h: "" for h in HEADER_NAMES}
    vals.update({
        "Bearer Id": f"{10**19 + i:020d}", "IMSI": f"99902{i:010d}", "MSISDN/Number": f"0{i:010d}",
        "IMEI": f"35{i:013d}", "Start": "3/1/2026 00:53", "End": "3/1/2026 00:59",
        "Last Location Name": f"L{i:05d}A", "Handset Manufacturer": "Maker", "Handset Type": f'Model {i}, "Pro"',
    })
    for j, h in enumerate(HEADER_NAMES[9:]):
        vals[h] = ["12", "3.5", "1e3", "NA", "", "NaN", "null", "-2.", "+.5"][(i + j) % 9]
    return vals


def _lines():
    rows = []
    lid = 0
    for name, order, bom in (("a.csv", HEADER_NAMES, False), ("b.csv", ORDER_B, True)):
        texts = [("﻿" if bom else "") + ",".join(order)]
        for i in range(12):
            texts.append(_record(_values(i), order))
        texts += ["", texts[1] + ",extra", texts[2][: len(texts[2]) // 2], texts[3].replace("12", "abc", 1)]
        texts.append(_record({**_values(99), HEADER_NAMES[10]: "#N/A"}, order))
        for n, t in enumerate(texts, start=1):
            rows.append((lid, name, n, t))
            lid += 1
    return rows


def _brute_force(rows):
    headers = {}
    for _, f, n, t in rows:
        if n == 1:
            headers[f] = next(csv.reader([t.lstrip("﻿")]))
    loaded, bad = {}, {}
    for _, f, n, t in rows:
        if n == 1 or t == "":
            continue
        fields = next(csv.reader([t]))
        if len(fields) != 18:
            bad[(f, n)] = "field_count"
            continue
        by_name = dict(zip(headers[f], fields, strict=True))
        measures = [by_name[h] for h, c in zip(HEADER_NAMES, EXPORT_COLUMNS, strict=True) if c in MEASURES]
        if not all(m in MISSING or NUMBER.match(m) for m in measures):
            bad[(f, n)] = "bad_number"
            continue
        rec = {}
        for h, c in zip(HEADER_NAMES, EXPORT_COLUMNS, strict=True):
            v = by_name[h]
            rec[c] = (None if v in MISSING else float(v)) if c in MEASURES else (v if v != "" else None)
        loaded[(f, n)] = rec
    return loaded, bad


def test_load_matches_csv_module(spark):
    rows = _lines()
    lines = spark.createDataFrame(rows, "line_id bigint, file_name string, line_no int, line string")
    expected, expected_bad = _brute_force(rows)
    got = {(r["file_name"], r["line_no"]): r.asDict() for r in load_sessions(lines).collect()}
    assert set(got) == set(expected)
    for k, rec in expected.items():
        for c, v in rec.items():
            assert got[k][c] == v, (k, c, got[k][c], v)
    bad = {(r["file_name"], r["line_no"]): r["reason"] for r in quarantine_lines(lines).collect()}
    assert bad == expected_bad


def test_every_line_accounted_once(spark):
    rows = _lines()
    lines = spark.createDataFrame(rows, "line_id bigint, file_name string, line_no int, line string")
    summary = {r["file_name"]: r for r in load_summary(lines).collect()}
    per_file = {}
    for _, f, n, _t in rows:
        per_file[f] = per_file.get(f, 0) + 1
    for f, s in summary.items():
        assert s["loaded"] + s["quarantined"] + s["blank"] + 1 == per_file[f]
    assert summary["a.csv"]["header_reordered"] is False and summary["a.csv"]["bom"] is False
    assert summary["b.csv"]["header_reordered"] is True and summary["b.csv"]["bom"] is True


def test_identifiers_keep_digits(spark):
    rows = _lines()
    lines = spark.createDataFrame(rows, "line_id bigint, file_name string, line_no int, line string")
    out = load_sessions(lines).where(F.col("line_no") == 2).collect()
    assert {r["msisdn"] for r in out} == {"00000000000"}
    assert {r["bearer_id"] for r in out} == {"10000000000000000000"}


def test_real_tables_account_for_every_line(spark, sf01):
    lines = spark.read.parquet(f"{sf01}/session_csv_lines.parquet")
    total = lines.count()
    summary = load_summary(lines).agg(F.sum("loaded"), F.sum("quarantined"), F.sum("blank"), F.count("*")).first()
    assert summary[0] + summary[1] + summary[2] + summary[3] == total


def test_long_unclosed_and_oddly_quoted_fields(spark):
    lines = ['a,"' + "x" * 100_000 + '",b', '"x ""y"", z', '"b"c,d', '"",e', 'f,"g, ""h"""']
    rows = spark.createDataFrame([(i, line) for i, line in enumerate(lines)], "i int, line string")
    got = [r[0] for r in rows.orderBy("i").select(split_values(rows.line)).collect()]
    assert got == [next(csv.reader([line])) for line in lines]


def test_lines_of_a_file_without_a_header_are_set_aside(spark):
    rows = [r for r in _lines() if r[1] == "a.csv"] + [(900 + n, "c.csv", n, t) for n, t in ((2, "1,2,3"), (3, ""))]
    lines = spark.createDataFrame(rows, "line_id long, file_name string, line_no int, line string")
    assert [(r.line_no, r.reason) for r in quarantine_lines(lines).where("file_name = 'c.csv'").collect()] == [(2, "no_header")]
    assert load_sessions(lines).where("file_name = 'c.csv'").count() == 0
