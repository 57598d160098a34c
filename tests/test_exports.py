"""CSV export ingest against a brute-force reading of each whole file with
Python's csv module, on every data set (the odd one included)."""

from __future__ import annotations

import csv
import datetime as dt
import io
import os
import re
from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from classfund.plans import jobs
from classfund.sources import exports

from .conftest import data_root

SIZES = {"schools_export_": 9, "donors_export_": 5, "teachers_export_": 3}


def _files(root):
    table = pq.read_table(os.path.join(root, "export_lines.parquet")).to_pylist()
    files = defaultdict(list)
    for row in table:
        files[row["file_name"]].append((row["line_number"], row["line"]))
    return {name: [line for _, line in sorted(rows)] for name, rows in files.items()}


def _records(lines):
    """(first line number, fields, raw text) per record of one file."""
    cleaned = [re.sub("\r$", "", line) for line in lines]
    cleaned[0] = cleaned[0].removeprefix("﻿")
    reader = csv.reader(io.StringIO("\n".join(cleaned) + "\n"))
    out, consumed = [], 0
    for fields in reader:
        first = consumed + 1
        consumed = reader.line_num
        if fields:
            raw = "\n".join(cleaned[first - 1:consumed])
            out.append((first, fields, raw))
    return out


def _expected(root):
    typed, rejects, permissive, schema = {}, set(), set(), {}
    for name, lines in _files(root).items():
        recs = _records(lines)
        header = recs[0][2]
        prefix = next(p for p in SIZES if name.startswith(p))
        if prefix == "schools_export_":
            for first, fields, _ in recs:
                f = [v if v != "" else None for v in fields[:9]] + [None] * (9 - min(9, len(fields)))
                lunch = f[3]
                f[3] = int(lunch) if lunch is not None and re.fullmatch(r"-?[0-9]+", lunch) and \
                    -2**31 <= int(lunch) < 2**31 else None
                permissive.add((name, first, *f))
        body = [r for r in recs if r[2] != header]
        names = [h.lower().replace(" ", "_") for h in recs[0][1]]
        for pos, col in enumerate(names):
            values = [r[1][pos] for r in body if pos < len(r[1]) and r[1][pos] != ""]
            schema[(name, pos)] = (col, _infer(values), len(values))
        for first, fields, raw in body:
            reason = None
            if len(fields) != SIZES[prefix]:
                reason = "field_count"
            elif prefix == "schools_export_" and fields[3] != "" and not (
                    re.fullmatch(r"[0-9]+", fields[3]) and 0 <= int(fields[3]) <= 100):
                reason = "bad_number"
            elif prefix == "teachers_export_" and fields[2] != "" and _date(fields[2]) is None:
                reason = "bad_date"
            if reason:
                rejects.add((name, first, raw, reason))
            else:
                values = [v if v != "" else None for v in fields]
                if prefix == "schools_export_":
                    values[3] = int(values[3]) if values[3] is not None else None
                if prefix == "teachers_export_":
                    values[2] = _date(values[2]) if values[2] is not None else None
                typed.setdefault(prefix, set()).add((name, first, *values))
    return typed, rejects, permissive, schema


def _date(text):
    if not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", text):
        return None
    try:
        return dt.date.fromisoformat(text)
    except ValueError:
        return None


def _infer(values):
    def all_fit(test):
        return all(test(v) for v in values)
    if not values:
        return "string"
    if all_fit(lambda v: re.fullmatch(r"-?[0-9]+", v) and -2**31 <= int(v) < 2**31):
        return "int"
    if all_fit(lambda v: re.fullmatch(r"-?[0-9]+", v) and -2**63 <= int(v) < 2**63):
        return "bigint"
    if all_fit(lambda v: re.fullmatch(r"-?([0-9]+(\.[0-9]*)?|\.[0-9]+)", v)):
        return "double"
    if all_fit(lambda v: _date(v) is not None):
        return "date"
    if all_fit(lambda v: v.lower() in ("true", "false")):
        return "boolean"
    return "string"


@pytest.mark.parametrize("data_set", ["sf0.01", "sf0.1", "odd"])
def test_export_ingest_matches_csv_module(spark, data_set, tmp_path):
    root = data_root(data_set)
    typed, rejects, permissive, schema = _expected(root)
    for prefix, job in [("schools_export_", jobs.ingest_school_export), ("donors_export_", jobs.ingest_donor_export),
                        ("teachers_export_", jobs.ingest_teacher_export)]:
        got = {tuple(r) for r in job(spark, root, str(tmp_path / prefix)).collect()}
        assert got == typed.get(prefix, set()), prefix
    assert {tuple(r) for r in jobs.export_rejects(spark, root).collect()} == rejects
    assert {tuple(r) for r in jobs.read_export_permissive(spark, root).collect()} == permissive
    got_schema = {(r.file_name, r.position): (r.column_name, r.inferred_type, r.values)
                  for r in jobs.export_inferred_schema(spark, root).collect()}
    assert got_schema == schema


def test_records_span_chunks(spark):
    """Tiny chunks force quoted records to cross chunk boundaries."""
    # Made-up export lines for the test: a quoted field spanning three lines,
    # a blank line, a repeated header and a doubled quote.
    lines = [
        ("f.csv", 1, "﻿A,B\r"), ("f.csv", 2, 'x,"one'), ("f.csv", 3, ""), ("f.csv", 4, 'two"'),
        ("f.csv", 5, ""), ("f.csv", 6, "A,B"), ("f.csv", 7, 'y,"say ""hi"""'), ("f.csv", 8, 'z,"a'),
        ("f.csv", 9, 'b"'),
    ]
    df = spark.createDataFrame(lines, "file_name string, line_number bigint, line string")
    for chunk in [1, 2, 3, 100]:
        recs = exports.with_fields(exports.assemble_records(df, chunk_lines=chunk))
        got = sorted((r.line_number, tuple(r.fields)) for r in recs.collect())
        assert got == [(1, ("A", "B")), (2, ("x", "one\n\ntwo")), (6, ("A", "B")), (7, ("y", 'say "hi"')),
                       (8, ("z", "a\nb"))], chunk
