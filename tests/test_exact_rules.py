"""Rules that the stored tables hardly exercise, each on a few rows made up for the test."""

from __future__ import annotations

from datetime import datetime

import numpy as np
import pytest
from pyspark.sql import functions as F

from classfund.functions.columns import rounded_share
from classfund.functions.validation import optional_date, parsed_count
from classfund.operators.approximate import approx_distinct
from classfund.operators.kmeans import refined
from classfund.operators.lookups import preview_projects
from classfund.operators.profiling import ROW_AS_JSON
from classfund.operators.writes import clean_donations
from classfund.plans.run import parse_value
from classfund.schemas import DONATIONS, PROJECTS
from classfund.sources.exports import assemble_records, ingest_schools, split_fields


@pytest.mark.parametrize("record, fields", [
    (",a,b", ["", "a", "b"]), ("a,,", ["a", "", ""]), ('"a"b,c', ["ab", "c"]), ('"a ""x"", b",c', ['a "x", b', "c"]),
    ('"' + "long," * 40_000 + '",z', ["long," * 40_000, "z"]), ('""', [""]), ('"open,b', ['"open', "b"]),
    ('"' + '""' * 20_000 + '"', ['"' * 20_000]),
])
def test_fields_of_a_record(spark, record, fields):
    assert spark.createDataFrame([(record,)], "record string").select(split_fields("record")).first()[0] == fields


def test_one_carriage_return_goes_and_numbers_have_no_line_break(spark):
    lines = [("schools_export_1.csv", 1, "h"), ("schools_export_1.csv", 2, "a\r\r"),
             ("schools_export_1.csv", 3, 'id,name,urban,"45'), ("schools_export_1.csv", 4, '",Texas,787,Austin,Travis,AISD')]
    rows = spark.createDataFrame(lines, "file_name string, line_number bigint, line string")
    assert "a\r" in [r.record for r in assemble_records(rows).collect()]
    assert {r.line_number: r.reason for r in ingest_schools(rows).collect()}[3] == "bad_number"


def test_values_are_checked_whole(spark):
    row = spark.range(1).select(parsed_count(F.lit("3\n")), optional_date(F.lit("  "))[1], optional_date(F.lit(""))[1],
                                rounded_share(F.lit(23), F.lit(160))).first()
    assert tuple(row) == (None, False, True, 14.38)
    assert parse_value("00787", "str") == "00787" and parse_value("7", "int") == 7


def test_empty_texts_and_microseconds_count(spark):
    assert spark.createDataFrame([("",), ("a",), (None,)], "v string").agg(approx_distinct("v")).first()[0] == pytest.approx(2)
    times = [(datetime(2018, 1, 1, 0, 0, 0, 1),), (datetime(2018, 1, 1, 0, 0, 0, 2),)]
    for kind in ("timestamp", "timestamp_ntz"):
        rows = spark.createDataFrame(times, f"t {kind}")
        assert rows.select(F.to_json(F.struct("t"), ROW_AS_JSON)).distinct().count() == 2


def test_clean_donations_may_be_none(spark, tmp_path):
    gift = spark.createDataFrame([tuple({"project_id": "p", "donation_id": "d"}.get(n) for n in DONATIONS.names)], DONATIONS)
    clean, aside = clean_donations(gift, spark.createDataFrame([], PROJECTS), str(tmp_path / "clean"))
    assert clean.columns == DONATIONS.names and clean.count() == 0 and aside.count() == 1


def test_refinement_goes_on_until_nothing_moves(spark):
    # Points with growing gaps make one tuple change sides in each of many steps.
    points = spark.createDataFrame([(float(1.02**i), 1.0) for i in range(400)], "x double, weight double").repartition(1).cache()
    centres = refined(points, ["x"], {2: np.array([[1.0], [1.02]])})[2].centres
    middle = (centres[0][0] + centres[1][0]) / 2
    low, high = [p.x for p in points.collect() if p.x <= middle], [p.x for p in points.collect() if p.x > middle]
    assert centres[0][0] == pytest.approx(sum(low) / len(low)) and centres[1][0] == pytest.approx(sum(high) / len(high))


def test_long_previews_keep_a_short_plan(spark):
    rows = spark.createDataFrame([(f"{i:03}",) + (None,) * (len(PROJECTS.names) - 1) for i in range(300)], PROJECTS)
    tables = type("Tables", (), {"projects": rows})
    shown = preview_projects(tables, 100)
    assert [r.project_id for r in shown.collect()] == [f"{i:03}" for i in range(100)]
    assert len(shown._jdf.queryExecution().logical().toString()) < 20_000
