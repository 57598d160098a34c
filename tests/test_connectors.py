"""CSV and catalog connectors: exact round trips with awkward text, inferred
types, catalog reads and SQL with bound parameters."""

from __future__ import annotations

import datetime as dt
import decimal

import pytest

from classfund.operators import cleaning, lookups
from classfund.plans import jobs
from classfund.schemas import DOMAIN_TABLES, SCHOOLS
from classfund.sources import files, warehouse
from classfund.tables import load_tables

from .conftest import assert_same_result, data_root, normalized


def test_typed_csv_round_trip_with_awkward_text(spark, tmp_path):
    # Made-up schools: quotes, commas, a line break, accents, blanks, a leading-zero zip and nulls.
    rows = [
        ("s1", 'The "Best" School, North', "urban", 45, "Texas", "01234", "Austin", "Travis County", "D1"),
        ("s2", "Line one\nline two", None, None, "New York", "00501", None, "Kings County", None),
        ("s3", "  Académie  ", "rural", 0, "Maine", "04101", "Portland", "Cumberland County", "D3"),
    ]
    df = spark.createDataFrame(rows, SCHOOLS)
    path = str(tmp_path / "schools_csv")
    files.write_csv(df, path)
    back = files.scan_csv_typed(spark, path, "schools", multi_line=True)
    assert normalized(back.collect()) == normalized(df.collect())
    empty = spark.createDataFrame([("s4", "", None, None, None, None, None, None, None)], SCHOOLS)
    files.write_csv(empty, str(tmp_path / "empty_csv"))
    assert files.scan_csv_typed(spark, str(tmp_path / "empty_csv"), "schools").first().school_name is None
    # Without header handling each part file's header line is a row of data.
    headerless = files.scan_csv_headerless(spark, path, "schools", multi_line=True)
    assert headerless.where("school_id = 'school_id'").count() >= 1
    assert normalized(headerless.where("school_id <> 'school_id'").collect()) == normalized(df.collect())


def test_inferred_csv_names_and_types(spark, tmp_path):
    path = str(tmp_path / "inferred")
    df = spark.createDataFrame([(1, "a", 2.5, dt.date(2018, 1, 2)), (2, "b", None, None)],
                               "`Teacher Count` int, `School Name` string, `Cost` double, `Posted Date` date")
    files.write_csv(df, path)
    back = files.scan_csv_inferred(spark, path, multi_line=True)
    assert back.columns == ["teacher_count", "school_name", "cost", "posted_date"]
    assert dict(back.dtypes)["teacher_count"] == "int" and dict(back.dtypes)["cost"] == "double"


def test_csv_job_round_trips_the_typed_export(spark, tmp_path):
    root = data_root("sf0.01")
    typed = jobs.ingest_school_export(spark, root, str(tmp_path / "typed"))
    back = jobs.scan_csv_typed(spark, root, str(tmp_path / "csv"))
    assert normalized(back.collect()) == normalized(typed.collect())


def test_catalog_and_sql_with_parameters(spark):
    root = data_root("sf0.01")
    assert_same_result(jobs.sql_over_views(spark, root), root, lookups.FIND_BY_STATUS_SQL)
    t = load_tables(spark, root)
    t.projects.createOrReplaceTempView("projects_view")
    assert files.scan_table(spark, "projects_view").count() == t.projects.count()
    # A value that would break pasted SQL is just a value when bound.
    assert jobs.sql_over_views(spark, root, status="Live' OR '1'='1").count() == 0


@pytest.mark.parametrize("data_set", ["sf0.01", "odd"])
def test_published_tables_equal_the_stored_ones(spark, data_set):
    root = data_root(data_set)
    spark.range(3).createOrReplaceTempView("projects")  # a view of the same name must not be read instead
    try:
        for _ in range(2):  # publishing again replaces the tables
            assert_same_result(jobs.scan_table(spark, root), root, warehouse.PUBLISHED_PROJECTS_SQL)
    finally:
        spark.catalog.dropTempView("projects")
    t = load_tables(spark, root)
    for name in DOMAIN_TABLES:
        published = warehouse.published_table(t, name)
        assert published.schema == t.table(name).schema and published.exceptAll(t.table(name)).isEmpty()
        assert published.count() == t.table(name).count()


def test_a_school_is_looked_up_in_one_bucket(spark, tmp_path, capsys):
    t = load_tables(spark, data_root("sf0.01"))
    warehouse.publish_table(t, "projects", str(tmp_path / "projects"), buckets=8)
    found = warehouse.published_table(t, "projects").where(f"school_id = '{lookups.DEFAULT_SCHOOL}'")
    setting = "spark.sql.sources.bucketing.autoBucketedScan.enabled"  # plans name the buckets only without it
    spark.conf.set(setting, "false")
    try:
        found.explain()
    finally:
        spark.conf.unset(setting)
    assert "SelectedBucketsCount: 1 out of 8" in capsys.readouterr().out
    assert found.count() == t.projects.where(f"school_id = '{lookups.DEFAULT_SCHOOL}'").count() > 0


def test_other_names_are_refused(spark):
    with pytest.raises(ValueError, match="no such table"):
        jobs.scan_table(spark, data_root("sf0.001"), "events")


@pytest.mark.parametrize("data_set", ["sf0.01", "odd"])
def test_donations_before_posting(spark, data_set):
    root = data_root(data_set)
    assert_same_result(jobs.donations_before_posting(spark, root), root, cleaning.DONATIONS_BEFORE_POSTING_SQL)


def test_snake_case():
    assert files.snake_case("﻿School Percentage  Free Lunch") == "school_percentage_free_lunch"
    assert decimal.Decimal("1.10") == decimal.Decimal("1.1")
