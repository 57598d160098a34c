"""Jobs that change projects, merge exports, recommend projects and use saved models."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from classfund.operators import project_status, recommendations
from classfund.plans import jobs
from classfund.session import fresh_dir
from classfund.sources import merges
from classfund.streaming import funded
from classfund.tables import load_tables

from .conftest import assert_same_result, data_root


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
@pytest.mark.parametrize(("job", "sql"), [
    (jobs.update_project_status, project_status.UPDATE_PROJECT_STATUS_SQL),
    (jobs.recommend_projects, recommendations.RECOMMEND_PROJECTS_SQL),
    (jobs.evaluate_recommendations, recommendations.EVALUATE_RECOMMENDATIONS_SQL),
    (jobs.stream_funded_projects, funded.STREAM_FUNDED_PROJECTS_SQL),
], ids=lambda value: getattr(value, "__name__", ""))
def test_result_equals_sql(spark, name, job, sql):
    assert_same_result(job(spark, data_root(name)), data_root(name), sql)


def test_later_gifts_to_suggested_projects_are_counted(spark):
    root = data_root("sf0.01")
    assert_same_result(jobs.evaluate_recommendations(spark, root), root, recommendations.EVALUATE_RECOMMENDATIONS_SQL)
    assert jobs.evaluate_recommendations(spark, root, dt.date(1900, 1, 1)).count() == 0


def test_status_updates_in_steps_end_alike(spark):
    t = load_tables(spark, data_root("sf0.001"))
    first, second = fresh_dir(spark, "projects"), fresh_dir(spark, "projects")
    once = project_status.update_project_status(t.projects, t.donations, fresh_dir(spark, "projects"))
    project_status.update_project_status(t.projects, t.donations, first, dt.date(2016, 1, 1))
    snapshot = spark.read.schema(t.projects.schema).parquet(first)
    twice = project_status.update_project_status(snapshot, t.donations, second)
    assert sorted(map(str, once.drop("old_status").collect())) == sorted(map(str, twice.drop("old_status").collect()))


def test_merged_record_is_the_later_one(spark):
    columns = ["id", "city", "area"]
    schema = "id string, city string, area string"
    earlier = spark.createDataFrame([("a", "x", None), ("b", "x", "y"), ("c", None, "y")], schema)
    later = spark.createDataFrame([("a", "x", None), ("b", "z", None), ("d", "x", "y")], schema)
    merged = merges.merge_records(earlier, later, columns)
    assert sorted(map(tuple, merged.collect())) == [
        ("a", "x", None, "unchanged", []), ("b", "z", None, "changed", ["area", "city"]),
        ("c", None, "y", "missing", []), ("d", "x", "y", "new", [])]
    again = merges.merge_records(merged.select(columns), later, columns)
    assert not again.where(F.col("change").isin("new", "changed")).count()


def test_export_merge_names_every_id_once(spark):
    changes = jobs.merge_later_exports(spark, data_root("sf0.001"))
    assert changes.count() == changes.select("table_name", "record_id").distinct().count() > 0


def test_saved_model_scores_requests_alike(spark):
    root = data_root("sf0.001")
    folder = fresh_dir(spark, "funding-model")
    jobs.save_and_score_funding_model(spark, root, folder)
    one, two = ({r["request_id"]: (r["features"], r["prediction"]) for r in jobs.score_project_requests(spark, root, folder).collect()}
                for _ in range(2))
    assert one == two and all(len(features) == 13 for features, _ in one.values())
    assert len(one) == jobs.apply_project_requests(spark, root).count()


def test_evaluation_beats_the_mean_on_training_rows(spark):
    rows = {r["sample"]: r for r in jobs.evaluate_funding_model(spark, data_root("sf0.01")).collect()}
    assert rows["train"]["rmse"] <= rows["train"]["baseline_rmse"] + 1e-9
    assert rows["train"]["coefficients"] == rows["test"]["coefficients"]
    assert jobs.evaluate_funding_model(spark, data_root("sf0.001"), dt.date(1900, 1, 1)).count() == 0


def test_similar_projects_share_their_lookup(spark):
    root = data_root("sf0.001")
    folder = fresh_dir(spark, "clusters")
    jobs.cluster_projects(spark, root).write.parquet(folder)
    some = spark.read.parquet(folder).first()["project_id"]
    found = sorted(map(tuple, jobs.find_similar_saved(spark, root, some, clusters=folder).collect()))
    assert found == sorted(map(tuple, jobs.find_similar_saved(spark, root, found[-1][0], clusters=folder).collect()))


@pytest.mark.parametrize("batches_per_epoch", [1, 2, 50])
def test_stream_stopped_and_resumed_reports_once(spark, monkeypatch, batches_per_epoch):
    """Requests and projects are made up for the test."""
    monkeypatch.setattr(funded, "BATCHES_PER_EPOCH", batches_per_epoch)
    folder, source = fresh_dir(spark, "funded"), fresh_dir(spark, "requests")
    t = load_tables(spark, data_root("sf0.001"))
    projects = t.projects.limit(1).withColumns({"project_id": F.lit("p"), "project_cost": F.lit(17).cast("decimal(18,2)"),
                                                "project_current_status": F.lit("Live")})
    request = t.donation_requests.limit(1).withColumns({"project_id": F.lit("p"), "amount": F.lit("4"),
                                                        "donor_opt": F.lit("yes"), "cart_seq": F.lit("1")})
    reports = []
    for numbers in ([1, 2], [3, 4], [5]):
        many = request.drop("request_id").crossJoin(spark.createDataFrame([(n,) for n in numbers], "request_id bigint"))
        many.select(t.donation_requests.columns).write.mode("append").parquet(source)
        stream = spark.readStream.schema(t.donation_requests.schema).parquet(source)
        found = funded.stream_funded_projects(spark, stream, projects, t.donations.limit(0), folder)
        reports.append([(r["request_id"], int(r["total_donated"])) for r in found.collect()])
    assert reports == [[], [], [(5, 20)]]
