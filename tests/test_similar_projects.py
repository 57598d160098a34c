"""Ranked similar projects against all pairs."""

from __future__ import annotations

import pytest

from classfund.operators.similar_projects import RANK_SIMILAR_PROJECTS_SQL
from classfund.plans import jobs

from .conftest import assert_same_result, data_root


@pytest.mark.parametrize("data_set", ["sf0.01", "odd"])
def test_neighbours_are_those_of_all_pairs(spark, data_set):
    root = data_root(data_set)
    assert_same_result(jobs.rank_similar_projects(spark, root), root, RANK_SIMILAR_PROJECTS_SQL)


def test_equal_costs_and_few_candidates(spark, tmp_path):
    # Made-up projects: many of one cost, two of other subjects, and one that shares nothing with any.
    rows = [(f"p{i:02}", 100.0, "Live" if i % 3 else "Expired", "a", "b", "c", "d") for i in range(30)]
    rows += [("q1", 90.0, None, "a", "x", "c", "y"), ("q2", 110.0, "Live", "z", "x", "v", "y"), ("r", 5.0, "Live", "1", "2", "3", "4")]
    columns = ["project_id", "project_cost", "project_current_status", "project_subject_category_tree",
               "project_subject_subcategory_tree", "project_grade_level_category", "project_resource_category"]
    stored = spark.createDataFrame(rows, columns)
    stored.withColumn("project_cost", stored.project_cost.cast("decimal(18,2)")).write.parquet(str(tmp_path / "projects.parquet"))
    found = {}
    for r in jobs.rank_similar_projects(spark, str(tmp_path), k=2).orderBy("rank").collect():
        found.setdefault(r.project_id, []).append((r.similar_project_id, r.matches))
    assert found["p00"] == [("p01", 4), ("p02", 4)] and found["p01"] == [("p02", 4), ("p04", 4)]
    assert found["q1"] == [("p01", 2), ("p02", 2)] and "q2" not in found and "r" not in found
