"""Physical plans of the lookups and reports: no Cartesian products, no Python
evaluation, filters and column pruning reaching the Parquet scan."""

from __future__ import annotations

import pytest

from classfund.plans import jobs

from .conftest import data_root

NO_PYTHON_OR_CROSS = ["CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython",
                      "FlatMapGroupsInPandas", "MapInPandas"]

REPORTS = ["find_by_status", "find_by_school", "find_by_donor", "find_by_teacher", "project_details", "find_by_need",
           "find_by_shortfall", "preview_projects", "project_funding_status", "school_funding_summary",
           "state_funding_summary", "teacher_funding_summary", "donor_giving_summary", "top_donors",
           "top_projects_by_amount", "resource_cost_by_year", "profile_columns", "repeated_rows_report",
           "orphan_donations", "projects_missing_refs", "export_rejects", "approx_profile_distinct",
           "donations_before_posting", "donation_delay_by_state", "funding_rate_by_experience",
           "vendor_price_spread", "resource_price_outliers", "project_cost_vs_resources", "school_repeat_donors",
           "donor_retention_by_year", "state_funding_trend", "value_counts", "funding_training_set"]


def _plan(df) -> str:
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", REPORTS)
def test_no_cross_join_or_python(spark, name):
    plan = _plan(getattr(jobs, name)(spark, data_root("sf0.01")))
    for node in NO_PYTHON_OR_CROSS:
        assert node not in plan, node


def test_lookup_filters_and_columns_reach_the_scan(spark):
    root = data_root("sf0.01")
    plan = _plan(jobs.find_by_status(spark, root))
    assert "EqualTo(project_current_status,Live)" in plan
    assert "ReadSchema: struct<project_id:string,project_title:string,project_current_status:string>" in plan
    need = _plan(jobs.find_by_need(spark, root))
    assert "EqualTo(school_state,Texas)" in need
    assert "project_essay" not in need


def test_totals_aggregate_before_joining(spark):
    plan = _plan(jobs.project_funding_status(spark, data_root("sf0.01")))
    # Donations are de-duplicated by id and summed per project, with partial
    # aggregation on the map side, before the join with projects.
    assert "partial_sum(donation_amount" in plan
    assert "project_essay" not in plan
