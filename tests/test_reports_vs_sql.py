"""Each deterministic report, on the clean and on the odd data set, equals its SQL statement."""

from __future__ import annotations

import pytest

from classfund.operators import cleaning, lookups, profiling, rankings, reports, rollups
from classfund.plans import jobs

from .conftest import assert_same_result, data_root

CASES = [
    (jobs.find_by_status, lookups.FIND_BY_STATUS_SQL),
    (jobs.find_by_school, lookups.FIND_BY_SCHOOL_SQL),
    (jobs.find_by_donor, lookups.FIND_BY_DONOR_SQL),
    (jobs.find_by_teacher, lookups.FIND_BY_TEACHER_SQL),
    (jobs.project_details, lookups.PROJECT_DETAILS_SQL),
    (jobs.find_by_need, lookups.FIND_BY_NEED_SQL),
    (jobs.find_by_shortfall, lookups.FIND_BY_SHORTFALL_SQL),
    (jobs.preview_projects, lookups.PREVIEW_PROJECTS_SQL),
    (jobs.project_funding_status, rollups.PROJECT_FUNDING_STATUS_SQL),
    (jobs.school_funding_summary, rollups.SCHOOL_FUNDING_SUMMARY_SQL),
    (jobs.state_funding_summary, rollups.STATE_FUNDING_SUMMARY_SQL),
    (jobs.teacher_funding_summary, rollups.TEACHER_FUNDING_SUMMARY_SQL),
    (jobs.school_repeat_donors, rollups.SCHOOL_REPEAT_DONORS_SQL),
    (jobs.donor_retention_by_year, rollups.DONOR_RETENTION_BY_YEAR_SQL),
    (jobs.state_funding_trend, rollups.STATE_FUNDING_TREND_SQL),
    (jobs.donor_giving_summary, rollups.DONOR_GIVING_SUMMARY_SQL),
    (jobs.category_funding_rates, rollups.CATEGORY_FUNDING_RATES_SQL),
    (jobs.funding_rate_by_experience, rollups.FUNDING_RATE_BY_EXPERIENCE_SQL),
    (jobs.monthly_donations, rollups.MONTHLY_DONATIONS_SQL),
    (jobs.donations_by_year, rollups.DONATIONS_BY_YEAR_SQL),
    (jobs.donations_by_complete_year, rollups.DONATIONS_BY_COMPLETE_YEAR_SQL),
    (jobs.top_requested_items, rankings.TOP_REQUESTED_ITEMS_SQL),
    (jobs.top_vendors, rankings.TOP_VENDORS_SQL),
    (jobs.resource_cost_by_year, rankings.RESOURCE_COST_BY_YEAR_SQL),
    (jobs.project_cost_vs_resources, rankings.PROJECT_COST_VS_RESOURCES_SQL),
    (jobs.top_donors, rankings.TOP_DONORS_SQL),
    (jobs.top_projects_by_donation_count, rankings.TOP_PROJECTS_BY_DONATION_COUNT_SQL),
    (jobs.top_projects_by_amount, rankings.TOP_PROJECTS_BY_AMOUNT_SQL),
    (jobs.donor_city_share, rankings.DONOR_CITY_SHARE_SQL),
    (jobs.table_shapes, profiling.TABLE_SHAPES_SQL),
    (jobs.profile_columns, profiling.PROFILE_COLUMNS_SQL),
    (jobs.value_counts, profiling.VALUE_COUNTS_SQL),
    (jobs.repeated_rows_report, profiling.REPEATED_ROWS_REPORT_SQL),
    (jobs.teacher_first_posts_by_day, profiling.TEACHER_FIRST_POSTS_BY_DAY_SQL),
    (jobs.teacher_first_posts_by_year, profiling.TEACHER_FIRST_POSTS_BY_YEAR_SQL),
    (jobs.teacher_dates_out_of_range, profiling.TEACHER_DATES_OUT_OF_RANGE_SQL),
    (jobs.schools_missing_lunch, profiling.SCHOOLS_MISSING_LUNCH_SQL),
    (jobs.states_missing_lunch, profiling.STATES_MISSING_LUNCH_SQL),
    (jobs.lunch_distribution_by_state, profiling.LUNCH_DISTRIBUTION_BY_STATE_SQL),
    (jobs.status_variants, profiling.STATUS_VARIANTS_SQL),
    (jobs.fill_teacher_nulls, cleaning.FILL_TEACHER_NULLS_SQL),
    (jobs.fill_resource_text_nulls, cleaning.FILL_RESOURCE_TEXT_NULLS_SQL),
    (jobs.mask_resource_rows, cleaning.MASK_RESOURCE_ROWS_SQL),
    (jobs.impute_lunch_by_county, cleaning.IMPUTE_LUNCH_BY_COUNTY_SQL),
    (jobs.impute_lunch_by_place, cleaning.IMPUTE_LUNCH_BY_PLACE_SQL),
    (jobs.funding_time_curve, rollups.FUNDING_TIME_CURVE_SQL),
    (jobs.orphan_donations, cleaning.ORPHAN_DONATIONS_SQL),
    (jobs.projects_missing_refs, cleaning.PROJECTS_MISSING_REFS_SQL),
]


@pytest.mark.parametrize("data_set", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_report_matches_sql(spark, job, sql, data_set):
    root = data_root(data_set)
    assert_same_result(job(spark, root), root, sql)


@pytest.mark.parametrize("data_set", ["sf0.01", "odd"])
def test_display_output(spark, data_set):
    root = data_root(data_set)
    assert_same_result(jobs.project_labels(spark, root), root, reports.PROJECT_LABELS_SQL)
    assert_same_result(jobs.project_report_lines(spark, root), root, reports.PROJECT_REPORT_LINES_SQL)


def test_report_lines_of_unknown_project_are_empty(spark):
    assert jobs.project_report_lines(spark, data_root("sf0.01"), "no-such-project").count() == 0


@pytest.mark.parametrize("data_set", ["sf0.01", "odd"])
def test_status_json_round_trip(spark, data_set, tmp_path):
    root = data_root(data_set)
    out = jobs.export_status_json(spark, root, folder=str(tmp_path / "json"))
    assert_same_result(out, root, reports.EXPORT_STATUS_JSON_SQL)
    lines = [r.json for r in out.collect()]
    assert all("\n" not in line and line.startswith('{"project_id":') for line in lines)
