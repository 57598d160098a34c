"""Named jobs: each reads the tables under a root folder and returns the
lazy result of one report, lookup, write or model.

Every job takes ``(spark, root)`` first, then its own parameters with the
documented defaults. Nothing runs until the caller acts on the
returned DataFrame, except where a job must write (snapshots, appends,
stream checkpoints, saved models); those write under the session's shared
checkpoint folder and return what they wrote, read back.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from ..functions.validation import validate_donation_requests, validate_project_requests
from ..operators import (approximate, cleaning, clustering, features, funding, live_funding, lookups, profiling,
                         project_status, rankings, recommendations, reports, rollups, search, similar_projects, writes)
from ..session import fresh_dir
from ..sources import exports, files, merges, warehouse
from ..sources.sinks import write_snapshot
from ..streaming import funded, repeats
from ..streaming import requests as streams
from ..tables import load_tables, read_table


# Lookups -------------------------------------------------------------------
# ``limit`` gives the first rows by project id (an interactive page, e.g.
# 100); by default every match is returned.

def find_by_status(spark: SparkSession, root: str, status: str = lookups.DEFAULT_STATUS,
                   limit: int | None = None) -> DataFrame:
    return lookups.find_by_status(load_tables(spark, root), status, limit)


def find_by_school(spark: SparkSession, root: str, school_id: str = lookups.DEFAULT_SCHOOL,
                   limit: int | None = None) -> DataFrame:
    return lookups.find_by_school(load_tables(spark, root), school_id, limit)


def find_by_donor(spark: SparkSession, root: str, donor_id: str = lookups.DEFAULT_DONOR,
                  limit: int | None = None) -> DataFrame:
    return lookups.find_by_donor(load_tables(spark, root), donor_id, limit)


def find_by_teacher(spark: SparkSession, root: str, teacher_id: str = lookups.DEFAULT_TEACHER,
                    limit: int | None = None) -> DataFrame:
    return lookups.find_by_teacher(load_tables(spark, root), teacher_id, limit=limit)


def project_details(spark: SparkSession, root: str, project_id: str = lookups.DEFAULT_PROJECT) -> DataFrame:
    return lookups.project_details(load_tables(spark, root), project_id)


def find_by_need(spark: SparkSession, root: str, state: str = lookups.DEFAULT_STATE, limit: int = 10) -> DataFrame:
    return lookups.find_by_need(load_tables(spark, root), state, limit)


def find_by_shortfall(spark: SparkSession, root: str, state: str = lookups.DEFAULT_STATE,
                      limit: int = 10) -> DataFrame:
    return lookups.find_by_shortfall(load_tables(spark, root), state, limit)


def preview_projects(spark: SparkSession, root: str, limit: int = 3) -> DataFrame:
    return lookups.preview_projects(load_tables(spark, root), limit)


# Roll-ups ------------------------------------------------------------------

def project_funding_status(spark: SparkSession, root: str) -> DataFrame:
    return rollups.project_funding_status(load_tables(spark, root))


def school_funding_summary(spark: SparkSession, root: str) -> DataFrame:
    return rollups.school_funding_summary(load_tables(spark, root))


def state_funding_summary(spark: SparkSession, root: str) -> DataFrame:
    return rollups.state_funding_summary(load_tables(spark, root))


def school_repeat_donors(spark: SparkSession, root: str) -> DataFrame:
    return rollups.school_repeat_donors(load_tables(spark, root))


def donor_retention_by_year(spark: SparkSession, root: str) -> DataFrame:
    return rollups.donor_retention_by_year(load_tables(spark, root))


def state_funding_trend(spark: SparkSession, root: str) -> DataFrame:
    return rollups.state_funding_trend(load_tables(spark, root))


def teacher_funding_summary(spark: SparkSession, root: str) -> DataFrame:
    return rollups.teacher_funding_summary(load_tables(spark, root))


def donor_giving_summary(spark: SparkSession, root: str) -> DataFrame:
    return rollups.donor_giving_summary(load_tables(spark, root))


def category_funding_rates(spark: SparkSession, root: str) -> DataFrame:
    return rollups.category_funding_rates(load_tables(spark, root))


def funding_rate_by_experience(spark: SparkSession, root: str) -> DataFrame:
    return rollups.funding_rate_by_experience(load_tables(spark, root))


def monthly_donations(spark: SparkSession, root: str) -> DataFrame:
    return rollups.monthly_donations(load_tables(spark, root))


def donations_by_year(spark: SparkSession, root: str) -> DataFrame:
    return rollups.donations_by_year(load_tables(spark, root))


def funding_time_curve(spark: SparkSession, root: str, as_of: dt.date = dt.date(2018, 5, 31)) -> DataFrame:
    return rollups.funding_time_curve(load_tables(spark, root), as_of)


def donations_by_complete_year(spark: SparkSession, root: str, cutoff: dt.date = dt.date(2018, 5, 31)) -> DataFrame:
    return rollups.donations_by_complete_year(load_tables(spark, root), cutoff)


# Rankings ------------------------------------------------------------------

def top_requested_items(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    return rankings.top_requested_items(load_tables(spark, root), k)


def top_vendors(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    return rankings.top_vendors(load_tables(spark, root), k)


def resource_cost_by_year(spark: SparkSession, root: str) -> DataFrame:
    return rankings.resource_cost_by_year(load_tables(spark, root))


def project_cost_vs_resources(spark: SparkSession, root: str) -> DataFrame:
    return rankings.project_cost_vs_resources(load_tables(spark, root))


def top_donors(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    return rankings.top_donors(load_tables(spark, root), k)


def top_projects_by_donation_count(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    return rankings.top_projects_by_donation_count(load_tables(spark, root), k)


def top_projects_by_amount(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    return rankings.top_projects_by_amount(load_tables(spark, root), k)


def donor_city_share(spark: SparkSession, root: str) -> DataFrame:
    return rankings.donor_city_share(load_tables(spark, root))


# Profiling -----------------------------------------------------------------

def table_shapes(spark: SparkSession, root: str) -> DataFrame:
    return profiling.table_shapes(load_tables(spark, root))


def profile_columns(spark: SparkSession, root: str) -> DataFrame:
    return profiling.profile_columns(load_tables(spark, root))


def value_counts(spark: SparkSession, root: str) -> DataFrame:
    return profiling.value_counts(load_tables(spark, root))


def repeated_rows_report(spark: SparkSession, root: str) -> DataFrame:
    return profiling.repeated_rows_report(load_tables(spark, root))


def teacher_first_posts_by_day(spark: SparkSession, root: str) -> DataFrame:
    return profiling.teacher_first_posts_by_day(load_tables(spark, root))


def teacher_first_posts_by_year(spark: SparkSession, root: str) -> DataFrame:
    return profiling.teacher_first_posts_by_year(load_tables(spark, root))


def teacher_dates_out_of_range(spark: SparkSession, root: str) -> DataFrame:
    return profiling.teacher_dates_out_of_range(load_tables(spark, root))


def schools_missing_lunch(spark: SparkSession, root: str) -> DataFrame:
    return profiling.schools_missing_lunch(load_tables(spark, root))


def states_missing_lunch(spark: SparkSession, root: str) -> DataFrame:
    return profiling.states_missing_lunch(load_tables(spark, root))


def lunch_distribution_by_state(spark: SparkSession, root: str) -> DataFrame:
    return profiling.lunch_distribution_by_state(load_tables(spark, root))


def status_variants(spark: SparkSession, root: str) -> DataFrame:
    return profiling.status_variants(load_tables(spark, root))


# Cleaning ------------------------------------------------------------------

def fill_teacher_nulls(spark: SparkSession, root: str) -> DataFrame:
    return cleaning.fill_teacher_nulls(load_tables(spark, root))


def fill_resource_text_nulls(spark: SparkSession, root: str) -> DataFrame:
    return cleaning.fill_resource_text_nulls(load_tables(spark, root))


def mask_resource_rows(spark: SparkSession, root: str) -> DataFrame:
    return cleaning.mask_resource_rows(load_tables(spark, root))


def impute_lunch_by_county(spark: SparkSession, root: str) -> DataFrame:
    return cleaning.impute_lunch_by_county(load_tables(spark, root))


def impute_lunch_by_place(spark: SparkSession, root: str) -> DataFrame:
    return cleaning.impute_lunch_by_place(load_tables(spark, root))


def orphan_donations(spark: SparkSession, root: str) -> DataFrame:
    return cleaning.orphan_donations(load_tables(spark, root))


def projects_missing_refs(spark: SparkSession, root: str) -> DataFrame:
    return cleaning.projects_missing_refs(load_tables(spark, root))


def donations_before_posting(spark: SparkSession, root: str) -> DataFrame:
    return cleaning.donations_before_posting(load_tables(spark, root))


# Connectors ----------------------------------------------------------------

def sql_over_views(spark: SparkSession, root: str, status: str = lookups.DEFAULT_STATUS) -> DataFrame:
    """The status lookup written in SQL over the tables, with the status as a bound parameter."""
    return files.sql_over_tables(load_tables(spark, root), files.STATUS_LOOKUP, {"status": status})


def scan_table(spark: SparkSession, root: str, name: str = "projects", folder: str | None = None) -> DataFrame:
    """Publish the six tables in Spark's catalog, written to the new folder ``folder``, and read one by its name."""
    t = load_tables(spark, root)
    warehouse.catalog_name(t, name)  # a wrong name fails before anything is written
    warehouse.publish_tables(t, folder or fresh_dir(spark, "warehouse"))
    return warehouse.published_table(t, name)


def scan_csv_typed(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Round trip of the CSV connector: the typed schools export written as CSV, read back typed."""
    typed = ingest_school_export(spark, root)
    folder = folder or fresh_dir(spark, "schools-csv")
    files.write_csv(typed, folder)
    return files.scan_csv_typed(spark, folder, typed.schema, multi_line=True)


# Approximate statistics ----------------------------------------------------

def approx_distinct_donors_by_state(spark: SparkSession, root: str) -> DataFrame:
    return approximate.approx_distinct_donors_by_state(load_tables(spark, root))


def approx_donation_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return approximate.approx_donation_quantiles(load_tables(spark, root))


def approx_profile_distinct(spark: SparkSession, root: str) -> DataFrame:
    return approximate.approx_profile_distinct(load_tables(spark, root))


def frequent_values(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    return approximate.frequent_values(load_tables(spark, root), k)


def donation_delay_by_state(spark: SparkSession, root: str) -> DataFrame:
    return approximate.donation_delay_by_state(load_tables(spark, root))


def vendor_price_spread(spark: SparkSession, root: str) -> DataFrame:
    return approximate.vendor_price_spread(load_tables(spark, root))


def resource_price_outliers(spark: SparkSession, root: str, factor: float = 10.0) -> DataFrame:
    return approximate.resource_price_outliers(load_tables(spark, root), factor)


# Display output ------------------------------------------------------------

def project_labels(spark: SparkSession, root: str) -> DataFrame:
    return reports.project_labels(load_tables(spark, root))


def project_report_lines(spark: SparkSession, root: str, project_id: str = lookups.DEFAULT_PROJECT) -> DataFrame:
    return reports.project_report_lines(load_tables(spark, root), project_id)


def export_status_json(spark: SparkSession, root: str, status: str = lookups.DEFAULT_STATUS,
                       folder: str | None = None) -> DataFrame:
    """Writes to ``folder`` (default: a new folder under the shared work root)."""
    return reports.export_status_json(spark, load_tables(spark, root), folder or fresh_dir(spark, "status-json"),
                                      status)


# Writes --------------------------------------------------------------------
# Each write targets folders given by the caller; by default a new folder
# under the shared work root, so the source tables are only ever read.

def apply_project_requests(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Validate project requests, append accepted ones under ``out``/projects; returns them."""
    out = out or fresh_dir(spark, "project-requests")
    return writes.apply_project_requests(spark, read_table(spark, root, "project_requests"),
                                         f"{out}/projects", f"{out}/rejected")


def apply_donation_requests(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Validate donation requests, append accepted ones under ``out``/donations; returns them."""
    out = out or fresh_dir(spark, "donation-requests")
    return writes.apply_donation_requests(spark, read_table(spark, root, "donation_requests"),
                                          f"{out}/donations", f"{out}/rejected")


def apply_prefix_changes(spark: SparkSession, root: str, snapshot: str | None = None) -> DataFrame:
    """Write a new teachers snapshot with the prefix requests applied; returns it read back."""
    snapshot = snapshot or fresh_dir(spark, "teachers-snapshot")
    t = load_tables(spark, root)
    writes.apply_prefix_changes(t.teachers, t.prefix_requests, snapshot)
    return spark.read.parquet(snapshot)


def clean_donations(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write the validated donations table (and the set-aside orphans); returns it read back."""
    t = load_tables(spark, root)
    clean, _ = writes.clean_donations(t.donations, t.projects, out or fresh_dir(spark, "clean-donations"))
    return clean


def late_donation_requests(spark: SparkSession, root: str) -> DataFrame:
    return profiling.late_donation_requests(load_tables(spark, root))


# Models --------------------------------------------------------------------

def index_categories(spark: SparkSession, root: str) -> DataFrame:
    return features.index_categories(load_tables(spark, root))


def one_hot_categories(spark: SparkSession, root: str) -> DataFrame:
    return features.one_hot_categories(load_tables(spark, root))


def cluster_projects(spark: SparkSession, root: str, k: int = 4) -> DataFrame:
    return clustering.cluster_projects(load_tables(spark, root), k)


def silhouette_by_grade(spark: SparkSession, root: str) -> DataFrame:
    return clustering.silhouette_by_grade(load_tables(spark, root))


def cluster_projects_one_hot(spark: SparkSession, root: str, k: int = 4) -> DataFrame:
    return clustering.cluster_projects_one_hot(load_tables(spark, root), k)


def select_cluster_count(spark: SparkSession, root: str) -> DataFrame:
    return clustering.select_cluster_count(load_tables(spark, root))


def find_similar(spark: SparkSession, root: str, project_id: str = lookups.DEFAULT_PROJECT,
                 k: int | None = None, clusters: str | None = None) -> DataFrame:
    """Projects like one; ``clusters`` names a folder with the saved result of ``cluster_projects`` to look it up in."""
    saved = spark.read.parquet(clusters) if clusters else None
    return clustering.find_similar(load_tables(spark, root), project_id, k, clusters=saved)


def rank_similar_projects(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    return similar_projects.rank_similar_projects(load_tables(spark, root), k)


def find_similar_saved(spark: SparkSession, root: str, project_id: str = lookups.DEFAULT_PROJECT, k: int = 4,
                       clusters: str | None = None) -> DataFrame:
    """Projects like one, looked up in the clustering saved in folder ``clusters``, or in one saved now."""
    if clusters is None:
        clusters = fresh_dir(spark, "clusters")
        write_snapshot(cluster_projects(spark, root, k), clusters)
    return find_similar(spark, root, project_id, clusters=clusters).select("project_id", "project_title", "cluster")


def funding_training_set(spark: SparkSession, root: str) -> DataFrame:
    return funding.funding_training_set(load_tables(spark, root))


def funding_features(spark: SparkSession, root: str) -> DataFrame:
    return funding.funding_features(load_tables(spark, root))


def train_funding_model(spark: SparkSession, root: str) -> DataFrame:
    """The fitted model's intercept and 13 coefficients."""
    return funding.train_funding_model(load_tables(spark, root)).coefficients(spark)


def predict_percentage(spark: SparkSession, root: str, project_id: str | None = None,
                       model: str | None = None) -> DataFrame:
    """Score every project (or one), with the model saved in folder ``model`` or else one trained now."""
    t = load_tables(spark, root)
    fitted = funding.FundingModel.load(spark, model) if model else funding.train_funding_model(t)
    return funding.predict_percentage(t, fitted, project_id)


def save_and_score_funding_model(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Train, save model and encoding to ``folder``, reload without retraining and score every project."""
    t = load_tables(spark, root)
    folder = folder or fresh_dir(spark, "funding-model")
    funding.train_funding_model(t).save(folder)
    return funding.predict_percentage(t, funding.FundingModel.load(spark, folder))


def score_project_requests(spark: SparkSession, root: str, model: str | None = None) -> DataFrame:
    """Score incoming project requests with the model saved in folder ``model``, or with one saved now."""
    t = load_tables(spark, root)
    if model is None:
        model = fresh_dir(spark, "funding-model")
        funding.train_funding_model(t).save(model)
    accepted = writes.project_rows(validate_project_requests(t.project_requests))
    return funding.score_requests(t, funding.FundingModel.load(spark, model), accepted)


def evaluate_funding_model(spark: SparkSession, root: str, split: dt.date = dt.date(2017, 1, 1)) -> DataFrame:
    return funding.evaluate_funding_model(load_tables(spark, root), split)


def predict_live_funding(spark: SparkSession, root: str, split: dt.date = dt.date(2017, 1, 1)) -> DataFrame:
    return live_funding.predict_live_funding(load_tables(spark, root), split)


# Projects and donors -------------------------------------------------------

def update_project_status(spark: SparkSession, root: str, as_of: dt.date = project_status.DEFAULT_AS_OF,
                          out: str | None = None) -> DataFrame:
    """Close Live projects that are funded or expired, in a new projects snapshot."""
    t = load_tables(spark, root)
    return project_status.update_project_status(t.projects, t.donations, out or fresh_dir(spark, "projects"), as_of)


def search_projects(spark: SparkSession, root: str, words: str = search.DEFAULT_WORDS, k: int = 10,
                    index: str | None = None) -> DataFrame:
    """The projects that match search words best, from the word index saved in folder ``index``, or in one saved now."""
    if index is None:
        index = fresh_dir(spark, "word-index")
        search.save_word_index(load_tables(spark, root), index)
    return search.search_projects(spark, index, words, k)


def recommend_projects(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    return recommendations.recommend_projects(load_tables(spark, root), k)


def evaluate_recommendations(spark: SparkSession, root: str, split: dt.date = dt.date(2018, 1, 1), k: int = 5) -> DataFrame:
    return recommendations.evaluate_recommendations(load_tables(spark, root), split, k)


def stream_funded_projects(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Report each Live project at the streamed donation request that completes its cost."""
    t = load_tables(spark, root)
    source = streams.read_request_stream(spark, root, "donation_requests")
    return funded.stream_funded_projects(spark, source, t.projects, t.donations, folder or fresh_dir(spark, "funded"))


def stream_repeated_donations(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Book first donation requests as they stream in, and return those that repeat an earlier one."""
    folder = folder or fresh_dir(spark, "repeated-donations")
    repeats.stream_repeated_donations(spark, streams.read_request_stream(spark, root, "donation_requests"), folder)
    return repeats.repeated_donations(spark, folder)


# Raw CSV exports -----------------------------------------------------------

def _ingest(spark: SparkSession, root: str, parse, columns: list[str], name: str, out: str | None) -> DataFrame:
    typed, _ = exports.ingest_export(parse(read_table(spark, root, "export_lines")), columns,
                                     out or fresh_dir(spark, name))
    return typed.select("file_name", "line_number", *columns)


def ingest_school_export(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Parse the schools export into typed rows (written with the rejects); returns the typed rows."""
    return _ingest(spark, root, exports.ingest_schools, exports.SCHOOL_COLUMNS, "schools-export", out)


def ingest_donor_export(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    return _ingest(spark, root, exports.ingest_donors, exports.DONOR_COLUMNS, "donors-export", out)


def ingest_teacher_export(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    return _ingest(spark, root, exports.ingest_teachers, exports.TEACHER_COLUMNS, "teachers-export", out)


def export_rejects(spark: SparkSession, root: str) -> DataFrame:
    return exports.export_rejects(read_table(spark, root, "export_lines"))


def export_inferred_schema(spark: SparkSession, root: str) -> DataFrame:
    return exports.inferred_schema(read_table(spark, root, "export_lines"))


def read_export_permissive(spark: SparkSession, root: str) -> DataFrame:
    return exports.read_permissive_schools(read_table(spark, root, "export_lines"))


# Streams -------------------------------------------------------------------
# Each stream job runs its query until it has caught up with the source,
# keeping its checkpoint under ``out``, and returns the resulting table.
# Rerunning with the same ``out`` resumes from the checkpoint.

def stream_donation_requests(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    out = out or fresh_dir(spark, "donation-stream")
    source = streams.read_request_stream(spark, root, "donation_requests")
    streams.stream_donation_requests(spark, source, f"{out}/donations", f"{out}/rejected", f"{out}/checkpoints")
    ids = validate_donation_requests(read_table(spark, root, "donation_requests")).select("request_id", "donation_id")
    return spark.read.parquet(f"{out}/donations").join(ids, "donation_id").select(
        "request_id", "donation_id", "project_id", "donor_id", "donation_included_optional_donation",
        "donation_amount", "donor_cart_sequence", "donation_received_date")


def stream_project_requests(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    out = out or fresh_dir(spark, "project-stream")
    source = streams.read_request_stream(spark, root, "project_requests")
    streams.stream_project_requests(spark, source, f"{out}/projects", f"{out}/rejected", f"{out}/checkpoints")
    ids = validate_project_requests(read_table(spark, root, "project_requests")).select("request_id", "project_id")
    return spark.read.parquet(f"{out}/projects").join(ids, "project_id").select(
        "request_id", "project_id", "school_id", "teacher_id", "project_type", "project_title", "project_essay",
        "project_short_description", "project_need_statement", "project_subject_category_tree",
        "project_subject_subcategory_tree", "project_grade_level_category", "project_resource_category",
        "project_cost", "project_posted_date", "project_expiration_date", "project_current_status")


def stream_project_totals(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    out = out or fresh_dir(spark, "project-totals-stream")
    source = streams.read_request_stream(spark, root, "donation_requests")
    streams.stream_project_totals(spark, source, f"{out}/totals", f"{out}/checkpoint")
    return streams.read_upsert_log(spark, f"{out}/totals", ["project_id"])


def stream_hourly_donations(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    out = out or fresh_dir(spark, "hourly-stream")
    source = streams.read_request_stream(spark, root, "donation_requests")
    streams.stream_hourly_donations(spark, source, f"{out}/hours", f"{out}/checkpoint")
    return streams.read_upsert_log(spark, f"{out}/hours", ["hour_start"])


def stream_prefix_changes(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    out = out or fresh_dir(spark, "prefix-stream")
    source = streams.read_request_stream(spark, root, "prefix_requests")
    streams.stream_prefix_changes(spark, source, f"{out}/latest", f"{out}/checkpoint")
    return streams.teachers_with_streamed_prefixes(spark, read_table(spark, root, "teachers"), f"{out}/latest")


def merge_later_exports(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Merge the later export of schools, donors and teachers into the earlier one; returns each id's change."""
    lines = [read_table(spark, root, name) for name in ("export_lines", "later_export_lines")]
    return merges.merge_exports(*lines, out or fresh_dir(spark, "merged-exports"))
