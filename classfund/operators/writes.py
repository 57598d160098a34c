"""The three writes of the lookup API, in batch: new projects and new
donations from raw requests, and teacher prefix changes; plus the validated
donations table.

Requests are validated with built-in expressions; accepted rows are
appended in the table's schema, rejected ones are set aside with a reason.
Generated ids are derived from the request id, so a rerun after a stop
regenerates the same ids and the append skips what is already there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.validation import validate_donation_requests, validate_project_requests
from ..schemas import DONATIONS, PROJECTS, TEACHERS
from ..sources.sinks import append_new, write_parts, write_snapshot
from ..tables import one_per

# Raw request field -> projects column, copied exactly.
PROJECT_TEXT_FIELDS = {
    "school_id": "school_id",
    "teacher_id": "teacher_id",
    "proj_type": "project_type",
    "proj_title": "project_title",
    "proj_essay": "project_essay",
    "proj_short_description": "project_short_description",
    "proj_need_stat": "project_need_statement",
    "proj_category": "project_subject_category_tree",
    "proj_sub_categ": "project_subject_subcategory_tree",
    "proj_grade_level": "project_grade_level_category",
    "proj_resource": "project_resource_category",
}


def project_rows(validated: DataFrame) -> DataFrame:
    """Accepted project requests as request_id plus the projects columns."""
    fields = {
        "project_id": F.col("project_id"),
        **{target: F.col(source) for source, target in PROJECT_TEXT_FIELDS.items()},
        "teacher_project_posted_sequence": F.lit(None).cast("int"),
        "project_cost": F.col("project_cost"),
        "project_posted_date": F.to_date("requested_at"),
        "project_expiration_date": F.col("project_expiration_date"),
        "project_current_status": F.lit("Live"),
        "project_fully_funded_date": F.lit(None).cast("date"),
    }
    accepted = validated.where(F.col("reason").isNull())
    return accepted.select(
        "request_id", *[fields[f.name].cast(f.dataType).alias(f.name) for f in PROJECTS.fields])


def donation_rows(validated: DataFrame) -> DataFrame:
    """Accepted donation requests as request_id plus the donations columns."""
    fields = {
        "project_id": F.col("project_id"),
        "donation_id": F.col("donation_id"),
        "donor_id": F.col("donor"),
        "donation_included_optional_donation": F.col("donation_included_optional_donation"),
        "donation_amount": F.col("donation_amount"),
        "donor_cart_sequence": F.col("donor_cart_sequence"),
        "donation_received_date": F.col("arrived_at"),
    }
    accepted = validated.where(F.col("reason").isNull())
    typed = {f.name: fields[f.name].cast(f.dataType).alias(f.name) for f in DONATIONS.fields}
    return accepted.select("request_id", typed["donation_id"],
                           *[c for name, c in typed.items() if name != "donation_id"])


def rejected_rows(validated: DataFrame, raw_columns: list[str]) -> DataFrame:
    return validated.where(F.col("reason").isNotNull()).select(*raw_columns, "reason")


def apply_project_requests(spark: SparkSession, requests: DataFrame, projects_table: str,
                           rejects_folder: str) -> DataFrame:
    """Validate new-project requests, append accepted ones as Live projects, set the rest aside.

    Returns the accepted rows (request_id plus the projects columns).
    """
    validated = validate_project_requests(requests).persist()
    try:
        append_new(spark, project_rows(validated), projects_table, "project_id", PROJECTS)
        append_new(spark, rejected_rows(validated, requests.columns), rejects_folder, "request_id")
    finally:
        validated.unpersist()
    return project_rows(validate_project_requests(requests))


def apply_donation_requests(spark: SparkSession, requests: DataFrame, donations_table: str,
                            rejects_folder: str) -> DataFrame:
    """Validate new-donation requests, append accepted ones as donations, set the rest aside.

    Returns the accepted rows (request_id plus the donations columns).
    """
    validated = validate_donation_requests(requests).persist()
    try:
        append_new(spark, donation_rows(validated), donations_table, "donation_id", DONATIONS)
        append_new(spark, rejected_rows(validated, requests.columns), rejects_folder, "request_id")
    finally:
        validated.unpersist()
    return donation_rows(validate_donation_requests(requests))


def latest_prefix_requests(requests: DataFrame) -> DataFrame:
    """Per teacher id, the prefix of its latest request (time, then request id).

    Requests with a null or empty prefix are ignored. ``max_by`` combines
    map-side, so a teacher with a flood of requests stays cheap.
    """
    order = F.struct("requested_at", "request_id")
    return (
        requests.where(F.col("prefix").isNotNull() & (F.col("prefix") != F.lit("")))
        .groupBy("teacher_id")
        .agg(F.max_by("prefix", order).alias("new_prefix"), F.max(order).alias("latest"))
    )


def merge_prefixes(teachers: DataFrame, latest: DataFrame) -> DataFrame:
    """Teachers (one row per id) with the winning requested prefix applied; exact id match."""
    base = one_per(teachers, "teacher_id")
    return base.join(latest.select("teacher_id", "new_prefix"), "teacher_id", "left").select(
        "teacher_id",
        F.coalesce("new_prefix", "teacher_prefix").alias("teacher_prefix"),
        "teacher_first_project_posted_date",
    )


def apply_prefix_changes(teachers: DataFrame, requests: DataFrame, snapshot_folder: str) -> None:
    """Write a new teachers snapshot with the latest prefix request per teacher applied.

    The snapshot goes to a new folder, never the one being read; the same
    inputs always give the same snapshot.
    """
    write_snapshot(merge_prefixes(teachers, latest_prefix_requests(requests)).select(
        *[F.col(f.name).cast(f.dataType) for f in TEACHERS.fields]), snapshot_folder)


KNOWN_FLAG = "known_project"


def clean_donations(donations: DataFrame, projects: DataFrame, folder: str) -> tuple[DataFrame, DataFrame]:
    """Write the validated donations table: one row per donation id, known projects only.

    Donations whose project id matches no project are set aside. Both come
    from one pass, written partitioned by whether the project is known;
    returns the clean and the set-aside rows, read back.
    """
    distinct = one_per(donations, "donation_id")
    known = projects.select("project_id").distinct().withColumn(KNOWN_FLAG, F.lit(True))
    flagged = distinct.join(known, "project_id", "left").select(
        *DONATIONS.fieldNames(), F.coalesce(KNOWN_FLAG, F.lit(False)).alias(KNOWN_FLAG))
    return write_parts(flagged, KNOWN_FLAG, folder, True, False)


# What the writes produce with the default arguments, in DuckDB SQL over
# views named after the tables. Ids are md5 of namespace, a unit separator
# and the request id.
ACCEPTED_DONATION_REQUESTS_SQL = """
WITH r AS (
  SELECT *,
         regexp_full_match(trim(amount), '[0-9]+(\\.[0-9]{1,2})?')
           AND TRY_CAST(trim(amount) AS DECIMAL(18,2)) IS NOT NULL AS amount_ok,
         donor_opt IS NULL OR trim(donor_opt) = ''
           OR lower(trim(donor_opt)) IN ('true', 'yes', '1', 'false', 'no', '0') AS flag_ok,
         cart_seq IS NULL OR (regexp_full_match(cart_seq, '[0-9]+')
           AND TRY_CAST(cart_seq AS INTEGER) IS NOT NULL) AS cart_ok
  FROM donation_requests)
SELECT request_id, md5('donations' || chr(31) || CAST(request_id AS VARCHAR)) AS donation_id,
       project_id, donor AS donor_id,
       CASE WHEN lower(trim(donor_opt)) IN ('true', 'yes', '1') THEN true
            WHEN lower(trim(donor_opt)) IN ('false', 'no', '0') THEN false END
         AS donation_included_optional_donation,
       CAST(trim(amount) AS DECIMAL(18,2)) AS donation_amount,
       CAST(cart_seq AS INTEGER) AS donor_cart_sequence,
       arrived_at AS donation_received_date
FROM r WHERE amount_ok AND flag_ok AND cart_ok
"""

ACCEPTED_PROJECT_REQUESTS_SQL = """
WITH r AS (
  SELECT *,
         proj_cost IS NULL OR trim(proj_cost) = ''
           OR (regexp_full_match(trim(proj_cost), '[0-9]+(\\.[0-9]{1,2})?')
               AND TRY_CAST(trim(proj_cost) AS DECIMAL(18,2)) IS NOT NULL) AS cost_ok,
         proj_exp_date IS NULL OR proj_exp_date = ''
           OR (regexp_full_match(proj_exp_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
               AND TRY_CAST(proj_exp_date AS DATE) IS NOT NULL) AS date_ok
  FROM project_requests)
SELECT request_id, md5('projects' || chr(31) || CAST(request_id AS VARCHAR)) AS project_id,
       school_id, teacher_id, CAST(NULL AS INTEGER) AS teacher_project_posted_sequence,
       proj_type AS project_type, proj_title AS project_title, proj_essay AS project_essay,
       proj_short_description AS project_short_description, proj_need_stat AS project_need_statement,
       proj_category AS project_subject_category_tree, proj_sub_categ AS project_subject_subcategory_tree,
       proj_grade_level AS project_grade_level_category, proj_resource AS project_resource_category,
       CASE WHEN trim(proj_cost) <> '' THEN CAST(trim(proj_cost) AS DECIMAL(18,2)) END AS project_cost,
       CAST(requested_at AS DATE) AS project_posted_date,
       CASE WHEN proj_exp_date <> '' THEN CAST(proj_exp_date AS DATE) END AS project_expiration_date,
       'Live' AS project_current_status, CAST(NULL AS DATE) AS project_fully_funded_date
FROM r WHERE cost_ok AND date_ok
"""

PREFIX_CHANGES_SQL = """
WITH t AS (SELECT DISTINCT teacher_id, teacher_prefix, teacher_first_project_posted_date FROM teachers),
     r AS (SELECT teacher_id, prefix,
                  row_number() OVER (PARTITION BY teacher_id ORDER BY requested_at DESC, request_id DESC) AS n
           FROM prefix_requests WHERE prefix IS NOT NULL AND prefix <> '')
SELECT t.teacher_id, coalesce(r.prefix, t.teacher_prefix) AS teacher_prefix, t.teacher_first_project_posted_date
FROM t LEFT JOIN r ON r.teacher_id = t.teacher_id AND r.n = 1
"""

CLEAN_DONATIONS_SQL = """
SELECT DISTINCT * FROM donations d
WHERE EXISTS (SELECT 1 FROM projects p WHERE p.project_id = d.project_id)
"""
