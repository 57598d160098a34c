"""Project lookups behind the public API: by status, school, donor, teacher,
id, and the two need rankings of a state.

Each lookup filters before it de-duplicates, so only matching rows reach the
shuffle, and restricts donations to the chosen projects with a semi-join
before aggregating them. Filters on plain columns reach the Parquet scan.

The ``*_SQL`` constants state, in DuckDB SQL over views named after the
tables, what each lookup returns with its default arguments; the tests
compare the Spark result with them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..tables import Tables, one_per
from .common import donation_totals, ranked_top

DEFAULT_STATUS = "Live"
DEFAULT_SCHOOL = "c9ed992411bbb661458951d29aec5f6c"
DEFAULT_DONOR = "5b269b13618dace34d17ba501a3df42b"
DEFAULT_TEACHER = "e9fb109b840134ffad9ee111d87754b7"
DEFAULT_PROJECT = "0f95128795847418667b4563d1d9af8b"
DEFAULT_STATE = "Texas"

ID_AND_TITLE = ["project_id", "project_title"]


def _first(df: DataFrame, limit: int | None, key: str = "project_id") -> DataFrame:
    """Optionally keep the first ``limit`` rows by key, as an interactive page shows them."""
    return df if limit is None else df.orderBy(key).limit(limit)


def find_by_status(t: Tables, status: str = DEFAULT_STATUS, limit: int | None = None) -> DataFrame:
    """Id and title of every project whose status equals ``status`` exactly."""
    hits = t.projects.where(F.col("project_current_status") == F.lit(status)).select(*ID_AND_TITLE)
    return _first(one_per(hits, "project_id"), limit)


FIND_BY_STATUS_SQL = """
SELECT DISTINCT project_id, project_title FROM projects
WHERE project_current_status = 'Live'
"""


def find_by_school(t: Tables, school_id: str = DEFAULT_SCHOOL, limit: int | None = None) -> DataFrame:
    """Id and title of every project of one school, whatever its status."""
    hits = t.projects.where(F.col("school_id") == F.lit(school_id)).select(*ID_AND_TITLE)
    return _first(one_per(hits, "project_id"), limit)


FIND_BY_SCHOOL_SQL = """
SELECT DISTINCT project_id, project_title FROM projects
WHERE school_id = 'c9ed992411bbb661458951d29aec5f6c'
"""


def find_by_donor(t: Tables, donor_id: str = DEFAULT_DONOR, limit: int | None = None) -> DataFrame:
    """Id and title of every project the donor gave to, each project once."""
    gifts = t.donations.where(F.col("donor_id") == F.lit(donor_id)).select("project_id")
    hits = t.projects.select(*ID_AND_TITLE).join(gifts, "project_id", "left_semi")
    return _first(one_per(hits, "project_id"), limit)


FIND_BY_DONOR_SQL = """
SELECT DISTINCT p.project_id, p.project_title FROM projects p
WHERE p.project_id IN (SELECT project_id FROM donations
                       WHERE donor_id = '5b269b13618dace34d17ba501a3df42b')
"""


def find_by_teacher(t: Tables, teacher_id: str = DEFAULT_TEACHER, include_unfunded: bool = False,
                    limit: int | None = None) -> DataFrame:
    """Per project of the teacher: title, cost, expiration date and total donated.

    Projects without donations are hidden, as the lookup API answers only
    about donated-to projects, unless ``include_unfunded`` is set (their
    total is then null).
    """
    projects = one_per(
        t.projects.where(F.col("teacher_id") == F.lit(teacher_id)).select(
            "project_id", "project_title", "project_cost", "project_expiration_date"),
        "project_id")
    totals = donation_totals(t.donations, only_projects=projects.select("project_id"))
    out = projects.join(totals, "project_id", "left" if include_unfunded else "inner")
    return _first(out.select("project_id", "project_title", "project_cost",
                             "project_expiration_date", "total_donated"), limit)


FIND_BY_TEACHER_SQL = """
WITH p AS (SELECT DISTINCT project_id, project_title, project_cost, project_expiration_date
           FROM projects WHERE teacher_id = 'e9fb109b840134ffad9ee111d87754b7'),
     d AS (SELECT DISTINCT donation_id, project_id, donation_amount FROM donations)
SELECT p.project_id, p.project_title, p.project_cost, p.project_expiration_date,
       CAST(sum(d.donation_amount) AS DECIMAL(28,2)) AS total_donated
FROM p JOIN d ON d.project_id = p.project_id
GROUP BY ALL
"""

DETAIL_COLUMNS = [
    "project_id", "project_title", "school_id", "teacher_id", "project_type",
    "project_need_statement", "project_subject_category_tree", "project_subject_subcategory_tree",
    "project_grade_level_category", "project_resource_category", "project_cost",
    "project_posted_date", "project_expiration_date", "project_fully_funded_date",
    "project_current_status",
]


def project_details(t: Tables, project_id: str = DEFAULT_PROJECT, include_unfunded: bool = False) -> DataFrame:
    """One project's descriptive fields, dates, status and total donated.

    No row for an unknown id, and none for a project without donations
    unless ``include_unfunded`` is set.
    """
    project = one_per(t.projects.where(F.col("project_id") == F.lit(project_id)).select(*DETAIL_COLUMNS),
                      "project_id")
    totals = donation_totals(t.donations.where(F.col("project_id") == F.lit(project_id)))
    return project.join(totals.select("project_id", "total_donated"), "project_id",
                        "left" if include_unfunded else "inner")


PROJECT_DETAILS_SQL = """
WITH p AS (SELECT DISTINCT project_id, project_title, school_id, teacher_id, project_type,
                  project_need_statement, project_subject_category_tree,
                  project_subject_subcategory_tree, project_grade_level_category,
                  project_resource_category, project_cost, project_posted_date,
                  project_expiration_date, project_fully_funded_date, project_current_status
           FROM projects WHERE project_id = '0f95128795847418667b4563d1d9af8b'),
     d AS (SELECT DISTINCT donation_id, project_id, donation_amount FROM donations
           WHERE project_id = '0f95128795847418667b4563d1d9af8b')
SELECT p.*, CAST(sum(d.donation_amount) AS DECIMAL(28,2)) AS total_donated
FROM p JOIN d USING (project_id)
GROUP BY ALL
"""


def _live_projects_of_state(t: Tables, state: str) -> DataFrame:
    schools = one_per(
        t.schools.where(F.col("school_state") == F.lit(state)).select("school_id", "school_state", "school_name"),
        "school_id")
    projects = one_per(
        t.projects.where(F.col("project_current_status") == F.lit("Live"))
        .select("project_id", "school_id", "project_cost"),
        "project_id")
    return projects.join(schools, "school_id")


def find_by_need(t: Tables, state: str = DEFAULT_STATE, limit: int = 10) -> DataFrame:
    """The need ranking of a state's Live projects that have donations.

    The need score counts the cost once per gift: ``gap = gifts * cost -
    donated``, the figure the lookup API has always reported (cost summed over
    the joined gift rows), kept so rankings stay comparable over time;
    :func:`find_by_shortfall` ranks by the money actually missing.
    """
    candidates = _live_projects_of_state(t, state)
    totals = donation_totals(t.donations, only_projects=candidates.select("project_id"))
    scored = (
        candidates.join(totals, "project_id")
        .withColumn("summed_cost", (F.col("gifts").cast("decimal(20,0)") * F.col("project_cost"))
                    .cast("decimal(38,2)"))
        .withColumn("gap", (F.col("summed_cost") - F.col("total_donated")).cast("decimal(38,2)"))
    )
    return ranked_top(scored, [F.col("gap").desc_nulls_last(), F.col("project_id")], limit).select(
        "rank", "school_id", "school_state", "school_name", "project_id", "project_cost", "gifts",
        "summed_cost", "total_donated", "gap")


FIND_BY_NEED_SQL = """
WITH s AS (SELECT DISTINCT school_id, school_state, school_name FROM schools WHERE school_state = 'Texas'),
     p AS (SELECT DISTINCT project_id, school_id, project_cost FROM projects
           WHERE project_current_status = 'Live'),
     d AS (SELECT DISTINCT donation_id, project_id, donation_amount FROM donations),
     t AS (SELECT project_id, count(*) AS gifts, sum(donation_amount) AS total_donated
           FROM d GROUP BY project_id),
     c AS (SELECT s.school_id, s.school_state, s.school_name, p.project_id, p.project_cost,
                  t.gifts, CAST(t.gifts * p.project_cost AS DECIMAL(38,2)) AS summed_cost,
                  CAST(t.total_donated AS DECIMAL(28,2)) AS total_donated
           FROM p JOIN s USING (school_id) JOIN t USING (project_id))
SELECT CAST(row_number() OVER (ORDER BY summed_cost - total_donated DESC NULLS LAST, project_id) AS INTEGER) AS rank,
       school_id, school_state, school_name, project_id, project_cost, gifts, summed_cost, total_donated,
       CAST(summed_cost - total_donated AS DECIMAL(38,2)) AS gap
FROM c ORDER BY rank LIMIT 10
"""


def find_by_shortfall(t: Tables, state: str = DEFAULT_STATE, limit: int = 10) -> DataFrame:
    """A state's Live projects, funded or not, ranked by money still missing."""
    candidates = _live_projects_of_state(t, state)
    totals = donation_totals(t.donations, only_projects=candidates.select("project_id"))
    scored = (
        candidates.join(totals, "project_id", "left")
        .withColumn("total_donated", F.coalesce("total_donated", F.lit(0).cast("decimal(28,2)")))
        .withColumn("missing", (F.col("project_cost") - F.col("total_donated")).cast("decimal(29,2)"))
    )
    return ranked_top(scored, [F.col("missing").desc_nulls_last(), F.col("project_id")], limit).select(
        "rank", "project_id", "school_id", "school_name", "project_cost", "total_donated", "missing")


FIND_BY_SHORTFALL_SQL = """
WITH s AS (SELECT DISTINCT school_id, school_name FROM schools WHERE school_state = 'Texas'),
     p AS (SELECT DISTINCT project_id, school_id, project_cost FROM projects
           WHERE project_current_status = 'Live'),
     d AS (SELECT DISTINCT donation_id, project_id, donation_amount FROM donations),
     t AS (SELECT project_id, sum(donation_amount) AS total_donated FROM d GROUP BY project_id),
     c AS (SELECT p.project_id, s.school_id, s.school_name, p.project_cost,
                  CAST(coalesce(t.total_donated, 0) AS DECIMAL(28,2)) AS total_donated
           FROM p JOIN s USING (school_id) LEFT JOIN t USING (project_id))
SELECT CAST(row_number() OVER (ORDER BY project_cost - total_donated DESC NULLS LAST, project_id) AS INTEGER) AS rank,
       project_id, school_id, school_name, project_cost, total_donated,
       CAST(project_cost - total_donated AS DECIMAL(29,2)) AS missing
FROM c ORDER BY rank LIMIT 10
"""


def preview_projects(t: Tables, limit: int = 3) -> DataFrame:
    """Id and title of the first ``limit`` distinct projects by id: a smoke check.

    Spark keeps only the ``limit`` smallest ids of each task while it looks for them; the titles are then
    read for those alone.
    """
    first = t.projects.select("project_id").distinct().orderBy("project_id").limit(limit)
    return one_per(t.projects.select(*ID_AND_TITLE).join(first, "project_id", "left_semi"), "project_id").orderBy("project_id")


PREVIEW_PROJECTS_SQL = """
SELECT DISTINCT project_id, project_title FROM projects ORDER BY project_id LIMIT 3
"""
