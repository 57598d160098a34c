"""Display output of the lookups: '<id> - <title>' labels, the ordered
'Label: value' lines of the detail answer, and JSON lines of a lookup.

Formatting is done with built-in string functions on the executors; the
detail lines are produced with one ``posexplode`` of an array, so no row
ever travels to the Spark driver to be formatted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.columns import format_label, money_text, text_or_none
from ..sources.sinks import write_json_lines
from ..tables import Tables, one_per
from .lookups import DEFAULT_PROJECT, DEFAULT_STATUS, find_by_status, project_details


def project_labels(t: Tables) -> DataFrame:
    """Every project's display label '<id> - <title>' ('None' for a missing title)."""
    projects = one_per(t.projects.select("project_id", "project_title"), "project_id")
    return projects.select("project_id", format_label("project_id", "project_title").alias("label"))


PROJECT_LABELS_SQL = """
SELECT DISTINCT project_id, project_id || ' - ' || coalesce(project_title, 'None') AS label FROM projects
"""

# Lines of the detail answer, in order: label and the field shown after it.
REPORT_LINES = [
    ("Title: ", "project_title", "text"),
    ("School: ", "school_id", "text"),
    ("Teacher: ", "teacher_id", "text"),
    ("Type: ", "project_type", "text"),
    ("Category: ", "project_subject_category_tree", "text"),
    ("Subcategory: ", "project_subject_subcategory_tree", "text"),
    ("Need: ", "project_need_statement", "text"),
    ("Resource Category: ", "project_resource_category", "text"),
    ("Grade Level: ", "project_grade_level_category", "text"),
    ("Cost: ", "project_cost", "money"),
    ("Total Donated: ", "total_donated", "money"),
    ("Posted on: ", "project_posted_date", "text"),
    ("Expires on: ", "project_expiration_date", "text"),
    ("Fully funded on: ", "project_fully_funded_date", "text"),
    ("Status: ", "project_current_status", "text"),
]


def report_lines(details: DataFrame) -> DataFrame:
    """One row per (project, line): the detail answer as numbered 'Label: value' text.

    Money is written with two decimals followed by '$'; a missing value
    prints as 'None' (for money still followed by '$', which is part of the
    line's format).
    """
    texts = []
    for label, column, kind in REPORT_LINES:
        value = F.concat(money_text(column), F.lit("$")) if kind == "money" else text_or_none(column)
        texts.append(F.concat(F.lit(label), value))
    return details.select("project_id", F.posexplode(F.array(*texts)).alias("_i", "text")).select(
        "project_id", (F.col("_i") + 1).cast("int").alias("line_no"), "text")


def project_report_lines(t: Tables, project_id: str = DEFAULT_PROJECT) -> DataFrame:
    """The detail answer of one project as ordered text lines; none when it has no donations."""
    return report_lines(project_details(t, project_id))


def _report_lines_sql() -> str:
    parts = []
    for i, (label, column, kind) in enumerate(REPORT_LINES, start=1):
        if kind == "money":
            value = f"coalesce(printf('%.2f', {column}), 'None') || '$'"
        else:
            value = f"coalesce(CAST({column} AS VARCHAR), 'None')"
        parts.append(f"SELECT project_id, {i} AS line_no, '{label}' || {value} AS text FROM d")
    return """
WITH p AS (SELECT DISTINCT * EXCLUDE (project_essay, project_short_description, teacher_project_posted_sequence)
           FROM projects WHERE project_id = '0f95128795847418667b4563d1d9af8b'),
     g AS (SELECT project_id, sum(donation_amount) AS total_donated
           FROM (SELECT DISTINCT donation_id, project_id, donation_amount FROM donations
                 WHERE project_id = '0f95128795847418667b4563d1d9af8b') GROUP BY 1),
     d AS (SELECT * FROM p JOIN g USING (project_id))
""" + "\nUNION ALL\n".join(parts)


PROJECT_REPORT_LINES_SQL = _report_lines_sql()


def export_status_json(spark: SparkSession, t: Tables, folder: str, status: str = DEFAULT_STATUS) -> DataFrame:
    """Write the status lookup as JSON lines to ``folder`` and return the lines read back.

    Each line is a compact object with keys project_id and project_title in
    that order; a missing title is written as JSON null.
    """
    write_json_lines(find_by_status(t, status), folder)
    lines = spark.read.text(folder)
    return lines.select(F.get_json_object("value", "$.project_id").alias("project_id"),
                        F.col("value").alias("json"))


EXPORT_STATUS_JSON_SQL = """
SELECT DISTINCT project_id, CAST(json_object('project_id', project_id, 'project_title', project_title) AS VARCHAR)
       AS json
FROM projects WHERE project_current_status = 'Live'
"""
