"""Profiling reports: table shapes, null and distinct counts, value
distributions, repeated rows, and the date and lunch-figure checks of data
cleaning.

The column profile and the value distribution share one plan: every
profiled column of every table is unpivoted to (table, column, value text)
and counted in a single aggregation, so each table is scanned once however
many columns are profiled (one pass instead of one per column).
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.columns import rounded_share
from ..schemas import DOMAIN_TABLES, ID_COLUMNS, SCHEMAS
from ..tables import Tables, one_per, table_path
from .common import rank_within

# Columns the distribution reports analyse, per table.
PROFILED_COLUMNS = {
    "teachers": ["teacher_prefix", "teacher_first_project_posted_date"],
    "schools": ["school_name", "school_metro_type", "school_percentage_free_lunch", "school_state"],
    "donors": ["donor_city", "donor_state"],
    "projects": ["project_subject_category_tree", "project_subject_subcategory_tree",
                 "project_grade_level_category", "project_resource_category", "project_cost",
                 "project_current_status"],
    "resources": ["project_id", "resource_item_name", "resource_quantity", "resource_unit_price",
                  "resource_vendor_name"],
}

# The collection period of the data set; dates outside it are suspect.
PERIOD_START = dt.date(2000, 1, 1)
PERIOD_END = dt.date(2018, 5, 31)

# Rows are compared by their JSON text, which must keep nulls and whole microseconds.
ROW_AS_JSON = {"ignoreNullFields": "false", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
               "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}


def table_shapes(t: Tables, tables: tuple[str, ...] = DOMAIN_TABLES) -> DataFrame:
    """Row count, column count and column names of each table, as stored."""
    parts = []
    for name in tables:
        stored = t.spark.read.parquet(table_path(t.root, name))
        parts.append(stored.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count",
            F.lit(len(stored.columns)).alias("column_count"),
            F.array(*[F.lit(c) for c in stored.columns]).alias("column_names")))
    return reduce(DataFrame.unionByName, parts)


TABLE_SHAPES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS table_name, count(*)::BIGINT AS row_count, {len(SCHEMAS[name])} AS column_count, "
    f"[{', '.join(repr(c) for c in SCHEMAS[name].fieldNames())}] AS column_names FROM {name}"
    for name in DOMAIN_TABLES)


def value_table(t: Tables, profiled: dict[str, list[str]] = PROFILED_COLUMNS) -> DataFrame:
    """(table_name, column_name, value, count) for every value, null included, of every profiled column.

    Values are text: integers in plain digits, decimals with their two
    decimals, dates as YYYY-MM-DD, strings as stored.
    """
    parts = []
    for name, columns in profiled.items():
        df = t.table(name).select(*[F.col(c).cast("string").alias(c) for c in columns])
        parts.append(df.unpivot([], columns, "column_name", "value")
                     .select(F.lit(name).alias("table_name"), "column_name", "value"))
    return reduce(DataFrame.unionByName, parts).groupBy("table_name", "column_name", "value").agg(
        F.count(F.lit(1)).alias("count"))


def profile_columns(t: Tables) -> DataFrame:
    """Rows, nulls, null percentage (half to even) and distinct non-null values per profiled column."""
    return (
        value_table(t)
        .groupBy("table_name", "column_name")
        .agg(F.sum("count").alias("row_count"),
             F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("count"))), F.lit(0)).alias("null_count"),
             F.count("value").alias("distinct_count"))
        .select("table_name", "column_name", "row_count", "null_count",
                rounded_share("null_count", "row_count").alias("null_pct"), "distinct_count")
    )


def _profile_sql(body: str) -> str:
    selects = []
    for name, columns in PROFILED_COLUMNS.items():
        for c in columns:
            selects.append(f"SELECT '{name}' AS table_name, '{c}' AS column_name, CAST({c} AS VARCHAR) AS value "
                           f"FROM {name}")
    return "WITH v AS (\n" + "\nUNION ALL\n".join(selects) + "\n)\n" + body


PROFILE_COLUMNS_SQL = _profile_sql("""
SELECT table_name, column_name, count(*)::BIGINT AS row_count,
       count(*) FILTER (WHERE value IS NULL)::BIGINT AS null_count,
       round_even((count(*) FILTER (WHERE value IS NULL))::DOUBLE / count(*) * 100, 2) AS null_pct,
       count(DISTINCT value)::BIGINT AS distinct_count
FROM v GROUP BY 1, 2
""")


def value_counts(t: Tables) -> DataFrame:
    """How often each non-null value occurs per profiled column, with its frequency rank.

    Ranks are computed with a distributed sort, not a per-column window, so a
    column with a huge number of distinct values is never sorted in one task.
    """
    counts = value_table(t).where(F.col("value").isNotNull())
    ranked = rank_within(counts, ["table_name", "column_name"], [F.col("count").desc(), F.col("value")])
    return ranked.select("table_name", "column_name", "value", "count", "rank")


VALUE_COUNTS_SQL = _profile_sql("""
SELECT table_name, column_name, value, count(*)::BIGINT AS count,
       CAST(row_number() OVER (PARTITION BY table_name, column_name ORDER BY count(*) DESC, value) AS INTEGER)
         AS rank
FROM v WHERE value IS NOT NULL GROUP BY 1, 2, 3
""")


def repeated_rows_report(t: Tables, tables: tuple[str, ...] = DOMAIN_TABLES) -> DataFrame:
    """Repeated rows and repeated ids of each table, before any de-duplication.

    Rows of a table with an id column are compared by a SHA-256 digest of
    their JSON form (nulls written as null, so nulls compare equal), so only
    the id and a 32-byte digest cross the shuffle, never wide rows such as
    project essays. Equal digests are taken as equal rows; a SHA-256
    collision has never been observed. Resource lines, which are narrow and
    have no id, are compared column by column.
    """
    parts = []
    for name in tables:
        df = t.table(name)
        key = ID_COLUMNS[name]
        if key is None:
            stats = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n")).agg(
                F.sum("_n").alias("row_count"), F.count(F.lit(1)).alias("distinct_rows"),
                F.lit(None).cast("bigint").alias("repeated_ids"))
        else:
            digest = F.sha2(F.to_json(F.struct(*df.columns), ROW_AS_JSON), 256)
            per_row = df.groupBy(key, digest.alias("_digest")).agg(F.count(F.lit(1)).alias("_n"))
            per_id = per_row.groupBy(key).agg(F.sum("_n").alias("_rows"), F.count(F.lit(1)).alias("_distinct"))
            stats = per_id.agg(F.sum("_rows").alias("row_count"), F.sum("_distinct").alias("distinct_rows"),
                               F.count_if(F.col("_rows") > 1).alias("repeated_ids"))
        parts.append(stats.select(
            F.lit(name).alias("table_name"), F.col("row_count").cast("bigint").alias("row_count"),
            F.col("distinct_rows").cast("bigint").alias("distinct_rows"),
            (F.col("row_count") - F.col("distinct_rows")).cast("bigint").alias("extra_copies"),
            F.lit(key).cast("string").alias("id_column"), "repeated_ids"))
    return reduce(DataFrame.unionByName, parts)


def _repeated_sql(name: str) -> str:
    key = ID_COLUMNS[name]
    ids = (f"'{key}' AS id_column, (SELECT count(*) FROM (SELECT {key} FROM {name} GROUP BY {key} "
           f"HAVING count(*) > 1))::BIGINT AS repeated_ids") if key else \
        "CAST(NULL AS VARCHAR) AS id_column, CAST(NULL AS BIGINT) AS repeated_ids"
    return (f"SELECT '{name}' AS table_name, (SELECT count(*) FROM {name})::BIGINT AS row_count, "
            f"(SELECT count(*) FROM (SELECT DISTINCT * FROM {name}))::BIGINT AS distinct_rows, "
            f"((SELECT count(*) FROM {name}) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {name})))::BIGINT "
            f"AS extra_copies, {ids}")


REPEATED_ROWS_REPORT_SQL = "\nUNION ALL\n".join(_repeated_sql(name) for name in DOMAIN_TABLES)


def teacher_first_posts_by_day(t: Tables) -> DataFrame:
    """Teachers per calendar day of their first project posting."""
    return (
        t.teachers.where(F.col("teacher_first_project_posted_date").isNotNull())
        .groupBy(F.col("teacher_first_project_posted_date").alias("posted_day"))
        .agg(F.count_distinct("teacher_id").alias("teachers"))
    )


TEACHER_FIRST_POSTS_BY_DAY_SQL = """
SELECT teacher_first_project_posted_date AS posted_day, count(DISTINCT teacher_id)::BIGINT AS teachers
FROM teachers WHERE teacher_first_project_posted_date IS NOT NULL GROUP BY 1
"""


def teacher_first_posts_by_year(t: Tables, first: int = 2000, last: int = 2018) -> DataFrame:
    """Teachers per year of first posting over ``first``..``last``, empty years as zero."""
    in_range = t.teachers.where(F.col("teacher_first_project_posted_date").between(
        F.lit(dt.date(first, 1, 1)), F.lit(dt.date(last, 12, 31))))
    counts = in_range.groupBy(F.year("teacher_first_project_posted_date").alias("year")).agg(
        F.count_distinct("teacher_id").alias("teachers"))
    # The year spine has last - first + 1 rows, whatever the data size.
    years = t.spark.range(first, last + 1).select(F.col("id").cast("int").alias("year"))
    return years.join(F.broadcast(counts), "year", "left").select(
        "year", F.coalesce("teachers", F.lit(0).cast("bigint")).alias("teachers"))


TEACHER_FIRST_POSTS_BY_YEAR_SQL = """
WITH y AS (SELECT CAST(range AS INTEGER) AS year FROM range(2000, 2019)),
     c AS (SELECT year(teacher_first_project_posted_date) AS year, count(DISTINCT teacher_id) AS teachers
           FROM teachers WHERE teacher_first_project_posted_date IS NOT NULL GROUP BY 1)
SELECT y.year, coalesce(c.teachers, 0)::BIGINT AS teachers FROM y LEFT JOIN c USING (year)
"""


def teacher_dates_out_of_range(t: Tables, start: dt.date = PERIOD_START, end: dt.date = PERIOD_END) -> DataFrame:
    """Teachers whose first posting date lies outside [start, end]; null dates are not reported."""
    d = F.col("teacher_first_project_posted_date")
    out = t.teachers.where((d < F.lit(start)) | (d > F.lit(end))).select(
        "teacher_id", "teacher_first_project_posted_date")
    return one_per(out, "teacher_id")


TEACHER_DATES_OUT_OF_RANGE_SQL = """
SELECT DISTINCT teacher_id, teacher_first_project_posted_date FROM teachers
WHERE teacher_first_project_posted_date < DATE '2000-01-01'
   OR teacher_first_project_posted_date > DATE '2018-05-31'
"""


def schools_missing_lunch(t: Tables) -> DataFrame:
    """Schools with no free-lunch percentage."""
    missing = t.schools.where(F.col("school_percentage_free_lunch").isNull()).select(
        "school_id", "school_name", "school_state")
    return one_per(missing, "school_id")


SCHOOLS_MISSING_LUNCH_SQL = """
SELECT DISTINCT school_id, school_name, school_state FROM schools WHERE school_percentage_free_lunch IS NULL
"""


def states_missing_lunch(t: Tables) -> DataFrame:
    """States with at least one school lacking a free-lunch percentage, and how many."""
    return (
        t.schools.where(F.col("school_percentage_free_lunch").isNull() & F.col("school_state").isNotNull())
        .groupBy("school_state").agg(F.count_distinct("school_id").alias("schools_missing"))
    )


STATES_MISSING_LUNCH_SQL = """
SELECT school_state, count(DISTINCT school_id)::BIGINT AS schools_missing FROM schools
WHERE school_percentage_free_lunch IS NULL AND school_state IS NOT NULL GROUP BY 1
"""


def lunch_distribution_by_state(t: Tables) -> DataFrame:
    """Distinct schools per (state, free-lunch percentage)."""
    return (
        t.schools.where(F.col("school_percentage_free_lunch").isNotNull() & F.col("school_state").isNotNull())
        .groupBy("school_state", "school_percentage_free_lunch")
        .agg(F.count_distinct("school_id").alias("schools"))
    )


LUNCH_DISTRIBUTION_BY_STATE_SQL = """
SELECT school_state, school_percentage_free_lunch, count(DISTINCT school_id)::BIGINT AS schools FROM schools
WHERE school_percentage_free_lunch IS NOT NULL AND school_state IS NOT NULL GROUP BY 1, 2
"""


def late_donation_requests(t: Tables, threshold_seconds: int = 3600) -> DataFrame:
    """Donation requests that arrived more than ``threshold_seconds`` after they were sent."""
    sent, arrived = F.col("sent_at"), F.col("arrived_at")
    late = t.donation_requests.where(arrived > sent + F.make_dt_interval(secs=F.lit(threshold_seconds)))
    return late.select("request_id", "sent_at", "arrived_at",
                       F.timestamp_diff("SECOND", sent, arrived).alias("delay_seconds"))


LATE_DONATION_REQUESTS_SQL = """
SELECT request_id, sent_at, arrived_at,
       CAST(floor(date_diff('microsecond', sent_at, arrived_at) / 1000000) AS BIGINT) AS delay_seconds
FROM donation_requests WHERE arrived_at > sent_at + INTERVAL 3600 SECOND
"""


KNOWN_STATUSES = ["Live", "Fully Funded", "Expired"]


def status_variants(t: Tables) -> DataFrame:
    """Status values other than the three known ones exactly (null included), with project counts."""
    s = F.col("project_current_status")
    return (
        t.projects.where(s.isNull() | ~s.isin(*KNOWN_STATUSES))
        .groupBy("project_current_status").agg(F.count_distinct("project_id").alias("projects"))
    )


STATUS_VARIANTS_SQL = """
SELECT project_current_status, count(DISTINCT project_id)::BIGINT AS projects FROM projects
WHERE project_current_status IS NULL OR project_current_status NOT IN ('Live', 'Fully Funded', 'Expired')
GROUP BY 1
"""
