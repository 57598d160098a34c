"""Cleaning: sentinel fills, the literal whole-row mask, county-mean
imputation of lunch figures, and the referential checks (orphan donations,
projects with unknown schools or teachers).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.columns import NONE_TEXT
from ..tables import Tables, one_per


def fill_nulls(df: DataFrame, value: str = NONE_TEXT, columns: list[str] | None = None) -> DataFrame:
    """Replace nulls in text columns with a sentinel; other types stay as they are."""
    return df.na.fill(value, subset=columns) if columns else df.na.fill(value)


def fill_teacher_nulls(t: Tables) -> DataFrame:
    """Teachers with missing text replaced by 'None'; dates untouched, every row kept."""
    return fill_nulls(t.teachers)


FILL_TEACHER_NULLS_SQL = """
SELECT coalesce(teacher_id, 'None') AS teacher_id, coalesce(teacher_prefix, 'None') AS teacher_prefix,
       teacher_first_project_posted_date FROM teachers
"""


def fill_resource_text_nulls(t: Tables) -> DataFrame:
    """Resource lines with missing text replaced by 'None'; numbers untouched, every row kept."""
    return fill_nulls(t.resources)


FILL_RESOURCE_TEXT_NULLS_SQL = """
SELECT coalesce(project_id, 'None') AS project_id, coalesce(resource_item_name, 'None') AS resource_item_name,
       resource_quantity, resource_unit_price,
       coalesce(resource_vendor_name, 'None') AS resource_vendor_name FROM resources
"""


def mask_rows_on_null(df: DataFrame, columns: list[str], value: str = NONE_TEXT,
                      flag: str = "masked") -> DataFrame:
    """Mask a whole row when any of ``columns`` is null: text becomes ``value``, other types null."""
    masked = reduce_or([F.col(c).isNull() for c in columns])
    out = []
    for field in df.schema.fields:
        c = F.col(field.name)
        if field.dataType.simpleString() == "string":
            out.append(F.when(masked, F.lit(value)).otherwise(c).alias(field.name))
        else:
            out.append(F.when(masked, F.lit(None).cast(field.dataType)).otherwise(c).alias(field.name))
    return df.select(*out, masked.alias(flag))


def reduce_or(conditions):
    cond = conditions[0]
    for c in conditions[1:]:
        cond = cond | c
    return cond


def mask_resource_rows(t: Tables) -> DataFrame:
    """The literal resource clean-up: a line missing its vendor or item name is masked whole.

    Kept beside :func:`fill_resource_text_nulls`, which fills only the
    missing text, because reports made with the whole-row mask differ.
    """
    return mask_rows_on_null(t.resources, ["resource_vendor_name", "resource_item_name"])


MASK_RESOURCE_ROWS_SQL = """
SELECT CASE WHEN m THEN 'None' ELSE project_id END AS project_id,
       CASE WHEN m THEN 'None' ELSE resource_item_name END AS resource_item_name,
       CASE WHEN m THEN NULL ELSE resource_quantity END AS resource_quantity,
       CASE WHEN m THEN NULL ELSE resource_unit_price END AS resource_unit_price,
       CASE WHEN m THEN 'None' ELSE resource_vendor_name END AS resource_vendor_name,
       m AS masked
FROM (SELECT *, (resource_vendor_name IS NULL OR resource_item_name IS NULL) AS m FROM resources)
"""


def impute_group_mean(df: DataFrame, column: str, keys: list[str], filled: str, flag: str) -> DataFrame:
    """Fill a missing numeric value with the mean of its group; an all-null group stays null.

    The group means are an aggregation joined back on the group keys (null
    keys never match), rather than a window, so a huge group is combined
    map-side instead of being sorted in one task.
    """
    means = df.where(F.col(column).isNotNull()).groupBy(*keys).agg(F.avg(column).alias("_mean"))
    joined = df.join(means, keys, "left")
    return joined.withColumn(filled, F.coalesce(F.col(column).cast("double"), F.col("_mean"))).withColumn(
        flag, F.col(column).isNull() & F.col("_mean").isNotNull()).drop("_mean")


def impute_lunch_by_county(t: Tables) -> DataFrame:
    """Each school's lunch percentage, missing ones filled with the mean of its state and county."""
    schools = one_per(t.schools.select("school_id", "school_state", "school_county",
                                       "school_percentage_free_lunch"), "school_id")
    return impute_group_mean(schools, "school_percentage_free_lunch", ["school_state", "school_county"],
                             "lunch_filled", "imputed").select(
        "school_id", "school_state", "school_county", "lunch_filled", "imputed")


IMPUTE_LUNCH_BY_COUNTY_SQL = """
WITH s AS (SELECT DISTINCT school_id, school_state, school_county, school_percentage_free_lunch FROM schools),
     m AS (SELECT school_state, school_county, avg(school_percentage_free_lunch) AS mean FROM s
           WHERE school_percentage_free_lunch IS NOT NULL GROUP BY 1, 2)
SELECT s.school_id, s.school_state, s.school_county,
       coalesce(s.school_percentage_free_lunch::DOUBLE, m.mean) AS lunch_filled,
       (s.school_percentage_free_lunch IS NULL AND m.mean IS NOT NULL) AS imputed
FROM s LEFT JOIN m ON s.school_state = m.school_state AND s.school_county = m.school_county
"""


def impute_lunch_by_place(t: Tables) -> DataFrame:
    """Each school's lunch percentage, missing ones filled with the mean of the smallest place that has any.

    ``source`` names where the figure comes from: school, county, state or country; null if no school has one.
    One aggregation over grouping sets gives the means of all places. It leaves a row per county, state and country,
    so a state with a large share of the schools is no burden.
    """
    lunch, place = "school_percentage_free_lunch", ["school_state", "school_county"]
    schools = one_per(t.schools.select("school_id", *place, lunch), "school_id")
    means = (schools.where(F.col(lunch).isNotNull()).groupingSets([place, place[:1], []], *place)
             .agg(F.avg(lunch).alias("mean"), F.grouping_id(*place).alias("level")))
    # A missing state or county is no place, though its schools count for the larger one.
    county = means.where("level = 0 and school_state is not null and school_county is not null").select(*place, F.col("mean").alias("county"))
    state = means.where("level = 1 and school_state is not null").select("school_state", F.col("mean").alias("state"))
    country = means.where("level = 3").select(F.col("mean").alias("country"))  # one row
    rows = schools.withColumn("school", F.col(lunch).cast("double")).join(county, place, "left").join(state, "school_state", "left").join(
        F.broadcast(country), F.lit(True), "left")
    levels = ["school", "county", "state", "country"]
    return rows.select("school_id", *place, F.coalesce(*levels).alias("lunch_filled"),
                       F.coalesce(*[F.when(F.col(c).isNotNull(), c) for c in levels]).alias("source"))


IMPUTE_LUNCH_BY_PLACE_SQL = """
WITH s AS (SELECT DISTINCT school_id, school_state, school_county, school_percentage_free_lunch AS lunch FROM schools),
     filled AS (SELECT *, lunch::DOUBLE AS school,
                       CASE WHEN school_state IS NOT NULL AND school_county IS NOT NULL
                            THEN avg(lunch) OVER (PARTITION BY school_state, school_county) END AS county,
                       CASE WHEN school_state IS NOT NULL THEN avg(lunch) OVER (PARTITION BY school_state) END AS state,
                       avg(lunch) OVER () AS country FROM s)
SELECT school_id, school_state, school_county, coalesce(school, county, state, country) AS lunch_filled,
       CASE WHEN school IS NOT NULL THEN 'school' WHEN county IS NOT NULL THEN 'county' WHEN state IS NOT NULL THEN 'state'
            WHEN country IS NOT NULL THEN 'country' END AS source
FROM filled
"""


ORPHAN_COLUMNS = ["donation_id", "project_id", "donor_id", "donation_amount", "donation_received_date"]


def orphan_donations(t: Tables) -> DataFrame:
    """Donations whose project id matches no project: the gifts joined reports drop."""
    orphans = t.donations.select(*ORPHAN_COLUMNS).join(t.projects.select("project_id"), "project_id", "left_anti")
    return one_per(orphans, "donation_id").select(*ORPHAN_COLUMNS)


ORPHAN_DONATIONS_SQL = """
SELECT DISTINCT donation_id, project_id, donor_id, donation_amount, donation_received_date FROM donations d
WHERE NOT EXISTS (SELECT 1 FROM projects p WHERE p.project_id = d.project_id)
"""


def donations_before_posting(t: Tables) -> DataFrame:
    """Donations received on a day before their project was posted, and how many days early.

    A gift cannot precede its project, so these rows point at a wrong
    posting or receipt date. One row per distinct donation of a known
    project with both dates present.
    """
    gifts = one_per(t.donations.where(F.col("donation_received_date").isNotNull())
                    .select("donation_id", "project_id", "donation_received_date"), "donation_id")
    posted = one_per(t.projects.where(F.col("project_posted_date").isNotNull())
                     .select("project_id", "project_posted_date"), "project_id")
    received_day = F.to_date("donation_received_date")
    return gifts.join(posted, "project_id").where(received_day < F.col("project_posted_date")).select(
        "donation_id", "project_id", "donation_received_date", "project_posted_date",
        F.datediff("project_posted_date", received_day).alias("days_early"))


DONATIONS_BEFORE_POSTING_SQL = """
WITH p AS (SELECT DISTINCT project_id, project_posted_date FROM projects WHERE project_posted_date IS NOT NULL),
     d AS (SELECT DISTINCT donation_id, project_id, donation_received_date FROM donations
           WHERE donation_received_date IS NOT NULL)
SELECT d.donation_id, d.project_id, d.donation_received_date, p.project_posted_date,
       CAST(p.project_posted_date - CAST(d.donation_received_date AS DATE) AS INTEGER) AS days_early
FROM d JOIN p USING (project_id) WHERE CAST(d.donation_received_date AS DATE) < p.project_posted_date
"""


def projects_missing_refs(t: Tables) -> DataFrame:
    """Projects whose school or teacher is null or absent from its table."""
    projects = one_per(t.projects.select("project_id", "school_id", "teacher_id"), "project_id")
    schools = t.schools.select("school_id").distinct().withColumn("_school_known", F.lit(True))
    teachers = t.teachers.select("teacher_id").distinct().withColumn("_teacher_known", F.lit(True))
    flagged = (
        projects.join(schools, "school_id", "left").join(teachers, "teacher_id", "left")
        .withColumn("missing_school", F.col("_school_known").isNull())
        .withColumn("missing_teacher", F.col("_teacher_known").isNull())
    )
    return flagged.where(F.col("missing_school") | F.col("missing_teacher")).select(
        "project_id", "school_id", "teacher_id", "missing_school", "missing_teacher")


PROJECTS_MISSING_REFS_SQL = """
WITH p AS (SELECT DISTINCT project_id, school_id, teacher_id FROM projects),
     f AS (SELECT p.*, (p.school_id IS NULL OR p.school_id NOT IN (SELECT school_id FROM schools
                                                                   WHERE school_id IS NOT NULL)) AS missing_school,
                  (p.teacher_id IS NULL OR p.teacher_id NOT IN (SELECT teacher_id FROM teachers
                                                                WHERE teacher_id IS NOT NULL)) AS missing_teacher
           FROM p)
SELECT * FROM f WHERE missing_school OR missing_teacher
"""
