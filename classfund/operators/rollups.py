"""Funding roll-ups: per project, school, state, teacher, donor, category
and period.

Donations are always aggregated to one row per project (or per
(project, donor) pair where distinct donors are needed) *before* they are
joined to projects and schools, so the big table is shuffled once and the
joins only see pre-aggregated rows. Sums over exact decimals never drift.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import percentage_funded, share
from ..tables import Tables, one_per
from .common import TOTAL, distinct_donations, donation_totals

CLOSED = ["Fully Funded", "Expired"]


def _zero():
    return F.lit(0).cast(TOTAL)


def project_funding_status(t: Tables) -> DataFrame:
    """Every project with its cost, gifts, money donated and percentage funded."""
    projects = one_per(t.projects.select("project_id", "project_current_status", "project_cost"), "project_id")
    totals = donation_totals(t.donations)
    return (
        projects.join(totals, "project_id", "left")
        .select(
            "project_id", "project_current_status", "project_cost",
            F.coalesce("gifts", F.lit(0).cast("bigint")).alias("gifts"),
            F.coalesce("total_donated", _zero()).alias("total_donated"),
        )
        .withColumn("percentage_funded", percentage_funded("total_donated", "project_cost"))
    )


PROJECT_FUNDING_STATUS_SQL = """
WITH p AS (SELECT DISTINCT project_id, project_current_status, project_cost FROM projects),
     d AS (SELECT DISTINCT donation_id, project_id, donation_amount FROM donations),
     t AS (SELECT project_id, count(*) AS gifts, sum(donation_amount) AS total FROM d GROUP BY project_id)
SELECT p.project_id, p.project_current_status, p.project_cost,
       coalesce(t.gifts, 0)::BIGINT AS gifts,
       CAST(coalesce(t.total, 0) AS DECIMAL(28,2)) AS total_donated,
       CASE WHEN p.project_cost <> 0 THEN coalesce(t.total, 0)::DOUBLE / p.project_cost::DOUBLE * 100 END
         AS percentage_funded
FROM p LEFT JOIN t USING (project_id)
"""


def _projects_with_totals(t: Tables, *columns: str) -> DataFrame:
    projects = one_per(t.projects.select("project_id", *columns), "project_id")
    return projects.join(donation_totals(t.donations), "project_id", "left")


def school_funding_summary(t: Tables) -> DataFrame:
    """Per school: projects posted, live projects, cost requested and money donated."""
    schools = one_per(t.schools.select("school_id", "school_state"), "school_id")
    per_school = (
        _projects_with_totals(t, "school_id", "project_current_status", "project_cost")
        .where(F.col("school_id").isNotNull())
        .groupBy("school_id")
        .agg(
            F.count(F.lit(1)).alias("projects"),
            F.count_if(F.col("project_current_status") == F.lit("Live")).alias("live_projects"),
            F.sum("project_cost").alias("total_cost"),
            F.sum("total_donated").alias("total_donated"),
        )
    )
    return schools.join(per_school, "school_id", "left").select(
        "school_id", "school_state",
        F.coalesce("projects", F.lit(0).cast("bigint")).alias("projects"),
        F.coalesce("live_projects", F.lit(0).cast("bigint")).alias("live_projects"),
        F.coalesce(F.col("total_cost").cast(TOTAL), _zero()).alias("total_cost"),
        F.coalesce(F.col("total_donated").cast(TOTAL), _zero()).alias("total_donated"),
    )


SCHOOL_FUNDING_SUMMARY_SQL = """
WITH s AS (SELECT DISTINCT school_id, school_state FROM schools),
     p AS (SELECT DISTINCT project_id, school_id, project_current_status, project_cost FROM projects),
     d AS (SELECT DISTINCT donation_id, project_id, donation_amount FROM donations),
     t AS (SELECT project_id, sum(donation_amount) AS total FROM d GROUP BY project_id),
     g AS (SELECT p.school_id, count(*) AS projects,
                  count(*) FILTER (WHERE p.project_current_status = 'Live') AS live_projects,
                  sum(p.project_cost) AS total_cost, sum(t.total) AS total_donated
           FROM p LEFT JOIN t USING (project_id) GROUP BY p.school_id)
SELECT s.school_id, s.school_state, coalesce(g.projects, 0)::BIGINT AS projects,
       coalesce(g.live_projects, 0)::BIGINT AS live_projects,
       CAST(coalesce(g.total_cost, 0) AS DECIMAL(28,2)) AS total_cost,
       CAST(coalesce(g.total_donated, 0) AS DECIMAL(28,2)) AS total_donated
FROM s LEFT JOIN g USING (school_id)
"""


def state_funding_summary(t: Tables) -> DataFrame:
    """Per school state: schools, projects, cost requested, money donated, distinct donors.

    Donations go through one pipeline: one row per donation id, then one row
    per (project, donor) pair with its amount, placed in states through the
    project -> state map; money and distinct donors come from the same rows.
    """
    schools = one_per(t.schools.where(F.col("school_state").isNotNull())
                      .select("school_id", "school_state"), "school_id")
    school_counts = schools.groupBy("school_state").agg(F.count(F.lit(1)).alias("schools"))
    placed_projects = one_per(t.projects.select("project_id", "school_id", "project_cost"), "project_id") \
        .join(schools, "school_id")
    projects = placed_projects.groupBy("school_state").agg(
        F.count(F.lit(1)).alias("projects"), F.sum("project_cost").alias("total_cost"))
    pairs = (
        distinct_donations(t.donations, "project_id", "donor_id", "donation_amount")
        .groupBy("project_id", "donor_id").agg(F.sum("donation_amount").alias("amount"))
    )
    gifts = (
        pairs.join(placed_projects.select("project_id", "school_state"), "project_id")
        .groupBy("school_state")
        .agg(F.sum("amount").alias("total_donated"), F.count_distinct("donor_id").alias("donors"))
    )
    return school_counts.join(projects, "school_state", "left").join(gifts, "school_state", "left").select(
        "school_state", "schools",
        F.coalesce("projects", F.lit(0).cast("bigint")).alias("projects"),
        F.coalesce(F.col("total_cost").cast(TOTAL), _zero()).alias("total_cost"),
        F.coalesce(F.col("total_donated").cast(TOTAL), _zero()).alias("total_donated"),
        F.coalesce("donors", F.lit(0).cast("bigint")).alias("donors"),
    )


STATE_FUNDING_SUMMARY_SQL = """
WITH s AS (SELECT DISTINCT school_id, school_state FROM schools WHERE school_state IS NOT NULL),
     p AS (SELECT DISTINCT project_id, school_id, project_cost FROM projects),
     d AS (SELECT DISTINCT donation_id, project_id, donor_id, donation_amount FROM donations),
     ps AS (SELECT p.project_id, p.project_cost, s.school_state FROM p JOIN s USING (school_id)),
     sc AS (SELECT school_state, count(*) AS schools FROM s GROUP BY 1),
     pc AS (SELECT school_state, count(*) AS projects, sum(project_cost) AS total_cost FROM ps GROUP BY 1),
     dc AS (SELECT ps.school_state, sum(d.donation_amount) AS total_donated,
                   count(DISTINCT d.donor_id) AS donors
            FROM d JOIN ps USING (project_id) GROUP BY 1)
SELECT sc.school_state, sc.schools::BIGINT AS schools, coalesce(pc.projects, 0)::BIGINT AS projects,
       CAST(coalesce(pc.total_cost, 0) AS DECIMAL(28,2)) AS total_cost,
       CAST(coalesce(dc.total_donated, 0) AS DECIMAL(28,2)) AS total_donated,
       coalesce(dc.donors, 0)::BIGINT AS donors
FROM sc LEFT JOIN pc USING (school_state) LEFT JOIN dc USING (school_state)
"""


def school_repeat_donors(t: Tables) -> DataFrame:
    """Per school: donors, donors who gave to more than one of its projects, and their share of its money.

    Gifts with a donor id, one per donation id, are placed at the school of
    their project. They are summed per (school, donor) first, so the
    matching-gift donor, present at nearly every school, becomes one row per
    school before the per-school totals.
    """
    gifts = distinct_donations(t.donations, "project_id", "donor_id", "donation_amount").where(
        F.col("donor_id").isNotNull())
    schools_of = one_per(t.projects.where(F.col("school_id").isNotNull()).select("project_id", "school_id"),
                         "project_id")
    per_donor = (
        gifts.join(schools_of, "project_id")
        .groupBy("school_id", "donor_id")
        .agg(F.count_distinct("project_id").alias("_projects"), F.sum("donation_amount").alias("_amount"))
    )
    repeat = F.col("_projects") > 1
    return per_donor.groupBy("school_id").agg(
        F.count(F.lit(1)).alias("donors"),
        F.count_if(repeat).alias("repeat_donors"),
        F.coalesce(F.sum("_amount"), F.lit(0)).cast(TOTAL).alias("total_donated"),
        F.coalesce(F.sum(F.when(repeat, F.col("_amount"))), F.lit(0)).cast(TOTAL).alias("repeat_donated"),
    ).withColumn("repeat_share", share("repeat_donated", "total_donated"))


SCHOOL_REPEAT_DONORS_SQL = """
WITH d AS (SELECT DISTINCT donation_id, project_id, donor_id, donation_amount FROM donations
           WHERE donor_id IS NOT NULL),
     p AS (SELECT DISTINCT project_id, school_id FROM projects WHERE school_id IS NOT NULL),
     g AS (SELECT p.school_id, d.donor_id, count(DISTINCT d.project_id) AS projects, sum(d.donation_amount) AS amount
           FROM d JOIN p USING (project_id) GROUP BY 1, 2)
SELECT school_id, count(*)::BIGINT AS donors, count(*) FILTER (WHERE projects > 1)::BIGINT AS repeat_donors,
       CAST(coalesce(sum(amount), 0) AS DECIMAL(28,2)) AS total_donated,
       CAST(coalesce(sum(amount) FILTER (WHERE projects > 1), 0) AS DECIMAL(28,2)) AS repeat_donated,
       CASE WHEN coalesce(sum(amount), 0) <> 0
            THEN coalesce(sum(amount) FILTER (WHERE projects > 1), 0)::DOUBLE / sum(amount)::DOUBLE END
         AS repeat_share
FROM g GROUP BY 1
"""


def donor_retention_by_year(t: Tables) -> DataFrame:
    """Per calendar year of a donor's first gift: donors, and those who gave again in a later year.

    Each donor becomes one row (first and last year of receipt) in a
    map-side combined aggregation, then donors are counted per first year.
    Gifts without a donor id or a receipt date are left out.
    """
    years = t.donations.where(F.col("donor_id").isNotNull() & F.col("donation_received_date").isNotNull()) \
        .groupBy("donor_id").agg(F.min(F.year("donation_received_date")).alias("_first"),
                                 F.max(F.year("donation_received_date")).alias("_last"))
    return years.groupBy(F.col("_first").alias("first_year")).agg(
        F.count(F.lit(1)).alias("donors"),
        F.count_if(F.col("_last") > F.col("_first")).alias("gave_again"),
    ).withColumn("retention", share("gave_again", "donors"))


DONOR_RETENTION_BY_YEAR_SQL = """
WITH y AS (SELECT donor_id, min(year(donation_received_date)) AS f, max(year(donation_received_date)) AS l
           FROM donations WHERE donor_id IS NOT NULL AND donation_received_date IS NOT NULL GROUP BY 1)
SELECT CAST(f AS INTEGER) AS first_year, count(*)::BIGINT AS donors,
       count(*) FILTER (WHERE l > f)::BIGINT AS gave_again,
       (count(*) FILTER (WHERE l > f))::DOUBLE / count(*) AS retention
FROM y GROUP BY 1
"""


def state_funding_trend(t: Tables) -> DataFrame:
    """Per school state and posting year: projects posted, closed, fully funded, and the funded share of closed ones.

    Projects are placed at their school's state (exact id match, state
    present) and need a posting date; ``funded_rate`` is null for a year
    with no closed project.
    """
    schools = one_per(t.schools.where(F.col("school_state").isNotNull()).select("school_id", "school_state"),
                      "school_id")
    projects = one_per(t.projects.where(F.col("project_posted_date").isNotNull()).select(
        "project_id", "school_id", "project_posted_date", "project_current_status"), "project_id")
    status = F.col("project_current_status")
    return (
        projects.join(schools, "school_id")
        .groupBy("school_state", F.year("project_posted_date").alias("year"))
        .agg(F.count(F.lit(1)).alias("projects"), F.count_if(status.isin(*CLOSED)).alias("closed"),
             F.count_if(status == F.lit("Fully Funded")).alias("funded"))
        .withColumn("funded_rate", share("funded", "closed"))
    )


STATE_FUNDING_TREND_SQL = """
WITH s AS (SELECT DISTINCT school_id, school_state FROM schools WHERE school_state IS NOT NULL),
     p AS (SELECT DISTINCT project_id, school_id, project_posted_date, project_current_status FROM projects
           WHERE project_posted_date IS NOT NULL)
SELECT s.school_state, CAST(year(p.project_posted_date) AS INTEGER) AS year, count(*)::BIGINT AS projects,
       count(*) FILTER (WHERE project_current_status IN ('Fully Funded', 'Expired'))::BIGINT AS closed,
       count(*) FILTER (WHERE project_current_status = 'Fully Funded')::BIGINT AS funded,
       CASE WHEN count(*) FILTER (WHERE project_current_status IN ('Fully Funded', 'Expired')) > 0
            THEN (count(*) FILTER (WHERE project_current_status = 'Fully Funded'))::DOUBLE
                 / count(*) FILTER (WHERE project_current_status IN ('Fully Funded', 'Expired')) END AS funded_rate
FROM p JOIN s USING (school_id) GROUP BY 1, 2
"""


def teacher_funding_summary(t: Tables) -> DataFrame:
    """Per teacher: projects, first and last posting date, total cost, money donated."""
    return (
        _projects_with_totals(t, "teacher_id", "project_posted_date", "project_cost")
        .where(F.col("teacher_id").isNotNull())
        .groupBy("teacher_id")
        .agg(
            F.count(F.lit(1)).alias("projects"),
            F.min("project_posted_date").alias("first_posted"),
            F.max("project_posted_date").alias("last_posted"),
            F.coalesce(F.sum("project_cost").cast(TOTAL), _zero()).alias("total_cost"),
            F.coalesce(F.sum("total_donated").cast(TOTAL), _zero()).alias("total_donated"),
        )
    )


TEACHER_FUNDING_SUMMARY_SQL = """
WITH p AS (SELECT DISTINCT project_id, teacher_id, project_posted_date, project_cost FROM projects
           WHERE teacher_id IS NOT NULL),
     d AS (SELECT DISTINCT donation_id, project_id, donation_amount FROM donations),
     t AS (SELECT project_id, sum(donation_amount) AS total FROM d GROUP BY project_id)
SELECT p.teacher_id, count(*)::BIGINT AS projects, min(p.project_posted_date) AS first_posted,
       max(p.project_posted_date) AS last_posted,
       CAST(coalesce(sum(p.project_cost), 0) AS DECIMAL(28,2)) AS total_cost,
       CAST(coalesce(sum(t.total), 0) AS DECIMAL(28,2)) AS total_donated
FROM p LEFT JOIN t USING (project_id) GROUP BY p.teacher_id
"""


def donor_giving_summary(t: Tables) -> DataFrame:
    """Per donor id seen in donations: gifts, money, projects, first/last gift, state.

    The aggregation combines map-side, so a donor behind a large share of all
    gifts still sends one partial row per task into the shuffle.
    """
    gifts = distinct_donations(t.donations, "donor_id", "project_id", "donation_amount",
                               "donation_received_date").where(F.col("donor_id").isNotNull())
    per_donor = gifts.groupBy("donor_id").agg(
        F.count(F.lit(1)).alias("gifts"),
        F.sum("donation_amount").cast(TOTAL).alias("total_donated"),
        F.count_distinct("project_id").alias("projects"),
        F.min("donation_received_date").alias("first_gift"),
        F.max("donation_received_date").alias("last_gift"),
    )
    donors = one_per(t.donors.select("donor_id", "donor_state"), "donor_id")
    return per_donor.join(donors, "donor_id", "left").select(
        "donor_id", "donor_state", "gifts", "total_donated", "projects", "first_gift", "last_gift")


DONOR_GIVING_SUMMARY_SQL = """
WITH d AS (SELECT DISTINCT donation_id, donor_id, project_id, donation_amount, donation_received_date
           FROM donations WHERE donor_id IS NOT NULL),
     g AS (SELECT donor_id, count(*) AS gifts, sum(donation_amount) AS total_donated,
                  count(DISTINCT project_id) AS projects, min(donation_received_date) AS first_gift,
                  max(donation_received_date) AS last_gift FROM d GROUP BY donor_id),
     o AS (SELECT DISTINCT donor_id, donor_state FROM donors)
SELECT g.donor_id, o.donor_state, g.gifts::BIGINT AS gifts,
       CAST(g.total_donated AS DECIMAL(28,2)) AS total_donated, g.projects::BIGINT AS projects,
       g.first_gift, g.last_gift
FROM g LEFT JOIN o USING (donor_id)
"""


def category_funding_rates(t: Tables) -> DataFrame:
    """Share of closed projects that were fully funded, per category tree and grade."""
    closed = one_per(
        t.projects.where(F.col("project_current_status").isin(*CLOSED)).select(
            "project_id", "project_subject_category_tree", "project_grade_level_category",
            "project_current_status"),
        "project_id")
    return (
        closed.groupBy("project_subject_category_tree", "project_grade_level_category")
        .agg(F.count(F.lit(1)).alias("closed"),
             F.count_if(F.col("project_current_status") == F.lit("Fully Funded")).alias("funded"))
        .withColumn("funded_rate", share("funded", "closed"))
    )


CATEGORY_FUNDING_RATES_SQL = """
WITH p AS (SELECT DISTINCT project_id, project_subject_category_tree, project_grade_level_category,
                  project_current_status FROM projects
           WHERE project_current_status IN ('Fully Funded', 'Expired'))
SELECT project_subject_category_tree, project_grade_level_category, count(*)::BIGINT AS closed,
       count(*) FILTER (WHERE project_current_status = 'Fully Funded')::BIGINT AS funded,
       (count(*) FILTER (WHERE project_current_status = 'Fully Funded'))::DOUBLE / count(*) AS funded_rate
FROM p GROUP BY ALL
"""


# Buckets of a project's position among its teacher's projects: (label, lowest, highest).
EXPERIENCE_BUCKETS = [("1", 1, 1), ("2", 2, 2), ("3", 3, 3), ("4-5", 4, 5), ("6-10", 6, 10),
                      ("11-20", 11, 20), ("21+", 21, None)]


def funding_rate_by_experience(t: Tables) -> DataFrame:
    """Share of closed projects fully funded, by the project's position among its teacher's projects.

    The position is the stored posting sequence of the project for its
    teacher, so no per-teacher window is needed; a missing or non-positive
    sequence forms its own (null) bucket.
    """
    seq = F.col("teacher_project_posted_sequence")
    label, order = F.lit(None).cast("string"), F.lit(None).cast("int")
    for i, (name, low, high) in reversed(list(enumerate(EXPERIENCE_BUCKETS, start=1))):
        inside = seq >= low if high is None else seq.between(low, high)
        label = F.when(inside, F.lit(name)).otherwise(label)
        order = F.when(inside, F.lit(i)).otherwise(order)
    closed = one_per(t.projects.where(F.col("project_current_status").isin(*CLOSED))
                     .select("project_id", "teacher_project_posted_sequence", "project_current_status"), "project_id")
    return (
        closed.groupBy(label.alias("experience_bucket"), order.alias("bucket_order"))
        .agg(F.count(F.lit(1)).alias("closed"),
             F.count_if(F.col("project_current_status") == F.lit("Fully Funded")).alias("funded"))
        .withColumn("funded_rate", share("funded", "closed"))
    )


FUNDING_RATE_BY_EXPERIENCE_SQL = """
WITH p AS (SELECT DISTINCT project_id, teacher_project_posted_sequence AS s, project_current_status FROM projects
           WHERE project_current_status IN ('Fully Funded', 'Expired')),
     b AS (SELECT *, CASE WHEN s = 1 THEN '1' WHEN s = 2 THEN '2' WHEN s = 3 THEN '3'
                          WHEN s BETWEEN 4 AND 5 THEN '4-5' WHEN s BETWEEN 6 AND 10 THEN '6-10'
                          WHEN s BETWEEN 11 AND 20 THEN '11-20' WHEN s >= 21 THEN '21+' END AS experience_bucket,
                     CAST(CASE WHEN s = 1 THEN 1 WHEN s = 2 THEN 2 WHEN s = 3 THEN 3 WHEN s BETWEEN 4 AND 5 THEN 4
                               WHEN s BETWEEN 6 AND 10 THEN 5 WHEN s BETWEEN 11 AND 20 THEN 6
                               WHEN s >= 21 THEN 7 END AS INTEGER) AS bucket_order FROM p)
SELECT experience_bucket, bucket_order, count(*)::BIGINT AS closed,
       count(*) FILTER (WHERE project_current_status = 'Fully Funded')::BIGINT AS funded,
       (count(*) FILTER (WHERE project_current_status = 'Fully Funded'))::DOUBLE / count(*) AS funded_rate
FROM b GROUP BY 1, 2
"""


def _gifts_by_period(donations: DataFrame, period: Column, name: str, with_donors: bool = True) -> DataFrame:
    gifts = distinct_donations(donations, "donor_id", "donation_amount", "donation_received_date").where(
        F.col("donation_received_date").isNotNull())
    aggs = [F.count(F.lit(1)).alias("gifts"), F.sum("donation_amount").cast(TOTAL).alias("total_amount")]
    if with_donors:
        aggs.append(F.count_distinct("donor_id").alias("donors"))
    return gifts.groupBy(period.alias(name)).agg(*aggs)


def monthly_donations(t: Tables) -> DataFrame:
    """Gifts, money and active donors per calendar month of receipt."""
    month = F.trunc(F.to_date("donation_received_date"), "month")
    return _gifts_by_period(t.donations, month, "month")


MONTHLY_DONATIONS_SQL = """
WITH d AS (SELECT DISTINCT donation_id, donor_id, donation_amount, donation_received_date FROM donations
           WHERE donation_received_date IS NOT NULL)
SELECT CAST(date_trunc('month', donation_received_date) AS DATE) AS month, count(*)::BIGINT AS gifts,
       CAST(sum(donation_amount) AS DECIMAL(28,2)) AS total_amount,
       count(DISTINCT donor_id)::BIGINT AS donors
FROM d GROUP BY 1
"""


def donations_by_year(t: Tables) -> DataFrame:
    """Money raised, gifts and distinct donors per calendar year of receipt."""
    return _gifts_by_period(t.donations, F.year("donation_received_date"), "year")


DONATIONS_BY_YEAR_SQL = """
WITH d AS (SELECT DISTINCT donation_id, donor_id, donation_amount, donation_received_date FROM donations
           WHERE donation_received_date IS NOT NULL)
SELECT CAST(year(donation_received_date) AS INTEGER) AS year, count(*)::BIGINT AS gifts,
       CAST(sum(donation_amount) AS DECIMAL(28,2)) AS total_amount,
       count(DISTINCT donor_id)::BIGINT AS donors
FROM d GROUP BY 1
"""


def donations_by_complete_year(t: Tables, cutoff: dt.date = dt.date(2018, 5, 31)) -> DataFrame:
    """Money and gifts per year of receipt, only for years complete at ``cutoff``.

    A year is complete when it ends on or before the cutoff, so every kept
    gift was received before 1 January of the year holding the day after the
    cutoff; that bound is a plain timestamp filter the scan can use.
    """
    first_open_year = dt.date((cutoff + dt.timedelta(days=1)).year, 1, 1)
    bound = F.lit(dt.datetime.combine(first_open_year, dt.time())).cast("timestamp_ntz")
    kept = t.donations.where(F.col("donation_received_date") < bound)
    return _gifts_by_period(kept, F.year("donation_received_date"), "year", with_donors=False)


DONATIONS_BY_COMPLETE_YEAR_SQL = """
WITH d AS (SELECT DISTINCT donation_id, donation_amount, donation_received_date FROM donations
           WHERE donation_received_date IS NOT NULL)
SELECT CAST(year(donation_received_date) AS INTEGER) AS year, count(*)::BIGINT AS gifts,
       CAST(sum(donation_amount) AS DECIMAL(28,2)) AS total_amount
FROM d WHERE make_date(year(donation_received_date), 12, 31) <= DATE '2018-05-31'
GROUP BY 1
"""


def funding_time_curve(t: Tables, as_of: dt.date = dt.date(2018, 5, 31)) -> DataFrame:
    """Per subject category, the share of projects fully funded within each number of days after posting.

    Projects posted shortly before ``as_of`` have had little time, so a plain share would make recent years look bad. Each project
    therefore counts only for the days on which it was watched (the Kaplan-Meier estimate). Categories shrink to a row for
    each day before they are sorted.
    """
    status, posted, funded_on = (F.col(f"project_{c}") for c in ("current_status", "posted_date", "fully_funded_date"))
    category = "project_subject_category_tree"
    rows = one_per(t.projects.select("project_id", category, "project_current_status", "project_posted_date", "project_fully_funded_date"),
                   "project_id").where(F.col(category).isNotNull() & posted.between(dt.date(2000, 1, 1), as_of)
                                       & (status.isin("Live", "Expired") | (status == "Fully Funded") & (funded_on >= posted)))
    funded = F.coalesce((status == "Fully Funded") & (funded_on <= F.lit(as_of)), F.lit(False))
    days = rows.groupBy(category, F.datediff(F.when(funded, funded_on).otherwise(F.lit(as_of)), posted).alias("day")).agg(
        F.count(F.lit(1)).alias("projects"), F.count_if(funded).alias("funded"))
    later = Window.partitionBy(category).orderBy(F.desc("day"))
    until = Window.partitionBy(category).orderBy("day")
    return (days.withColumn("at_risk", F.sum("projects").over(later)).where("funded > 0")
            .withColumn("funded_share", 1 - F.product(1 - F.col("funded") / F.col("at_risk")).over(until))
            .select(category, "day", "at_risk", "funded", "funded_share"))


# The curve as of 2018-05-31.
FUNDING_TIME_CURVE_SQL = """
WITH p AS (SELECT DISTINCT project_id, project_subject_category_tree, project_current_status AS status,
                  project_posted_date AS posted, project_fully_funded_date AS funded_on FROM projects),
     watched AS (SELECT project_subject_category_tree, coalesce(status = 'Fully Funded' AND funded_on <= DATE '2018-05-31', false) AS done,
                        CASE WHEN done THEN funded_on ELSE DATE '2018-05-31' END - posted AS day
                 FROM p WHERE project_subject_category_tree IS NOT NULL AND posted BETWEEN DATE '2000-01-01' AND DATE '2018-05-31'
                          AND (status IN ('Live', 'Expired') OR status = 'Fully Funded' AND funded_on >= posted)),
     days AS (SELECT project_subject_category_tree, CAST(day AS INTEGER) AS day, count(*) AS n, count(*) FILTER (done) AS funded
              FROM watched GROUP BY ALL),
     risk AS (SELECT *, CAST(sum(n) OVER (PARTITION BY project_subject_category_tree ORDER BY day DESC) AS BIGINT) AS at_risk FROM days)
SELECT project_subject_category_tree, day, at_risk, funded,
       1 - product(1 - funded / at_risk) OVER (PARTITION BY project_subject_category_tree ORDER BY day) AS funded_share
FROM risk WHERE funded > 0
"""
