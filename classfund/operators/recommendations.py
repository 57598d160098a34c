"""Open projects to suggest to past donors, and how often such suggestions were taken."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import materialize
from ..tables import Tables, one_per
from .common import distinct_donations, donation_totals, rank_within


def favourite_categories(t: Tables, donations: DataFrame) -> DataFrame:
    """(donor_id, donor_state, category): the subject category that each known donor gave to most often."""
    categories = one_per(t.projects.select("project_id", F.col("project_subject_category_tree").alias("category")),
                         "project_id").where(F.col("category").isNotNull())
    counts = (distinct_donations(donations, "donor_id", "project_id").join(categories, "project_id")
              .groupBy("donor_id", "category").agg(F.count(F.lit(1)).alias("gifts")))
    best = counts.groupBy("donor_id").agg(F.min(F.struct(-F.col("gifts"), "category")).alias("best"))
    donors = one_per(t.donors.select("donor_id", "donor_state"), "donor_id")
    return donors.join(best, "donor_id").select("donor_id", "donor_state", "best.category")


def open_projects(t: Tables, donations: DataFrame, is_open: Column) -> DataFrame:
    """(project_id, category, school_state, missing) of the projects that ``is_open`` holds for and that still lack money."""
    live = one_per(t.projects.where(is_open & F.col("project_cost").isNotNull()
                                    & F.col("project_subject_category_tree").isNotNull())
                   .select("project_id", "school_id", "project_cost", "project_subject_category_tree"), "project_id")
    schools = one_per(t.schools.select("school_id", "school_state"), "school_id")
    given = donation_totals(donations, live.select("project_id")).select("project_id", "total_donated")
    missing = (F.col("project_cost") - F.coalesce("total_donated", F.lit(0).cast("decimal(28,2)"))).cast("decimal(29,2)")
    return (live.join(given, "project_id", "left").join(schools, "school_id", "left")
            .select("project_id", F.col("project_subject_category_tree").alias("category"), "school_state",
                    missing.alias("missing")).where(F.col("missing") > 0))


def _donors_and_projects(t: Tables, donations: DataFrame, is_open: Column) -> tuple[DataFrame, DataFrame, DataFrame]:
    """What suggestions are made from: donors with their category and the number of its open projects that they gave to
    (``known``), open projects, and the pairs (donor_id, project_id, category) of gifts to open projects."""
    # Few gifts went to projects that are open, so the rest is left out once, before anything is joined or counted.
    gifts = materialize(donations.select("donation_id", "donor_id", "project_id", "donation_amount")
                        .join(t.projects.where(is_open).select("project_id"), "project_id", "left_semi"))
    projects = materialize(open_projects(t, gifts, is_open))
    given = gifts.select("donor_id", "project_id").distinct().join(projects.select("project_id", "category"), "project_id")
    known = given.groupBy("donor_id", "category").agg(F.count(F.lit(1)).alias("known"))
    donors = (favourite_categories(t, donations).join(known, ["donor_id", "category"], "left")
              .withColumn("known", F.coalesce("known", F.lit(0))))
    return materialize(donors), projects, given


def _suggested(donors: DataFrame, projects: DataFrame, given: DataFrame, k: int) -> DataFrame:
    """Up to ``k`` open projects of each donor's favourite category, those of the donor's own state first.

    Donors of one category and state are offered the same projects in the same order, so there is one list for all of them. A donor
    who already gave to g of the category's open projects needs no more than the first k + g of it. Projects are
    ranked once for each category, and for each category and state. If the first n of a state don't fill a
    list of n, the state has fewer, so the others are among the first 2 n of the category.
    """
    order = [F.col("missing").desc(), F.col("project_id")]
    donors = donors.withColumn("enough", (F.col("known") + k).cast("int"))
    most = donors.agg(F.max("enough")).first()[0] or 0
    in_state = rank_within(projects.where(F.col("school_state").isNotNull()), ["category", "school_state"], order, "place")
    in_category = rank_within(projects, ["category"], order, "place")

    groups = donors.groupBy("category", "donor_state").agg(F.max("enough").alias("longest"))
    near = (groups.withColumn("place", F.explode(F.sequence(F.lit(1), F.col("longest"))))
            .join(in_state.where(F.col("place") <= most).withColumnRenamed("school_state", "donor_state"),
                  ["category", "donor_state", "place"])
            .select("category", "donor_state", "project_id", "missing", F.lit(True).alias("same_state")))
    far = (groups.withColumn("place", F.explode(F.sequence(F.lit(1), 2 * F.col("longest"))))
           .join(in_category.where(F.col("place") <= 2 * most), ["category", "place"])
           .where(~F.coalesce(F.col("school_state") == F.col("donor_state"), F.lit(False)))
           .select("category", "donor_state", "project_id", "missing", F.lit(False).alias("same_state")))
    listed = Window.partitionBy("category", "donor_state").orderBy(F.col("same_state").desc(), *order)
    lists = (near.unionByName(far).withColumn("place", F.row_number().over(listed))
             .withColumnRenamed("donor_state", "listed_state"))

    offered = (donors.withColumn("place", F.explode(F.sequence(F.lit(1), F.col("enough"))))
               .join(lists, ["category", "place"]).where(F.col("donor_state").eqNullSafe(F.col("listed_state")))
               .select("donor_id", "place", "project_id", "category", "same_state", "missing"))
    return (offered.join(given.select("donor_id", "project_id"), ["donor_id", "project_id"], "left_anti")
            .withColumn("rank", F.row_number().over(Window.partitionBy("donor_id").orderBy("place"))).where(F.col("rank") <= k)
            .select("donor_id", "rank", "project_id", "category", "same_state", "missing"))


def recommend_projects(t: Tables, k: int = 5) -> DataFrame:
    """Up to ``k`` Live projects for each past donor that they haven't given to yet."""
    return _suggested(*_donors_and_projects(t, t.donations, F.col("project_current_status") == "Live"), k)


def evaluate_recommendations(t: Tables, split: dt.date = dt.date(2018, 1, 1), k: int = 5) -> DataFrame:
    """For each rank, how often donors later gave to the project that was suggested to them when ``split`` began.

    Suggestions use only donations before ``split`` and projects that were open then. Judged are donors who gave again
    from ``split`` on. ``chance_rate`` is what a random choice among each donor's candidates would have hit. Gifts
    without a date don't count.
    """
    day = F.lit(split)
    later = t.donations.where(F.col("donation_received_date") >= day).select("donor_id", "project_id").distinct()
    is_open = ((F.col("project_posted_date") < day)
               & F.coalesce(F.col("project_expiration_date") >= day, F.lit(True))
               & F.coalesce(F.col("project_fully_funded_date") >= day, F.lit(True)))
    donors, projects, given = _donors_and_projects(t, t.donations.where(F.col("donation_received_date") < day), is_open)
    donors = donors.join(later, "donor_id", "left_semi")

    # Candidates are counted, not listed: the open projects of the category less those the donor knew.
    taken = (later.join(projects.select("project_id", "category"), "project_id")
             .join(given.select("donor_id", "project_id"), ["donor_id", "project_id"], "left_anti")
             .groupBy("donor_id", "category").agg(F.count(F.lit(1)).alias("taken")))
    sizes = projects.groupBy("category").agg(F.count(F.lit(1)).alias("size"))
    chances = (donors.join(sizes, "category").join(taken, ["donor_id", "category"], "left")
               .select("donor_id", F.try_divide(F.coalesce("taken", F.lit(0)), F.col("size") - F.col("known")).alias("chance")))
    hits = later.withColumn("hit", F.lit(1))
    return (_suggested(donors, projects, given, k).join(hits, ["donor_id", "project_id"], "left").join(chances, "donor_id")
            .groupBy("rank").agg(F.count(F.lit(1)).alias("donors"), F.count("hit").alias("hits"),
                                 (F.count("hit") / F.count(F.lit(1))).alias("hit_rate"), F.avg("chance").alias("chance_rate")))


# What is recommended with k = 5.
RECOMMEND_PROJECTS_SQL = """
WITH p AS (SELECT DISTINCT project_id, school_id, project_cost, project_current_status AS status,
                  project_subject_category_tree AS category FROM projects),
     d AS (SELECT DISTINCT donation_id, donor_id, project_id, donation_amount FROM donations),
     s AS (SELECT DISTINCT school_id, school_state FROM schools),
     counts AS (SELECT donor_id, category, count(*) AS n FROM d JOIN p USING (project_id)
                WHERE category IS NOT NULL GROUP BY ALL),
     favourite AS (SELECT DISTINCT donor_id, donor_state, category
                   FROM (SELECT *, row_number() OVER (PARTITION BY donor_id ORDER BY n DESC, category) AS place FROM counts)
                   JOIN donors USING (donor_id) WHERE place = 1),
     totals AS (SELECT project_id, sum(donation_amount) AS total FROM d GROUP BY 1),
     candidates AS (SELECT f.donor_id, p.project_id, f.category,
                           coalesce(s.school_state = f.donor_state, false) AS same_state,
                           CAST(p.project_cost - coalesce(t.total, 0) AS DECIMAL(29,2)) AS missing
                    FROM favourite f JOIN p ON p.category = f.category AND p.status = 'Live'
                    LEFT JOIN totals t ON t.project_id = p.project_id LEFT JOIN s ON s.school_id = p.school_id
                    WHERE NOT EXISTS (SELECT 1 FROM d WHERE d.donor_id = f.donor_id AND d.project_id = p.project_id)),
     ranked AS (SELECT *, CAST(row_number() OVER (PARTITION BY donor_id
                                                  ORDER BY same_state DESC, missing DESC, project_id) AS INTEGER) AS rank
                FROM candidates WHERE missing > 0)
SELECT donor_id, rank, project_id, category, same_state, missing FROM ranked WHERE rank <= 5
"""

# How often suggestions made for 2018-01-01 with k = 5 were taken.
EVALUATE_RECOMMENDATIONS_SQL = """
WITH p AS (SELECT DISTINCT project_id, school_id, project_cost, project_subject_category_tree AS category,
                  project_posted_date < DATE '2018-01-01' AND coalesce(project_expiration_date >= DATE '2018-01-01', true)
                    AND coalesce(project_fully_funded_date >= DATE '2018-01-01', true) AS open FROM projects),
     dated AS (SELECT DISTINCT donation_id, donor_id, project_id, donation_amount,
                      donation_received_date >= TIMESTAMP '2018-01-01' AS later
               FROM donations WHERE donation_received_date IS NOT NULL),
     past AS (SELECT * FROM dated WHERE NOT later),
     gifts AS (SELECT DISTINCT donor_id, project_id FROM dated WHERE later),
     s AS (SELECT DISTINCT school_id, school_state FROM schools),
     favourite AS (SELECT DISTINCT donor_id, donor_state, category
                   FROM (SELECT donor_id, category, row_number() OVER (PARTITION BY donor_id ORDER BY count(*) DESC, category) AS place
                         FROM past JOIN p USING (project_id) WHERE category IS NOT NULL GROUP BY donor_id, category)
                   JOIN donors USING (donor_id) WHERE place = 1 AND donor_id IN (SELECT donor_id FROM gifts)),
     totals AS (SELECT project_id, sum(donation_amount) AS total FROM past GROUP BY 1),
     candidates AS (SELECT f.donor_id, p.project_id, coalesce(s.school_state = f.donor_state, false) AS same_state,
                           p.project_cost - coalesce(t.total, 0) AS missing, g.project_id IS NOT NULL AS hit
                    FROM favourite f JOIN p ON p.category = f.category AND p.open
                    LEFT JOIN totals t ON t.project_id = p.project_id LEFT JOIN s ON s.school_id = p.school_id
                    LEFT JOIN gifts g ON g.donor_id = f.donor_id AND g.project_id = p.project_id
                    WHERE p.project_cost - coalesce(t.total, 0) > 0
                      AND NOT EXISTS (SELECT 1 FROM past d WHERE d.donor_id = f.donor_id AND d.project_id = p.project_id)),
     ranked AS (SELECT *, avg(hit::INTEGER) OVER (PARTITION BY donor_id) AS chance,
                       CAST(row_number() OVER (PARTITION BY donor_id
                                               ORDER BY same_state DESC, missing DESC, project_id) AS INTEGER) AS rank
                FROM candidates)
SELECT rank, count(*) AS donors, count(*) FILTER (hit) AS hits, avg(hit::INTEGER) AS hit_rate, avg(chance) AS chance_rate
FROM ranked WHERE rank <= 5 GROUP BY rank
"""
