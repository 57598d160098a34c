"""Top-k rankings of items, vendors, donors and projects, resource cost by
year, and donor cities' share of their state.

Each ranking aggregates first (partial aggregation absorbs a vendor or donor
holding a large share of all rows), then takes a per-partition top-k that
Spark merges into ``k`` rows; only those rows are joined to titles.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..tables import Tables, one_per
from .common import TOTAL, donation_totals, ranked_top

LINE_COST = "decimal(38,4)"


def _line_cost() -> Column:
    """quantity x unit price; null when either is null."""
    return F.col("resource_quantity") * F.col("resource_unit_price")


def top_requested_items(t: Tables, k: int = 10) -> DataFrame:
    """Item names ranked by request lines, with their total quantity."""
    per_item = (
        t.resources.where(F.col("resource_item_name").isNotNull())
        .groupBy("resource_item_name")
        .agg(F.count(F.lit(1)).alias("lines"),
             F.sum("resource_quantity").cast("decimal(22,2)").alias("total_quantity"))
    )
    return ranked_top(per_item, [F.col("lines").desc(), F.col("resource_item_name")], k).select(
        "rank", "resource_item_name", "lines", "total_quantity")


TOP_REQUESTED_ITEMS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, resource_item_name) AS INTEGER) AS rank,
       resource_item_name, count(*)::BIGINT AS lines,
       CAST(sum(resource_quantity) AS DECIMAL(22,2)) AS total_quantity
FROM resources WHERE resource_item_name IS NOT NULL
GROUP BY resource_item_name ORDER BY rank LIMIT 10
"""


def top_vendors(t: Tables, k: int = 10) -> DataFrame:
    """Vendors ranked by the number of requested lines they supply."""
    per_vendor = (
        t.resources.where(F.col("resource_vendor_name").isNotNull())
        .groupBy("resource_vendor_name")
        .agg(F.count(F.lit(1)).alias("lines"),
             F.coalesce(F.sum(_line_cost()), F.lit(0)).cast(LINE_COST).alias("total_cost"))
    )
    return ranked_top(per_vendor, [F.col("lines").desc(), F.col("resource_vendor_name")], k).select(
        "rank", "resource_vendor_name", "lines", "total_cost")


TOP_VENDORS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, resource_vendor_name) AS INTEGER) AS rank,
       resource_vendor_name, count(*)::BIGINT AS lines,
       CAST(coalesce(sum(resource_quantity * resource_unit_price), 0) AS DECIMAL(38,4)) AS total_cost
FROM resources WHERE resource_vendor_name IS NOT NULL
GROUP BY resource_vendor_name ORDER BY rank LIMIT 10
"""


def resource_cost_by_year(t: Tables) -> DataFrame:
    """Lines and total cost of requested resources per posting year of their project.

    Resource lines are summed per project before the join, so the join sees
    one row per project on each side whatever the number of lines.
    """
    per_project = t.resources.groupBy("project_id").agg(
        F.count(F.lit(1)).alias("lines"), F.sum(_line_cost()).alias("cost"))
    years = one_per(
        t.projects.where(F.col("project_posted_date").isNotNull()).select("project_id", "project_posted_date"),
        "project_id")
    return (
        per_project.join(years, "project_id")
        .groupBy(F.year("project_posted_date").alias("year"))
        .agg(F.sum("lines").cast("bigint").alias("lines"),
             F.coalesce(F.sum("cost"), F.lit(0)).cast(LINE_COST).alias("total_cost"))
    )


RESOURCE_COST_BY_YEAR_SQL = """
WITH p AS (SELECT DISTINCT project_id, project_posted_date FROM projects WHERE project_posted_date IS NOT NULL)
SELECT CAST(year(p.project_posted_date) AS INTEGER) AS year, count(*)::BIGINT AS lines,
       CAST(coalesce(sum(r.resource_quantity * r.resource_unit_price), 0) AS DECIMAL(38,4)) AS total_cost
FROM resources r JOIN p USING (project_id) GROUP BY 1
"""


def project_cost_vs_resources(t: Tables) -> DataFrame:
    """Per project with requested resources: its stated cost beside the total of its resource lines.

    ``difference`` is cost minus the lines' total (null when the cost is
    missing); a large gap points at a cost or a resource list that is wrong.
    Lines are summed per project before the join with projects.
    """
    per_project = t.resources.groupBy("project_id").agg(
        F.count(F.lit(1)).alias("resource_lines"),
        F.coalesce(F.sum(_line_cost()), F.lit(0)).cast(LINE_COST).alias("resources_total"))
    projects = one_per(t.projects.select("project_id", "project_cost"), "project_id")
    return projects.join(per_project, "project_id").select(
        "project_id", "project_cost", "resource_lines", "resources_total",
        (F.col("project_cost") - F.col("resources_total")).cast(LINE_COST).alias("difference"))


PROJECT_COST_VS_RESOURCES_SQL = """
WITH p AS (SELECT DISTINCT project_id, project_cost FROM projects),
     r AS (SELECT project_id, count(*)::BIGINT AS resource_lines,
                  CAST(coalesce(sum(resource_quantity * resource_unit_price), 0) AS DECIMAL(38,4)) AS resources_total
           FROM resources GROUP BY 1)
SELECT p.project_id, p.project_cost, r.resource_lines, r.resources_total,
       CAST(p.project_cost - r.resources_total AS DECIMAL(38,4)) AS difference
FROM p JOIN r USING (project_id)
"""


def top_donors(t: Tables, k: int = 10) -> DataFrame:
    """Donors ranked by total amount given."""
    gifts = one_per(t.donations.where(F.col("donor_id").isNotNull())
                    .select("donation_id", "donor_id", "project_id", "donation_amount"), "donation_id")
    per_donor = gifts.groupBy("donor_id").agg(
        F.sum("donation_amount").cast(TOTAL).alias("total_donated"),
        F.count(F.lit(1)).alias("gifts"),
        F.count_distinct("project_id").alias("projects"),
    )
    return ranked_top(per_donor, [F.col("total_donated").desc_nulls_last(), F.col("donor_id")], k).select(
        "rank", "donor_id", "total_donated", "gifts", "projects")


TOP_DONORS_SQL = """
WITH d AS (SELECT DISTINCT donation_id, donor_id, project_id, donation_amount FROM donations
           WHERE donor_id IS NOT NULL),
     g AS (SELECT donor_id, CAST(sum(donation_amount) AS DECIMAL(28,2)) AS total_donated,
                  count(*)::BIGINT AS gifts, count(DISTINCT project_id)::BIGINT AS projects
           FROM d GROUP BY donor_id)
SELECT CAST(row_number() OVER (ORDER BY total_donated DESC NULLS LAST, donor_id) AS INTEGER) AS rank,
       donor_id, total_donated, gifts, projects
FROM g ORDER BY rank LIMIT 10
"""


def _known_project_totals(t: Tables) -> DataFrame:
    totals = donation_totals(t.donations)
    return totals.join(t.projects.select("project_id"), "project_id", "left_semi")


def _with_titles(t: Tables, top: DataFrame, *columns: str) -> DataFrame:
    """Attach project columns to the top-k rows.

    ``top`` holds at most k rows; Spark broadcasts it when that is small, and the projects scan then
    streams past it without a shuffle.
    """
    joined = t.projects.select("project_id", *columns).join(top, "project_id")
    return one_per(joined, "project_id")


def top_projects_by_donation_count(t: Tables, k: int = 10) -> DataFrame:
    """Projects ranked by number of gifts received."""
    top = ranked_top(_known_project_totals(t), [F.col("gifts").desc(), F.col("project_id")], k)
    return _with_titles(t, top, "project_title").select(
        "rank", "project_id", "project_title", "gifts", "total_donated")


TOP_PROJECTS_BY_DONATION_COUNT_SQL = """
WITH p AS (SELECT DISTINCT project_id, project_title FROM projects),
     d AS (SELECT DISTINCT donation_id, project_id, donation_amount FROM donations),
     t AS (SELECT project_id, count(*)::BIGINT AS gifts,
                  CAST(sum(donation_amount) AS DECIMAL(28,2)) AS total_donated FROM d GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY t.gifts DESC, p.project_id) AS INTEGER) AS rank,
       p.project_id, p.project_title, t.gifts, t.total_donated
FROM t JOIN p USING (project_id) ORDER BY rank LIMIT 10
"""


def top_projects_by_amount(t: Tables, k: int = 10) -> DataFrame:
    """Projects ranked by money raised."""
    top = ranked_top(_known_project_totals(t), [F.col("total_donated").desc_nulls_last(), F.col("project_id")], k)
    return _with_titles(t, top, "project_title", "project_cost").select(
        "rank", "project_id", "project_title", "project_cost", "total_donated", "gifts")


TOP_PROJECTS_BY_AMOUNT_SQL = """
WITH p AS (SELECT DISTINCT project_id, project_title, project_cost FROM projects),
     d AS (SELECT DISTINCT donation_id, project_id, donation_amount FROM donations),
     t AS (SELECT project_id, count(*)::BIGINT AS gifts,
                  CAST(sum(donation_amount) AS DECIMAL(28,2)) AS total_donated FROM d GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY t.total_donated DESC NULLS LAST, p.project_id) AS INTEGER) AS rank,
       p.project_id, p.project_title, p.project_cost, t.total_donated, t.gifts
FROM t JOIN p USING (project_id) ORDER BY rank LIMIT 10
"""


def donor_city_share(t: Tables) -> DataFrame:
    """Donors per state and city, and each city's share of its state's donors.

    State totals are an aggregation of the per-city counts joined back on the
    state, so a state holding most donors is still combined map-side.
    """
    per_city = (
        t.donors.where(F.col("donor_state").isNotNull() & F.col("donor_city").isNotNull())
        .groupBy("donor_state", "donor_city")
        .agg(F.count_distinct("donor_id").alias("donors"))
    )
    per_state = per_city.groupBy("donor_state").agg(F.sum("donors").alias("_state_donors"))
    return per_city.join(per_state, "donor_state").select(
        "donor_state", "donor_city", "donors",
        (F.col("donors").cast("double") / F.col("_state_donors").cast("double")).alias("share"))


DONOR_CITY_SHARE_SQL = """
WITH c AS (SELECT donor_state, donor_city, count(DISTINCT donor_id) AS donors FROM donors
           WHERE donor_state IS NOT NULL AND donor_city IS NOT NULL GROUP BY 1, 2)
SELECT donor_state, donor_city, donors::BIGINT AS donors,
       donors::DOUBLE / (sum(donors) OVER (PARTITION BY donor_state))::DOUBLE AS share
FROM c
"""
