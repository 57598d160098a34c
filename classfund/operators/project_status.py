"""Closing Live projects: fully funded once donations cover the cost, expired after their last day."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..schemas import PROJECTS
from ..sources.sinks import write_snapshot
from ..tables import one_per
from .common import distinct_donations

DEFAULT_AS_OF = dt.date(2018, 5, 31)


def funded_days(live: DataFrame, donations: DataFrame, as_of: dt.date) -> DataFrame:
    """(project_id, funded_on): the first day at whose end a project's gifts covered its cost.

    Only days with a gift count, up to ``as_of`` and the project's expiration date. Gifts are summed per
    project and day first, so the running total never sorts more than one row for each day of a project.
    """
    day = F.to_date("donation_received_date")
    counted = donations.where(F.col("donation_amount").isNotNull() & (day <= F.lit(as_of)))
    daily = (distinct_donations(counted, "project_id", "donation_amount", "donation_received_date")
             .join(live.select("project_id"), "project_id", "left_semi")
             .groupBy("project_id", day.alias("day")).agg(F.sum("donation_amount").alias("amount")))
    so_far = Window.partitionBy("project_id").orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    in_time = F.col("project_expiration_date").isNull() | (F.col("day") <= F.col("project_expiration_date"))
    return (daily.withColumn("total", F.sum("amount").over(so_far)).join(live, "project_id")
            .where((F.col("total") >= F.col("project_cost")) & in_time)
            .groupBy("project_id").agg(F.min("day").alias("funded_on")))


def updated_projects(projects: DataFrame, donations: DataFrame, as_of: dt.date) -> DataFrame:
    """All projects with their status on ``as_of``, and ``previous_status``. Only 'Live' ones change."""
    projects = one_per(projects, "project_id")
    is_live = F.coalesce(F.col("project_current_status") == "Live", F.lit(False))
    live = projects.where(is_live).select("project_id", "project_cost", "project_expiration_date")
    joined = projects.join(funded_days(live, donations, as_of), "project_id", "left")
    status = (F.when(~is_live, F.col("project_current_status"))
              .when(F.col("funded_on").isNotNull(), "Fully Funded")
              .when(F.col("project_expiration_date") < F.lit(as_of), "Expired").otherwise("Live"))
    return (joined.withColumns({"previous_status": F.col("project_current_status"), "project_current_status": status,
                                "project_fully_funded_date": F.coalesce("funded_on", "project_fully_funded_date")})
            .select(*PROJECTS.fieldNames(), "previous_status"))


def update_project_status(projects: DataFrame, donations: DataFrame, folder: str,
                          as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Write the updated projects as a new snapshot in ``folder``; returns each project's old and new status from it.

    The snapshot also keeps each project's ``previous_status``. Updating the snapshot again changes nothing.
    """
    updated = updated_projects(projects, donations, as_of)
    write_snapshot(updated, folder)
    return projects.sparkSession.read.schema(updated.schema).parquet(folder).select(
        "project_id", F.col("previous_status").alias("old_status"),
        F.col("project_current_status").alias("new_status"), "project_fully_funded_date")


# What the update returns for the default date.
UPDATE_PROJECT_STATUS_SQL = """
WITH p AS (SELECT DISTINCT * FROM projects),
     d AS (SELECT DISTINCT donation_id, project_id, donation_amount, CAST(donation_received_date AS DATE) AS day
           FROM donations
           WHERE donation_amount IS NOT NULL AND CAST(donation_received_date AS DATE) <= DATE '2018-05-31'),
     totals AS (SELECT a.project_id, a.day, (SELECT sum(donation_amount) FROM d b
                                             WHERE b.project_id = a.project_id AND b.day <= a.day) AS total
                FROM (SELECT DISTINCT project_id, day FROM d) a),
     funded AS (SELECT p.project_id, min(t.day) AS day FROM p JOIN totals t USING (project_id)
                WHERE p.project_current_status = 'Live' AND t.total >= p.project_cost
                  AND (p.project_expiration_date IS NULL OR t.day <= p.project_expiration_date)
                GROUP BY 1)
SELECT p.project_id, p.project_current_status AS old_status,
       CASE WHEN p.project_current_status IS DISTINCT FROM 'Live' THEN p.project_current_status
            WHEN f.day IS NOT NULL THEN 'Fully Funded'
            WHEN p.project_expiration_date < DATE '2018-05-31' THEN 'Expired' ELSE 'Live' END AS new_status,
       coalesce(f.day, p.project_fully_funded_date) AS project_fully_funded_date
FROM p LEFT JOIN funded f ON f.project_id = p.project_id
"""
