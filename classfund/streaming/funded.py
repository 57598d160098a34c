"""Reporting each Live project once, at the donation request that completes its cost.

Running totals lie in a log beside the stream's checkpoint, each row tagged with its micro-batch. A
batch reads only the totals of earlier batches, so one that is run again after a failure
writes the same rows again, and reading keeps one of them. The log is cut into epochs of some batches. The first
batch of each copies the latest totals into it, so no batch reads more than one row per project and one epoch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.validation import validate_donation_requests
from ..operators.common import donation_totals
from ..operators.writes import donation_rows
from ..sources.sinks import folder_exists, write_snapshot
from ..tables import one_per
from .requests import BATCH, run_until_caught_up

BATCHES_PER_EPOCH = 50
TOTALS = "project_id string, total_donated decimal(28,2), batch_id bigint, epoch bigint"
REPORTS = ("project_id string, request_id bigint, arrived_at timestamp_ntz, project_cost decimal(18,2), "
           "total_donated decimal(28,2)")


def watched_projects(projects: DataFrame, donations: DataFrame) -> DataFrame:
    """(project_id, project_cost, starting_total) of Live projects whose donations don't cover the cost yet."""
    live = one_per(projects.where((F.col("project_current_status") == "Live") & F.col("project_cost").isNotNull())
                   .select("project_id", "project_cost"), "project_id")
    totals = donation_totals(donations, live.select("project_id"))
    start = F.coalesce("total_donated", F.lit(0)).cast("decimal(28,2)")
    return (live.join(totals, "project_id", "left").select("project_id", "project_cost", start.alias("starting_total"))
            .where(F.col("starting_total") < F.col("project_cost")))


def completed(requests: DataFrame, standing: DataFrame) -> DataFrame:
    """The request that lifts each project's total to its cost, by ascending ``request_id``.

    ``standing`` has each project's cost and total before these requests. Single requests are put in order
    only for projects that the requests complete, which happens to each project once.
    """
    sums = requests.groupBy("project_id").agg(F.sum("donation_amount").alias("amount"))
    reached = (standing.where(F.col("total") < F.col("project_cost")).join(sums, "project_id")
               .where(F.col("total") + F.col("amount") >= F.col("project_cost")).drop("amount"))
    so_far = Window.partitionBy("project_id").orderBy("request_id").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    after = (F.col("total") + F.sum("donation_amount").over(so_far)).cast("decimal(28,2)")
    return (requests.join(reached, "project_id").withColumn("total_donated", after)
            .where(F.col("total_donated") >= F.col("project_cost")).groupBy("project_id")
            .agg(F.min_by(F.struct("request_id", F.col("donation_received_date").alias("arrived_at"),
                                   "project_cost", "total_donated"), "request_id").alias("first"))
            .select("project_id", "first.*"))


def _totals_before(spark: SparkSession, folder: str, epoch: int, batch_id: int) -> DataFrame:
    """(project_id, before): the latest totals in an epoch of the log from batches before ``batch_id``."""
    return (spark.read.schema(TOTALS).parquet(f"{folder}/totals").where((F.col("epoch") == epoch) & (F.col(BATCH) < batch_id))
            .groupBy("project_id").agg(F.max_by("total_donated", BATCH).alias("before")))


def _log_totals(totals: DataFrame, folder: str, epoch: int, batch_id: int) -> None:
    (totals.withColumns({BATCH: F.lit(batch_id).cast("bigint"), "epoch": F.lit(epoch).cast("bigint")})
     .write.mode("append").partitionBy("epoch").parquet(f"{folder}/totals"))


def stream_funded_projects(spark: SparkSession, source: DataFrame, projects: DataFrame, donations: DataFrame,
                           folder: str) -> DataFrame:
    """Follow streamed donation requests and report each project that they complete.

    The projects to watch, the totals, the reports and the stream's progress are kept below ``folder``. A later
    call with the same folder goes on where the last one stopped, from the totals it had, not from the
    present ``donations``.
    """
    if not folder_exists(spark, f"{folder}/watched"):
        write_snapshot(watched_projects(projects, donations), f"{folder}/watched")
    watched = spark.read.parquet(f"{folder}/watched")
    spark.createDataFrame([], TOTALS).write.mode("append").partitionBy("epoch").parquet(f"{folder}/totals")
    spark.createDataFrame([], REPORTS).write.mode("append").parquet(f"{folder}/reports")

    def follow(batch: DataFrame, batch_id: int) -> None:
        epoch = batch_id // BATCHES_PER_EPOCH
        if epoch and batch_id % BATCHES_PER_EPOCH == 0:
            latest = _totals_before(spark, folder, epoch - 1, batch_id).withColumnRenamed("before", "total_donated")
            _log_totals(latest, folder, epoch, batch_id - 1)
        requests = batch.join(watched.select("project_id"), "project_id", "left_semi").persist()
        own = requests.groupBy("project_id").agg(F.sum("donation_amount").alias("amount"))
        standing = (watched.join(own, "project_id").join(_totals_before(spark, folder, epoch, batch_id), "project_id", "left")
                    .select("project_id", "project_cost", "amount", F.coalesce("before", "starting_total").alias("total")))
        completed(requests, standing.drop("amount")).write.mode("append").parquet(f"{folder}/reports")
        after = (F.col("total") + F.col("amount")).cast("decimal(28,2)")
        _log_totals(standing.select("project_id", after.alias("total_donated")), folder, epoch, batch_id)
        requests.unpersist()

    accepted = donation_rows(validate_donation_requests(source)).select(
        "request_id", "project_id", "donation_amount", "donation_received_date")
    run_until_caught_up([accepted.writeStream.foreachBatch(follow).option("checkpointLocation", f"{folder}/progress")
                         .trigger(availableNow=True).start()])
    return one_per(spark.read.schema(REPORTS).parquet(f"{folder}/reports"), "project_id")


# What is reported once all requests have been read.
STREAM_FUNDED_PROJECTS_SQL = """
WITH p AS (SELECT DISTINCT project_id, project_cost FROM projects
           WHERE project_current_status = 'Live' AND project_cost IS NOT NULL),
     d AS (SELECT DISTINCT donation_id, project_id, donation_amount FROM donations),
     start AS (SELECT p.project_id, p.project_cost, coalesce(sum(d.donation_amount), 0) AS total
               FROM p LEFT JOIN d USING (project_id) GROUP BY ALL),
     r AS (SELECT request_id, project_id, arrived_at, CAST(trim(amount) AS DECIMAL(18,2)) AS amount
           FROM donation_requests
           WHERE regexp_full_match(trim(amount), '[0-9]+(\\.[0-9]{1,2})?')
             AND TRY_CAST(trim(amount) AS DECIMAL(18,2)) IS NOT NULL
             AND (donor_opt IS NULL OR trim(donor_opt) = ''
                  OR lower(trim(donor_opt)) IN ('true', 'yes', '1', 'false', 'no', '0'))
             AND (cart_seq IS NULL OR (regexp_full_match(cart_seq, '[0-9]+') AND TRY_CAST(cart_seq AS INTEGER) IS NOT NULL))),
     running AS (SELECT s.project_id, r.request_id, r.arrived_at, s.project_cost,
                        s.total + sum(r.amount) OVER (PARTITION BY s.project_id ORDER BY r.request_id) AS total_donated
                 FROM start s JOIN r USING (project_id) WHERE s.total < s.project_cost)
SELECT project_id, request_id, arrived_at, project_cost, CAST(total_donated AS DECIMAL(28,2)) AS total_donated
FROM running WHERE total_donated >= project_cost
QUALIFY row_number() OVER (PARTITION BY project_id ORDER BY request_id) = 1
"""
