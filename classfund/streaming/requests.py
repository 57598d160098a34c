"""Streaming versions of the request writes and the running totals.

Sources are the request tables read as file streams, so new files dropped
into the source folder are picked up on the next trigger. Every query keeps
its progress in its own checkpoint folder and can be stopped and restarted
at any point:

* appends (accepted donations or projects, and the rejected requests) use
  Spark's file sink, whose commit log makes each micro-batch land exactly
  once, even when a batch is replayed after a failure;
* running aggregates (totals per project, counts per hour, latest prefix
  per teacher) run in update mode and write each micro-batch's changed rows,
  tagged with the batch id, to an upsert log; reading the log keeps the row
  of the latest batch per key, so a replayed batch only repeats identical
  rows.

``run_until_caught_up`` processes everything available and stops, which is
how a scheduled job drives these queries; a long-running service would use
a processing-time trigger instead.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StructField, StructType

from ..functions.validation import validate_donation_requests, validate_project_requests
from ..operators.writes import donation_rows, latest_prefix_requests, merge_prefixes, project_rows, rejected_rows
from ..schemas import DONATIONS, PROJECTS, SCHEMAS
from ..tables import table_path

BATCH = "batch_id"


def read_request_stream(spark: SparkSession, root: str, name: str, files_per_trigger: int | None = None) -> DataFrame:
    """A stored table as a file stream: a folder of Parquet files, or a single file under ``root``."""
    path = table_path(root, name)
    reader = spark.readStream.schema(SCHEMAS[name])
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    local = path[len("file://"):] if path.startswith("file://") else path[len("file:"):] \
        if path.startswith("file:") else path
    if "://" not in local and os.path.isfile(local):
        # A file stream reads folders: watch the table's folder for this file name.
        return reader.option("pathGlobFilter", os.path.basename(path)).parquet(os.path.dirname(path))
    return reader.parquet(path)


def run_until_caught_up(queries: list[StreamingQuery]) -> None:
    for q in queries:
        q.awaitTermination()
        if q.exception() is not None:
            raise q.exception()


def _append_stream(rows: DataFrame, folder: str, checkpoint: str) -> StreamingQuery:
    return (rows.writeStream.format("parquet").outputMode("append")
            .option("path", folder).option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).start())


def _upsert_log_stream(rows: DataFrame, folder: str, checkpoint: str) -> StreamingQuery:
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn(BATCH, F.lit(batch_id).cast("bigint")).write.mode("append").parquet(folder)

    # A stream without input writes no batch; the log can then be read as empty.
    rows.sparkSession.createDataFrame([], StructType([*rows.schema, StructField(BATCH, LongType())])).write.mode("append").parquet(folder)
    return (rows.writeStream.outputMode("update").foreachBatch(write_batch)
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def read_upsert_log(spark: SparkSession, folder: str, keys: list[str]) -> DataFrame:
    """The current rows of an upsert log: per key, the row written by the latest batch.

    ``max_by`` combines map-side, so a key updated in every batch costs one
    partial row per task.
    """
    log = spark.read.parquet(folder)
    values = [c for c in log.columns if c not in keys and c != BATCH]
    latest = log.groupBy(*keys).agg(F.max_by(F.struct(*values, BATCH), BATCH).alias("_row"))
    return latest.select(*keys, *[F.col(f"_row.{c}").alias(c) for c in values])


def compact_upsert_log(spark: SparkSession, folder: str, keys: list[str], compacted: str) -> None:
    """Write the current rows of an upsert log, with their batch ids, to a new folder.

    The log grows by the changed rows of every micro-batch; a compacted copy
    holds one row per key and reads the same. The stream can keep appending
    to ``compacted`` afterwards, since batch ids only grow. The original
    folder is left as it is.
    """
    log = spark.read.parquet(folder)
    values = [c for c in log.columns if c not in keys and c != BATCH]
    latest = log.groupBy(*keys).agg(F.max_by(F.struct(*values, BATCH), BATCH).alias("_row"))
    latest.select(*keys, *[F.col(f"_row.{c}").alias(c) for c in values + [BATCH]]) \
        .write.mode("errorifexists").parquet(compacted)


def stream_donation_requests(spark: SparkSession, source: DataFrame, donations_table: str,
                             rejects_folder: str, checkpoint_root: str) -> None:
    """Validate streamed donation requests; append accepted ones to the donations table.

    Rejected requests go to ``rejects_folder`` with a reason. Late requests
    are accepted like any other: validation has no time limit.
    """
    validated = validate_donation_requests(source)
    accepted = donation_rows(validated).select(*DONATIONS.fieldNames())
    run_until_caught_up([
        _append_stream(accepted, donations_table, f"{checkpoint_root}/accepted"),
        _append_stream(rejected_rows(validated, source.columns), rejects_folder, f"{checkpoint_root}/rejected"),
    ])


def stream_project_requests(spark: SparkSession, source: DataFrame, projects_table: str,
                            rejects_folder: str, checkpoint_root: str) -> None:
    """Validate streamed new-project requests; append accepted ones to the projects table as Live."""
    validated = validate_project_requests(source)
    accepted = project_rows(validated).select(*PROJECTS.fieldNames())
    run_until_caught_up([
        _append_stream(accepted, projects_table, f"{checkpoint_root}/accepted"),
        _append_stream(rejected_rows(validated, source.columns), rejects_folder, f"{checkpoint_root}/rejected"),
    ])


def stream_project_totals(spark: SparkSession, source: DataFrame, log_folder: str, checkpoint: str) -> None:
    """Running gift count, amount and last arrival per project from accepted donation requests."""
    accepted = donation_rows(validate_donation_requests(source)).where(F.col("project_id").isNotNull())
    totals = accepted.groupBy("project_id").agg(
        F.count(F.lit(1)).alias("gifts"),
        F.sum("donation_amount").cast("decimal(28,2)").alias("total_amount"),
        F.max("donation_received_date").alias("last_arrival"),
    )
    run_until_caught_up([_upsert_log_stream(totals, log_folder, checkpoint)])


def stream_hourly_donations(spark: SparkSession, source: DataFrame, log_folder: str, checkpoint: str) -> None:
    """Accepted requests and money per hour of the donor's send time, late arrivals included.

    Windows are by ``sent_at``. No request is ever dropped: a late one updates
    its (old) window, and the state is one small row per hour.
    """
    validated = validate_donation_requests(source).where(F.col("reason").isNull())
    late = F.col("arrived_at") > F.col("sent_at") + F.expr("INTERVAL 1 HOUR")
    hourly = validated.groupBy(F.window("sent_at", "1 hour").alias("w")).agg(
        F.count(F.lit(1)).alias("requests"),
        F.sum("donation_amount").cast("decimal(28,2)").alias("total_amount"),
        F.count_if(late).alias("late"),
    ).select(F.col("w.start").alias("hour_start"), "requests", "total_amount", "late")
    run_until_caught_up([_upsert_log_stream(hourly, log_folder, checkpoint)])


def stream_prefix_changes(spark: SparkSession, source: DataFrame, log_folder: str, checkpoint: str) -> None:
    """Keep the latest valid prefix request per teacher id as requests stream in.

    The state holds one row per teacher id with the greatest (time, id) seen
    so far, so a request arriving late with an older time never overwrites
    a newer one.
    """
    run_until_caught_up([_upsert_log_stream(latest_prefix_requests(source), log_folder, checkpoint)])


def teachers_with_streamed_prefixes(spark: SparkSession, teachers: DataFrame, log_folder: str) -> DataFrame:
    """The teachers table with the streamed winning prefixes applied."""
    return merge_prefixes(teachers, read_upsert_log(spark, log_folder, ["teacher_id"]))


# Final results of the streams once caught up, in DuckDB SQL over views
# named after the tables (accepted requests as in the batch writes).
def _over_accepted(body: str) -> str:
    from ..operators.writes import ACCEPTED_DONATION_REQUESTS_SQL
    return f"WITH a AS ({ACCEPTED_DONATION_REQUESTS_SQL}),\n     s AS (SELECT a.*, q.sent_at FROM a JOIN donation_requests q USING (request_id))\n{body}"


STREAM_PROJECT_TOTALS_SQL = _over_accepted("""
SELECT project_id, count(*)::BIGINT AS gifts, CAST(sum(donation_amount) AS DECIMAL(28,2)) AS total_amount,
       max(donation_received_date) AS last_arrival
FROM s WHERE project_id IS NOT NULL GROUP BY 1
""")

STREAM_HOURLY_DONATIONS_SQL = _over_accepted("""
SELECT date_trunc('hour', sent_at) AS hour_start, count(*)::BIGINT AS requests,
       CAST(sum(donation_amount) AS DECIMAL(28,2)) AS total_amount,
       count(*) FILTER (WHERE donation_received_date > sent_at + INTERVAL 1 HOUR)::BIGINT AS late
FROM s GROUP BY 1
""")


def _stream_projects_sql() -> str:
    from ..operators.writes import ACCEPTED_PROJECT_REQUESTS_SQL
    return (f"SELECT * EXCLUDE (teacher_project_posted_sequence, project_fully_funded_date) "
            f"FROM ({ACCEPTED_PROJECT_REQUESTS_SQL})")


STREAM_PROJECT_REQUESTS_SQL = _stream_projects_sql()
