"""Telling repeated donation requests from first ones as they stream in, so that no gift is booked twice.

The stream's state keeps the first request's id for each different payload. Spark saves it with the progress, so a batch reads
only its own requests, however long the stream has been running, and a restart goes on with the same state.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.types import BooleanType, LongType, StructField, StructType

from ..functions.validation import validate_donation_requests
from ..operators.writes import ACCEPTED_DONATION_REQUESTS_SQL
from ..schemas import DONATIONS
from .requests import run_until_caught_up

# What makes two requests the same, compared as sent.
PAYLOAD = ["sent_at", "donor", "donor_opt", "amount", "cart_seq", "project_id"]


REQUESTS = StructType([StructField("request_id", LongType()), StructField("first_request_id", LongType()), *DONATIONS.fields,
                       StructField("repeated", BooleanType())])
# Rows pass the state as text, with every digit of a time.
EXACT = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}


def with_first_request(accepted: DataFrame) -> DataFrame:
    """Streamed rows (``key``, ``request_id``, ``row``) with ``first_request_id``, the least id among those with the same key.

    Requests must arrive in the order of their ids; within a batch any order will do.
    """

    def compare(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        if not state.exists:
            batches = list(batches)
            state.update((int(min(b["request_id"].min() for b in batches)),))
        first = state.get[0]
        for batch in batches:
            yield batch[["request_id", "row"]].assign(first_request_id=first)

    return accepted.groupBy("key").applyInPandasWithState(
        compare, "request_id long, row string, first_request_id long", "first long", "append", GroupStateTimeout.NoTimeout)


def stream_repeated_donations(spark: SparkSession, source: DataFrame, folder: str) -> None:
    """Mark every accepted request of the stream as first or repeated, below ``folder``.

    Progress is kept there as well: a later call with the same folder goes on where this one stopped.
    """
    accepted = validate_donation_requests(source).where(F.col("reason").isNull())
    donation = F.struct("project_id", "donation_id", F.col("donor").alias("donor_id"), "donation_included_optional_donation",
                        "donation_amount", "donor_cart_sequence", F.col("arrived_at").alias("donation_received_date"))
    # As JSON a null is no text, not even 'null', so it equals nulls alone.
    key = F.sha2(F.to_json(F.struct(*PAYLOAD), EXACT), 256)
    marked = with_first_request(accepted.select("request_id", key.alias("key"), F.to_json(donation, EXACT).alias("row")))
    typed = marked.withColumn("row", F.from_json("row", DONATIONS, EXACT)).select(
        "request_id", "first_request_id", "row.*", (F.col("request_id") != F.col("first_request_id")).alias("repeated"))
    run_until_caught_up([typed.writeStream.format("parquet").outputMode("append").partitionBy("repeated")
                         .option("path", f"{folder}/requests").option("checkpointLocation", f"{folder}/progress")
                         .trigger(availableNow=True).start()])


def booked_donations(spark: SparkSession, folder: str) -> DataFrame:
    """The donations table that the stream appends to: first requests only."""
    return spark.read.schema(REQUESTS).parquet(f"{folder}/requests").where(~F.col("repeated")).select(*DONATIONS.fieldNames())


def repeated_donations(spark: SparkSession, folder: str) -> DataFrame:
    """The accepted requests that repeat an earlier one, and which."""
    return spark.read.schema(REQUESTS).parquet(f"{folder}/requests").where("repeated").select(
        "request_id", "first_request_id", "donor_id", "project_id", "donation_amount", F.col("donation_received_date").alias("arrived_at"))


# What is reported once all requests have been read.
STREAM_REPEATED_DONATIONS_SQL = f"""
WITH a AS ({ACCEPTED_DONATION_REQUESTS_SQL}),
     r AS (SELECT request_id, min(request_id) OVER (PARTITION BY sent_at, donor, donor_opt, amount, cart_seq, q.project_id) AS first_request_id,
                  donor AS donor_id, q.project_id, a.donation_amount, arrived_at
           FROM donation_requests q JOIN a USING (request_id))
SELECT * FROM r WHERE request_id <> first_request_id
"""
