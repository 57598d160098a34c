"""Repeated donation requests in a stream, whole and cut into batches with a stop in between."""

from __future__ import annotations

import pytest

from classfund.plans import jobs
from classfund.streaming import repeats
from classfund.streaming.requests import read_request_stream
from classfund.tables import read_table

from .conftest import assert_same_result, data_root


@pytest.mark.parametrize("data_set", ["sf0.01", "odd"])
def test_repeats_are_those_of_all_requests(spark, data_set):
    root = data_root(data_set)
    assert_same_result(jobs.stream_repeated_donations(spark, root), root, repeats.STREAM_REPEATED_DONATIONS_SQL)


def test_batches_and_restarts_change_nothing(spark, tmp_path):
    root, table = data_root("sf0.01"), str(tmp_path / "donation_requests.parquet")
    requests = read_table(spark, root, "donation_requests")
    middle = requests.selectExpr("percentile(request_id, 0.5)").first()[0]
    for i, part in enumerate((f"request_id <= {middle}", f"request_id > {middle}")):
        requests.where(part).coalesce(1).write.mode("append").parquet(table)
        source = read_request_stream(spark, str(tmp_path), "donation_requests", files_per_trigger=1)
        repeats.stream_repeated_donations(spark, source, str(tmp_path / "out"))
    found = repeats.repeated_donations(spark, str(tmp_path / "out"))
    assert_same_result(found, root, repeats.STREAM_REPEATED_DONATIONS_SQL)
    accepted = jobs.apply_donation_requests(spark, root).count()
    assert repeats.booked_donations(spark, str(tmp_path / "out")).count() == accepted - found.count()
