"""Batch writes and their streaming versions: results equal the SQL statement
of what they produce, reruns append nothing twice, and streams resume from
their checkpoint after a stop."""

from __future__ import annotations

import os
import re
import tempfile

import pyarrow.parquet as pq
import pytest

from classfund.operators import profiling, writes
from classfund.plans import jobs
from classfund.streaming import requests as streams

from .conftest import assert_same_result, data_root, duck_rows, normalized


def _scratch() -> str:
    return tempfile.mkdtemp(prefix="classfund-test-")


@pytest.mark.parametrize("data_set", ["sf0.01", "odd"])
def test_donation_requests_append_once(spark, data_set):
    root, out = data_root(data_set), _scratch()
    accepted = jobs.apply_donation_requests(spark, root, out)
    assert_same_result(accepted, root, writes.ACCEPTED_DONATION_REQUESTS_SQL)
    ids = [r.donation_id for r in accepted.collect()]
    assert all(re.fullmatch(r"[0-9a-z]{32}", i) for i in ids) and len(set(ids)) == len(ids)
    _, existing = duck_rows(root, "SELECT donation_id FROM donations")
    assert not set(ids) & {i for (i,) in existing}
    table = spark.read.parquet(f"{out}/donations")
    first = table.count()
    jobs.apply_donation_requests(spark, root, out)
    assert spark.read.parquet(f"{out}/donations").count() == first == len(ids)
    _, total = duck_rows(root, "SELECT count(*) FROM donation_requests")
    rejected = spark.read.parquet(f"{out}/rejected")
    assert rejected.count() + first == total[0][0]
    assert rejected.where("reason IS NULL").count() == 0


@pytest.mark.parametrize("data_set", ["sf0.01", "odd"])
def test_project_requests_append_once(spark, data_set):
    root, out = data_root(data_set), _scratch()
    accepted = jobs.apply_project_requests(spark, root, out)
    assert_same_result(accepted, root, writes.ACCEPTED_PROJECT_REQUESTS_SQL)
    first = spark.read.parquet(f"{out}/projects").count()
    jobs.apply_project_requests(spark, root, out)
    assert spark.read.parquet(f"{out}/projects").count() == first
    assert spark.read.parquet(f"{out}/projects").columns == spark.read.parquet(
        os.path.join(root, "projects.parquet")).columns


@pytest.mark.parametrize("data_set", ["sf0.01", "odd"])
def test_prefix_changes_snapshot(spark, data_set):
    root = data_root(data_set)
    first = jobs.apply_prefix_changes(spark, root, os.path.join(_scratch(), "snap"))
    assert_same_result(first, root, writes.PREFIX_CHANGES_SQL)
    second = jobs.apply_prefix_changes(spark, root, os.path.join(_scratch(), "snap"))
    assert normalized(first.collect()) == normalized(second.collect())


@pytest.mark.parametrize("data_set", ["sf0.01", "odd"])
def test_clean_donations(spark, data_set):
    root = data_root(data_set)
    assert_same_result(jobs.clean_donations(spark, root, os.path.join(_scratch(), "clean")), root,
                       writes.CLEAN_DONATIONS_SQL)


def test_late_donation_requests(spark):
    root = data_root("sf0.01")
    assert_same_result(jobs.late_donation_requests(spark, root), root, profiling.LATE_DONATION_REQUESTS_SQL)


def _split_source(root: str, name: str) -> str:
    """A copy of one request table as two files, for a stream to read in two runs."""
    table = pq.read_table(os.path.join(root, f"{name}.parquet")).sort_by("request_id")
    half = table.num_rows // 2
    folder = os.path.join(_scratch(), "src")
    os.makedirs(folder)
    pq.write_table(table.slice(0, half), os.path.join(folder, "part-0.parquet"))
    return folder, table.slice(half)


def _resume_twice(spark, root, name, run):
    """Run a stream over the first half, stop, add the second half, run again from the checkpoint."""
    folder, rest = _split_source(root, name)
    src_root = os.path.dirname(folder)
    out = _scratch()

    def source():
        return spark.readStream.schema(streams.SCHEMAS[name]).parquet(folder)

    run(source(), out)
    pq.write_table(rest, os.path.join(folder, "part-1.parquet"))
    run(source(), out)
    return out, src_root


@pytest.mark.parametrize("data_set", ["sf0.01", "odd"])
def test_stream_donations_resume(spark, data_set):
    root = data_root(data_set)
    out, _ = _resume_twice(spark, root, "donation_requests", lambda src, out: streams.stream_donation_requests(
        spark, src, f"{out}/donations", f"{out}/rejected", f"{out}/checkpoints"))
    batch = jobs.apply_donation_requests(spark, root, _scratch()).drop("request_id")
    streamed = spark.read.parquet(f"{out}/donations")
    assert normalized(streamed.collect()) == normalized(batch.select(*streamed.columns).collect())


@pytest.mark.parametrize("data_set", ["sf0.01", "odd"])
def test_stream_totals_resume(spark, data_set):
    root = data_root(data_set)
    out, _ = _resume_twice(spark, root, "donation_requests", lambda src, out: streams.stream_project_totals(
        spark, src, f"{out}/totals", f"{out}/checkpoint"))
    assert_same_result(streams.read_upsert_log(spark, f"{out}/totals", ["project_id"]), root,
                       streams.STREAM_PROJECT_TOTALS_SQL)


@pytest.mark.parametrize("data_set", ["sf0.01", "odd"])
def test_stream_hourly_resume(spark, data_set):
    root = data_root(data_set)
    out, _ = _resume_twice(spark, root, "donation_requests", lambda src, out: streams.stream_hourly_donations(
        spark, src, f"{out}/hours", f"{out}/checkpoint"))
    assert_same_result(streams.read_upsert_log(spark, f"{out}/hours", ["hour_start"]), root,
                       streams.STREAM_HOURLY_DONATIONS_SQL)


@pytest.mark.parametrize("data_set", ["sf0.01", "odd"])
def test_stream_prefixes_resume(spark, data_set):
    root = data_root(data_set)
    out, _ = _resume_twice(spark, root, "prefix_requests", lambda src, out: streams.stream_prefix_changes(
        spark, src, f"{out}/latest", f"{out}/checkpoint"))
    teachers = spark.read.parquet(os.path.join(root, "teachers.parquet"))
    assert_same_result(streams.teachers_with_streamed_prefixes(spark, teachers, f"{out}/latest"), root,
                       writes.PREFIX_CHANGES_SQL)


def test_stream_jobs_on_whole_tables(spark):
    root = data_root("sf0.01")
    assert_same_result(jobs.stream_donation_requests(spark, root, _scratch()), root,
                       writes.ACCEPTED_DONATION_REQUESTS_SQL)
    projects = jobs.stream_project_requests(spark, root, _scratch())
    _, expected = duck_rows(root, writes.ACCEPTED_PROJECT_REQUESTS_SQL)
    assert projects.count() == len(expected)
    assert_same_result(jobs.stream_project_totals(spark, root, _scratch()), root, streams.STREAM_PROJECT_TOTALS_SQL)
    assert_same_result(jobs.stream_hourly_donations(spark, root, _scratch()), root,
                       streams.STREAM_HOURLY_DONATIONS_SQL)
    assert_same_result(jobs.stream_prefix_changes(spark, root, _scratch()), root, writes.PREFIX_CHANGES_SQL)


def test_compacted_upsert_log_reads_the_same(spark):
    root = data_root("odd")
    out, _ = _resume_twice(spark, root, "donation_requests", lambda src, out: streams.stream_project_totals(
        spark, src, f"{out}/totals", f"{out}/checkpoint"))
    streams.compact_upsert_log(spark, f"{out}/totals", ["project_id"], f"{out}/compacted")
    before = streams.read_upsert_log(spark, f"{out}/totals", ["project_id"])
    after = streams.read_upsert_log(spark, f"{out}/compacted", ["project_id"])
    assert spark.read.parquet(f"{out}/compacted").count() == after.count()
    assert normalized(before.collect()) == normalized(after.select(*before.columns).collect())
