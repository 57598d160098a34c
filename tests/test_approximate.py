"""Approximate reports against exact brute-force answers, within their stated error."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from classfund.operators import approximate
from classfund.plans import jobs
from classfund.schemas import DOMAIN_TABLES
from classfund.tables import load_tables

from .conftest import data_root, duck_rows


@pytest.mark.parametrize("data_set", ["sf0.01", "odd"])
def test_distinct_donors_by_state_within_five_percent(spark, data_set):
    root = data_root(data_set)
    got = {r.school_state: r.donors_estimate for r in jobs.approx_distinct_donors_by_state(spark, root).collect()}
    _, exact = duck_rows(root, """
        SELECT s.school_state, count(DISTINCT d.donor_id)
        FROM donations d JOIN projects p ON d.project_id = p.project_id
        JOIN schools s ON p.school_id = s.school_id
        WHERE s.school_state IS NOT NULL GROUP BY 1""")
    assert set(got) == {state for state, _ in exact}
    for state, n in exact:
        assert abs(got[state] - n) <= 0.05 * n, (state, got[state], n)


@pytest.mark.parametrize("data_set", ["sf0.01", "odd"])
def test_donation_quantiles_have_ranks_within_one_percent(spark, data_set):
    root = data_root(data_set)
    rows = jobs.approx_donation_quantiles(spark, root).collect()
    _, amounts = duck_rows(root, """
        SELECT year(donation_received_date), list(donation_amount ORDER BY donation_amount)
        FROM (SELECT DISTINCT donation_id, donation_amount, donation_received_date FROM donations
              WHERE donation_amount IS NOT NULL AND donation_received_date IS NOT NULL)
        GROUP BY 1""")
    by_year = dict(amounts)
    assert {r.year for r in rows} == set(by_year)
    for r in rows:
        values = by_year[r.year]
        assert r.gifts == len(values)
        for q, v in [(0.5, r.p50), (0.9, r.p90), (0.99, r.p99)]:
            target = math.ceil(q * len(values))
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks, (r.year, q, v)
            assert min(abs(k - target) for k in ranks) <= 0.01 * len(values) + 1e-9


def test_profile_distinct_within_five_percent(spark):
    root = data_root("sf0.01")
    got = {(r.table_name, r.column_name): r for r in jobs.approx_profile_distinct(spark, root).collect()}
    from classfund.schemas import DOMAIN_TABLES, SCHEMAS
    assert set(got) == {(t, c) for t in DOMAIN_TABLES for c in SCHEMAS[t].fieldNames()}
    for table in DOMAIN_TABLES:
        for c in SCHEMAS[table].fieldNames():
            _, [(rows, nulls, distinct)] = duck_rows(
                root, f"SELECT count(*), count(*) - count({c}), count(DISTINCT {c}) FROM {table}")
            r = got[(table, c)]
            assert (r.rows, r.nulls) == (rows, nulls)
            assert abs(r.distinct_estimate - distinct) <= 0.05 * distinct, (table, c, r.distinct_estimate, distinct)


@pytest.mark.parametrize("data_set", ["sf0.01", "odd"])
def test_donation_delay_by_state(spark, data_set):
    root = data_root(data_set)
    got = {r.school_state: r for r in jobs.donation_delay_by_state(spark, root).collect()}
    _, exact = duck_rows(root, """
        WITH p AS (SELECT DISTINCT project_id, school_id, project_posted_date FROM projects
                   WHERE project_posted_date IS NOT NULL),
             s AS (SELECT DISTINCT school_id, school_state FROM schools WHERE school_state IS NOT NULL),
             d AS (SELECT DISTINCT donation_id, project_id, donation_received_date FROM donations
                   WHERE donation_received_date IS NOT NULL)
        SELECT s.school_state, list(CAST(d.donation_received_date AS DATE) - p.project_posted_date ORDER BY 1)
        FROM d JOIN p USING (project_id) JOIN s USING (school_id) GROUP BY 1""")
    assert set(got) == {state for state, _ in exact}
    for state, delays in exact:
        r = got[state]
        delays = sorted(delays)
        assert r.gifts == len(delays) and r.early_gifts == sum(x < 0 for x in delays)
        assert r.mean_delay_days == pytest.approx(sum(delays) / len(delays), rel=1e-9)
        for q, v in [(0.5, r.p50_delay_days), (0.9, r.p90_delay_days)]:
            ranks = [i + 1 for i, x in enumerate(delays) if x == v]
            assert ranks and min(abs(k - math.ceil(q * len(delays))) for k in ranks) <= 0.01 * len(delays) + 1


@pytest.mark.parametrize("data_set", ["sf0.01", "odd"])
def test_frequent_values_are_within_their_error(spark, data_set):
    t, tracked, k = load_tables(spark, data_root(data_set)), 200, 10
    found = {}
    for r in approximate.frequent_values(t, k, tracked).collect():
        found.setdefault((r.table_name, r.column_name), {})[r.value] = r.count_estimate
    assert {name for name, _ in found} == set(DOMAIN_TABLES)
    for (name, column), values in found.items():
        exact = {r[0]: r[1] for r in t.table(name).where(F.col(column).isNotNull()).groupBy(F.col(column).cast("string")).count().collect()}
        error = 3.5 / tracked * sum(exact.values()) if len(exact) >= 0.75 * tracked else 0
        assert all(abs(n - exact[value]) <= error for value, n in values.items())
        missed = max((n for value, n in exact.items() if value not in values), default=0)
        assert missed <= (min(values.values()) if len(values) == k else 0) + 2 * error and len(values) <= k
