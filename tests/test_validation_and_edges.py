"""Hand-built odd rows: request validation edge cases, copies, nulls and
zero costs, checked against values worked out by hand."""

from __future__ import annotations

import datetime as dt
import decimal

from pyspark.sql import functions as F

from classfund.functions import validation
from classfund.functions.columns import percentage_funded, rounded_share, strict_iso_date
from classfund.operators import common, writes
from classfund.schemas import DONATION_REQUESTS, PREFIX_REQUESTS, PROJECT_REQUESTS, TEACHERS

D = decimal.Decimal
T0 = dt.datetime(2018, 5, 1, 12, 0, 0)


def test_amount_flag_and_cart_rules(spark):
    # Made-up donation requests covering each accepted and rejected spelling.
    rows = [
        (1, T0, T0, "d1", "true", "50", "1", "p1"),
        (2, T0, T0, "d1", " True ", " 12.00 ", None, "p1"),
        (3, T0, T0, "d1", "FALSE", "0", "0", "p1"),
        (4, T0, T0, "d1", "yes", "1e2", "1", "p1"),
        (5, T0, T0, "d1", "no", "ten", "1", "p1"),
        (6, T0, T0, "d1", "1", "-5", "1", "p1"),
        (7, T0, T0, "d1", "maybe", "5", "1", "p1"),
        (8, T0, T0, "d1", "", "5", "x", "p1"),
        (9, T0, T0, None, None, "5.5", "99999999999", None),
        (10, T0, T0, "d1", None, "", "1", "p1"),
        (11, T0, T0, "d1", None, None, "1", "p1"),
        (12, T0, T0, "d1", "0", "12.345", "1", "p1"),
        (13, T0, T0, "d1", "0", "25.50", "", "p1"),
    ]
    df = spark.createDataFrame(rows, DONATION_REQUESTS)
    got = {r.request_id: r for r in validation.validate_donation_requests(df).collect()}
    accepted = {k for k, r in got.items() if r.reason is None}
    assert accepted == {1, 2, 3}
    assert got[2].donation_amount == D("12.00") and got[2].donation_included_optional_donation is True
    assert got[3].donation_amount == D("0.00") and got[3].donation_included_optional_donation is False
    assert got[2].donor_cart_sequence is None
    assert {k: got[k].reason for k in (4, 5, 6, 7, 8, 9, 10, 11, 12, 13)} == {
        4: "bad_amount", 5: "bad_amount", 6: "bad_amount", 7: "bad_flag", 8: "bad_cart_seq",
        9: "bad_cart_seq", 10: "bad_amount", 11: "bad_amount", 12: "bad_amount", 13: "bad_cart_seq"}
    ids = [r.donation_id for r in got.values()]
    assert len(set(ids)) == len(ids) and all(len(i) == 32 for i in ids)


def test_project_cost_and_date_rules(spark):
    # Made-up new-project requests with each cost and date form.
    base = ("s", "t", "Teacher-Led", "essay", "title", "short", "need", "cat", "sub", "grade", "res")
    cases = {1: ("1233", "2019-06-30"), 2: ("512.40", None), 3: ("$1,204.50", ""), 4: ("about 300", ""),
             5: ("-80", ""), 6: ("", ""), 7: (None, "06/30/2019"), 8: (None, "2019-02-30"), 9: (None, "soon"),
             10: (" 7.5 ", "2020-02-29")}
    rows = [(k, T0, *base, cost, date) for k, (cost, date) in cases.items()]
    got = {r.request_id: r for r in validation.validate_project_requests(
        spark.createDataFrame(rows, PROJECT_REQUESTS)).collect()}
    assert {k for k, r in got.items() if r.reason is None} == {1, 2, 6, 10}
    assert got[1].project_cost == D("1233.00") and got[1].project_expiration_date == dt.date(2019, 6, 30)
    assert got[6].project_cost is None and got[6].project_expiration_date is None
    assert got[10].project_cost == D("7.50") and got[10].project_expiration_date == dt.date(2020, 2, 29)
    assert {got[k].reason for k in (3, 4, 5)} == {"bad_cost"}
    assert {got[k].reason for k in (7, 8, 9)} == {"bad_exp_date"}


def test_latest_prefix_wins_with_ties_and_exact_ids(spark):
    teachers = spark.createDataFrame(
        [("a", "Mrs.", None), ("a", "Mrs.", None), ("b", None, dt.date(2015, 1, 1)), ("c", "Mr.", None)], TEACHERS)
    # Made-up prefix requests: equal times resolved by request id, blanks ignored,
    # an upper-cased id and a padded id match nothing.
    requests = spark.createDataFrame([
        (1, T0, "a", "Ms."), (2, T0, "a", " ms. "), (3, T0 - dt.timedelta(hours=1), "a", "Dr."),
        (4, T0, "b", ""), (5, T0, "b", None), (6, T0, "A", "Mx."), (7, T0, " c", "Dr."),
        (8, T0, "c", "Señora"),
    ], PREFIX_REQUESTS)
    got = {r.teacher_id: r.teacher_prefix for r in
           writes.merge_prefixes(teachers, writes.latest_prefix_requests(requests)).collect()}
    assert got == {"a": " ms. ", "b": None, "c": "Señora"}


def test_totals_count_copies_once_and_keep_null_sums(spark):
    donations = spark.createDataFrame([
        ("p1", "d1", D("10.00")), ("p1", "d1", D("10.00")), ("p1", "d2", None),
        ("p2", "d3", None), ("p3", "d4", D("0.00")),
    ], "project_id string, donation_id string, donation_amount decimal(18,2)")
    got = {r.project_id: (r.gifts, r.total_donated) for r in common.donation_totals(donations).collect()}
    assert got == {"p1": (2, D("10.00")), "p2": (1, None), "p3": (1, D("0.00"))}


def test_percentages_and_rounding(spark):
    df = spark.createDataFrame([(D("50.00"), D("200.00")), (D("5.00"), D("0.00")), (D("5.00"), None),
                                (D("300.00"), D("100.00"))], "total decimal(28,2), cost decimal(18,2)")
    pct = [r[0] for r in df.select(percentage_funded("total", "cost")).collect()]
    assert pct == [25.0, None, None, 300.0]
    shares = spark.createDataFrame([(1, 800), (1, 3), (0, 5)], "part bigint, whole bigint")
    assert [r[0] for r in shares.select(rounded_share("part", "whole")).collect()] == [0.12, 33.33, 0.0]


def test_strict_dates(spark):
    df = spark.createDataFrame([("2019-06-30",), ("2019-02-30",), ("06/30/2019",), ("2014-06-05 00:00:00",),
                                ("2019-6-3",), (None,)], "s string")
    assert [r[0] for r in df.select(strict_iso_date("s")).collect()] == [dt.date(2019, 6, 30), None, None, None,
                                                                         None, None]


def test_ranks_within_groups_across_partitions(spark):
    rows = [("a", f"v{i:03d}", i % 7) for i in range(200)] + [("b", "x", 5), ("b", "y", 5), ("b", "z", 9)]
    df = spark.createDataFrame(rows, "g string, v string, n int").repartition(6)
    got = {(r.g, r.v): r.rank for r in common.rank_within(
        df, ["g"], [F.col("n").desc(), F.col("v")]).collect()}
    expected = {}
    for g in ("a", "b"):
        members = sorted([r for r in rows if r[0] == g], key=lambda r: (-r[2], r[1]))
        expected.update({(g, v): i + 1 for i, (_, v, _) in enumerate(members)})
    assert got == expected
