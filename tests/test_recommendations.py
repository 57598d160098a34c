"""Suggested projects: donors with many earlier gifts, missing states and repeated rows, and what is moved for them."""

from __future__ import annotations

import datetime as dt
import re
from decimal import Decimal

from classfund.operators import recommendations
from classfund.plans import jobs
from classfund.schemas import SCHEMAS

from .conftest import assert_same_result, data_root


def _store(spark, folder, **tables):
    for name, rows in tables.items():
        columns = [f.name for f in SCHEMAS[name]]
        spark.createDataFrame([tuple(r.get(c) for c in columns) for r in rows], SCHEMAS[name]).write.parquet(f"{folder}/{name}.parquet")


def test_lists_serve_all_donors_of_a_state(spark, tmp_path):
    # Made-up donors: d0 gave to most open projects, d1 to two, the others to a closed one; every third has no state.
    states = ["Texas", "Ohio", None]
    schools = [{"school_id": f"s{i}", "school_state": state} for i, state in enumerate(states)]
    projects = [{"project_id": f"p{i:02}", "school_id": f"s{i % 4}" if i % 5 else None, "project_cost": Decimal(100 + i % 7) if i != 9 else None,
                 "project_subject_category_tree": "Music" if i % 6 else "Sports", "project_posted_date": dt.date(2017, 1, 1),
                 "project_current_status": "Live" if i < 30 else "Expired"} for i in range(32)]
    donors = [{"donor_id": f"d{i}", "donor_state": states[i % 3]} for i in range(9)]
    pairs = [(0, p) for p in range(25)] + [(1, 1), (1, 2), (None, 3)] + [(d, 31) for d in range(1, 9)]
    donations = [{"donation_id": f"g{i}", "donor_id": None if d is None else f"d{d}", "project_id": f"p{p:02}",
                  "donation_amount": Decimal(i % 3 * 50) if i % 4 else None,
                  "donation_received_date": dt.datetime(2017 + i % 2, 6, 1)} for i, (d, p) in enumerate(pairs)]
    _store(spark, tmp_path, schools=schools * 2, projects=projects * 2, donors=donors, donations=donations * 2)
    assert_same_result(jobs.recommend_projects(spark, str(tmp_path)), str(tmp_path), recommendations.RECOMMEND_PROJECTS_SQL)
    assert_same_result(jobs.evaluate_recommendations(spark, str(tmp_path)), str(tmp_path), recommendations.EVALUATE_RECOMMENDATIONS_SQL)


def test_donors_are_paired_with_one_list_only(spark, capsys):
    jobs.recommend_projects(spark, data_root("sf0.001")).explain()
    assert len(re.findall(r"Generate explode\(.*\[donor_id", capsys.readouterr().out)) == 1
