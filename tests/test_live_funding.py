"""Past means and predictions for Live projects, against a plain replay."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest

from classfund.operators import live_funding
from classfund.plans import jobs
from classfund.tables import load_tables

from .conftest import data_root

SPLIT = dt.date(2017, 1, 1)


@pytest.mark.parametrize("data_set", ["sf0.01", "odd"])
def test_features_hold_only_what_was_known(spark, data_set):
    root = data_root(data_set)
    projects = live_funding.labelled_projects(load_tables(spark, root)).collect()
    found = {r.project_id: r for r in jobs.predict_live_funding(spark, root, SPLIT).collect()}

    def sample(p):
        if p.label is not None and p.project_expiration_date and p.project_expiration_date < SPLIT:
            return "train"
        if p.label is not None and p.project_posted_date and p.project_posted_date >= SPLIT:
            return "test"
        return "live" if p.project_current_status == "Live" else None

    samples = {p.project_id: sample(p) for p in projects}
    assert {i: r.sample for i, r in found.items()} == {i: s for i, s in samples.items() if s}
    ended = [p for p in projects if p.label is not None and p.project_expiration_date]
    costs = [float(p.project_cost) for p in projects if samples[p.project_id] == "train" and p.project_cost is not None]
    for p in projects[::7]:
        if p.project_id not in found:
            continue
        past = [o for o in ended if p.project_posted_date and o.project_expiration_date < p.project_posted_date
                and o.project_id != p.project_id]
        expected = [float(p.project_cost) if p.project_cost is not None else np.mean(costs)]
        for column in live_funding.PAST_OF:
            same = [o.label for o in past if p[column] is not None and o[column] == p[column]]
            expected.append(np.mean(same or [o.label for o in past] or [0.0]))
        assert found[p.project_id].features == pytest.approx(expected, rel=1e-9, abs=1e-9)

    x = np.array([[1.0, *r.features] for r in found.values()])
    predicted = np.array([r.prediction for r in found.values()])
    line = np.linalg.lstsq(x, predicted, rcond=None)[0]
    assert np.allclose(x @ line, predicted, atol=1e-6)


def test_nothing_to_learn_from(spark):
    rows = jobs.predict_live_funding(spark, data_root("sf0.001"), dt.date(1900, 1, 1)).collect()
    assert rows and all(r.prediction is None for r in rows) and {r.sample for r in rows} <= {"test", "live"}
