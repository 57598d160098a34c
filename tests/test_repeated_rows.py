"""The repeated-rows report on hand-built tables whose rows differ only in
where a null or a separator-like character sits."""

from __future__ import annotations

import datetime as dt

from classfund.operators import profiling
from classfund.schemas import SCHEMAS


class _Tables:
    """A stand-in for the table bundle holding in-memory frames."""

    def __init__(self, frames):
        self.frames = frames

    def table(self, name):
        return self.frames[name]


def test_rows_differing_in_null_position_or_text_boundaries(spark):
    # Made-up teachers: same id, rows that a careless row hash would merge.
    teachers = spark.createDataFrame([
        ("t1", None, dt.date(2015, 1, 1)),
        ("t1", "Mrs.", None),
        ("t1", "Mrs.", None),
        ("t2", "a,b", None),
        ("t2", "a", None),
        ("t3", "Ms.", dt.date(2016, 2, 2)),
    ], SCHEMAS["teachers"])
    resources = spark.createDataFrame([
        ("p1", "x", None, None, None), ("p1", "x", None, None, None), ("p1", None, None, None, "x"),
    ], SCHEMAS["resources"])
    report = {r.table_name: r for r in profiling.repeated_rows_report(
        _Tables({"teachers": teachers, "resources": resources}), ("teachers", "resources")).collect()}
    t = report["teachers"]
    assert (t.row_count, t.distinct_rows, t.extra_copies, t.id_column, t.repeated_ids) == (6, 5, 1, "teacher_id", 2)
    r = report["resources"]
    assert (r.row_count, r.distinct_rows, r.extra_copies, r.id_column, r.repeated_ids) == (3, 2, 1, None, None)
