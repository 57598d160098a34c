"""The preview on hand-built project tables: copies, fewer ids than the limit, no rows."""

from __future__ import annotations

from classfund.operators import lookups
from classfund.schemas import PROJECTS


class _Projects:
    """A stand-in for the table bundle with only a projects table."""

    def __init__(self, projects):
        self.projects = projects


def _rows(spark, pairs):
    # Made-up projects: only id and title are set.
    return spark.createDataFrame([(pid, None, None, None, None, title) + (None,) * 12 for pid, title in pairs],
                                 PROJECTS)


def test_preview_with_copies_and_short_tables(spark):
    many = _rows(spark, [("b", "B"), ("a", "A"), ("a", "A"), ("a", "A"), ("c", None), ("d", "D")])
    assert [tuple(r) for r in lookups.preview_projects(_Projects(many)).collect()] == [
        ("a", "A"), ("b", "B"), ("c", None)]
    short = _rows(spark, [("z", "Z"), ("z", "Z"), ("y", "Y")])
    assert [tuple(r) for r in lookups.preview_projects(_Projects(short)).collect()] == [("y", "Y"), ("z", "Z")]
    empty = _rows(spark, []).limit(0)
    assert lookups.preview_projects(_Projects(empty)).count() == 0
