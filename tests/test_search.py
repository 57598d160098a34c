"""Full-text search against SQL over all texts, and what it reads."""

from __future__ import annotations

from collections import Counter

import pytest

from classfund.operators import search
from classfund.plans import jobs
from classfund.tables import load_tables

from .conftest import assert_same_result, data_root


@pytest.mark.parametrize("data_set", ["sf0.01", "odd"])
def test_best_matches(spark, data_set):
    root = data_root(data_set)
    assert_same_result(jobs.search_projects(spark, root), root, search.SEARCH_PROJECTS_SQL)


def test_saved_index_answers_alone(spark, tmp_path, capsys):
    index = str(tmp_path / "index")
    search.save_word_index(load_tables(spark, data_root("sf0.001")), index)
    first = jobs.search_projects(spark, "no-such-folder", "Class, CLASS science!", 5, index)
    assert first.collect() == jobs.search_projects(spark, "no-such-folder", "science class", 5, index).collect() != []
    assert [r.rank for r in first.orderBy("rank").collect()] == [1, 2, 3, 4, 5]
    first.explain("formatted")
    plan = capsys.readouterr().out
    assert "PartitionFilters: [part" in plan and "project_essay" not in plan
    for words in ("", "?!", "nosuchword"):
        assert jobs.search_projects(spark, "no-such-folder", words, 5, index).count() == 0


def test_index_names_projects_by_numbers(spark, tmp_path):
    # Made-up projects: most with the same text, in no order and twice, and some with missing or empty texts.
    rows = [(f"p{i * 7 % 20:02}", "Robots", None if i % 2 else "", "for a class", "Live") for i in range(20)]
    rows += [("q1", None, None, None, "Live"), ("q2", "", "", "", None), ("q3", None, "robots, ROBOTS", None, None)]
    columns = ["project_id", "project_title", "project_need_statement", "project_essay", "project_current_status"]
    spark.createDataFrame(rows * 2, columns).write.parquet(str(tmp_path / "projects.parquet"))
    index = str(tmp_path / "index")
    found = jobs.search_projects(spark, str(tmp_path))
    assert_same_result(found, str(tmp_path), search.SEARCH_PROJECTS_SQL)
    search.save_word_index(load_tables(spark, str(tmp_path)), index)
    assert "project_id" not in spark.read.parquet(f"{index}/words").columns
    listed = spark.read.parquet(f"{index}/projects").orderBy("number").collect()
    assert [r.project_id for r in listed] == sorted({r[0] for r in rows})


def test_words_are_counted_without_grouping(spark, capsys):
    texts = {"a": ["to", "be", "or", "not", "to", "be", "to"], "b": ["be"], "c": [], "d": ["é", "e", "é"]}
    counts = search.word_counts(spark.createDataFrame(list(texts.items()), "project_id string, words array<string>"))
    assert sorted(map(tuple, counts.collect())) == sorted(
        (name, len(words), word, times) for name, words in texts.items() for word, times in Counter(words).items())
    counts.explain()
    plan = capsys.readouterr().out
    assert "Aggregate" not in plan and "Exchange" not in plan
