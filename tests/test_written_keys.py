"""Appends that find what was written before through the target's index of keys."""

from __future__ import annotations

from classfund.session import fresh_dir
from classfund.sources.sinks import append_new, written_keys


def test_old_files_are_read_by_partition_and_recent_ones_directly(spark):
    target = fresh_dir(spark, "target")

    def batch(*ids):
        return spark.createDataFrame([(i, "x") for i in ids], "id string, note string").coalesce(1)

    def known(unindexed, *ids):
        return written_keys(spark, target, "id", batch(*ids), unindexed)

    everything = [f"k{i}" for i in range(2000)]
    append_new(spark, batch(*everything), target, "id")
    assert known(5, "k1").count() == 2000  # no index yet
    indexed = known(0, "k1", "new")
    assert 1 <= indexed.count() < 100 and "k1" in {r.id for r in indexed.collect()}
    assert "PartitionFilters: [part" in indexed._jdf.queryExecution().toString().replace("isnotnull(part", "part")

    append_new(spark, batch("k1", "new", "k1999"), target, "id")
    append_new(spark, batch("new", "newer"), target, "id")  # "new" is in a file that the index doesn't cover
    table = spark.read.parquet(target)
    assert table.columns == ["id", "note"]
    assert sorted(r.id for r in table.collect()) == sorted([*everything, "new", "newer"])

    known(0, "k1")
    append_new(spark, batch("newer", "k5", "last"), target, "id")
    append_new(spark, batch(), target, "id")
    assert sorted(r.id for r in spark.read.parquet(target).collect()) == sorted([*everything, "new", "newer", "last"])
