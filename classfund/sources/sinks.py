"""Writers: idempotent appends, new snapshots and JSON lines.

Parquet folders have no transactions, so the writers are built to be safe
to rerun instead: an append skips rows whose key is already in the target
(keys are derived from the request, so a rerun regenerates the same ones; an
index inside the target tells which), and an update writes a complete new snapshot folder instead of changing
the folder it reads.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def folder_exists(spark: SparkSession, path: str) -> bool:
    """Whether a Parquet folder can be read (it has been written before)."""
    try:
        spark.read.parquet(path).schema
        return True
    except AnalysisException:
        return False


def align(df: DataFrame, schema: StructType) -> DataFrame:
    """Columns of ``schema`` in its order and types; a cast that fails raises."""
    return df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])


INDEX_PARTS = 256
UNINDEXED_FILES = 200


def _part(key: str) -> Column:
    return F.pmod(F.xxhash64(F.col(key).cast("string")), F.lit(INDEX_PARTS)).cast("int")


def written_keys(spark: SparkSession, target: str, key: str, wanted: DataFrame, unindexed: int = UNINDEXED_FILES) -> DataFrame:
    """Keys in ``target``, at least those of ``wanted`` that it has, from an index in its folder ``_<key>_index``.

    The index holds the keys of older files, partitioned by their hash, so a small batch reads few partitions.
    Files that it doesn't cover are read themselves, and added to it once there are more than ``unindexed``. Their names
    are noted last: a run that stops before that only indexes them again. Tables written by other jobs need no preparation.
    Keys of files that were deleted since still count as written.
    """
    index = f"{target.rstrip('/')}/_{key}_index"
    table = spark.read.parquet(target).select(key)
    files = set(table.inputFiles())
    covered = {r.file for r in spark.read.parquet(f"{index}/files").collect()} if folder_exists(spark, f"{index}/files") else set()
    recent = sorted(files - covered)
    if len(recent) > unindexed:
        (spark.read.schema(table.schema).parquet(*recent).withColumn("part", _part(key)).repartition("part")
         .write.mode("append").partitionBy("part").parquet(f"{index}/keys"))
        spark.createDataFrame([(f,) for f in recent], "file string").coalesce(1).write.mode("append").parquet(f"{index}/files")
        covered, recent = covered | set(recent), []
    known = spark.read.schema(table.schema).parquet(*recent) if recent else table.limit(0)
    if covered:
        parts = [r.part for r in wanted.select(_part(key).alias("part")).distinct().collect()]
        older = spark.read.schema(table.schema.add("part", "integer")).parquet(f"{index}/keys")
        known = known.unionByName(older.where(F.col("part").isin(parts)).select(key))
    return known


def append_new(spark: SparkSession, rows: DataFrame, target: str, key: str,
               schema: StructType | None = None) -> None:
    """Append rows whose ``key`` is not yet in ``target`` (created when missing).

    Existing keys come from :func:`written_keys`, cut down by a semi-join to those of the batch, so a small batch
    neither reads nor shuffles the whole target.
    """
    if schema is not None:
        rows = align(rows, schema)
    if folder_exists(spark, target):
        existing = written_keys(spark, target, key, rows).join(rows.select(key), key, "left_semi")
        rows = rows.join(existing, key, "left_anti")
    rows.write.mode("append").parquet(target)


def write_parts(df: DataFrame, column: str, folder: str, *values: str | bool) -> tuple[DataFrame, ...]:
    """Write ``df`` to a new folder, partitioned by ``column``; returns the rows of each value, read back.

    Reading the whole folder with the known schema also works when a value has no rows.
    """
    df.write.mode("errorifexists").partitionBy(column).parquet(folder)
    written = df.sparkSession.read.schema(df.schema).parquet(folder)
    return tuple(written.where(written[column] == value).drop(column) for value in values)


def write_snapshot(df: DataFrame, path: str) -> None:
    """Write a complete table to a new folder; fails if the folder exists."""
    df.write.mode("errorifexists").parquet(path)


def write_json_lines(df: DataFrame, path: str) -> None:
    """One compact JSON object per row (null fields written as null) to a new folder."""
    df.write.mode("errorifexists").option("ignoreNullFields", "false").json(path)
