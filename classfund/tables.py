"""Loading the tables and the de-duplication rules every report shares.

Tables are stored one Parquet dataset per table under a root folder (local
or object store). Reads always apply the fixed schema, so a file written
with a wider or drifted type fails at the scan instead of deep in a job.

Repeated rows: in projects, schools and teachers rows that share an id are
exact copies, and donations sharing a donation id are copies too. Reports
keep one row per id. Filters that do not depend on which copy is kept are
applied *before* the de-duplication so the shuffle only moves what matters.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from .schemas import SCHEMAS


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one stored table with its fixed schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


@dataclass(frozen=True)
class Tables:
    """The crowdfunding tables of one data set, read lazily."""

    spark: SparkSession
    root: str

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return read_table(self.spark, self.root, name)
        raise AttributeError(name)

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.root, name)


def load_tables(spark: SparkSession, root: str) -> Tables:
    return Tables(spark, root)


def one_per(df: DataFrame, key: str) -> DataFrame:
    """Keep one row per key; valid where rows sharing the key are copies."""
    return df.dropDuplicates([key])
