"""Readers for tables kept as CSV files or in Spark's catalog, and SQL over
the tables with bound parameters.

CSV files with quoted line breaks must be read with ``multiLine``, which
reads each file in one task; for large inputs convert them to Parquet once
and read that. The readers take any Hadoop-compatible path.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ..schemas import SCHEMAS
from ..tables import Tables


def _csv(spark: SparkSession, header: bool, multi_line: bool):
    return (spark.read.option("header", header).option("multiLine", multi_line)
            .option("quote", '"').option("escape", '"').option("mode", "PERMISSIVE"))


def scan_csv_typed(spark: SparkSession, path: str, table: str | StructType, multi_line: bool = False) -> DataFrame:
    """A headed CSV file (or folder) read with a fixed schema, bound by position.

    ``multi_line`` allows line breaks inside quoted fields, but then one task reads each file whole.
    Doubled quotes inside quoted fields are unescaped; a field that does not
    parse as its column's type becomes null.
    """
    schema = SCHEMAS[table] if isinstance(table, str) else table
    return _csv(spark, True, multi_line).schema(schema).csv(path)


def scan_csv_headerless(spark: SparkSession, path: str, table: str | StructType, multi_line: bool = False) -> DataFrame:
    """The same without a header: every line is data, unparseable fields are null."""
    schema = SCHEMAS[table] if isinstance(table, str) else table
    return _csv(spark, False, multi_line).schema(schema).csv(path)


def snake_case(name: str) -> str:
    """'School Percentage Free Lunch' -> 'school_percentage_free_lunch'."""
    return re.sub(r"\s+", "_", name.strip().lstrip("﻿").lower())


def scan_csv_inferred(spark: SparkSession, path: str, multi_line: bool = False) -> DataFrame:
    """Names from the header (in snake case), types inferred from the values.

    Inference reads the data an extra time; use the typed reader for jobs.
    """
    df = _csv(spark, True, multi_line).option("inferSchema", True).csv(path)
    return df.toDF(*[snake_case(c) for c in df.columns])


def write_csv(df: DataFrame, path: str) -> None:
    """Write a headed CSV folder that the typed reader reads back unchanged.

    Padding blanks are kept; as in any CSV, an empty string reads back as null.
    """
    (df.write.mode("errorifexists").option("header", True).option("quote", '"').option("escape", '"')
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path))


def scan_table(spark: SparkSession, name: str) -> DataFrame:
    """A table registered in Spark's catalog (a managed table or a view)."""
    return spark.table(name)


def sql_over_tables(t: Tables, sql: str, args: dict | None = None) -> DataFrame:
    """Run SQL over the tables, referenced as ``{projects}``, ``{donations}``, ... with bound parameters.

    Caller values are passed as named parameters (``:status``), never pasted
    into the SQL text.
    """
    used = {name: t.table(name) for name in SCHEMAS if "{" + name + "}" in sql}
    return t.spark.sql(sql, args or {}, **used)


STATUS_LOOKUP = """
SELECT DISTINCT project_id, project_title FROM {projects}
WHERE project_current_status = :status
"""
