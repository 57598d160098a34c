"""Category codes and indicator vectors for the models.

Two encoders, both ranking values by frequency (most frequent first, equal
counts by value in code-point order):

* :func:`index_categories` uses MLlib's ``StringIndexer`` for the four
  project category columns, whose vocabularies are small lists of subjects,
  grades and resource kinds;
* :class:`FrequencyCodes` keeps its dictionary as a DataFrame, for columns
  such as teacher, city or district whose vocabulary grows with the data and
  must not be collected on the Spark driver. Codes are joined onto rows,
  column by column: dictionaries of few values are broadcast, the others
  joined by a shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.ml.feature import OneHotEncoder, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import materialize
from ..tables import Tables, one_per
from .common import rank_within

# Dictionaries of at most this many values are broadcast (some MB).
BROADCAST_VALUES = 100_000

# Project category column -> name of its code column.
CATEGORY_CODES = {
    "project_subject_category_tree": "category_index",
    "project_subject_subcategory_tree": "subcategory_index",
    "project_grade_level_category": "grade_index",
    "project_resource_category": "resource_index",
}


def categorised_projects(t: Tables) -> DataFrame:
    """Distinct projects with all four category columns present."""
    cols = list(CATEGORY_CODES)
    complete = t.projects.na.drop(subset=cols).select("project_id", *cols)
    return one_per(complete, "project_id")


def fit_category_indexer(projects: DataFrame):
    indexer = StringIndexer(inputCols=list(CATEGORY_CODES), outputCols=list(CATEGORY_CODES.values()),
                            stringOrderType="frequencyDesc")
    return indexer.fit(projects)


def index_categories(t: Tables) -> DataFrame:
    """Per categorised project, the frequency-ranked code (0 = most frequent) of each category column."""
    projects = categorised_projects(t)
    return fit_category_indexer(projects).transform(projects).select("project_id", *CATEGORY_CODES.values())


def _category_rank_sql(column: str, alias: str) -> str:
    return (f"(SELECT {column} AS v, CAST(row_number() OVER (ORDER BY count(*) DESC, {column}) - 1 AS DOUBLE) AS c "
            f"FROM p GROUP BY {column}) {alias}")


INDEX_CATEGORIES_SQL = """
WITH p AS (SELECT DISTINCT project_id, project_subject_category_tree, project_subject_subcategory_tree,
                  project_grade_level_category, project_resource_category FROM projects
           WHERE project_subject_category_tree IS NOT NULL AND project_subject_subcategory_tree IS NOT NULL
             AND project_grade_level_category IS NOT NULL AND project_resource_category IS NOT NULL)
SELECT p.project_id, a.c AS category_index, b.c AS subcategory_index, g.c AS grade_index, r.c AS resource_index
FROM p
JOIN """ + _category_rank_sql("project_subject_category_tree", "a") + """ ON a.v = p.project_subject_category_tree
JOIN """ + _category_rank_sql("project_subject_subcategory_tree", "b") + """ ON b.v = p.project_subject_subcategory_tree
JOIN """ + _category_rank_sql("project_grade_level_category", "g") + """ ON g.v = p.project_grade_level_category
JOIN """ + _category_rank_sql("project_resource_category", "r") + """ ON r.v = p.project_resource_category
"""

ONE_HOT_VECTORS = ["category_vec", "subcategory_vec", "grade_vec", "resource_vec"]


def one_hot_categories(t: Tables) -> DataFrame:
    """Indicator vectors of the four category codes, the last (least frequent) category dropped."""
    codes = index_categories(t)
    encoder = OneHotEncoder(inputCols=list(CATEGORY_CODES.values()), outputCols=ONE_HOT_VECTORS, dropLast=True)
    encoded = encoder.fit(codes).transform(codes)
    return encoded.select("project_id", *[vector_to_array(v).alias(v) for v in ONE_HOT_VECTORS])


@dataclass
class FrequencyCodes:
    """A frequency-ranked code per (column, value), kept as a DataFrame.

    ``dictionary`` holds (column_name, value, code); ``sizes`` holds
    (column_name, labels). A null or unseen value gets code ``labels``.
    """

    dictionary: DataFrame
    sizes: DataFrame

    @classmethod
    def fit(cls, df: DataFrame, columns: list[str]) -> "FrequencyCodes":
        parts = [df.where(F.col(c).isNotNull()).groupBy(F.col(c).cast("string").alias("value"))
                 .agg(F.count(F.lit(1)).alias("_n")).withColumn("column_name", F.lit(c)) for c in columns]
        counts = reduce(DataFrame.unionByName, parts)
        ranked = rank_within(counts, ["column_name"], [F.col("_n").desc(), F.col("value")])
        dictionary = ranked.select("column_name", "value", (F.col("rank") - 1).cast("double").alias("code"))
        sizes = counts.groupBy("column_name").agg(F.count(F.lit(1)).cast("double").alias("labels"))
        # Read once for each coded column, so computed once.
        return cls(materialize(dictionary), materialize(sizes))

    def transform(self, df: DataFrame, columns: list[str], suffix: str = "_code") -> DataFrame:
        """Add ``<column><suffix>`` codes to ``df``.

        Values such as a project type are few, but each has a large share of the rows. Their
        dictionaries are broadcast, so only columns of many values shuffle the rows.
        """
        sizes = {r.column_name: r.labels for r in self.sizes.collect()}
        for c in columns:
            labels, value, code = sizes.get(c, 0.0), f"_value_{c}", f"{c}{suffix}"
            codes = self.dictionary.where(F.col("column_name") == c).select(F.col("value").alias(value), F.col("code").alias(code))
            joined = df.join(F.broadcast(codes) if labels <= BROADCAST_VALUES else codes,
                             F.col(c).cast("string") == F.col(value), "left")
            df = joined.withColumn(code, F.coalesce(code, F.lit(labels))).drop(value)
        return df

    def save(self, path: str) -> None:
        self.dictionary.write.mode("errorifexists").parquet(f"{path}/dictionary")
        self.sizes.write.mode("errorifexists").parquet(f"{path}/sizes")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "FrequencyCodes":
        return cls(spark.read.parquet(f"{path}/dictionary"), spark.read.parquet(f"{path}/sizes"))
