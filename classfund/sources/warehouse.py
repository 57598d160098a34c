"""Publishing the tables in Spark's catalog, so that they can be read by name.

Tables are bucketed and sorted by the id they are looked up by: projects and schools by school, so a lookup of one
school reads one bucket, and joins on that id need no shuffle. Each publication writes new folders and then points
the names to them. Readers of the earlier version are not disturbed, and nothing is ever added to a table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..schemas import DOMAIN_TABLES
from ..tables import Tables
from .files import scan_table

BUCKET_COLUMNS = {"projects": "school_id", "schools": "school_id", "teachers": "teacher_id", "donors": "donor_id",
                  "donations": "project_id", "resources": "project_id"}
ROWS_PER_BUCKET = 1_000_000
# A bucket is written by up to this many tasks, so an id with a large share of the rows doesn't burden a single one.
WRITERS = 4


def catalog_name(t: Tables, name: str) -> str:
    """The full name of a published table, which no temporary view can hide."""
    if name not in DOMAIN_TABLES:
        raise ValueError(f"no such table: {name!r}; there are {', '.join(DOMAIN_TABLES)}")
    return f"{t.spark.catalog.currentCatalog()}.{t.spark.catalog.currentDatabase()}.{name}"


def publish_table(t: Tables, name: str, folder: str, buckets: int | None = None) -> None:
    """Write one table to ``folder``, which must be new, and make it the catalog's table ``name``.

    All rows are kept, repeated ones and those without an id included.
    """
    target, rows, column = catalog_name(t, name), t.table(name), BUCKET_COLUMNS[name]
    buckets = buckets or max(8, rows.count() // ROWS_PER_BUCKET)
    # The same hash as Spark's buckets have, so each task writes few files.
    bucket = F.pmod(F.hash(column), F.lit(buckets))
    (rows.repartition(bucket, F.pmod(F.xxhash64(*rows.columns), F.lit(WRITERS)))
     .write.format("parquet").mode("overwrite").option("path", folder).bucketBy(buckets, column).sortBy(column).saveAsTable(target))


def publish_tables(t: Tables, folder: str) -> None:
    """Publish all six tables, each in its own subfolder of ``folder``."""
    for name in DOMAIN_TABLES:
        publish_table(t, name, f"{folder}/{name}")


def published_table(t: Tables, name: str) -> DataFrame:
    """A published table, read by its name."""
    return scan_table(t.spark, catalog_name(t, name))


PUBLISHED_PROJECTS_SQL = "SELECT * FROM projects"
