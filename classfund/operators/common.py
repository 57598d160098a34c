"""Building blocks shared by the reports: per-project donation totals,
top-k with ranks, and an exact distributed rank within groups.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import ensure_checkpoint_dir
from ..tables import one_per

TOTAL = "decimal(28,2)"


def distinct_donations(donations: DataFrame, *columns: str) -> DataFrame:
    """One row per donation id, keeping only ``columns`` (plus the id)."""
    cols = list(dict.fromkeys(["donation_id", *columns]))
    return one_per(donations.select(*cols), "donation_id")


def donation_totals(donations: DataFrame, only_projects: DataFrame | None = None) -> DataFrame:
    """Per project: ``gifts`` (distinct donations) and ``total_donated``.

    ``total_donated`` sums the non-null amounts and is null when all are null.
    With ``only_projects`` (a frame of project ids) the donations are first
    cut down by a semi-join, so a lookup never aggregates the whole table.
    The de-duplication shuffles on the donation id, which spreads a project
    with a huge number of gifts evenly; the per-project sum then combines
    map-side before its own, much smaller, shuffle.
    """
    d = donations.select("project_id", "donation_id", "donation_amount")
    if only_projects is not None:
        d = d.join(only_projects, "project_id", "left_semi")
    return (
        one_per(d, "donation_id")
        .groupBy("project_id")
        .agg(F.count(F.lit(1)).alias("gifts"), F.sum("donation_amount").cast(TOTAL).alias("total_donated"))
    )


def ranked_top(df: DataFrame, order: list[Column], k: int, rank_name: str = "rank") -> DataFrame:
    """The first ``k`` rows by ``order`` with a 1-based rank column.

    ``order`` must end on a unique key so ranks are deterministic. Spark plans
    this as a per-partition top-k merged into one small result; the window
    that numbers the rows only ever sees those ``k`` rows.
    """
    top = df.orderBy(*order).limit(k)
    return top.withColumn(rank_name, F.row_number().over(Window.orderBy(*order)))


def rank_within(df: DataFrame, groups: list[str], order: list[Column], rank_name: str = "rank") -> DataFrame:
    """1-based row number within each group by ``order``, for groups of any size.

    A window partitioned by the group would sort a whole group in one task.
    Instead the rows are range-partitioned and sorted over the whole cluster,
    each row gets its position inside its partition, and a small table of
    per-(partition, group) counts turns positions into ranks. The sorted
    frame is checkpointed to the shared checkpoint folder, so both passes
    read the same partitions (range boundaries come from sampling and would
    differ if the sort ran twice). ``order`` must make the row order unique.
    """
    group_cols = [F.col(g) for g in groups]
    sorted_rows = df.repartitionByRange(*group_cols, *order).sortWithinPartitions(*group_cols, *order)
    positioned = sorted_rows.withColumn("_part", F.spark_partition_id()).withColumn(
        "_pos", F.monotonically_increasing_id())
    ensure_checkpoint_dir(df.sparkSession)
    positioned = positioned.checkpoint(eager=True)
    starts = (
        positioned.groupBy("_part", *groups)
        .agg(F.count(F.lit(1)).alias("_n"), F.min("_pos").alias("_first"))
        .withColumn("_before", F.coalesce(
            F.sum("_n").over(Window.partitionBy(*groups).orderBy("_part")
                             .rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0)))
        .select("_part", *groups, "_first", "_before")
    )
    # One row per (partition, group); adaptive execution broadcasts it when small.
    joined = positioned.join(starts, ["_part", *groups])
    return joined.withColumn(
        rank_name, (F.col("_before") + F.col("_pos") - F.col("_first") + 1).cast("int")
    ).drop("_part", "_pos", "_first", "_before")
