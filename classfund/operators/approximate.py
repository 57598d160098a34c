"""Approximate statistics for quick looks at full scale: distinct donors per
state, donation quantiles per year, and distinct values of every column.

Each uses a mergeable sketch (an Apache DataSketches HLL for distinct
counts, a Greenwald-Khanna summary for quantiles) that Spark builds per
task and merges, so only small sketches cross the shuffle however skewed
the keys. The error bounds are parameters.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..schemas import DOMAIN_TABLES
from ..tables import Tables, one_per

# log2 of the HLL sketch size: 2^14 buckets give a relative standard error
# of about 0.8%, so 5% is over six standard errors. The sketch is an object
# buffer of a few kilobytes, cheap to build and merge for many columns at
# once (the fixed-width HyperLogLog++ buffer made one wide aggregation
# compile and run far slower).
SKETCH_LG_K = 14
# Rank accuracy of the quantile summaries: 1 / accuracy of the group size.
QUANTILE_ACCURACY = 10_000


def approx_distinct(column: str, lg_k: int = SKETCH_LG_K) -> Column:
    """Estimated number of distinct non-null values; values compare by their text."""
    # The sketch skips empty strings, so each text gets a character in front.
    text = F.concat(F.lit("="), F.col(column).cast("string"))
    return F.hll_sketch_estimate(F.hll_sketch_agg(text, lg_k)).cast("double")


def approx_distinct_donors_by_state(t: Tables, lg_k: int = SKETCH_LG_K) -> DataFrame:
    """Estimated distinct donors of each school state's projects.

    Donations are placed in states through project -> school; copies of a
    row cannot change a distinct count, so nothing is de-duplicated first.
    """
    schools = t.schools.where(F.col("school_state").isNotNull()).select("school_id", "school_state")
    states = t.projects.select("project_id", "school_id").join(schools, "school_id").select(
        "project_id", "school_state")
    placed = t.donations.select("project_id", "donor_id").join(states, "project_id")
    return placed.groupBy("school_state").agg(
        approx_distinct("donor_id", lg_k).alias("donors_estimate"))


APPROX_DONATION_QUANTILES = [0.5, 0.9, 0.99]


def approx_donation_quantiles(t: Tables, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Exact gift count and approximate median, 90th and 99th percentile amount per year."""
    gifts = one_per(
        t.donations.where(F.col("donation_received_date").isNotNull() & F.col("donation_amount").isNotNull())
        .select("donation_id", "donation_amount", "donation_received_date"),
        "donation_id")
    q = F.percentile_approx("donation_amount", APPROX_DONATION_QUANTILES, accuracy)
    return (
        gifts.groupBy(F.year("donation_received_date").alias("year"))
        .agg(F.count(F.lit(1)).alias("gifts"), q.alias("_q"))
        .select("year", "gifts", *[F.col("_q")[i].cast("decimal(18,2)").alias(n)
                                   for i, n in enumerate(["p50", "p90", "p99"])])
    )


def donation_delay_by_state(t: Tables, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Days from project posting to each gift, per school state.

    Exact gift count, mean delay and number of gifts dated before their
    project; approximate median and 90th percentile delay. Donations are
    placed through a project -> (state, posted date) map built first, so the
    big table takes part in one join; the quantile summaries merge map-side.
    """
    schools = one_per(t.schools.where(F.col("school_state").isNotNull()).select("school_id", "school_state"),
                      "school_id")
    placed = one_per(t.projects.where(F.col("project_posted_date").isNotNull())
                     .select("project_id", "school_id", "project_posted_date"), "project_id") \
        .join(schools, "school_id").select("project_id", "school_state", "project_posted_date")
    gifts = one_per(t.donations.where(F.col("donation_received_date").isNotNull())
                    .select("donation_id", "project_id", "donation_received_date"), "donation_id")
    delay = F.datediff(F.to_date("donation_received_date"), F.col("project_posted_date"))
    quantiles = F.percentile_approx(delay, [0.5, 0.9], accuracy)
    return (
        gifts.join(placed, "project_id").groupBy("school_state")
        .agg(F.count(F.lit(1)).alias("gifts"), F.avg(delay).alias("mean_delay_days"), quantiles.alias("_q"),
             F.count_if(delay < 0).alias("early_gifts"))
        .select("school_state", "gifts", "mean_delay_days", F.col("_q")[0].alias("p50_delay_days"),
                F.col("_q")[1].alias("p90_delay_days"), "early_gifts")
    )


def vendor_price_spread(t: Tables, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per vendor: priced lines, lowest and highest unit price (exact), median and 90th percentile (approximate).

    Every resource line with a vendor and a unit price counts, repeats
    included. A vendor supplying a large share of all lines is combined
    map-side like any other.
    """
    priced = t.resources.where(F.col("resource_vendor_name").isNotNull() & F.col("resource_unit_price").isNotNull())
    q = F.percentile_approx("resource_unit_price", [0.5, 0.9], accuracy)
    return priced.groupBy("resource_vendor_name").agg(
        F.count(F.lit(1)).alias("priced_lines"), F.min("resource_unit_price").alias("min_price"), q.alias("_q"),
        F.max("resource_unit_price").alias("max_price"),
    ).select("resource_vendor_name", "priced_lines", "min_price", F.col("_q")[0].alias("p50_price"),
             F.col("_q")[1].alias("p90_price"), "max_price")


def resource_price_outliers(t: Tables, factor: float = 10.0, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Resource lines priced more than ``factor`` times their vendor's (approximate) median unit price.

    The medians are one row per vendor; adaptive execution broadcasts them
    when small and otherwise splits the skewed join partition of a vendor
    that supplies a large share of all lines. Every line counts, repeats
    included.
    """
    priced = t.resources.where(F.col("resource_vendor_name").isNotNull() & F.col("resource_unit_price").isNotNull())
    medians = priced.groupBy("resource_vendor_name").agg(
        F.percentile_approx("resource_unit_price", 0.5, accuracy).alias("vendor_median"))
    ratio = F.try_divide(F.col("resource_unit_price").cast("double"), F.col("vendor_median").cast("double"))
    return priced.join(medians, "resource_vendor_name").where(ratio > F.lit(factor)).select(
        "project_id", "resource_item_name", "resource_vendor_name", "resource_unit_price", "vendor_median",
        ratio.alias("price_ratio"))


def approx_profile_distinct(t: Tables, tables: tuple[str, ...] = DOMAIN_TABLES, lg_k: int = SKETCH_LG_K) -> DataFrame:
    """Exact rows and nulls, estimated distinct non-null values, for every column of each table.

    One aggregation per table computes all of its columns in a single scan.
    """
    parts = []
    for name in tables:
        df = t.table(name)
        per_column = F.array(*[
            F.struct(F.lit(c).alias("column_name"),
                     F.count_if(F.col(c).isNull()).alias("nulls"),
                     approx_distinct(c, lg_k).alias("distinct_estimate"))
            for c in df.columns])
        parts.append(
            df.agg(F.count(F.lit(1)).alias("rows"), per_column.alias("_cols"))
            .select(F.lit(name).alias("table_name"), "rows", F.explode("_cols").alias("_c"))
            .select("table_name", F.col("_c.column_name").alias("column_name"), "rows",
                    F.col("_c.nulls").alias("nulls"), F.col("_c.distinct_estimate").alias("distinct_estimate")))
    return reduce(DataFrame.unionByName, parts)


# Columns of free text, in which hardly any value occurs twice.
FREE_TEXT = {"project_essay", "project_short_description", "project_need_statement"}
TRACKED_VALUES = 10_000


def frequent_values(t: Tables, k: int = 20, tracked: int = TRACKED_VALUES) -> DataFrame:
    """The ``k`` most frequent values of every column of the six tables, with estimated counts.

    Sketches of at most ``tracked`` values per column are merged, so nothing is shuffled by value and an id column with a
    different value in each row costs no more than a status. A count is off by at most 3.5 / ``tracked`` of the rows, and is
    exact in columns of fewer than three quarters of ``tracked`` different values. Values too rare to be told from that
    error are left out, and so are nulls.
    """
    reports = []
    for name in DOMAIN_TABLES:
        columns = [c for c in t.table(name).columns if c not in FREE_TEXT]
        # The sketch counts nulls like a value, so one more is asked for.
        top = [F.slice(F.filter(F.expr(f"approx_top_k(cast({c} as string), {k + 1}, {tracked})"), lambda v: v["item"].isNotNull()), 1, k)
               .alias(c) for c in columns]
        rows = t.table(name).agg(*top).unpivot([], columns, "column_name", "top")
        reports.append(rows.select(F.lit(name).alias("table_name"), "column_name", F.posexplode("top").alias("place", "found"))
                       .select("table_name", "column_name", (F.col("place") + 1).alias("rank"), F.col("found.item").alias("value"),
                               F.col("found.count").alias("count_estimate")))
    return reduce(DataFrame.unionByName, reports)
