"""Predicting how much of its cost a Live project will raise, from what similar projects raised before it was posted.

Names of teachers, schools or places mean nothing to a linear model, and neither do their frequency ranks. Here each stands for
the mean percentage funded of its earlier projects. Only projects that had ended when a project was posted count for it, so
its features hold nothing that wasn't known on that day, its own result least of all.

Past means come from running totals per value and day. These have one row for each day at most, however many projects a state or
a subject has.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import materialize
from ..tables import Tables, one_per
from .funding import ELASTIC_NET, MAX_ITER, REG_PARAM, funding_training_set

# What past means are taken over, in the order of the features after the cost.
PAST_OF = ["teacher_id", "school_id", "school_district", "school_state", "project_subject_category_tree",
           "project_grade_level_category", "project_resource_category"]
EVERY = "every project"


def labelled_projects(t: Tables) -> DataFrame:
    """Every distinct project with its dates, status, cost and the columns of ``PAST_OF``, and ``label``, the percentage
    funded of closed projects with donations."""
    columns = ["project_id", "school_id", "teacher_id", *PAST_OF[4:], "project_cost", "project_posted_date",
               "project_expiration_date", "project_current_status"]
    schools = one_per(t.schools.select("school_id", "school_district", "school_state"), "school_id")
    labels = funding_training_set(t).select("project_id", F.col("percentage_funded").alias("label"))
    return one_per(t.projects.select(*columns), "project_id").join(schools, "school_id", "left").join(labels, "project_id", "left")


def past_means(projects: DataFrame) -> DataFrame:
    """(project_id, past): for each of ``PAST_OF`` the mean label of other projects with the same value that ended before the
    project was posted; of all such projects where there are none, and 0 where there are none at all."""
    kinds = [F.struct(F.lit(c).alias("kind"), F.col(c).alias("value")) for c in PAST_OF]
    every = F.struct(F.lit(EVERY).alias("kind"), F.lit("").alias("value"))
    rows = (projects.withColumn("of", F.explode(F.array(*kinds, every)))
            .select("project_id", "of.kind", "of.value", "label", F.col("project_posted_date").alias("posted"),
                    F.col("project_expiration_date").alias("ended")).where("value is not null"))
    ended = rows.where("label is not null and ended is not null").groupBy("kind", "value", F.col("ended").alias("day")).agg(
        F.sum("label").alias("total"), F.count("label").alias("n"))
    asked = rows.where("posted is not null").select("kind", "value", F.col("posted").alias("day")).distinct()
    before = Window.partitionBy("kind", "value").orderBy(F.unix_date("day")).rangeBetween(Window.unboundedPreceding, -1)
    known = (ended.join(asked.withColumn("asked", F.lit(True)), ["kind", "value", "day"], "full")
             .withColumn("total", F.sum("total").over(before)).withColumn("n", F.sum("n").over(before)).where("asked")
             .select("kind", "value", F.col("day").alias("posted"), "total", "n"))

    # A few projects end before they are posted; their own label doesn't count.
    own = F.coalesce((F.col("ended") < F.col("posted")) & F.col("label").isNotNull(), F.lit(False))
    others = F.col("n") - own.cast("long")
    mean = F.when(others > 0, (F.col("total") - F.when(own, F.col("label")).otherwise(0.0)) / others)
    means = rows.join(known, ["kind", "value", "posted"], "left").groupBy("project_id").agg(
        *[F.max(F.when(F.col("kind") == kind, mean)).alias(kind) for kind in [*PAST_OF, EVERY]])
    return means.select("project_id", F.array(*[F.coalesce(c, EVERY, F.lit(0.0)) for c in PAST_OF]).alias("past"))


def sample_of(split: dt.date) -> Column:
    """train: labelled and ended before ``split``; test: labelled and posted from then on; live: not closed yet."""
    labelled = F.col("label").isNotNull()
    return (F.when(labelled & (F.col("project_expiration_date") < F.lit(split)), "train")
            .when(labelled & (F.col("project_posted_date") >= F.lit(split)), "test")
            .when(F.col("project_current_status") == "Live", "live"))


def predict_live_funding(t: Tables, split: dt.date = dt.date(2017, 1, 1)) -> DataFrame:
    """``features``, ``percentage_funded`` (null for Live projects) and ``prediction`` of every project in a sample.

    The elastic-net model is fitted on the train sample only. Predictions are not clamped, and null if that sample is empty.
    A missing cost counts as the mean cost of the train sample.
    """
    projects = materialize(labelled_projects(t))
    rows = projects.withColumn("sample", sample_of(split)).where("sample is not null").join(past_means(projects), "project_id")
    cost = F.col("project_cost").cast("double")
    rows = materialize(rows.select("project_id", "sample", cost.alias("cost"), "past", "label"))
    mean_cost = rows.where("sample = 'train'").agg(F.avg("cost")).first()[0] or 0.0
    rows = rows.withColumn("features", F.concat(F.array(F.coalesce("cost", F.lit(mean_cost))), "past"))
    train = rows.where("sample = 'train'").select(array_to_vector("features").alias("features"), "label")
    prediction = F.lit(None).cast("double")
    if not train.isEmpty():
        model = LinearRegression(maxIter=MAX_ITER, regParam=REG_PARAM, elasticNetParam=ELASTIC_NET, labelCol="label").fit(train)
        terms = [F.get("features", i) * float(c) for i, c in enumerate(model.coefficients)]
        prediction = sum(terms, F.lit(float(model.intercept)))
    return rows.select("project_id", "sample", "features", F.col("label").alias("percentage_funded"), prediction.alias("prediction"))
