"""Predicting the percentage of a project that gets funded.

Training rows are closed projects (Expired or Fully Funded) with at least
one donation, joined to their school; the label is money donated over cost
x 100. Thirteen numeric features: frequency codes of teacher, project type,
grade, metro type, state, city and district; cost and lunch percentage
(missing ones filled with the training mean); and four presence flags. The
label is never a feature. The model is MLlib's elastic-net linear
regression. Codes, means and the regression are saved together and can be
reloaded to score every project of any status.
"""

from __future__ import annotations

import datetime as dt
import json
from dataclasses import dataclass

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.columns import percentage_funded
from ..session import materialize
from ..tables import Tables, one_per
from .common import donation_totals
from .features import FrequencyCodes
from .rollups import CLOSED

# Flags: is the project text present (taken before any fill).
PRESENCE_FLAGS = {
    "has_proj_short_desc": "project_short_description",
    "has_proj_need_stat": "project_need_statement",
    "has_proj_subject_category": "project_subject_category_tree",
    "has_proj_resource_category": "project_resource_category",
}
# Columns whose nulls become the text 'none' before encoding.
FILLED = ["project_type", "project_grade_level_category", "school_metro_type", "school_state", "school_city",
          "school_district"]
CODED = ["teacher_id", "project_type", "project_grade_level_category", "school_metro_type", "school_state",
         "school_city", "school_district"]
MEANS = ["project_cost", "school_percentage_free_lunch"]
# The 13 features, in model order.
FEATURES = ["teacher_id", "project_type", "project_grade_level_category", "project_cost",
            "has_proj_short_desc", "has_proj_need_stat", "has_proj_subject_category", "has_proj_resource_category",
            "school_metro_type", "school_percentage_free_lunch", "school_state", "school_city", "school_district"]
TRAINING_COLUMNS = ["project_id", "teacher_id", "project_type", "project_grade_level_category", "project_cost",
                    *PRESENCE_FLAGS, "school_metro_type", "school_percentage_free_lunch", "school_state",
                    "school_city", "school_district"]
SCHOOL_COLUMNS = ["school_id", "school_metro_type", "school_percentage_free_lunch", "school_state", "school_city",
                  "school_district"]

# Elastic-net settings of the model.
MAX_ITER = 10
REG_PARAM = 0.3
ELASTIC_NET = 0.8

EVALUATION = ("sample string, projects bigint, baseline_rmse double, rmse double, mae double, intercept double, "
              "coefficients array<double>")


def project_attributes(t: Tables, projects: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Projects with school attributes, presence flags and 'none' fills (plus the ``keep`` columns)."""
    schools = one_per(t.schools.select(*SCHOOL_COLUMNS), "school_id")
    joined = projects.join(schools, "school_id", "left")
    flagged = joined.select("*", *[F.col(src).isNotNull().alias(flag) for flag, src in PRESENCE_FLAGS.items()])
    return flagged.na.fill("none", subset=FILLED).select(*TRAINING_COLUMNS, *keep)


def _project_columns() -> list[str]:
    return ["project_id", "school_id", "teacher_id", "project_type", "project_grade_level_category",
            "project_cost", *PRESENCE_FLAGS.values()]


def funding_training_set(t: Tables, keep: tuple[str, ...] = ()) -> DataFrame:
    """Closed projects with donations: attributes, flags, fills and the percentage funded (plus the ``keep`` columns)."""
    closed = one_per(t.projects.where(F.col("project_current_status").isin(*CLOSED))
                     .select(*dict.fromkeys([*_project_columns(), *keep])), "project_id")
    labelled = closed.join(donation_totals(t.donations).select("project_id", "total_donated"), "project_id")
    rows = project_attributes(t, labelled, keep=("total_donated", *keep))
    return rows.select(*TRAINING_COLUMNS, percentage_funded("total_donated", "project_cost").alias("percentage_funded"),
                       *keep)


FUNDING_TRAINING_SET_SQL = """
WITH p AS (SELECT DISTINCT project_id, school_id, teacher_id, project_type, project_grade_level_category,
                  project_cost, project_short_description, project_need_statement,
                  project_subject_category_tree, project_resource_category
           FROM projects WHERE project_current_status IN ('Expired', 'Fully Funded')),
     d AS (SELECT DISTINCT donation_id, project_id, donation_amount FROM donations),
     t AS (SELECT project_id, sum(donation_amount) AS total FROM d GROUP BY 1),
     s AS (SELECT DISTINCT school_id, school_metro_type, school_percentage_free_lunch, school_state, school_city,
                  school_district FROM schools)
SELECT p.project_id, p.teacher_id, coalesce(p.project_type, 'none') AS project_type,
       coalesce(p.project_grade_level_category, 'none') AS project_grade_level_category, p.project_cost,
       p.project_short_description IS NOT NULL AS has_proj_short_desc,
       p.project_need_statement IS NOT NULL AS has_proj_need_stat,
       p.project_subject_category_tree IS NOT NULL AS has_proj_subject_category,
       p.project_resource_category IS NOT NULL AS has_proj_resource_category,
       coalesce(s.school_metro_type, 'none') AS school_metro_type, s.school_percentage_free_lunch,
       coalesce(s.school_state, 'none') AS school_state, coalesce(s.school_city, 'none') AS school_city,
       coalesce(s.school_district, 'none') AS school_district,
       CASE WHEN p.project_cost <> 0 THEN t.total::DOUBLE / p.project_cost::DOUBLE * 100 END AS percentage_funded
FROM p JOIN t USING (project_id) LEFT JOIN s ON s.school_id = p.school_id
"""


@dataclass
class FundingEncoding:
    """What turns project attributes into the 13 features: codes and fill-in means."""

    codes: FrequencyCodes
    means: dict[str, float | None]

    @classmethod
    def fit(cls, training: DataFrame) -> "FundingEncoding":
        row = training.agg(*[F.avg(F.col(c).cast("double")).alias(c) for c in MEANS]).first()
        return cls(FrequencyCodes.fit(training, CODED), {c: row[c] for c in MEANS})

    def transform(self, rows: DataFrame) -> DataFrame:
        coded = self.codes.transform(rows, CODED)
        values = {c: F.col(f"{c}_code") for c in CODED}
        for c in MEANS:
            values[c] = F.coalesce(F.col(c).cast("double"), F.lit(self.means[c]).cast("double"))
        for flag in PRESENCE_FLAGS:
            values[flag] = F.col(flag).cast("double")
        return coded.select("*", *[values[f].alias(f"_f_{f}") for f in FEATURES])

    def save(self, path: str) -> None:
        self.codes.save(f"{path}/codes")
        spark = self.codes.dictionary.sparkSession
        spark.createDataFrame([(json.dumps(self.means),)], "means string").write.mode("errorifexists").json(
            f"{path}/means")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "FundingEncoding":
        means = json.loads(spark.read.json(f"{path}/means").first()["means"])
        return cls(FrequencyCodes.load(spark, f"{path}/codes"), means)


def assemble(encoded: DataFrame) -> DataFrame:
    return VectorAssembler(inputCols=[f"_f_{f}" for f in FEATURES], outputCol="features").transform(encoded)


def funding_features(t: Tables) -> DataFrame:
    """Each training row as its 13-number feature vector and label."""
    training = materialize(funding_training_set(t))
    encoded = assemble(FundingEncoding.fit(training).transform(training))
    return encoded.select("project_id", vector_to_array("features").alias("features"),
                          F.col("percentage_funded").alias("label"))


@dataclass
class FundingModel:
    encoding: FundingEncoding
    regression: LinearRegressionModel

    def coefficients(self, spark: SparkSession) -> DataFrame:
        terms = [("intercept", float(self.regression.intercept))]
        terms += [(name, float(c)) for name, c in zip(FEATURES, self.regression.coefficients.toArray())]
        return spark.createDataFrame(terms, "term string, coefficient double")

    def predict(self, rows: DataFrame) -> DataFrame:
        """The rows with their ``features`` vector and ``prediction``."""
        return self.regression.transform(assemble(self.encoding.transform(rows)))

    def score(self, rows: DataFrame) -> DataFrame:
        return self.predict(rows).select("project_id", F.col("prediction").cast("double").alias("prediction"))

    def save(self, path: str) -> None:
        self.encoding.save(f"{path}/encoding")
        self.regression.save(f"{path}/regression")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "FundingModel":
        return cls(FundingEncoding.load(spark, f"{path}/encoding"), LinearRegressionModel.load(f"{path}/regression"))


def train_funding_model(t: Tables) -> FundingModel:
    """Fit the elastic-net model on every closed project with a label (no sampling).

    Codes and fill-in means come from all training rows, as in
    :func:`funding_features`; the regression uses the rows with a label.
    """
    return fit_funding_model(materialize(funding_training_set(t)))


def fit_funding_model(training: DataFrame) -> FundingModel:
    """Fit codes, means and regression on rows of :func:`funding_training_set`."""
    encoding = FundingEncoding.fit(training)
    data = materialize(assemble(encoding.transform(training.where(F.col("percentage_funded").isNotNull())))
                       .select("features", F.col("percentage_funded").alias("label")))
    regression = LinearRegression(maxIter=MAX_ITER, regParam=REG_PARAM, elasticNetParam=ELASTIC_NET,
                                  featuresCol="features", labelCol="label").fit(data)
    return FundingModel(encoding, regression)


def scoring_rows(t: Tables, project_id: str | None = None) -> DataFrame:
    """Every distinct project (or just one) with the attributes the model needs."""
    projects = t.projects.select(*dict.fromkeys(_project_columns()))
    if project_id is not None:
        projects = projects.where(F.col("project_id") == F.lit(project_id))
    return project_attributes(t, one_per(projects, "project_id"))


def predict_percentage(t: Tables, model: FundingModel, project_id: str | None = None) -> DataFrame:
    """Predicted percentage funded (not clamped) for every project, or one project."""
    return model.score(scoring_rows(t, project_id))


def score_requests(t: Tables, model: FundingModel, accepted: DataFrame) -> DataFrame:
    """Features and predicted percentage (not clamped) of accepted project requests, before anyone has given.

    ``accepted`` has a ``request_id`` and the columns of the project that the request becomes.
    """
    scored = model.predict(project_attributes(t, accepted, keep=("request_id",)))
    return scored.select("request_id", vector_to_array("features").alias("features"), "prediction")


def evaluate_funding_model(t: Tables, split: dt.date = dt.date(2017, 1, 1)) -> DataFrame:
    """Errors of a model trained on projects posted before ``split``, on those and on the later ones.

    ``baseline_rmse`` is the error of always predicting the training rows' mean. Later projects have no part in
    codes, means or coefficients. Without any earlier project there is nothing to fit, and no row is returned.
    """
    posted, label = F.col("project_posted_date"), F.col("percentage_funded")
    rows = materialize(funding_training_set(t, keep=("project_posted_date",)).where(label.isNotNull() & posted.isNotNull()))
    training = rows.where(posted < F.lit(split))
    mean = training.agg(F.avg(label)).first()[0]
    if mean is None:
        return t.spark.createDataFrame([], EVALUATION)
    model = fit_funding_model(training)
    error = F.col("prediction") - label
    return model.predict(rows).groupBy(F.when(posted < F.lit(split), "train").otherwise("test").alias("sample")).agg(
        F.count(F.lit(1)).alias("projects"), F.sqrt(F.avg((label - F.lit(mean)) ** 2)).alias("baseline_rmse"),
        F.sqrt(F.avg(error ** 2)).alias("rmse"), F.avg(F.abs(error)).alias("mae")).select(
        "*", F.lit(float(model.regression.intercept)).alias("intercept"),
        F.array(*[F.lit(float(c)) for c in model.regression.coefficients.toArray()]).alias("coefficients"))
