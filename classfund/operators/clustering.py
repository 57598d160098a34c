"""Clustering projects by category codes: k-means, silhouette scores, the
choice of k and the "similar projects" lookup.

Projects collapse to far fewer distinct code tuples (some thousands for real
category lists), so k-means is fitted on the distinct tuples with
their project counts as weights, which has the same objective as fitting
every project. Fits end in a stable partition: every point is nearest to
the mean of its own cluster. Only the k centres reach the Spark driver.

Silhouettes use squared Euclidean distance, whose mean distance from a
point to a cluster has a closed form in the cluster's size, sum and sum of
squares; so the exact silhouette needs one aggregation per cluster instead
of all pairs of points.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import materialize
from ..tables import Tables
from . import kmeans
from .features import CATEGORY_CODES, categorised_projects, fit_category_indexer

POINT = list(CATEGORY_CODES.values())


def category_points(t: Tables) -> DataFrame:
    """(project_id, the four codes) for every categorised project."""
    projects = categorised_projects(t)
    return fit_category_indexer(projects).transform(projects).select("project_id", *POINT)


def weighted_tuples(points: DataFrame, dims: list[str]) -> DataFrame:
    return points.groupBy(*dims).agg(F.count(F.lit(1)).cast("double").alias("weight"))


def nearest(centres: dict[int, list[float]], dims: list[str]) -> Column:
    """Index of the nearest centre (squared Euclidean), ties to the smallest index."""
    candidates = []
    for j, c in sorted(centres.items()):
        dist = sum((F.col(d) - F.lit(float(v))) ** 2 for d, v in zip(dims, c))
        candidates.append(F.struct(dist.alias("d"), F.lit(j).alias("j")))
    return F.least(*candidates)["j"] if len(candidates) > 1 else candidates[0]["j"]


@dataclass
class Clustering:
    k: int
    centres: dict[int, list[float]]
    dims: list[str]

    def assign(self) -> Column:
        return nearest(self.centres, self.dims).cast("int")


def _clustering(k: int, fit: kmeans.Fit, dims: list[str]) -> Clustering:
    return Clustering(k, {j: c.tolist() for j, c in enumerate(fit.centres)}, dims)


def fit_clusters(tuples: DataFrame, dims: list[str], k: int, seed: int = 1) -> Clustering:
    """k-means on weighted tuples, ending in a stable partition (fewer clusters for fewer different points)."""
    return _clustering(k, kmeans.fit(tuples, dims, [k], seed)[k], dims)


def silhouette(tuples: DataFrame, dims: list[str], cluster: Column) -> tuple[int, int, float | None]:
    """(points, clusters, mean silhouette) with squared Euclidean distance.

    For a point x and cluster C with size n, sum s and sum of squares q, the
    summed squared distance from x to C's points is n|x|^2 - 2 x.s + q.
    """
    labelled = tuples.withColumn("_c", cluster)
    sq = sum(F.col(d) ** 2 for d in dims)
    stats = labelled.groupBy("_c").agg(
        F.sum("weight").alias("n"), F.sum(sq * F.col("weight")).alias("q"),
        *[F.sum(F.col(d) * F.col("weight")).alias(f"s_{d}") for d in dims]).collect()
    points = int(sum(r["n"] for r in stats))
    if len(stats) < 2:
        return points, len(stats), None

    def summed(r) -> Column:
        return F.lit(r["n"]) * sq - 2 * sum(F.col(d) * F.lit(r[f"s_{d}"]) for d in dims) + F.lit(r["q"])

    own_n = F.lit(None).cast("double")
    own_sum = F.lit(None).cast("double")
    for r in stats:
        own_n = F.when(F.col("_c") == F.lit(r["_c"]), F.lit(r["n"])).otherwise(own_n)
        own_sum = F.when(F.col("_c") == F.lit(r["_c"]), summed(r)).otherwise(own_sum)
    others = [F.when(F.col("_c") != F.lit(r["_c"]), summed(r) / F.lit(r["n"])) for r in stats]
    a = F.try_divide(own_sum, own_n - 1)
    b = F.least(*others)
    score = (F.when(own_n <= 1, F.lit(0.0)).when(a < b, 1 - F.try_divide(a, b))
             .when(a > b, F.try_divide(b, a) - 1).otherwise(F.lit(0.0)))
    mean = labelled.select((F.sum(score * F.col("weight")) / F.sum("weight")).alias("s")).first()["s"]
    return points, len(stats), float(mean)


def cluster_projects(t: Tables, k: int = 4, seed: int = 1) -> DataFrame:
    """Each categorised project's cluster (0 to k - 1) in a stable k-means partition."""
    points = category_points(t)
    clustering = fit_clusters(materialize(weighted_tuples(points, POINT)), POINT, k, seed)
    return points.select("project_id", clustering.assign().alias("cluster"))


def cluster_projects_one_hot(t: Tables, k: int = 4, seed: int = 1) -> DataFrame:
    """Each categorised project's cluster by which categories it shares with others.

    Points are the indicator vectors of the four categories, so two projects are as far apart as the number of
    categories that differ, however frequent these are. The partition is stable, and all k clusters are
    non-empty if there are as many different points.
    """
    projects = categorised_projects(t)
    indexer = fit_category_indexer(projects)
    points = indexer.transform(projects).select("project_id", *POINT)
    encode = kmeans.one_hot([len(labels) for labels in indexer.labelsArray])
    tuples = materialize(weighted_tuples(points, POINT))
    centres = kmeans.fit(tuples, POINT, [k], seed, encode)[k].centres

    @F.pandas_udf("int")
    def cluster(*codes: pd.Series) -> pd.Series:
        return pd.Series(kmeans.distances(encode(np.column_stack(codes)), centres).argmin(axis=1))

    # Each different tuple is placed once, so equal points always share a cluster.
    return points.join(tuples.select(*POINT, cluster(*POINT).alias("cluster")), POINT).select("project_id", "cluster")


def silhouette_by_grade(t: Tables) -> DataFrame:
    """How well grade separates projects in (category, subcategory, resource) code space."""
    dims = ["category_index", "subcategory_index", "resource_index"]
    tuples = weighted_tuples(category_points(t), dims + ["grade_index"])
    points, clusters, score = silhouette(tuples, dims, F.col("grade_index").cast("int"))
    return t.spark.createDataFrame([(points, clusters, score)], "projects bigint, clusters int, silhouette double")


def score_cluster_counts(t: Tables, ks: range = range(2, 10), seed: int = 1) -> list[tuple]:
    """For each k: (k, non-empty clusters, silhouette, fitted clustering), over one materialized tuple table."""
    tuples = materialize(weighted_tuples(category_points(t), POINT))
    fits = kmeans.fit(tuples, POINT, list(ks), seed)
    scores = kmeans.silhouettes(tuples, POINT, fits)
    return [(k, len(fits[k].centres), scores[k], _clustering(k, fits[k], POINT)) for k in ks]


def _by_silhouette(scored: tuple) -> tuple:
    """Orders (k, clusters, silhouette, ...) from worst to best; without a silhouette comes first."""
    return scored[2] is not None, scored[2] or 0.0, -scored[0]


def select_cluster_count(t: Tables, ks: range = range(2, 10), seed: int = 1) -> DataFrame:
    """One fit per k; silhouette of each; the best k (ties to the smallest) is chosen.

    Where no k has a silhouette, as all projects are alike, the smallest k is chosen.
    """
    rows = [(k, c, s) for k, c, s, _ in score_cluster_counts(t, ks, seed)]
    best = max(rows, key=_by_silhouette)[0]
    return t.spark.createDataFrame([(k, c, s, k == best) for k, c, s in rows],
                                   "k int, clusters int, silhouette double, chosen boolean")


def find_similar(t: Tables, project_id: str, k: int | None = None, seed: int = 1,
                 clusters: DataFrame | None = None) -> DataFrame:
    """Non-Expired projects in the same cluster as ``project_id`` (the project included).

    ``k`` defaults to the silhouette choice of :func:`select_cluster_count`,
    and the clustering that won is used as scored (not refitted). With ``clusters``, a saved result
    of :func:`cluster_projects`, nothing is fitted. An unknown or uncategorised project gives no rows.
    """
    if clusters is not None:
        clustered = clusters.select("project_id", "cluster")
    elif k is None:
        clustering = max(score_cluster_counts(t, seed=seed), key=_by_silhouette)[3]
        clustered = category_points(t).select("project_id", clustering.assign().alias("cluster"))
    else:
        clustered = cluster_projects(t, k, seed)
    target = clustered.where(F.col("project_id") == F.lit(project_id)).select("cluster")
    # ``target`` is at most one row, so broadcasting it is bounded.
    same = clustered.join(F.broadcast(target), "cluster", "left_semi")
    details = t.projects.where(F.col("project_current_status") != F.lit("Expired")).select(
        "project_id", "project_title", "project_current_status").dropDuplicates(["project_id"])
    return details.join(same, "project_id").select("project_id", "project_title", "project_current_status", "cluster")
