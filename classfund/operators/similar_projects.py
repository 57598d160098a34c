"""For every project the most similar open ones, in order: by shared categories, then by closeness of cost.

Projects are never compared in pairs. A project's best candidate with m equal categories is one of the nearest in cost among
all projects with these m categories. So projects are grouped by all four categories, and a few neighbours in cost are
looked up there. Only projects that still lack candidates go on to groups of three equal categories, of two and of one. A group
holds one row for each different cost, however many projects it has.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import materialize
from ..tables import Tables, one_per
from .features import CATEGORY_CODES

CATEGORIES = list(CATEGORY_CODES)


def _groups(projects: DataFrame, size: int) -> DataFrame:
    """Each project in all its groups of ``size`` equal categories."""
    keys = [F.xxhash64(F.lit(",".join(chosen)), *chosen) for chosen in combinations(CATEGORIES, size)]
    return projects.select("project_id", "project_cost", F.explode(F.array(*keys)).alias("group"))


def _nearest(searching: DataFrame, open_projects: DataFrame, size: int, k: int) -> DataFrame:
    """(project_id, similar_project_id, matches, cost_difference): the ``k`` open projects nearest in cost in each group."""
    wanted = materialize(_groups(searching, size))
    offered = _groups(open_projects, size).join(wanted.select("group").distinct(), "group", "left_semi")
    # One more than k, as a project may find itself. Of projects with one cost those with the least ids are enough.
    alike = Window.partitionBy("group", "project_cost").orderBy("project_id")
    costs = (offered.withColumn("place", F.row_number().over(alike)).where(F.col("place") <= k + 1)
             .groupBy("group", "project_cost").agg(F.collect_list("project_id").alias("ids")))
    both = wanted.select("group", "project_cost").distinct().join(costs, ["group", "project_cost"], "full")
    places = materialize(both.withColumn("place", F.count("ids").over(Window.partitionBy("group").orderBy("project_cost"))))

    near = places.where("ids is not null").select("group", "place", F.col("project_cost").alias("cost"), "ids")
    difference = F.abs(F.col("project_cost") - F.col("cost")).cast("decimal(19,2)")
    found = (places.select("group", "project_cost", F.explode(F.sequence(F.col("place") - k, F.col("place") + k + 1)).alias("place"))
             .join(near, ["group", "place"]).groupBy("group", "project_cost")
             .agg(F.flatten(F.collect_list(F.transform("ids", lambda i: F.struct(difference.alias("cost_difference"), i.alias("similar_project_id")))))
                  .alias("near"))
             .select("group", "project_cost", F.explode(F.slice(F.array_sort("near"), 1, k + 1)).alias("near")))
    return (wanted.join(found, ["group", "project_cost"]).where("project_id <> near.similar_project_id")
            .select("project_id", "near.similar_project_id", F.lit(size).alias("matches"), "near.cost_difference").distinct())


def rank_similar_projects(t: Tables, k: int = 5) -> DataFrame:
    """For every project with a cost and all four categories, up to ``k`` others that share at least one category.

    Open are projects with a status other than 'Expired'. They are ordered by ``matches`` (equal categories), most first, then by
    ``cost_difference``, least first, then by id.
    """
    rows = t.projects.na.drop(subset=[*CATEGORIES, "project_cost"])
    projects = materialize(one_per(rows.select("project_id", "project_cost", "project_current_status", *CATEGORIES), "project_id"))
    open_projects = projects.where("project_current_status <> 'Expired'")
    searching, found = projects, None
    for size in range(len(CATEGORIES), 0, -1):
        near = _nearest(searching, open_projects, size, k)
        found = materialize(near if found is None else found.unionByName(near))
        served = found.groupBy("project_id").agg(F.count_distinct("similar_project_id").alias("n")).where(F.col("n") >= k)
        searching = materialize(projects.join(served, "project_id", "left_anti"))
        if searching.isEmpty():
            break
    best = found.groupBy("project_id", "similar_project_id").agg(F.max("matches").alias("matches"),
                                                                 F.first("cost_difference").alias("cost_difference"))
    order = Window.partitionBy("project_id").orderBy(F.desc("matches"), "cost_difference", "similar_project_id")
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "project_id", "rank", "similar_project_id", "matches", "cost_difference")


# The five most similar projects, by comparing all pairs.
RANK_SIMILAR_PROJECTS_SQL = """
WITH p AS (SELECT DISTINCT project_id, project_cost AS cost, project_current_status AS status,
                  project_subject_category_tree AS a, project_subject_subcategory_tree AS b,
                  project_grade_level_category AS c, project_resource_category AS d
           FROM projects WHERE cost IS NOT NULL AND a IS NOT NULL AND b IS NOT NULL AND c IS NOT NULL AND d IS NOT NULL),
     pairs AS (SELECT p.project_id, o.project_id AS similar_project_id, CAST(abs(p.cost - o.cost) AS DECIMAL(19,2)) AS cost_difference,
                      (p.a = o.a)::INTEGER + (p.b = o.b)::INTEGER + (p.c = o.c)::INTEGER + (p.d = o.d)::INTEGER AS matches
               FROM p JOIN p o ON p.project_id <> o.project_id AND o.status <> 'Expired'),
     ranked AS (SELECT *, CAST(row_number() OVER (PARTITION BY project_id
                                                  ORDER BY matches DESC, cost_difference, similar_project_id) AS INTEGER) AS rank
                FROM pairs WHERE matches > 0)
SELECT project_id, rank, similar_project_id, matches, cost_difference FROM ranked WHERE rank <= 5
"""
