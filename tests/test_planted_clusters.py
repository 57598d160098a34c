"""k-means recovers planted, well separated clusters, and its silhouette is
then close to 1."""

from __future__ import annotations

import random

from classfund.operators import clustering


def test_planted_clusters_are_recovered(spark):
    rng = random.Random(7)
    centres = [(0.0, 0.0), (50.0, 0.0), (0.0, 50.0)]
    # Made-up points: three tight groups of different sizes around the centres.
    rows = []
    for label, (cx, cy) in enumerate(centres):
        for _ in range(40 * (label + 1)):
            rows.append((round(cx + rng.uniform(-1, 1), 3), round(cy + rng.uniform(-1, 1), 3), label))
    df = spark.createDataFrame(rows, "a double, b double, planted int")
    tuples = clustering.weighted_tuples(df, ["a", "b", "planted"])
    fitted = clustering.fit_clusters(tuples, ["a", "b"], 3)
    pairs = {(r.planted, r.c) for r in tuples.select("planted", fitted.assign().alias("c")).collect()}
    assert len(pairs) == 3 and len({c for _, c in pairs}) == 3
    _, clusters, score = clustering.silhouette(tuples, ["a", "b"], fitted.assign())
    assert clusters == 3 and score > 0.99
