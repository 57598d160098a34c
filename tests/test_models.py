"""Models: codes and training rows against SQL; clustering, silhouettes and
the regression against brute-force recomputation and their defining
properties."""

from __future__ import annotations

from types import SimpleNamespace

import numpy as np
import pytest
from pyspark.sql import functions as F

from classfund.operators import clustering, features, funding
from classfund.plans import jobs
from classfund.tables import load_tables, read_table

from .conftest import assert_same_result, data_root, duck_rows


@pytest.mark.parametrize("data_set", ["sf0.01", "odd"])
def test_index_categories(spark, data_set):
    root = data_root(data_set)
    assert_same_result(jobs.index_categories(spark, root), root, features.INDEX_CATEGORIES_SQL)


def test_one_hot_vectors_follow_codes(spark):
    root = data_root("sf0.01")
    codes = {r.project_id: r for r in jobs.index_categories(spark, root).collect()}
    sizes = {c: int(max(getattr(r, c) for r in codes.values())) + 1 for c in features.CATEGORY_CODES.values()}
    for r in jobs.one_hot_categories(spark, root).collect():
        for code_col, vec_col in zip(features.CATEGORY_CODES.values(), features.ONE_HOT_VECTORS):
            vec, code = getattr(r, vec_col), int(getattr(codes[r.project_id], code_col))
            assert len(vec) == sizes[code_col] - 1
            expected = [0.0] * len(vec)
            if code < len(vec):
                expected[code] = 1.0
            assert vec == expected


def _points(spark, root, dims):
    rows = clustering.category_points(load_tables(spark, root)).collect()
    return np.array([[getattr(r, d) for d in dims] for r in rows]), rows


def _silhouette(x, labels):
    """Exact mean silhouette with squared Euclidean distance, over all pairs."""
    d = ((x[:, None, :] - x[None, :, :]) ** 2).sum(-1)
    scores = []
    for i, own in enumerate(labels):
        mask = labels == own
        if mask.sum() == 1:
            scores.append(0.0)
            continue
        a = d[i, mask].sum() / (mask.sum() - 1)
        b = min(d[i, labels == o].mean() for o in set(labels) if o != own)
        scores.append(0.0 if a == b else (1 - a / b if a < b else b / a - 1))
    return float(np.mean(scores))


def _assert_stable(x, labels, k):
    centres = {c: x[labels == c].mean(axis=0) for c in set(labels)}
    assert len(centres) <= k and set(centres) <= set(range(k))
    for p, own in zip(x, labels):
        dist = {c: ((p - m) ** 2).sum() for c, m in centres.items()}
        assert dist[own] <= min(dist.values()) + 1e-9


@pytest.mark.parametrize("data_set", ["sf0.01", "odd"])
def test_cluster_projects_is_a_stable_partition(spark, data_set):
    root = data_root(data_set)
    x, rows = _points(spark, root, clustering.POINT)
    assigned = {r.project_id: r.cluster for r in jobs.cluster_projects(spark, root).collect()}
    assert set(assigned) == {r.project_id for r in rows}
    _assert_stable(x, np.array([assigned[r.project_id] for r in rows]), 4)


@pytest.mark.parametrize("data_set", ["sf0.01", "odd"])
def test_clusters_of_shared_categories_are_a_stable_partition(spark, data_set):
    root = data_root(data_set)
    vectors = {r[0]: np.concatenate(r[1:]) for r in jobs.one_hot_categories(spark, root).collect()}
    assigned = {r.project_id: r.cluster for r in jobs.cluster_projects_one_hot(spark, root, 5).collect()}
    assert set(assigned) == set(vectors)
    labels = np.array(list(assigned.values()))
    _assert_stable(np.array([vectors[p] for p in assigned]), labels, 5)
    assert set(labels) == set(range(5))


def test_clusters_of_shared_categories_recover_planted_groups(spark):
    # Made-up projects: three groups of unequal size, each with its own categories.
    rows = [(f"p{g}-{i}", f"subject {g}", f"part {g}", f"grade {i % 7 // 6}", f"resource {g}")
            for g in range(3) for i in range(10 * 4**g)] + [("none", None, "part 1", "grade 1", "resource 1")]
    columns = ["project_id", *features.CATEGORY_CODES]
    tables = SimpleNamespace(spark=spark, projects=spark.createDataFrame(rows, ", ".join(f"{c} string" for c in columns)))
    found = {(r.project_id.split("-")[0], r.cluster) for r in clustering.cluster_projects_one_hot(tables, 3).collect()}
    assert len(found) == 3 and {c for _, c in found} == {0, 1, 2}
    few = clustering.cluster_projects_one_hot(SimpleNamespace(spark=spark, projects=tables.projects.where("project_id like 'p0%'")), 3)
    assert {r.cluster for r in few.collect()} == {0, 1}
    assert clustering.cluster_projects_one_hot(SimpleNamespace(spark=spark, projects=tables.projects.limit(0)), 3).count() == 0


def test_silhouette_by_grade_matches_pairwise(spark):
    root = data_root("sf0.01")
    dims = ["category_index", "subcategory_index", "resource_index"]
    x, rows = _points(spark, root, dims + ["grade_index"])
    r = jobs.silhouette_by_grade(spark, root).first()
    labels = x[:, 3].astype(int)
    assert r.projects == len(rows) and r.clusters == len(set(labels))
    assert r.silhouette == pytest.approx(_silhouette(x[:, :3], labels), abs=1e-9)


def test_selected_k_scores_are_exact_and_best_is_chosen(spark):
    root = data_root("sf0.01")
    t = load_tables(spark, root)
    table = jobs.select_cluster_count(spark, root).collect()
    assert [r.k for r in table] == list(range(2, 10))
    assert sum(r.chosen for r in table) == 1
    best = max((r for r in table if r.silhouette is not None), key=lambda r: (r.silhouette, -r.k))
    assert best.chosen
    x, rows = _points(spark, root, clustering.POINT)
    order = np.argsort([r.project_id for r in rows])
    for k, clusters, score, fitted in clustering.score_cluster_counts(t, range(2, 6)):
        labels = np.array([r.c for r in clustering.category_points(t).select(
            "project_id", fitted.assign().alias("c")).orderBy("project_id").collect()])
        _assert_stable(x[order], labels, k)
        assert clusters == len(set(labels))
        assert score == pytest.approx(_silhouette(x[order], labels), abs=1e-9)


def test_find_similar_returns_the_projects_cluster(spark):
    root = data_root("sf0.01")
    similar = jobs.find_similar(spark, root, k=4).collect()
    assert similar and len({r.cluster for r in similar}) == 1
    assert all(r.project_current_status != "Expired" for r in similar)
    assert jobs.find_similar(spark, root, project_id="no-such-project", k=4).count() == 0


def test_find_similar_looks_up_saved_clusters(spark, tmp_path, monkeypatch):
    root, folder = data_root("sf0.001"), str(tmp_path / "clusters")
    jobs.cluster_projects(spark, root, k=3).write.parquet(folder)
    monkeypatch.setattr(clustering, "fit_clusters", None)  # nothing may be fitted from here on
    saved = {r.project_id: r.cluster for r in spark.read.parquet(folder).collect()}
    probe = min(saved)
    found = {r.project_id for r in jobs.find_similar(spark, root, probe, clusters=folder).collect()}
    other = {r.project_id for r in read_table(spark, root, "projects").where(
        "project_current_status <> 'Expired'").collect()}
    assert found == {p for p, c in saved.items() if c == saved[probe]} & other


@pytest.mark.parametrize("data_set", ["sf0.01", "odd"])
def test_funding_training_set(spark, data_set):
    root = data_root(data_set)
    assert_same_result(jobs.funding_training_set(spark, root), root, funding.FUNDING_TRAINING_SET_SQL)


def _expected_features(rows):
    coded = {}
    for c in funding.CODED:
        counts = {}
        for r in rows:
            if r[c] is not None:
                counts[r[c]] = counts.get(r[c], 0) + 1
        ranked = sorted(counts, key=lambda v: (-counts[v], v.encode("utf-8")))
        coded[c] = ({v: float(i) for i, v in enumerate(ranked)}, float(len(ranked)))
    means = {}
    for c in funding.MEANS:
        values = [float(r[c]) for r in rows if r[c] is not None]
        means[c] = sum(values) / len(values)
    out = {}
    for r in rows:
        vec = []
        for f in funding.FEATURES:
            if f in coded:
                vec.append(coded[f][0].get(r[f], coded[f][1]))
            elif f in means:
                vec.append(float(r[f]) if r[f] is not None else means[f])
            else:
                vec.append(1.0 if r[f] else 0.0)
        out[r["project_id"]] = vec
    return out


def test_funding_features_match_brute_force(spark):
    root = data_root("sf0.01")
    training = [r.asDict() for r in jobs.funding_training_set(spark, root).collect()]
    expected = _expected_features(training)
    got = {r.project_id: (r.features, r.label) for r in jobs.funding_features(spark, root).collect()}
    assert set(got) == set(expected)
    for pid, vec in expected.items():
        assert got[pid][0] == pytest.approx(vec, rel=1e-12)


def test_model_beats_intercept_only_and_scores_consistently(spark, tmp_path):
    root = data_root("sf0.01")
    t = load_tables(spark, root)
    model = funding.train_funding_model(t)
    terms = {r.term: r.coefficient for r in model.coefficients(spark).collect()}
    assert list(terms) == ["intercept", *funding.FEATURES] and "percentage_funded" not in terms
    feats = jobs.funding_features(spark, root).where(F.col("label").isNotNull()).collect()
    x = np.array([r.features for r in feats])
    y = np.array([r.label for r in feats])
    w = np.array([terms[f] for f in funding.FEATURES])
    # Spark's objective on standardised features: half mean squared error plus
    # the elastic-net penalty on coefficients scaled by feature spread.
    sd = x.std(axis=0, ddof=1)
    scaled = np.where(sd > 0, w * sd, 0.0)
    penalty = funding.REG_PARAM * (funding.ELASTIC_NET * np.abs(scaled).sum()
                                   + (1 - funding.ELASTIC_NET) / 2 * (scaled ** 2).sum())
    fitted = 0.5 * np.mean((y - (terms["intercept"] + x @ w)) ** 2) + penalty
    baseline = 0.5 * np.mean((y - y.mean()) ** 2)
    assert fitted <= baseline
    predicted = {r.project_id: r.prediction for r in funding.predict_percentage(t, model).collect()}
    _, projects = duck_rows(root, "SELECT count(DISTINCT project_id) FROM projects")
    assert len(predicted) == projects[0][0]
    for r in feats[:50]:
        assert predicted[r.project_id] == pytest.approx(terms["intercept"] + np.dot(r.features, w), rel=1e-9)
    assert funding.predict_percentage(t, model, "no-such-project").count() == 0
    model.save(str(tmp_path / "m"))
    reloaded = {r.project_id: r.prediction for r in funding.predict_percentage(
        t, funding.FundingModel.load(spark, str(tmp_path / "m"))).collect()}
    assert reloaded.keys() == predicted.keys()
    for pid, p in predicted.items():
        assert reloaded[pid] == pytest.approx(p, rel=1e-12)


def test_kmeans_with_fewer_points_than_k(spark):
    dims = ["a", "b"]
    tuples = spark.createDataFrame([(0.0, 0.0, 5.0), (0.0, 1.0, 1.0), (9.0, 9.0, 2.0)], "a double, b double, weight double")
    fitted = clustering.fit_clusters(tuples, dims, 5)
    labels = [r.c for r in tuples.select(fitted.assign().alias("c")).collect()]
    assert len(set(labels)) <= 3 and all(0 <= c < 5 for c in labels)
    x = np.array([[0.0, 0.0]] * 5 + [[0.0, 1.0]] + [[9.0, 9.0]] * 2)
    expanded = np.repeat(labels, [5, 1, 2])
    _assert_stable(x, expanded, 5)
    points, clusters, score = clustering.silhouette(tuples, dims, F.lit(0))
    assert (points, clusters, score) == (8, 1, None)
