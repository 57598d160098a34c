"""Quality scores, URL rules, benchmark matches, and the pipeline that joins the jobs."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from classfund.llm.decontamination import contaminated
from classfund.llm.quality import fit_quality, judged
from classfund.llm.url_rules import LISTED, host_of, listed_rule, mine_rules, mined_confidence, path_of

from .texts import ODD_TEXTS, documents, prose


def made_up_quality(i: int) -> str:
    """Even numbers get prose from few words, odd ones shouted words with signs."""
    draw = random.Random(i)
    words = [draw.choice(prose(1, 300).split()) for _ in range(80)]
    return " ".join(words if i % 2 == 0 else [w.upper() + "!!" for w in words])


def test_held_out_quality(spark):
    texts = documents(spark, [made_up_quality(i) for i in range(400)])
    labels = texts.select("doc_id", (1 - F.col("doc_id") % 2).cast("int").alias("quality"))
    model = fit_quality(texts.withColumn("quality", F.lit("clash")), labels.where("doc_id < 300"))
    scores = texts.where("doc_id >= 300").select("doc_id", judged(F.col("text"), model)["score"].alias("score")).collect()
    assert sum((r.score >= 0.5) == (r.doc_id % 2 == 0) for r in scores) >= 98
    odd = documents(spark, ODD_TEXTS).select(judged(F.col("text"), model)["score"]).collect()
    assert all(0 <= r[0] <= 1 for r in odd)


def test_scores_without_anything_to_learn_from(spark):
    texts = documents(spark, [made_up_quality(i) for i in range(40)])
    labels = texts.select("doc_id", (F.col("doc_id") % 2).cast("int").alias("quality"))
    few = spark.createDataFrame([(0, 1), (1, 0), (2, 1), (3, 1), (4, None)], "doc_id long, quality int")
    blank = documents(spark, [None, "", " ", None])
    for docs, known, expected in [
            (texts.limit(0), labels, 0.5), (texts, labels.limit(0), 0.5), (texts, labels.where("quality = 1"), 1),
            (texts, labels.where("quality = 0"), 0), (blank, few, 0.75), (texts, few, 0.75)]:
        model = fit_quality(docs, known)
        scores = {round(r[0], 6) for r in blank.union(texts).select(judged(F.col("text"), model)["score"]).collect()}
        assert scores == {expected}
    assert texts.limit(0).select(judged(F.col("text"), fit_quality(texts.limit(0), labels))).count() == 0


def test_hosts_paths_and_listed_rules(spark):
    cases = {
        "https://A.Example.NET/en/1?x=/fr/": ("a.example.net", "/en/1", "example.net/en/"),
        "http://example.net/de/": ("example.net", "/de/", "net/"), "http://x.org/fr/a#b": ("x.org", "/fr/a", "org/fr/"),
        "http://myexample.com/de/1": ("myexample.com", "/de/1", None), "http://a.net": ("a.net", "", None),
        "http://a.com?u=http://b.net/": ("a.com", "", None), "no scheme": ("", "", None), None: ("", "", None),
    }
    rows = spark.createDataFrame([(u,) for u in cases], "url string").select(
        "url", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    found = rows.select("*", listed_rule(F.col("host"), F.col("path"), LISTED)).collect()
    assert {r[0]: tuple(r)[1:] for r in found} == cases


def test_rules_are_mined_from_labels(spark):
    urls = [(f"http://{'pills' if i % 3 == 0 else 'news'}.example.com/{'buy' if i % 2 else 'read'}/{i}", i % 6 == 3) for i in range(600)]
    rules = mine_rules(spark.createDataFrame([*urls, (None, None), ("x", None)], "url string, bad boolean"), min_confidence=0.6)
    assert [tokens for tokens, _ in rules] == [frozenset({"host:pills", "buy"})]
    judged_urls = spark.createDataFrame([*urls, (None, False)], "url string, bad boolean").select(
        "bad", mined_confidence(F.col("url"), rules).alias("confidence")).collect()
    assert all(r.bad == (r.confidence is not None) for r in judged_urls)
    assert mine_rules(spark.createDataFrame([], "url string, bad boolean")) == []


def test_questions_with_other_values_are_found(spark):
    question = "A farmer named Anna sells 12 kg of apples and Anna keeps 5 kg for the winter, how many kg did she have?"
    asked = spark.createDataFrame([(1, question), (2, prose(4, 30)), (3, "too short"), (4, None), (1, question)], "item_id long, text string")
    other = question.replace("Anna", "Marie").replace("12 kg", "30 lb").replace("5 kg", "8 lb").replace("many kg", "many lb")
    texts = [f"{prose(30, 20)} {question} {prose(31, 20)}", f"{prose(32, 5)} {other}", other.replace("Marie keeps", "Paula keeps"),
             prose(33, 60), None, "", prose(4, 30).upper().lower()]
    found = contaminated(documents(spark, texts).withColumn("item_id", F.lit("clash")), asked).collect()
    assert sorted((r.doc_id, r.item_id) for r in found) == [(0, 1), (1, 1), (6, 2)]
    assert contaminated(documents(spark, []), asked).count() == 0
    assert contaminated(documents(spark, texts), asked.limit(0)).count() == 0


def test_changed_and_partly_copied_questions_are_found(spark):
    shop = "A shop sells 12 pens to Anna and 5 pens to Ben. Later Anna gives 3 pens back. How many pens does Anna have now?"
    texts = [shop.replace("and 5", "and then 5"), f"{' '.join(shop.split()[:16])} {prose(41, 4)} Anna {prose(42, 9)} 7", shop.lower(), prose(43, 40)]
    found = contaminated(documents(spark, texts), spark.createDataFrame([(1, shop)], "item_id long, text string")).collect()
    assert sorted(r.doc_id for r in found) == [0, 1, 2]


def test_names_that_open_sentences_can_differ(spark):
    apples = "Tom has 3 apples. Tom buys 4 apples. Tom eats 2 apples. How many apples does Tom have?"
    texts = [apples.replace("Tom", "Mia"), apples.replace("Tom buys", "Mia buys").replace("Tom eats", "Eva eats"), prose(44, 40)]
    found = contaminated(documents(spark, texts), spark.createDataFrame([(1, apples)], "item_id long, text string")).collect()
    assert [r.doc_id for r in found] == [0]


def test_pipeline_stages_fit_together(spark, tmp_path):
    import corpus_pipeline

    texts = [made_up_quality(i) for i in range(200)] + [made_up_quality(0), prose(77, 90), f"{prose(78, 90)} {prose(79, 30)}", None]
    rows = documents(spark, texts)
    rows.write.parquet(str(tmp_path / "documents.parquet"))
    rows.limit(200).select("doc_id", (1 - F.col("doc_id") % 2).cast("int").alias("quality"), F.lit(0).alias("toxic")).write.parquet(
        str(tmp_path / "labels.parquet"))
    spark.createDataFrame([(1, prose(79, 30))], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    kept = {r.doc_id for r in corpus_pipeline.run(spark, str(tmp_path)).select("doc_id").collect()}
    assert 200 not in kept and 202 not in kept and {0, 2, 4} <= kept and sum(i % 2 for i in kept if i < 200) <= 2


def test_pipeline_of_empty_tables(spark, tmp_path):
    import corpus_pipeline

    documents(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    spark.createDataFrame([], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
