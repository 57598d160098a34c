"""Full-text search of projects through a saved word index.

The index holds a row for each project and each different word of its title, need statement and essay, with what scoring
needs. Its files are laid out by word, so a search reads those of its own words and never an essay. Scores are BM25: rare
words count most, repeats count less and less, and long texts have no advantage. The many rows of words name a project by a
short number instead of its id. Numbers are in the order of the ids, and the index's list of projects has both.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import materialize
from ..sources.sinks import write_snapshot
from ..tables import Tables, one_per
from .common import ranked_top

DEFAULT_WORDS = "science robots for a curious class"
PARTS = 64
# BM25 with k1 = 1.2 and b = 0.75.
SATURATION, LENGTH_SHARE = 1.2, 0.75


def words_of(text: Column) -> Column:
    """The runs of letters and digits of a text, in lower case."""
    return F.transform(F.regexp_extract_all(text, F.lit(r"[\p{L}\p{Nd}]+"), F.lit(0)), lambda w: F.lower(w))


def part_of(word: Column) -> Column:
    """The part of the index in which a word stands."""
    return F.pmod(F.xxhash64(word), F.lit(PARTS)).cast("int")


def word_counts(projects: DataFrame) -> DataFrame:
    """A row for each project and each different word of its array ``words``: the array's ``length`` and the word's ``times``.
    Other columns are kept.

    The words of a row are sorted and counted within it. Grouping them instead would hold all words of a task in memory.
    """
    named = [c for c in projects.columns if c != "words"]
    words = projects.select(*named, F.size("words").alias("length"), F.array_sort("words").alias("words"))
    placed = F.transform("words", lambda word, at: F.struct(word.alias("word"), at.alias("at")))
    first = F.filter(placed, lambda one: (one["at"] == 0) | (one["word"] != F.get("words", one["at"] - 1)))
    counted = F.transform("first", lambda one, i: F.struct(
        one["word"].alias("word"), (F.coalesce(F.get("first", i + 1)["at"], "length") - one["at"]).cast("long").alias("times")))
    return words.select(*named, "length", first.alias("first")).select(*named, "length", F.inline(counted))


def save_word_index(t: Tables, folder: str) -> None:
    """Write the index of all distinct projects to the new folder ``folder``."""
    words = words_of(F.concat_ws(" ", "project_title", "project_need_statement", "project_essay"))
    # Texts are long, so they are measured before the repeated rows are brought together.
    titles = materialize(one_per(t.projects.select("project_id", "project_title", "project_current_status", F.size(words).alias("length")), "project_id"))
    write_snapshot(titles.repartitionByRange("project_id").sortWithinPartitions("project_id")
                   .withColumn("number", F.monotonically_increasing_id()), f"{folder}/projects")
    numbers = t.spark.read.parquet(f"{folder}/projects").select("project_id", "number")
    projects = (one_per(t.projects, "project_id").select("project_id", words.alias("words"))
                .join(numbers, "project_id", "left").select("number", "words"))
    # Frequent words have a row for nearly every project; rebalancing spreads a large part over several tasks and files.
    (word_counts(projects).withColumn("part", part_of(F.col("word"))).hint("rebalance", "part").sortWithinPartitions("part", "word")
     .write.mode("errorifexists").partitionBy("part").parquet(f"{folder}/words"))


def search_projects(spark: SparkSession, folder: str, words: str = DEFAULT_WORDS, k: int = 10) -> DataFrame:
    """The ``k`` projects that match ``words`` best, with ``score`` and the ``matched_words``; ties in order of their ids.

    Neither order nor repeats of the words matter. Projects without any of them don't count.
    """
    asked = spark.range(1).select(F.explode(F.array_distinct(words_of(F.lit(words)))).alias("word")).select("word", part_of(F.col("word")).alias("part")).collect()
    projects = spark.read.parquet(f"{folder}/projects")
    index = spark.read.schema("number long, length int, word string, times long, part int").parquet(f"{folder}/words")
    hits = index.where(F.col("part").isin([r.part for r in asked]) & F.col("word").isin([r.word for r in asked]))
    # One row for all projects, and one for each search word.
    total = projects.agg(F.count(F.lit(1)).alias("projects"), F.avg("length").alias("mean_length"))
    having = hits.groupBy("word").agg(F.count(F.lit(1)).alias("having"))
    rarity = F.log(1 + (F.col("projects") - F.col("having") + 0.5) / (F.col("having") + 0.5))
    length = 1 - LENGTH_SHARE + LENGTH_SHARE * F.col("length") / F.col("mean_length")
    weight = rarity * (SATURATION + 1) * F.col("times") / (F.col("times") + SATURATION * length)
    scored = (hits.join(F.broadcast(having), "word").crossJoin(F.broadcast(total)).groupBy("number")
              .agg(F.round(F.sum(weight), 6).alias("score"), F.array_sort(F.collect_list("word")).alias("matched_words")))
    best = ranked_top(scored, [F.desc("score"), F.col("number")], k)
    return projects.join(F.broadcast(best), "number").select(
        "rank", "project_id", "project_title", "project_current_status", "score", "matched_words")


# The answer to the default search words.
SEARCH_PROJECTS_SQL = r"""
WITH p AS (SELECT DISTINCT project_id, project_title, project_current_status,
                  regexp_extract_all(concat_ws(' ', project_title, project_need_statement, project_essay), '[\p{L}\p{Nd}]+') AS words
           FROM projects),
     total AS (SELECT count(*) AS n_all, avg(len(words)) AS mean_length FROM p),
     w AS (SELECT project_id, len(words) AS length, lower(unnest(words)) AS word FROM p),
     times AS (SELECT project_id, length, word, count(*) AS tf FROM w
               WHERE word IN ('science', 'robots', 'for', 'a', 'curious', 'class') GROUP BY ALL),
     hits AS (SELECT *, count(*) OVER (PARTITION BY word) AS n FROM times),
     scored AS (SELECT project_id, list(word ORDER BY word) AS matched_words,
                       round(sum(ln(1 + (n_all - n + 0.5) / (n + 0.5)) * 2.2 * tf / (tf + 0.3 + 0.9 * length / mean_length)), 6) AS score
                FROM hits, total GROUP BY 1),
     ranked AS (SELECT *, CAST(row_number() OVER (ORDER BY score DESC, project_id) AS INTEGER) AS rank FROM scored)
SELECT rank, project_id, project_title, project_current_status, score, matched_words FROM ranked JOIN p USING (project_id) WHERE rank <= 10
"""
