"""Lines that recur across documents, such as notices and menus, found as templates.

Lines are parsed as logs are, down a tree of fixed depth: first by their number of tokens, then by their
leading tokens. Within a leaf, a token that is frequent at its position is constant, any other
is a variable field. The constant tokens of a line are its template. A template that stands in enough
different documents marks its lines as boilerplate. Near copies of a text count as one document, so
a text that is copied often is not boilerplate, and doesn't keep any that it contains.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .jaccard_join import similar_texts
from .storage import read_documents, stored

BROADCAST_ROWS = 1_000_000


@dataclass(frozen=True)
class TemplateRules:
    """``depth``: leading tokens in the tree. ``documents``: how many different documents a template or a
    constant token must stand in. ``constant``: the least constant share of a template's tokens.
    ``tokens``: lines of fewer tokens have no variable fields, so they must recur exactly. Short lines without
    a letter or digit, such as blank lines and brackets, give a text its form and stay.
    """

    depth: int = 3
    documents: int = 20
    constant: float = 0.7
    tokens: int = 3


def line_tokens(line: Column) -> Column:
    return F.split(F.trim(line), " ")


def leaf_of(line: Column, depth: int) -> Column:
    """The tree leaf of a line: its token count and leading tokens; tokens with digits are all alike."""
    line = F.trim(line)
    spaces = F.length(line) - F.length(F.replace(line, F.lit(" "), F.lit("")))
    return F.xxhash64(spaces, F.regexp_replace(F.substring_index(line, " ", depth), "[^ ]*[0-9][^ ]*", "0"))


def _lines(documents: DataFrame, classes: DataFrame, rules: TemplateRules) -> DataFrame:
    """Every line with its leaf and its document's ``class``, which near copies have in common."""
    rows = (documents.withColumn("text_id", F.xxhash64("text")).join(classes, "text_id", "left")
            .select(F.xxhash64("doc_id", "text").alias("document"), F.coalesce("component", "text_id").alias("class"),
                    F.posexplode(F.split("text", "\n")).alias("line", "text")))
    return rows.withColumn("leaf", leaf_of(F.col("text"), rules.depth))


def _different() -> Column:
    """How many different documents a group's lines come from, copies counted once."""
    return F.count_distinct("class").alias("documents")


def _small(rows: DataFrame) -> DataFrame:
    return F.broadcast(rows) if rows.count() <= BROADCAST_ROWS else rows


def recurring_lines(documents: DataFrame, rules: TemplateRules = TemplateRules()) -> DataFrame:
    """``document`` (hash of doc_id and text) and number ``line``, from 0, of each line of a recurring template."""
    enough = F.col("documents") >= rules.documents
    rows = _lines(documents.select("doc_id", "text"), _small(stored(similar_texts(documents), "classes")), rules)
    leaves = stored(rows.groupBy("leaf").agg(_different()).where(enough).select("leaf"), "leaves")
    lines = stored(rows.join(_small(leaves), "leaf")
                   .where((F.size(line_tokens(F.col("text"))) >= rules.tokens) | F.col("text").rlike(r"[\p{L}\p{N}]"))
                   .withColumn("id", F.monotonically_increasing_id()), "lines")

    tokens = lines.select("id", "leaf", "class", F.posexplode(line_tokens(F.col("text"))).alias("place", "token"))
    constants = tokens.groupBy("leaf", "place", "token").agg(_different()).where(enough).drop("documents")
    least = F.when(F.count(F.lit(1)) < rules.tokens, 1.0).otherwise(rules.constant)
    masked = (tokens.join(constants.withColumn("constant", F.lit(1)), ["leaf", "place", "token"], "left")
              .groupBy("id").agg(F.avg(F.coalesce("constant", F.lit(0))).alias("share"), least.alias("least"),
                                 F.bit_xor(F.when(F.col("constant") == 1, F.xxhash64("leaf", "place", "token")))
                                 .alias("template"))
              .where(F.col("share") >= F.col("least")))
    parsed = stored(lines.drop("text").join(masked, "id").select("document", "line", "class", "template"), "templates")
    recurring = parsed.groupBy("template").agg(_different()).where(enough)
    return parsed.join(recurring, "template").select("document", "line").distinct()


def without_recurring_lines(documents: DataFrame, rules: TemplateRules = TemplateRules()) -> DataFrame:
    """The documents, all columns kept, with recurring lines cut from ``text``, and ``lines_dropped``.

    No document goes: one that had only such lines has an empty text. Null texts stay null. An ``n_chars``
    column is not changed. Repeated rows are treated alike.
    """
    dropped = recurring_lines(documents, rules).groupBy("document").agg(F.collect_list("line").alias("_dropped"))
    rows = documents.withColumn("_document", F.xxhash64("doc_id", "text"))
    kept = F.filter(F.split("text", "\n"), lambda line, i: ~F.array_contains("_dropped", i))
    return (rows.join(dropped.withColumnRenamed("document", "_document"), "_document", "left")
            .withColumn("text", F.when(F.col("_dropped").isNull(), F.col("text")).otherwise(F.array_join(kept, "\n")))
            .withColumn("lines_dropped", F.coalesce(F.array_size("_dropped"), F.lit(0)))
            .drop("_document", "_dropped"))


def document_lines(spark: SparkSession, root: str) -> DataFrame:
    """All documents without the lines that recur across documents."""
    return without_recurring_lines(read_documents(spark, root)).select("doc_id", "text", "lines_dropped")
