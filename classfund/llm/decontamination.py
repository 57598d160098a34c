"""Documents that hold benchmark questions, also with other numbers, names or units, in SQL functions only.

Texts are brought to templates: typed placeholders stand for numbers, for units after them, and for
names (capitalised words). Every window of eight template words is hash-joined with those
of the benchmark. Where enough of an item's windows line up in a document, also around inserted or missing
words, the slots of these windows must agree: one value of the item always has the same value in the document.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .storage import read_documents, stored

WINDOW = 8
BROADCAST_ROWS = 1_000_000
NAME = r"(?<![^ ])\p{Lu}\p{Ll}+"
INNER_NAME = r"(?<=[^ .!?:] )\p{Lu}\p{Ll}+"  # not the first word of a sentence
NO_NAME = r"(?!)"
UNITS = ("mm cm m km in ft yd mi miles mile metres metre meters meter inches inch feet foot mg g kg t lb lbs oz grams gram "
         "pounds pound tons ton ml l litres litre liters liter gallons gallon s sec min h hr hrs seconds second minutes "
         "minute hours hour days day weeks week months month years year % percent dollars dollar euros euro cents cent "
         "degrees degree mph kmh volts volt watts watt").split()


def _words(text: Column) -> Column:
    return F.split(F.trim(F.regexp_replace(text, r"\s+", " ")), " ")


def template_words(text: Column, name: str = NAME) -> Column:
    """The words of a text with placeholders for values, one for one."""
    text = F.trim(F.regexp_replace(text, r"\s+", " "))
    text = F.regexp_replace(text, r"(?<![^ ])[^ \p{L}\p{N}]*\p{N}[^ ]*", "<number>")
    text = F.regexp_replace(text, rf"(?<=<number> )(?i:{'|'.join(UNITS)})(?![\p{{L}}\p{{N}}])", "<unit>")
    text = F.regexp_replace(text, name, "<name>")
    return F.split(F.lower(text), " ")


def _windows(rows: DataFrame, text: str, *names: str, name: str = NAME) -> DataFrame:
    """A row for each window: its place and hash. Texts shorter than a window have none."""
    hashed = rows.select(*names, F.transform(template_words(F.col(text), name), lambda w: F.xxhash64(w)).alias("words"))
    own = F.transform(F.sequence(F.lit(0), F.size("words") - WINDOW),
                      lambda i: F.xxhash64(*[F.get("words", i + k) for k in range(WINDOW)]))
    return (hashed.where(F.size("words") >= WINDOW).select(*names, F.posexplode(own).alias("place", "window")))


def _slots_agree(matched: Column, template: Column) -> Column:
    """Whether each value of the item in the matched windows has one value in the document: a value with two
    partners makes more pairs than values."""
    places = F.array_distinct(F.flatten(F.transform(matched, lambda m: F.transform(
        F.sequence(F.lit(0), F.lit(WINDOW - 1)), lambda k: F.struct(
            (m["place"] + k).alias("asked"), (m["place"] + m["word"] + k).alias("found"))))))
    slots = F.transform(F.filter(places, lambda p: F.get(template, p["asked"]).rlike("^<(number|unit|name)>")), lambda p: F.struct(
        F.lower(F.get("asked", p["asked"])).alias("asked"), F.lower(F.get("words", p["found"])).alias("found")))
    return F.size(F.array_distinct(slots)) == F.size(F.array_distinct(F.transform(slots, lambda s: s["asked"])))


def _same_openings(matched: Column) -> Column:
    """The matched windows in which words that open a sentence are the item's own."""
    return F.filter(matched, lambda m: F.forall(F.sequence(F.lit(0), F.lit(WINDOW - 1)), lambda k: (
        F.get("template", m["place"] + k) == F.get("inner", m["place"] + k))
        | (F.lower(F.get("asked", m["place"] + k)) == F.lower(F.get("words", m["place"] + m["word"] + k)))))


def contaminated(documents: DataFrame, benchmark: DataFrame, min_share: float = 0.3) -> DataFrame:
    """``document`` (hash of doc_id and text), ``doc_id``, ``item_id``, ``share`` and ``word`` for each document
    and benchmark item of which at least ``min_share`` of the windows stand in the document in a row, but for less than eight words put in or left out at a time.

    ``word`` is where the item would begin, counted in words from 0. Items of fewer than eight
    words match nothing, since such phrases are common. Null texts are left out; equal items count as the one with the least item_id.
    """
    items = benchmark.where(F.col("text").isNotNull()).groupBy("text").agg(F.min("item_id").alias("item_id")).withColumn(
        "item", F.xxhash64("text"))
    # Documents may write the item in lower case, or begin it inside a sentence.
    asked, inner, plain = (_windows(items, "text", "item", name=name) for name in (NAME, INNER_NAME, NO_NAME))
    asked = stored(asked.union(inner).union(plain).distinct().withColumnRenamed("place", "item_place"), "benchmark-windows")
    known = F.broadcast(asked) if asked.count() <= BROADCAST_ROWS else asked
    rows = documents.where(F.col("text").isNotNull()).withColumn("document", F.xxhash64("doc_id", "text"))
    total = asked.groupBy("item").agg(F.count_distinct("item_place").alias("windows"))
    pair = Window.partitionBy("document", "item")
    apart = F.col("word") - F.lag("word").over(pair.orderBy("word")) >= WINDOW
    near = (_windows(rows, "text", "document").join(known, "window")
            .withColumn("word", F.col("place") - F.col("item_place")).groupBy("document", "item", "word")
            .agg(F.collect_set("item_place").alias("places")).withColumn("found", F.size("places"))
            .withColumn("all", F.sum("found").over(pair)).withColumn("apart", F.coalesce(apart.cast("int"), F.lit(0)))
            .join(F.broadcast(total), "item").where(F.col("all") / F.col("windows") >= min_share)
            .withColumn("run", F.sum("apart").over(pair.orderBy("word"))))
    near = stored(near.select("document", "item", "windows", "run", "word", "places", "found"), "benchmark-matches")

    # Each offset alone, and neighbouring offsets joined: there a window counts where most others line up too.
    match = F.struct("place", "word")
    alone = near.select("document", "item", "windows", F.transform("places", lambda p: F.struct(
        p.alias("place"), F.col("word").alias("word"))).alias("matched"))
    joined = (near.withColumn("place", F.explode("places")).groupBy("document", "item", "windows", "run", "place")
              .agg(F.max_by("word", F.struct("found", "word")).alias("word")).groupBy("document", "item", "windows", "run")
              .agg(F.collect_list(match).alias("matched"), F.min("word").alias("low"), F.max("word").alias("high"))
              .where("low < high").select("document", "item", "windows", "matched"))
    enough = F.size("matched") / F.col("windows") >= min_share
    likely = stored(alone.unionByName(joined).where(enough), "benchmark-candidates")

    # Only hashes of documents are broadcast, 8 bytes each. The few documents left by them meet their matches in a shuffle.
    wanted = likely.select("document").distinct()
    found = rows.join(F.broadcast(wanted) if wanted.count() <= BROADCAST_ROWS else wanted, "document", "left_semi")
    both = (found.select("document", "doc_id", _words(F.col("text")).alias("words")).join(likely.hint("merge"), "document")
            .join(items.select("item", "item_id", _words(F.col("text")).alias("asked"), template_words(F.col("text")).alias("template"),
                               template_words(F.col("text"), INNER_NAME).alias("inner")), "item"))
    # A word that opens a sentence may be a name with another value, or any word, which then has to be the same.
    tried = F.array(F.struct(F.col("matched"), F.col("template")),
                    F.struct(_same_openings(F.col("matched")).alias("matched"), F.col("inner").alias("template")))
    agreed = F.filter(tried, lambda t: (F.size(t["matched"]) / F.col("windows") >= min_share)
                      & _slots_agree(t["matched"], t["template"]))
    return (both.select("document", "doc_id", "item_id", "windows", F.explode(agreed["matched"]).alias("matched"))
            .groupBy("document", "doc_id", "item_id")
            .agg(F.max(F.size("matched") / F.col("windows")).alias("share"),
                 F.min(F.array_min(F.transform("matched", lambda m: m["word"]))).alias("word")))


def document_contamination(spark: SparkSession, root: str) -> DataFrame:
    """The documents that hold benchmark items, and which."""
    found = contaminated(read_documents(spark, root), read_documents(spark, root, "benchmark"))
    return found.select("doc_id", "item_id", "share", "word")
