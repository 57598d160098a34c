"""Words of a corpus that are one letter apart, and which frequent word each rare one is probably meant to be.

Words are compared in dense tiles: matrices of code points, padded to one width, in which every row of one block meets every
row of another. Two words are a single edit apart if their common prefix and common suffix together reach the
longer word's length minus one. So that only words that can be near ever meet, the edited place is guessed first: for each
span of three letters there is a group of the words that are equal outside it, which no vocabulary can fill with many words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .jaccard_join import in_blocks, pairs_in_cells, whole_groups
from .storage import read_documents, stored

LETTERS = r"A-Za-zÀ-ÿ"
CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
PIECE = 50_000
SPAN = 3


def runs_of_letters(documents: DataFrame) -> DataFrame:
    """``doc_id`` and ``run`` of every run of letters in the texts, A-Z lowered. Long texts are split into pieces first,
    each ending with a whole run, so that no array holds all words of a text."""
    piece = F.explode(F.regexp_extract_all("text", F.lit(rf"(?s).{{1,{PIECE}}}+[{LETTERS}]*+"), F.lit(0))).alias("piece")
    run = F.explode(F.split(F.translate("piece", CAPITALS, SMALL), rf"[^{LETTERS}]+")).alias("run")
    return documents.select("doc_id", piece).select("doc_id", run).where("run <> ''")


def with_slips(doc_id: Column, run: Column, every: int = 199) -> Column:
    """The run, but for about one in ``every`` with one letter left out, as typing errors would have it.

    The checksum of '<doc_id>:<run>' decides which runs and which letter, so a document always has the same ones.
    """
    checksum = F.crc32(F.concat(F.coalesce(doc_id.cast("string"), F.lit("")), F.lit(":"), run).cast("binary"))
    at = (checksum % F.length(run)).cast("int")
    return F.when(checksum % every == 0, F.concat(F.substring(run, F.lit(1), at), F.substring(run, at + 2, F.length(run)))).otherwise(run)


def frequent_words(words: DataFrame, min_letters: int = 6, min_count: int = 5) -> DataFrame:
    """``word`` and its count ``n``, of all words that are long and frequent enough."""
    return words.where(F.length("word") >= min_letters).groupBy("word").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= min_count)


def _spans(words: DataFrame) -> DataFrame:
    """Each word in the groups where it can meet a near one: ``width``, the longer word's length; ``start`` of the span of
    letters that may differ; and ``span``, a hash of both and of all letters outside. Shorter words also stand in the groups
    of words a letter longer."""
    length = F.length("word")
    spans = words.withColumn("width", F.explode(F.array(length, length + 1))).withColumn(
        "start", F.explode(F.sequence(F.lit(0), F.col("width") - 1, F.lit(SPAN))))
    after = F.greatest(F.col("width") - F.col("start") - SPAN, F.lit(0))
    return spans.withColumn("span", F.xxhash64("width", "start", F.substring("word", F.lit(1), F.col("start")),
                                               F.substring("word", length - after + 1, after)))


def edits_in_tiles(words: np.ndarray, width: int, start: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Which pairs (row numbers ``left``, ``right``) of different words are one edit apart, the longer word having ``width``
    letters, with the first difference in the span that begins at ``start``."""
    points = words.astype(f"U{width}").view(np.uint32).reshape(-1, width)
    short = points[:, -1] == 0
    shifted = points.copy()  # the same words, padded in front
    shifted[short, 1:], shifted[short, 0] = points[short, :-1], 0
    prefix = np.argmax(points[left] != points[right], axis=1)
    suffix = np.argmax((shifted[left] != shifted[right])[:, ::-1], axis=1)
    return (prefix + suffix >= width - 1) & ~(short[left] & short[right]) & (prefix // SPAN * SPAN == start[left])


def near_words(words: DataFrame) -> DataFrame:
    """For every word (``word``, ``n``) with near words: their number ``n_near``, and the most frequent one
    ``nearest`` (of equally frequent ones the least) with its count ``nearest_n``."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "cell"):
            order = pc.sort_indices(table, sort_keys=[("n", "descending"), ("word", "ascending")]).to_numpy()
            rank = np.empty(len(order), np.int64)
            rank[order] = np.arange(len(order))
            near, best = np.zeros(len(order), np.int64), np.full(len(order), len(order))
            word, widths, start = (table[c].to_numpy() for c in ("word", "width", "start"))
            cells = [table[c].to_numpy() for c in ("cell", "side", "same")]
            for width in np.unique(widths):
                own = np.flatnonzero(widths == width)
                for left, right in pairs_in_cells(*(c[own] for c in cells)):
                    found = edits_in_tiles(word[own], width, start[own], left, right)
                    left, right = own[left[found]], own[right[found]]
                    for one, other in ((left, right), (right, left)):
                        near += np.bincount(one, minlength=len(near))
                        np.minimum.at(best, one, rank[other])
            some = np.flatnonzero(near)
            chosen = pa.array(order[best[some]])
            yield pa.RecordBatch.from_arrays(
                [table["word"].take(pa.array(some)).combine_chunks(), pa.array(near[some]),
                 table["word"].take(chosen).combine_chunks(), table["n"].take(chosen).combine_chunks()],
                ["word", "near", "nearest", "nearest_n"])

    spans = stored(_spans(words), "letter-spans")
    shared = spans.groupBy("span").agg(F.count(F.lit(1)).alias("size")).where("size > 1")
    found = in_blocks(spans.join(shared, "span"), "span", "word", "size").mapInArrow(
        compare, "word string, near long, nearest string, nearest_n long")
    best = F.min(F.struct((-F.col("nearest_n")).alias("order"), "nearest"))
    return (found.groupBy("word").agg(F.sum("near").alias("n_near"), best.alias("best"))
            .select("word", "n_near", F.col("best.nearest").alias("nearest"), (-F.col("best.order")).alias("nearest_n")))


def spelling_forms(words: DataFrame, times: int = 5) -> DataFrame:
    """Every word (``word``, ``n``) with ``form``, ``root``, ``n_near`` and ``form_n``.

    Two words are near if one inserted, deleted or replaced letter makes one the other. A word's form is its most frequent near
    word, if that occurs at least ``times`` as often; else null. The root is where forms lead in the end: the word itself
    if it has none.
    """
    words = stored(words, "words")
    forms = stored(words.join(near_words(words), "word", "left").withColumn(
        "form", F.when(F.col("nearest_n") >= times * F.col("n"), F.col("nearest"))), "forms")
    # Counts grow at every step, so there are no rings. Each turn doubles the steps that a root is ahead.
    roots = forms.where("form is not null").select("word", F.col("form").alias("root"))
    while True:
        ahead = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        moved = stored(roots.join(ahead, "root", "left"), "roots")
        if moved.where("further is not null").isEmpty():
            break
        roots = moved.select("word", F.coalesce("further", "root").alias("root"))
    return forms.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"),
        F.when(F.col("form").isNotNull(), F.col("nearest_n")).alias("form_n"))


def document_spellings(spark: SparkSession, root: str) -> DataFrame:
    """The spelling variants among the words of all documents, made-up slips included."""
    runs = runs_of_letters(read_documents(spark, root))
    return spelling_forms(frequent_words(runs.select(with_slips(F.col("doc_id"), F.col("run")).alias("word"))))
