"""Passages that already stand in an earlier document, found by hashing small units of lines.

Hashes of whole lines miss a passage pasted into the middle of a paragraph. So lines are cut further, at
places that depend only on the words around them: equal passages then fall into equal units wherever
they stand. Units are grouped by digest over the whole corpus. The earliest occurrence (least doc_id,
then first in the text) is kept; runs of later ones are reported with their original offsets.

A passage inside other text begins and ends within a unit. Each unit therefore carries short marks of the words before and
after it. Comparing them with those of the first occurrence extends a run word by word to where the passage ends.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .shingles import mixed, text_chunks, words
from .storage import read_documents

REACH = 3
# Marks of the neighbouring words: five bits each, and how many words there are in the bits above.
NEIGHBOURS, MARK_BITS = 11, 5
# Digests with a larger share of all units are handled apart; so there are never more than 1000.
FREQUENT_SHARE = 0.001
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def _lowered(texts: pa.Array) -> pa.Array:
    """ASCII letters in lower case, which keeps every offset."""
    data = LOWER[np.frombuffer(texts.buffers()[2] or b"", np.uint8)]
    return pa.Array.from_buffers(texts.type, len(texts), [texts.buffers()[0], texts.buffers()[1], pa.py_buffer(data)],
                                 offset=texts.offset)


def _marks(hashes: np.ndarray, at: np.ndarray, step: int, available: np.ndarray) -> np.ndarray:
    """Marks of the words ``at``, ``at + step`` and so on, the nearest in the lowest bits, as far as they are ``available``."""
    available = np.clip(available, 0, NEIGHBOURS)
    marks = available.astype(np.uint64) << np.uint64(NEIGHBOURS * MARK_BITS)
    for i in range(NEIGHBOURS):
        word = hashes[np.clip(at + i * step, 0, len(hashes) - 1)] >> np.uint64(64 - MARK_BITS)
        marks |= np.where(i < available, word, np.uint64(0)) << np.uint64(i * MARK_BITS)
    return marks.view(np.int64)


def text_units(texts: pa.Array) -> dict[str, np.ndarray]:
    """Units of all texts: row, digest, first word (counted in the text) and number of words, and marks of the words around.

    A unit ends at a line's end and after each word whose hash is no larger than any of the seven around it. Words beyond
    the own line don't count there, so equal lines have equal units whatever stands around them.
    """
    hashes, first, _, begins = words(_lowered(texts))
    bounds = np.frombuffer(texts.buffers()[1], np.int32, len(texts) + 1, texts.offset * 4).astype(np.int64)
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[bounds[0]:bounds[-1]]
    bounds = bounds - bounds[0]
    row = np.repeat(np.arange(len(texts)), np.diff(begins))
    lines = np.append(0, np.cumsum(data == 10))[first + bounds[row]]
    ends = np.ones(len(hashes), bool)
    ends[:-1] = (row[1:] != row[:-1]) | (lines[1:] != lines[:-1])
    line = np.cumsum(ends) - ends
    least = np.ones(len(hashes), bool)
    for i in range(1, REACH + 1):
        near = line[i:] == line[:-i]
        least[i:] &= ~near | (hashes[i:] <= hashes[:-i])
        least[:-i] &= ~near | (hashes[:-i] <= hashes[i:])
    last = np.flatnonzero(ends | least)
    start = np.append(0, last[:-1] + 1) if len(last) else last
    order = (np.arange(len(hashes)) - np.repeat(start, last - start + 1)).astype(np.uint64)
    digest = np.add.reduceat(mixed(hashes + order * np.uint64(0x9E3779B97F4A7C15)), start) if len(last) else hashes
    of = row[start]
    return {"row": of, "digest": mixed(digest).view(np.int64), "word": start - begins[of], "words": last - start + 1,
            "before": _marks(hashes, start - 1, -1, start - begins[of]),
            "after": _marks(hashes, last + 1, 1, begins[of + 1] - last - 1)}


def _alike(own: str, other: str) -> Column:
    """How many neighbouring words of a unit and of its first occurrence are alike, counted from the unit on. A single one
    may be so by chance, one time in 32, and doesn't count."""
    differ = F.col(own).bitwiseXOR(F.col(other))
    words = lambda marks: F.shiftright(marks, NEIGHBOURS * MARK_BITS)
    same = F.bit_count(differ.bitwiseAND(-differ) - 1) / MARK_BITS
    alike = F.least(F.when(differ == 0, NEIGHBOURS).otherwise(F.floor(same)), words(F.col(own)), words(F.col(other))).cast("long")
    return F.when(alike > 1, alike).otherwise(0)


def _later_units(units: DataFrame) -> DataFrame:
    """Units that are not the first of their digest, with the ``first`` one."""
    place = F.struct("doc_id", "version", "word")
    known = F.struct("doc_id", "version", "word", "before", "after")
    total, top = units.agg(F.count(F.lit(1)), F.expr("approx_top_k(digest, 1000, 20000)")).first()
    frequent = [item["item"] for item in top or [] if item["count"] > total * FREQUENT_SHARE]
    # Rows of a frequent digest stay where they are, and only its first occurrence travels.
    is_frequent = F.col("digest").isin(frequent) if frequent else F.lit(False)
    firsts = units.where(is_frequent).groupBy("digest").agg(F.min(known).alias("first"))
    common = units.where(is_frequent).join(F.broadcast(firsts), "digest")
    others = units.where(~is_frequent).withColumn("first", F.min(known).over(Window.partitionBy("digest")))
    return common.select(*others.columns).unionByName(others).where(
        place > F.struct("first.doc_id", "first.version", "first.word"))


def repeated_passages(documents: DataFrame, min_words: int = 20) -> DataFrame:
    """``doc_id``, ``start``, ``end`` (characters, end exclusive) and ``words`` of every passage to remove,
    and ``first_doc_id``, the least document that has a part of it.

    Passages have at least ``min_words`` words. Upper and lower case ASCII letters and white space between words don't
    matter. Up to 11 words at each end are found by marks of five bits, so a few passages have a word too many or too few.
    Null and blank texts have no units. Rows without a doc_id are left out, since no result could name them;
    equal rows count as one document.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = 0
            for chunk in text_chunks(batch["text"]):
                found = text_units(chunk)
                row = pa.array(found.pop("row") + done)
                done += len(chunk)
                yield pa.RecordBatch.from_arrays([batch["doc_id"].take(row), batch["version"].take(row), *map(pa.array, found.values())],
                                                 ["doc_id", "version", *found])

    def locate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, runs in enumerate(batch["runs"].to_pylist()):
                text = batch["text"].slice(i, 1)
                _, first, end, _ = words(text)
                merged: list[dict] = []
                for run in sorted(runs, key=lambda r: r["from"]):
                    if merged and run["from"] < merged[-1]["to"]:
                        merged[-1] |= {"to": max(merged[-1]["to"], run["to"]), "first": min(merged[-1]["first"], run["first"])}
                    else:
                        merged.append(run)
                data = np.frombuffer(text[0].as_buffer(), np.uint8)
                letters = np.append(0, np.cumsum((data & 0xC0) != 0x80))
                start, stop = (np.array([r[c] for r in merged]) for c in ("from", "to"))
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].take(pa.array([i] * len(merged))), pa.array(letters[first[start]]), pa.array(letters[end[stop - 1]]),
                     pa.array(stop - start), pa.array([r["first"] for r in merged], pa.int64())],
                    ["doc_id", "start", "end", "words", "first_doc_id"])

    named = documents.where("doc_id is not null and text is not null").select(
        F.col("doc_id").cast("long"), F.hash("text").alias("version"), "text")
    units = named.mapInArrow(cut, "doc_id long, version int, digest long, word long, words long, before long, after long")
    text = Window.partitionBy("doc_id", "version").orderBy("word")
    # Rows are as narrow as can be when they move, and move once: all that follows is within a text.
    later = (_later_units(units)
             .select("doc_id", "version", F.col("word").cast("int"), F.col("words").cast("int"), F.col("first.doc_id").alias("first_doc_id"),
                     _alike("before", "first.before").cast("byte").alias("back"), _alike("after", "first.after").cast("byte").alias("ahead"))
             .repartition("doc_id", "version").dropDuplicates(["doc_id", "version", "word"])
             .withColumn("run", F.col("word") + F.col("words") - F.sum("words").over(text)))
    runs = (later.groupBy("doc_id", "version", "run")
            .agg((F.min("word") - F.min_by("back", "word")).alias("from"), (F.max(F.col("word") + F.col("words")) + F.max_by("ahead", "word")).alias("to"),
                 F.min("first_doc_id").alias("first")).where(F.col("to") - F.col("from") >= min_words)
            .groupBy("doc_id", "version").agg(F.collect_list(F.struct("from", "to", "first")).alias("runs")))
    return named.join(runs, ["doc_id", "version"]).select("doc_id", "text", "runs").mapInArrow(
        locate, "doc_id long, start long, end long, words long, first_doc_id long").distinct()


def document_passages(spark: SparkSession, root: str) -> DataFrame:
    """Every passage of the documents that an earlier one has already."""
    return repeated_passages(read_documents(spark, root))
