"""What each text filter removes, alone and in every order, from one pass over the documents.

Filters overlap, so what one removes depends on those before it. Each document passes or fails each of five
filters, which makes 32 cases. Their counts per part of the corpus form a tensor of shape 2x2x2x2x2. Any question
about a sequence of filters then picks pass, fail or all along each axis and sums: no order is replayed on texts.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .storage import read_documents

FILTERS = "ABCDE"
ORDERS = ["".join(order) for order in permutations(FILTERS)]
PASS, FAIL, ALL = (1, 0), (0, 1), (1, 1)
MEASURES = ("documents", "good", "toxic")
PARTS_AT_ONCE = 200
SPACE = re.compile(rb"[\x20\x09-\x0D]")
CAPITALS = bytes(range(65, 91))


def word_blocks(data: bytes, size: int = 1 << 20) -> Iterator[list[bytes]]:
    """The words of a text (what ASCII white space separates), about ``size`` bytes at a time."""
    start = 0
    while start < len(data):
        space = SPACE.search(data, start + size)
        end = space.start() if space else len(data)
        yield data[start:end].split()
        start = end


def failed_by_content(text: str | None) -> int:
    """Which of the filters A to D a text fails, as bits 1, 2, 4 and 8. A null text counts as empty.

    A: under 50 words. B: under 65% of the words are different. C: over 5% of the characters are capitals A-Z.
    D: the text has any of the signs #$%&*|.
    """
    text = text or ""
    data, count, different = text.encode(), 0, set()
    for words in word_blocks(data):
        count += len(words)
        different.update(words)
    capitals = len(data) - len(data.translate(None, CAPITALS))
    return ((count < 50) + 2 * (100 * len(different) < 65 * count) + 4 * (100 * capitals > 5 * len(text))
            + 8 * any(sign in text for sign in "#$%&*|"))


def case_counts(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Counts of documents per ``part`` (the source; empty for null) and case, the sum of the failed filters' bits.

    Besides A to D there is E (bit 16): a smaller doc_id has the same text. Rows without a doc_id pass it. Documents
    with any label row of quality 1 count as ``good``, with any of toxic 1 as ``toxic``.
    """

    @F.pandas_udf("int")
    def failed(texts: pd.Series) -> pd.Series:
        return texts.map(failed_by_content).astype("int32")

    text = F.coalesce("text", F.lit(""))
    rows = documents.select(F.col("doc_id").cast("long"), F.coalesce("source", F.lit("")).alias("part"),
                            F.unhex(F.sha2(text, 256)).alias("digest"), failed(text).alias("failed"))
    known = labels.groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(
        *[F.coalesce(F.max((F.col(c) == 1).cast("long")), F.lit(0)).alias(name) for c, name in (("quality", "good"), ("toxic", "toxic"))])
    rows = rows.join(known, "doc_id", "left").na.fill(0, ["good", "toxic"]).withColumn("documents", F.lit(1).cast("long"))

    # Copies shrink to a row for each text and part, with what belongs to the part's least doc_id kept apart.
    sums = [F.sum(m).alias(m) for m in MEASURES]
    texts = (rows.where("doc_id is not null").groupBy("digest", "part", "failed", "doc_id").agg(*sums)
             .groupBy("digest", "part", "failed").agg(*sums, F.min(F.struct("doc_id", *MEASURES)).alias("first")))
    first = F.col("first.doc_id") == F.min("first.doc_id").over(Window.partitionBy("digest"))
    texts = texts.withColumn("kept", F.when(first, F.col("first")))
    unique = texts.where("kept is not null").select("part", "failed", *[f"kept.{m}" for m in MEASURES])
    copies = texts.select("part", (F.col("failed") + 16).alias("failed"),
                          *[(F.col(m) - F.coalesce(f"kept.{m}", F.lit(0))).alias(m) for m in MEASURES])
    unnamed = rows.where("doc_id is null").select("part", "failed", *MEASURES)
    return unique.unionByName(copies).unionByName(unnamed).groupBy("part", "failed").agg(*sums)


def contract(tensors: np.ndarray, picks: np.ndarray) -> np.ndarray:
    """Sums of ``tensors`` (part, five axes of pass and fail, measure) for each row of ``picks`` (five picks of
    pass, fail or all): an array (part, row, measure)."""
    return np.einsum("pabcdem,sa,sb,sc,sd,se->psm", tensors, *np.moveaxis(picks, 1, 0), optimize=True)


def picks_of(pick) -> np.ndarray:
    """For each order and step, the pick along each filter's axis; ``pick(at, step)`` gives that of a filter at a place."""
    return np.array([[pick(order.index(f), step) for f in FILTERS] for order in ORDERS for step in range(len(FILTERS))])


KEPT = picks_of(lambda at, step: PASS if at <= step else ALL)
REMOVED = picks_of(lambda at, step: PASS if at < step else FAIL if at == step else ALL)
FAILING = picks_of(lambda at, step: FAIL if at == step else ALL)
ALONE = picks_of(lambda at, step: FAIL if at == step else PASS)


def replayed(tensors: np.ndarray) -> dict[str, np.ndarray]:
    """The report's numbers for every part, order and step."""
    kept, removed, failing, alone = (contract(tensors, picks) for picks in (KEPT, REMOVED, FAILING, ALONE))
    here = removed[:, :, 0]
    own = np.array([FILTERS.index(f) for order in ORDERS for f in order])
    shapley = np.stack([here[:, own == f].sum(axis=1) for f in range(len(FILTERS))], axis=1)
    return {"kept": kept[:, :, 0], "removed": here, "redundant": failing[:, :, 0] - here, "unique_fails": alone[:, :, 0],
            "good_lost": removed[:, :, 1], "toxic_lost": removed[:, :, 2], "shapley": shapley[:, own]}


def filter_audit(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """One row per ``part``, ``filter_order`` (all 120) and ``step`` (1 to 5), with counts of documents.

    ``kept`` after the step; ``removed`` by it; ``redundant``: fail its filter but were removed before;
    ``unique_fails``: fail no other filter; ``good_lost`` and ``toxic_lost``: removed ones with these labels;
    ``shapley``: what the step's filter removes, summed over all orders. No documents give no rows.
    """

    def report(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        steps = len(ORDERS) * len(FILTERS)
        for batch in batches:
            for start in range(0, len(batch), PARTS_AT_ONCE):
                parts = batch.iloc[start:start + PARTS_AT_ONCE]
                tensors = np.zeros((len(parts), 32, len(MEASURES)), np.int64)
                for tensor, cases in zip(tensors, parts["cases"], strict=True):
                    for case in cases:
                        tensor[case["failed"]] = [case[m] for m in MEASURES]
                # Bit 1 of a case, filter A, varies fastest.
                tensors = tensors.reshape(-1, *[2] * 5, len(MEASURES)).transpose(0, 5, 4, 3, 2, 1, 6)
                yield pd.DataFrame({"part": np.repeat(parts["part"].to_numpy(), steps),
                                    "filter_order": np.tile(np.repeat(ORDERS, len(FILTERS)), len(parts)),
                                    "step": np.tile(np.arange(len(FILTERS)) + 1, len(parts) * len(ORDERS)),
                                    **{name: values.ravel() for name, values in replayed(tensors).items()}})

    cases = case_counts(documents, labels).groupBy("part").agg(F.collect_list(F.struct("failed", *MEASURES)).alias("cases"))
    return cases.mapInPandas(report, "part string, filter_order string, step int, kept long, removed long, redundant long, "
                                     "unique_fails long, good_lost long, toxic_lost long, shapley long")


def document_filter_audit(spark: SparkSession, root: str) -> DataFrame:
    """The audit of all documents, per source."""
    return filter_audit(read_documents(spark, root), read_documents(spark, root, "labels"))
