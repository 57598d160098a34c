"""The corpus pipeline: from raw documents to packed training sequences.

Each stage takes (spark, docs, sf_dir) and returns a DataFrame that is written as Parquet and read again as
the next stage's docs. All but the last return the columns of documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from classfund.llm.decontamination import contaminated
from classfund.llm.jaccard_join import without_near_duplicates
from classfund.llm.line_templates import without_recurring_lines
from classfund.llm.packing import Limits, packed_sequences
from classfund.llm.quality import fit_quality, judged
from classfund.llm.storage import read_documents, stored
from classfund.llm.tokens import read_vocabulary


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are likelier bad than good, by a model fitted on all labels."""
    model = fit_quality(docs, read_documents(spark, sf_dir, "labels"))
    return docs.where(judged(F.col("text"), model)["score"] >= 0.5)


def drop_recurring_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut lines that recur across documents; every document stays, with ``n_chars`` of its new text."""
    cut = without_recurring_lines(docs)
    changed = F.when(F.col("lines_dropped") > 0, F.length("text").cast("long")).otherwise(F.col("n_chars"))
    return cut.withColumn("n_chars", changed).select(*docs.columns)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each class of near copies, that with the least doc_id."""
    return without_near_duplicates(docs)


def drop_benchmark_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold benchmark items, verbatim or with other values."""
    found = contaminated(docs, read_documents(spark, sf_dir, "benchmark")).select("document").distinct()
    return docs.join(found, F.xxhash64(docs["doc_id"], docs["text"]) == found["document"], "left_anti")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document in sequences of 2048 tokens and at most 32 documents."""
    return packed_sequences(docs, read_vocabulary(), Limits(documents=32))


STAGES = [
    ("quality classifier", keep_good_quality),
    ("line dedup", drop_recurring_lines),
    ("near copies", keep_one_of_near_copies),
    ("benchmark decontamination", drop_benchmark_copies),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents under ``sf_dir``."""
    docs = read_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), "stage")
    return docs
