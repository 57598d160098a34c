"""Reading the document tables and keeping intermediate results on shared storage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..session import fresh_dir


# Texts are long, so Python workers get fewer of them at a time than Spark's 64 MB; an executor
# holds several copies of a batch for each running task.
BATCH_BYTES = 4 << 20


def read_documents(spark: SparkSession, root: str, name: str = "documents") -> DataFrame:
    """One of the text tables (documents, pages, labels, benchmark) stored under ``root``.

    Also sets the session's size limit of Arrow batches to ``BATCH_BYTES``.
    """
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to a new folder of the shared work area and continue from the files.

    Every executor can read the files again, so work after this point never repeats what came
    before it, even when executors are lost.
    """
    spark = df.sparkSession
    path = fresh_dir(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
