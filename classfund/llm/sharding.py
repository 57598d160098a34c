"""Shards by jump consistent hashing, with gapless slots inside each shard.

A key's shard depends on the key and the number of shards alone: there is no ring or lookup
table to keep. When one shard is added, each key either stays or moves to the new shard, and
only 1/(n+1) of the keys move.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .storage import read_documents, stored

RECORD_HEADER_BYTES = 16


def jump_shards(keys: np.ndarray, shards: int) -> np.ndarray:
    """The shard, 0 to ``shards - 1``, of each 64-bit key (Lamping and Veach's jump hash)."""
    if shards < 1:
        raise ValueError("at least one shard is needed")
    state = keys.astype(np.uint64)
    landed = np.zeros(len(state), np.int64)
    jump = np.zeros(len(state), np.int64)
    moving = np.arange(len(state))
    while len(moving):
        landed[moving] = jump[moving]
        state[moving] = state[moving] * np.uint64(2862933555777941757) + np.uint64(1)
        draw = (state[moving] >> np.uint64(33)).astype(np.float64) + 1.0
        jump[moving] = ((landed[moving] + 1) * (float(1 << 31) / draw)).astype(np.int64)
        moving = moving[jump[moving] < shards]
    return landed


def shard_of(key: Column, shards: int) -> Column:
    """The shard of each row by its ``key``; equal keys share a shard, and so do all null keys."""

    @F.pandas_udf("int")
    def jump(keys: pd.Series) -> pd.Series:
        return pd.Series(jump_shards(keys.to_numpy(np.int64), shards).astype(np.int32))

    return jump(F.xxhash64(key))


def with_slots(rows: DataFrame, group: str, slot: str = "slot") -> DataFrame:
    """Number the rows of each ``group`` from 0 without gaps, for groups of any size.

    The rows are stored first, each with the task that wrote it and its place there. A slot is
    then the count of the group's rows in earlier tasks plus the rank inside the own task, so no
    task ever holds a whole group. Rows with a null group form a group of their own.
    """
    part, place, key = f"_part_{slot}", f"_place_{slot}", F.coalesce(F.xxhash64(group), F.lit(0))
    kept = stored(rows.withColumns({part: F.spark_partition_id(), place: F.monotonically_increasing_id(),
                                    f"_key_{slot}": key}), "slots")
    by_part = [f"_key_{slot}", part]
    earlier = Window.partitionBy(by_part[0]).orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    before = (kept.groupBy(*by_part).agg(F.count(F.lit(1)).alias("_rows"))
              .select(*by_part, F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_before")))
    rank = F.row_number().over(Window.partitionBy(*by_part).orderBy(place))
    return (kept.join(before, by_part).withColumn(slot, (F.col("_before") + rank - 1).cast("long"))
            .drop(*by_part, place, "_before"))


def document_shards(spark: SparkSession, root: str, shards: int = 40) -> DataFrame:
    """Every document's shard and slot, its record size, and the shard it has once one is added.

    ``size`` is the UTF-8 length of the text plus a record header; a null text counts as empty.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = read_documents(spark, root).select(
        "doc_id", (F.octet_length(text) + RECORD_HEADER_BYTES).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"), F.lit("key").alias("law"),
        shard_of(F.col("doc_id"), shards).alias("shard"), shard_of(F.col("doc_id"), shards + 1).alias("grown_shard"))
    return with_slots(rows, "shard").select("doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")
