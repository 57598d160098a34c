"""Tokenised documents in files of patched frame-of-reference blocks.

A file row holds a segment: some documents' ids one after the other, in blocks of 128. Of each block
the smallest id is subtracted and the differences are packed with as many bits as a chosen
percentile of them needs; the larger ones stand in an exception list. An index has each block's
start, so single blocks can be read. The rows lie in Parquet files, which any store that Spark
writes to can hold and which appear only when complete.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .storage import read_documents, stored
from .tokens import read_vocabulary, word_encoder

BLOCK = 128
LANES = 4
SEGMENT_IDS = 1 << 18
POWERS = np.uint64(1) << np.arange(33, dtype=np.uint64)
SEGMENT = ("part int, segment int, start long, doc_ids array<long>, lengths array<int>, payload binary")
DOCUMENT = "part int, start long, doc_id long, ids binary"


def _pack(values: np.ndarray, width: int) -> np.ndarray:
    """Rows of 128 values below ``2**width`` as ``width * 4`` 32-bit words."""
    lanes = values.reshape(len(values), BLOCK // LANES, LANES).astype(np.uint64)
    words = np.zeros((len(values), width + 1, LANES), np.uint64)
    for i in range(BLOCK // LANES):
        word, shift = divmod(i * width, 32)
        moved = lanes[:, i] << np.uint64(shift)
        words[:, word] |= moved & np.uint64(0xFFFFFFFF)
        words[:, word + 1] |= moved >> np.uint64(32)
    return words[:, :width].astype("<u4").reshape(len(values), width * LANES)


def _unpack(words: np.ndarray, width: int) -> np.ndarray:
    lanes = np.zeros((len(words), width + 1, LANES), np.uint64)
    lanes[:, :width] = words.reshape(len(words), width, LANES)
    values = np.empty((len(words), BLOCK // LANES, LANES), np.uint64)
    for i in range(BLOCK // LANES):
        word, shift = divmod(i * width, 32)
        both = lanes[:, word] | lanes[:, word + 1] << np.uint64(32)
        values[:, i] = both >> np.uint64(shift) & (POWERS[width] - np.uint64(1))
    return values.reshape(len(words), BLOCK)


def encode_ids(ids: np.ndarray, percentile: int = 90) -> bytes:
    """Unsigned 32-bit ids as one payload: sizes, minima, widths, exception counts, block starts,
    packed blocks, exception places and values."""
    blocks = np.zeros((-(-len(ids) // BLOCK), BLOCK), np.uint64)
    blocks.ravel()[:len(ids)] = ids
    blocks.ravel()[len(ids):] = ids[-1] if len(ids) else 0
    lowest = blocks.min(axis=1, initial=2**32 - 1)
    rest = blocks - lowest[:, None]
    place = BLOCK * percentile // 100
    widths = np.searchsorted(POWERS, np.partition(rest, place, axis=1)[:, place], side="right")
    large = rest >= POWERS[widths][:, None]
    packed = np.where(large, 0, rest)
    starts = np.concatenate([[0], np.cumsum(widths * LANES)])
    words = np.zeros(starts[-1], "<u4")
    for width in np.unique(widths[widths > 0]):
        those = np.flatnonzero(widths == width)
        words[starts[those][:, None] + np.arange(width * LANES)] = _pack(packed[those], int(width))
    return b"".join([np.array([len(ids), len(blocks), large.sum()], "<u4").tobytes(), lowest.astype("<u4").tobytes(),
                     widths.astype("u1").tobytes(), large.sum(axis=1).astype("u1").tobytes(),
                     starts[:-1].astype("<u4").tobytes(), words.tobytes(),
                     np.nonzero(large)[1].astype("u1").tobytes(), rest[large].astype("<u4").tobytes()])


def decode_ids(payload: bytes) -> np.ndarray:
    """The ids that ``encode_ids`` was given."""
    count, n, outliers = np.frombuffer(payload, "<u4", 3)
    at = 12

    def take(kind: str, length: int) -> np.ndarray:
        nonlocal at
        found = np.frombuffer(payload, kind, int(length), at)
        at += found.nbytes
        return found

    lowest, widths, exceptions, starts = take("<u4", n), take("u1", n), take("u1", n), take("<u4", n)
    words = take("<u4", widths.astype(np.int64).sum() * LANES)
    rest = np.zeros((int(n), BLOCK), np.uint64)
    for width in np.unique(widths[widths > 0]):
        those = np.flatnonzero(widths == width)
        rest[those] = _unpack(words[starts[those].astype(np.int64)[:, None] + np.arange(int(width) * LANES)], int(width))
    places = take("u1", outliers)
    rest[np.repeat(np.arange(int(n)), exceptions), places] = take("<u4", outliers)
    return (rest + lowest[:, None].astype(np.uint64)).astype("<u4").ravel()[:count]


def write_token_files(documents: DataFrame, vocabulary: str, end_id: int) -> DataFrame:
    """Tokenise whole texts in ascending ``doc_id`` order and write them; returns the written rows.

    Each document ends with ``end_id``; a null text has that id alone. Documents without an id
    come first, those with equal ids in any order.
    """
    end = np.array([end_id], "<u4").tobytes()

    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, count, before = TaskContext.get().partitionId(), 0, 0
        encode = word_encoder(vocabulary).encode
        names: list[int | None] = []
        texts: list[bytes] = []

        def segment() -> pa.RecordBatch:
            nonlocal count, before
            ids = np.frombuffer(b"".join(texts), "<u4")
            row = {"part": part, "segment": count, "start": before, "doc_ids": names[:],
                   "lengths": [len(t) // 4 for t in texts], "payload": encode_ids(ids)}
            count, before = count + 1, before + len(ids)
            names.clear()
            texts.clear()
            return pa.RecordBatch.from_pylist([row], schema)

        size = 0
        for batch in batches:
            for name, text in zip(batch["doc_id"], batch["text"], strict=True):
                names.append(name.as_py())
                texts.append(encode(text.as_py()) + end)
                size += len(texts[-1]) // 4
                if size >= SEGMENT_IDS:
                    yield segment()
                    size = 0
        if names:
            yield segment()

    schema = pa.schema([("part", pa.int32()), ("segment", pa.int32()), ("start", pa.int64()),
                        ("doc_ids", pa.list_(pa.int64())), ("lengths", pa.list_(pa.int32())), ("payload", pa.binary())])
    ordered = (documents.select(F.col("doc_id").cast("long"), "text")
               .repartitionByRange("doc_id").sortWithinPartitions("doc_id"))
    return stored(ordered.mapInArrow(segments, SEGMENT), "token-files")


def read_token_files(files: DataFrame) -> DataFrame:
    """One row per written document: its id, its token ids (4 bytes each) and ``start``, the number
    of ids before it in all the files."""

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                part, start, names, lengths, payload = (
                    batch[c][row].as_py() for c in ("part", "start", "doc_ids", "lengths", "payload"))
                ids, ends = decode_ids(payload).tobytes(), np.cumsum([0, *lengths])
                yield pa.RecordBatch.from_arrays(
                    [pa.array([part] * len(names), pa.int32()), pa.array(start + ends[:-1], pa.int64()),
                     pa.array(names, pa.int64()),
                     pa.array([ids[4 * a:4 * b] for a, b in zip(ends[:-1], ends[1:], strict=True)], pa.binary())],
                    ["part", "start", "doc_id", "ids"])

    # One row per written part: a small table at any corpus size, and safe to broadcast.
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = (files.groupBy("part").agg(F.sum(F.aggregate("lengths", F.lit(0).cast("long"), lambda a, x: a + x)).alias("n"))
              .select("part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before")))
    return (files.drop("segment").mapInArrow(documents, DOCUMENT).join(F.broadcast(before), "part")
            .select("doc_id", (F.col("before") + F.col("start")).alias("start"), "ids"))


def tokenised_documents(spark: SparkSession, root: str, vocabulary: str | None = None) -> DataFrame:
    """Write all documents' ids to token files, then report each document as read back from them."""
    files = write_token_files(read_documents(spark, root), vocabulary or read_vocabulary(), end_id=2)
    return read_token_files(files).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))
