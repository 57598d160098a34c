"""Packing documents into training sequences by vector best-fit.

A sequence has several capacities: tokens, documents, and attention cost (the sum of squared piece
lengths, which is what attention within documents costs). Pieces are placed from the largest to the
smallest, each into the open sequence that suits it best among those where every capacity holds.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .storage import read_documents
from .tokens import read_vocabulary, word_encoder

# Text of the documents that one task packs together. Leftover room is less than one sequence
# or so for each task, while a task's ids stay a few times this size in memory.
GROUP_BYTES = 8 << 20
ROWS_OUT = 500


@dataclass(frozen=True)
class Limits:
    """Capacities of one sequence, and how sequences are chosen.

    ``rule`` is ``norm`` (least weighted norm of the room left after placing) or ``dot`` (largest
    weighted dot product of the piece's needs and the room). ``weights`` are those of tokens,
    documents and attention cost, each as a share of its capacity.
    """

    tokens: int = 2048
    documents: int = 2048
    attention: int = 2048 * 2048
    weights: tuple[float, float, float] = (1.0, 0.001, 0.001)
    rule: str = "norm"


def best_fit(lengths: np.ndarray, limits: Limits) -> np.ndarray:
    """The sequence number of each piece; no sequence exceeds any capacity."""
    capacity = np.array([limits.tokens, limits.documents, limits.attention], np.float64)
    needs = np.column_stack([lengths, np.ones(len(lengths)), lengths.astype(np.float64) ** 2]) / capacity
    if len(needs) and needs.max() > 1:
        raise ValueError("a piece exceeds a sequence's capacity")
    weights = np.array(limits.weights) / max(limits.weights)
    placed = np.full(len(lengths), -1)
    room, number = np.empty((3, len(lengths))), np.empty(len(lengths), np.int64)
    made = still_open = 0
    smallest = needs.min(axis=0, initial=1)
    slack = 1e-9
    for step, piece in enumerate(np.argsort(-lengths, kind="stable")):
        need = needs[piece]
        if step % 256 == 255:  # sequences that no piece fits any more are closed
            keep = (room[:, :still_open] + slack >= smallest[:, None]).all(axis=0)
            room[:, :keep.sum()], number[:keep.sum()] = room[:, :still_open][:, keep], number[:still_open][keep]
            still_open = int(keep.sum())
        now = room[:, :still_open]
        fits = np.flatnonzero((now[0] + slack >= need[0]) & (now[1] + slack >= need[1]) & (now[2] + slack >= need[2]))
        if len(fits):
            left = now[:, fits]
            if limits.rule == "dot":
                chosen = fits[np.argmax((weights * need) @ left)]
            else:
                chosen = fits[np.argmin(weights @ (left - need[:, None]) ** 2)]
        else:
            chosen, number[still_open], room[:, still_open] = still_open, made, 1
            made, still_open = made + 1, still_open + 1
        room[:, chosen] -= need
        placed[piece] = number[chosen]
    return placed


def packed_sequences(documents: DataFrame, vocabulary: str, limits: Limits, end_id: int = 0) -> DataFrame:
    """Every piece of every document with its token ids and its place in a sequence.

    Only documents longer than a sequence are cut. A null or blank text has just its end id. The
    documents are dealt out evenly whatever their columns hold, so no key can overload a task.
    Returns doc_id, piece, start, ids (4 bytes each), sequence_id and offset.
    """
    size = documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    end = np.array([end_id], "<u4").tobytes()
    columns = ["doc_id", "piece", "start", "ids", "sequence_id", "offset"]

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, names, texts = word_encoder(vocabulary).encode, [], []
        for batch in batches:
            for name, text in zip(batch["doc_id"], batch["text"], strict=True):
                names.append(name.as_py())
                texts.append(encode(text.as_py()) + end)
        sizes = np.array([len(t) // 4 for t in texts], np.int64)
        pieces = -(-sizes // limits.tokens)
        owner = np.repeat(np.arange(len(sizes)), pieces)
        piece = np.arange(len(owner)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
        start = piece * limits.tokens
        lengths = np.minimum(sizes[owner] - start, limits.tokens)
        sequence = best_fit(lengths, limits)
        order = np.argsort(sequence, kind="stable")
        before = np.cumsum(lengths[order]) - lengths[order]
        first = np.searchsorted(sequence[order], sequence[order])
        offset = np.empty(len(order), np.int64)
        offset[order] = before - before[first]
        sequence += TaskContext.get().partitionId() << 32
        for a in range(0, len(owner), ROWS_OUT):
            rows = range(a, min(a + ROWS_OUT, len(owner)))
            cut = slice(rows.start, rows.stop)
            ids = [texts[owner[r]][4 * start[r]:4 * (start[r] + lengths[r])] for r in rows]
            yield pa.RecordBatch.from_arrays(
                [pa.array([names[i] for i in owner[cut]], pa.int64()), pa.array(piece[cut], pa.int32()),
                 pa.array(start[cut], pa.int64()), pa.array(ids, pa.binary()),
                 pa.array(sequence[cut], pa.int64()), pa.array(offset[cut], pa.int64())], columns)

    return (documents.select(F.col("doc_id").cast("long"), "text").repartition(max(1, round(size / GROUP_BYTES)))
            .mapInArrow(pack, "doc_id long, piece int, start long, ids binary, sequence_id long, offset long"))


def document_sequences(spark: SparkSession, root: str, vocabulary: str | None = None) -> DataFrame:
    """All documents packed into as few sequences of at most 2048 tokens as best-fit finds."""
    packed = packed_sequences(read_documents(spark, root), vocabulary or read_vocabulary(), Limits())
    return packed.select("doc_id", "piece", "start", (F.octet_length("ids") / 4).cast("long").alias("length"),
                         F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset")
