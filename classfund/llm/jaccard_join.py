"""Texts that share most of their word shingles: a similarity join with Bayesian candidate pruning.

1. Every text gets 128 MinHash values, kept as 32 bands of four. Texts that agree in a band are
   candidates: at a similarity of exactly 0.8 one pair in 20 million is missed here.
2. Candidates compare their values 16 at a time. A pair is dropped as soon as, by what agreed so far,
   the chance that its similarity reaches the threshold is below the tolerance.
3. What remains connects texts to groups. Within each group all pairs are verified exactly on their
   shingles, so the links reported don't depend on the estimates.

Equal texts are compared once. Groups of any size are split into blocks, each pair of blocks is one unit of
work, and a task returns a row per text rather than per pair.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .components import components
from .shingles import mixed, shingles, text_chunks
from .storage import read_documents, stored

BANDS, BAND_VALUES = 32, 4
ROUND = 16
BLOCK = 256
BROADCAST_ROWS = 1_000_000
PAIRS_AT_ONCE = 1 << 17
_factors = mixed(np.arange(1, 2 * BANDS * BAND_VALUES + 1, dtype=np.uint64)).reshape(2, -1)


def signatures(texts: pa.Array) -> np.ndarray:
    """32 64-bit bands for each text, each made of four 16-bit MinHash values; zeros without words."""
    found = np.zeros((len(texts), BANDS * BAND_VALUES), np.uint16)
    done = 0
    for chunk in text_chunks(texts):
        hashes, starts = shingles(chunk)
        full = np.flatnonzero(np.diff(starts))
        if len(full):
            for i, (factor, shift) in enumerate(zip(_factors[0] | np.uint64(1), _factors[1], strict=True)):
                least = np.minimum.reduceat(hashes * factor + shift, starts[full])
                found[done + full, i] = mixed(least) >> np.uint64(48)
        done += len(chunk)
    return found.view(np.int64)


def least_matches(threshold: float, tolerance: float, values: int = BANDS * BAND_VALUES) -> list[int]:
    """For 16, 32, ... compared values: with fewer matches than this a pair can be dropped.

    With no prior knowledge of the similarity, the chance that it is at least ``threshold`` after m
    of n values agreed is that of at most m successes in n + 1 draws of that probability.
    """
    least = []
    for n in range(ROUND, values + 1, ROUND):
        chance, m = 0.0, -1
        while chance < tolerance:
            m += 1
            chance += comb(n + 1, m) * threshold**m * (1 - threshold) ** (n + 1 - m)
        least.append(m)
    return least


def whole_groups(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Tables that end where a group ends, from batches that are sorted by ``key``."""
    rest: pa.Table | None = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        table = pa.concat_tables([rest, table]) if rest is not None else table
        keys = table[key].to_numpy()
        last = len(keys) - int(np.argmin(np.append(keys[::-1] == keys[-1], False))) if len(keys) else 0
        if last:
            yield table.slice(0, last).combine_chunks()
        rest = table.slice(last)
    if rest is not None and rest.num_rows:
        yield rest.combine_chunks()


def in_blocks(rows: DataFrame, group: str, member: str, size: str) -> DataFrame:
    """Lay out groups for comparing all their pairs: rows get a ``cell`` and a ``side``.

    A group of ``size`` rows is dealt into blocks of about 256. Each two blocks meet in one cell (sides 0
    and 1), and each block meets itself in a cell (side 0 only). Rows are sorted by cell.
    """
    blocks = F.ceil(F.col(size) / BLOCK).cast("long")
    own = rows.withColumn("_own", F.pmod(F.xxhash64(member, F.lit("block")), blocks))
    met = own.withColumn("_other", F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1)))
    return (met.withColumn("side", (F.col("_own") > F.col("_other")).cast("int"))
            .withColumn("cell", F.xxhash64(group, F.least("_own", "_other"), F.greatest("_own", "_other")))
            .withColumn("same", F.col("_own") == F.col("_other")).drop("_own", "_other", size)
            .repartition("cell").sortWithinPartitions("cell", "side"))


def pairs_in_cells(cells: np.ndarray, sides: np.ndarray, same: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Row numbers of all pairs to compare, some at a time."""
    starts = np.flatnonzero(np.append(True, cells[1:] != cells[:-1]))
    sizes = np.diff(np.append(starts, len(cells)))
    whole = same[starts]
    for size in np.unique(sizes[whole]):
        left, right = np.triu_indices(size, 1)
        own = starts[whole & (sizes == size)]
        step = max(1, PAIRS_AT_ONCE // max(1, len(left)))
        for i in range(0, len(own) if len(left) else 0, step):
            at = own[i:i + step, None]
            yield (at + left).ravel(), (at + right).ravel()
    for start, size in zip(starts[~whole], sizes[~whole], strict=True):
        first = int((sides[start:start + size] == 0).sum())
        yield (np.repeat(np.arange(start, start + first), size - first),
               np.tile(np.arange(start + first, start + size), first))


def roots(n: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The least row connected to each of ``n`` rows by the links."""
    root = np.arange(n)
    while True:
        low = np.minimum(root[left], root[right])
        new = root.copy()
        np.minimum.at(new, left, low)
        np.minimum.at(new, right, low)
        new = new[new]
        if (new == root).all():
            return root
        root = new


def _candidates(texts: DataFrame, threshold: float, tolerance: float) -> DataFrame:
    """Links (a, b) that connect texts whose MinHash values leave a similarity of ``threshold`` possible."""
    least = least_matches(threshold, tolerance)

    def prune(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "cell"):
            # A text stands in many buckets; what connects it in any of them is reported once.
            names, number = np.unique(table["text_id"].to_numpy(), return_inverse=True)
            values = table["signature"].combine_chunks().flatten().to_numpy().view(np.uint16).reshape(len(number), -1)
            found = []
            for left, right in pairs_in_cells(*(table[c].to_numpy() for c in ("cell", "side", "same"))):
                matches = np.zeros(len(left), np.int64)
                for i, needed in enumerate(least):
                    part = slice(i * ROUND, (i + 1) * ROUND)
                    matches += (values[left, part] == values[right, part]).sum(axis=1)
                    likely = matches >= needed
                    left, right, matches = left[likely], right[likely], matches[likely]
                found.append((number[left], number[right]))
            if found:
                root = roots(len(names), *(np.concatenate(side) for side in zip(*found, strict=True)))
                linked = root != np.arange(len(root))
                yield pa.RecordBatch.from_arrays([pa.array(names[linked]), pa.array(names[root[linked]])], ["a", "b"])

    bands = texts.select("text_id", F.posexplode("signature").alias("band", "value"))
    shared = bands.groupBy("band", "value").agg(F.count(F.lit(1)).alias("size")).where("size > 1")
    members = (bands.join(shared, ["band", "value"]).withColumn("bucket", F.xxhash64("band", "value"))
               .select("text_id", "bucket", "size").join(texts.select("text_id", "signature"), "text_id"))
    return in_blocks(members, "bucket", "text_id", "size").mapInArrow(prune, "a long, b long")


def _verified(groups: DataFrame, threshold: float) -> DataFrame:
    """Exact links within groups of texts: for each text and cell, the number of documents that
    it links to there (``links``), and a text that it is connected to (``root``)."""

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "cell"):
            cells = table["cell"].to_numpy()
            edges = np.flatnonzero(np.append(True, cells[1:] != cells[:-1])).tolist() + [len(cells)]
            for start, end in zip(edges[:-1], edges[1:], strict=True):
                rows = table.slice(start, end - start).combine_chunks()
                similar = _similar(rows["text"].chunk(0), threshold)
                if rows["same"][0].as_py():
                    np.fill_diagonal(similar, False)
                else:  # within each side, other cells compare
                    side = rows["side"].to_numpy()
                    similar &= side[:, None] != side
                left, right = np.nonzero(np.triu(similar))
                names, root = rows["text_id"].to_numpy(), roots(len(similar), left, right)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(names), pa.array(similar @ rows["copies"].to_numpy()), pa.array(names[root])],
                    ["text_id", "links", "root"])

    return in_blocks(groups, "component", "text_id", "size").mapInArrow(verify, "text_id long, links long, root long")


def _similar(texts: pa.Array, threshold: float) -> np.ndarray:
    """Which texts have a Jaccard similarity of at least ``threshold``, exactly."""
    sets = []
    for chunk in text_chunks(texts):
        hashes, starts = shingles(chunk)
        sets += [np.unique(hashes[a:b]) for a, b in zip(starts[:-1], starts[1:], strict=True)]
    sizes = np.array([len(s) for s in sets])
    values, numbers, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    owner, shared = np.repeat(np.arange(len(sets)), sizes), counts > 1
    column = np.cumsum(shared) - 1
    kept = shared[numbers]
    owner, numbers = owner[kept], column[numbers[kept]]
    order = np.argsort(numbers, kind="stable")
    owner, numbers = owner[order], numbers[order]
    common = np.zeros((len(sets), len(sets)), np.float32)
    width = 4096
    for first in range(0, int(shared.sum()), width):
        own = slice(*np.searchsorted(numbers, [first, first + width]))
        has = np.zeros((len(sets), width), np.float32)
        has[owner[own], numbers[own] - first] = 1
        common += has @ has.T
    return common >= threshold * (sizes[:, None] + sizes - common) - 1e-3 if len(values) else common > 0


def _classed(given: DataFrame, threshold: float, tolerance: float) -> DataFrame:
    """Each different text (``text_id``) of the rows (doc_id, text_id, text): its least doc_id ``first_id``, the
    ``component`` of similar texts that it belongs to, and ``links``, the other documents that it is similar to."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bands = signatures(batch["text"])
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["text_id"],
                 pa.ListArray.from_arrays(np.arange(0, bands.size + 1, BANDS, dtype=np.int32), pa.array(bands.ravel()))],
                ["doc_id", "text_id", "signature"])

    signed = (given.select("doc_id", "text_id", F.lower("text").alias("text"))
              .mapInArrow(sign, "doc_id long, text_id long, signature array<long>"))
    texts = stored(signed.groupBy("text_id").agg(F.min("doc_id").alias("first_id"), F.count(F.lit(1)).alias("copies"),
                                                 F.first("signature").alias("signature")), "texts")
    worded = texts.where(F.exists("signature", lambda band: band != 0))
    groups = stored(components(_candidates(worded, threshold, tolerance)), "groups")
    members = (groups.join(groups.groupBy("component").agg(F.count(F.lit(1)).alias("size")), "component")
               .withColumnRenamed("node", "text_id").join(texts.select("text_id", "copies"), "text_id"))
    one_text = F.first(F.lower("text")).alias("text")
    if groups.count() <= BROADCAST_ROWS:
        wanted = given.join(F.broadcast(groups.select(F.col("node").alias("text_id"))), "text_id", "left_semi")
    else:
        wanted = given
    checked = stored(_verified(wanted.groupBy("text_id").agg(one_text).join(members, "text_id"), threshold), "verified")

    classes = components(checked.select(F.col("text_id").alias("a"), F.col("root").alias("b")))
    return (texts.select("text_id", "first_id", "copies")
            .join(classes.withColumnRenamed("node", "text_id"), "text_id", "left")
            .join(checked.groupBy("text_id").agg(F.sum("links").alias("links")), "text_id", "left")
            .select("text_id", "first_id", F.coalesce("component", "text_id").alias("component"),
                    (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links")))


def near_duplicates(documents: DataFrame, threshold: float = 0.8, tolerance: float = 1e-6) -> DataFrame:
    """One row per document: ``doc_id``, ``class_id`` and ``links``.

    ``links`` counts the other documents whose lower-cased five-word shingles have a Jaccard similarity
    of at least ``threshold``, equal texts included. Documents that links connect form a class, named
    after its least doc_id. A text of fewer than five words is one shingle. A blank text is only like
    equal texts; a null text is like none and is a class of its own.
    """
    rows = documents.select("doc_id", F.col("doc_id").cast("long").alias("number"), "text", F.xxhash64("text").alias("text_id"))
    given = rows.where(F.col("text").isNotNull())
    classed = _classed(given.select(F.col("number").alias("doc_id"), "text_id", "text"), threshold, tolerance)
    named = (classed.join(classed.groupBy("component").agg(F.min("first_id").alias("class_id")), "component")
             .select("text_id", "class_id", "links"))
    alone = rows.where(F.col("text").isNull()).select("doc_id", F.col("number").alias("class_id"),
                                                     F.lit(0).cast("long").alias("links"))
    return given.select("doc_id", "text_id").join(named, "text_id").select("doc_id", "class_id", "links").unionByName(alone)


def similar_texts(documents: DataFrame, threshold: float = 0.8, tolerance: float = 1e-6) -> DataFrame:
    """``text_id`` (hash of the text) and ``component``, the text_id that names its class of similar texts.

    Texts that name their own class, such as all that are like no other, are left out.
    """
    given = documents.where(F.col("text").isNotNull()).select(
        F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("text_id"), "text")
    return _classed(given, threshold, tolerance).where("component != text_id").select("text_id", "component")


def without_near_duplicates(documents: DataFrame, threshold: float = 0.8, tolerance: float = 1e-6) -> DataFrame:
    """The documents, all columns kept, with one left of each class that :func:`near_duplicates` finds.

    The document with the least doc_id stays; one without a doc_id stays only if none of its class has
    one. Different texts with the same doc_id are judged apart, and of repeated rows one stays. Null
    texts are like none, so they all stay.
    """

    def row_id(doc_id: str, text_id: Column) -> Column:
        return F.xxhash64(F.col(doc_id).cast("long"), text_id)

    given = documents.where(F.col("text").isNotNull()).select(
        F.col("doc_id").cast("long").alias("doc_id"), "text", F.xxhash64("text").alias("text_id"))
    best = (_classed(given, threshold, tolerance).groupBy("component")
            .agg(F.min(F.struct(F.col("first_id").isNull().alias("unnamed"), "first_id", "text_id")).alias("best")).select("best.*"))
    chosen = best.select(row_id("first_id", F.col("text_id")).alias("row"), F.lit(True).alias("stays"))
    # Most documents are alone in their class and need no entry here.
    treated = stored(given.groupBy(row_id("doc_id", F.col("text_id")).alias("row")).agg(F.count(F.lit(1)).alias("rows"))
                     .join(chosen, "row", "left").where("stays is null or rows > 1").select("row", "stays"), "copies")
    own = row_id("doc_id", F.xxhash64("text"))
    repeated = treated.where("stays").select(F.col("row").alias("_repeated"))
    once = documents.join(treated.select(F.col("row").alias("_treated")), own == F.col("_treated"), "left_anti")
    return once.unionByName(documents.join(repeated, own == F.col("_repeated"), "left_semi").dropDuplicates(["doc_id", "text"]))


def document_links(spark: SparkSession, root: str) -> DataFrame:
    """Every document's class of near copies and its number of links."""
    return near_duplicates(read_documents(spark, root))
