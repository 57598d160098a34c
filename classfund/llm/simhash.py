"""Near-duplicate texts by SimHash fingerprints, found through an error-correcting code.

Texts that share most of their shingles have 64-bit fingerprints that differ in few bits. To find all pairs up to
three bits apart without comparing all, each fingerprint gets keys of which such a pair has at least one in common.

The fingerprint is cut into three segments. Of three wrong bits, either

* at least one segment has none. Going round, a segment without wrong bits is then followed by one with at most two:
  with three there, the next two segments have none, and the first of these is followed by the other. The key is the
  right segment as it is, with a codeword of the binary Golay code near the next one. Every vector of 23 bits lies within
  three bits of exactly one codeword. A segment takes the codewords of its own vector and of all vectors one bit away, one
  or six. Two segments up to two bits apart have such a vector in common, and so a codeword; or
* each segment has one. Then a half of each segment is right, and the key is made of three halves.

Keys with several fingerprints are dealt into blocks, and all pairs of blocks are verified bit by bit.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import combinations, product

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from .components import components
from .filter_audit import word_blocks
from .jaccard_join import in_blocks, pairs_in_cells, roots, whole_groups
from .storage import read_documents, stored

SHINGLE_WORDS, SEED = 3, 42
MAX_BITS = 3
SEGMENTS = ((0, 22), (22, 21), (43, 21))  # first bit and width
CODE_BITS, GENERATOR = 23, 0b110001110101  # x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1


def fingerprint(text: str | None) -> int:
    """SimHash of the text's three-word shingles, repeats included: a bit is 1 if over half of their hashes have it.

    Letters A-Z are lowered; ASCII white space separates words. Fewer words are one shingle; no words, or null, give 0.
    """
    ones, total, before = np.zeros(64, np.int64), 0, []
    for block in word_blocks((text or "").encode().lower()):
        words = before + block
        ends = np.cumsum([len(w) + 1 for w in words]).tolist()
        data = b" ".join(words)
        hashes = [xxh64_intdigest(data[start:end - 1], SEED)
                  for start, end in zip([0, *ends], ends[SHINGLE_WORDS - 1:], strict=False)]
        if hashes:
            bits = np.unpackbits(np.array(hashes, "<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
            ones += bits.sum(axis=0, dtype=np.int64)
            total += len(hashes)
        before = words[-(SHINGLE_WORDS - 1):]
    if not total:
        return xxh64_intdigest(b" ".join(before), SEED) if before else 0
    return int(np.packbits(2 * ones > total, bitorder="little").view("<u8")[0])


@lru_cache(maxsize=1)
def nearest_codewords() -> np.ndarray:
    """The number of the Golay codeword nearest to every vector of 23 bits."""
    codewords = np.zeros(1, np.int64)
    for i in range(12):
        codewords = np.concatenate([codewords, codewords ^ (GENERATOR << i)])
    errors = [sum(1 << i for i in wrong) for n in range(4) for wrong in combinations(range(CODE_BITS), n)]
    nearest = np.empty(1 << CODE_BITS, np.uint16)
    nearest[codewords[:, None] ^ np.array(errors)] = np.arange(len(codewords), dtype=np.uint16)[:, None]
    return nearest


def keys_of(fingerprints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers and keys of unsigned 64-bit fingerprints; any two up to three bits apart have a key in common."""
    parts = [(fingerprints >> np.uint64(first)).astype(np.int64) & ((1 << width) - 1) for first, width in SEGMENTS]
    flips = np.array([0, *[1 << i for i in range(CODE_BITS)]])
    rows, keys = [], []
    for i, right in enumerate(parts):
        near = np.sort(nearest_codewords()[parts[(i + 1) % 3][:, None] ^ flips], axis=1).astype(np.int64)
        row, column = np.nonzero(np.diff(near, axis=1, prepend=-1))
        rows.append(row)
        keys.append((i << 60) | (right[row] << 12) | near[row, column])
    halves = [((part & 0x7FF), part >> 11) for part in parts]
    for choice in product((0, 1), repeat=3):
        key = sum(halves[s][half] << (11 * s) for s, half in enumerate(choice))
        rows.append(np.arange(len(fingerprints)))
        keys.append((3 << 60) | (sum(half << s for s, half in enumerate(choice)) << 40) | key)
    return np.concatenate(rows), np.concatenate(keys)


def close_fingerprints(fingerprints: DataFrame) -> DataFrame:
    """Links (a, b) that connect all fingerprints (column ``bits``, different signed longs) up to three bits apart,
    directly or through others that are linked as well."""

    def key(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, keys = keys_of(batch["bits"].to_numpy().view(np.uint64))
            yield pa.RecordBatch.from_arrays([batch["bits"].take(pa.array(rows)), pa.array(keys)], ["bits", "key"])

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "cell"):
            names, number = np.unique(table["bits"].to_numpy(), return_inverse=True)
            bits, found = names.view(np.uint64), []
            for left, right in pairs_in_cells(*(table[c].to_numpy() for c in ("cell", "side", "same"))):
                left, right = number[left], number[right]
                close = np.bitwise_count(bits[left] ^ bits[right]) <= MAX_BITS
                found.append((left[close], right[close]))
            if found:
                root = roots(len(names), *(np.concatenate(side) for side in zip(*found, strict=True)))
                linked = root != np.arange(len(root))
                yield pa.RecordBatch.from_arrays([pa.array(names[linked]), pa.array(names[root[linked]])], ["a", "b"])

    keyed = stored(fingerprints.select("bits").mapInArrow(key, "bits long, key long"), "fingerprint-keys")
    shared = keyed.groupBy("key").agg(F.count(F.lit(1)).alias("size")).where("size > 1")
    return in_blocks(keyed.join(shared, "key"), "key", "bits", "size").mapInArrow(verify, "a long, b long")


def simhash_components(documents: DataFrame) -> DataFrame:
    """``doc_id``, ``fingerprint`` (16 hexadecimal digits) and ``component_id`` of every document.

    Documents whose fingerprints differ in at most three bits are linked; ``component_id`` is the least doc_id that
    links lead to. Texts without words, null ones included, have fingerprint 0 and are linked like any other. A document
    without a doc_id gets that of its component, if there is any.
    """

    @F.pandas_udf("long")
    def hashed(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([fingerprint(t) for t in texts], np.uint64).view(np.int64))

    rows = stored(documents.select("doc_id", hashed("text").alias("bits")), "fingerprints")
    firsts = stored(rows.groupBy("bits").agg(F.min("doc_id").alias("first")), "different-fingerprints")
    groups = components(close_fingerprints(firsts)).withColumnRenamed("node", "bits")
    named = firsts.join(groups, "bits", "left").withColumn("component", F.coalesce("component", "bits"))
    least = named.groupBy("component").agg(F.min("first").alias("component_id"))
    return rows.join(named.join(least, "component").select("bits", "component_id"), "bits").select(
        "doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")


def document_simhashes(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint and component of every document."""
    return simhash_components(read_documents(spark, root))
