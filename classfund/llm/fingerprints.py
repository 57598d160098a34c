"""Compact fingerprints of texts for estimating their likeness, in SQL functions only.

One-permutation MinHash: each five-word shingle is hashed once. The top 8 bits of a hash choose one of 256
bins, which keeps its least value. An empty bin takes over the value of another one that it draws
by its own hash, again until that one is filled (optimal densification). Only the low 8 bits of each
value are kept. Two unlike values agree in them once in 256 times, which the estimate corrects for.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BINS, SHINGLE_WORDS, DRAWS = 256, 5, 6
REST = (1 << 56) - 1  # the bits of a hash below its bin


def _array(values) -> Column:
    return F.array(*[F.lit(v) for v in values])


def with_fingerprint(rows: DataFrame, text: str = "text", name: str = "fingerprint") -> DataFrame:
    """Add column ``name``: the fingerprint of column ``text`` as 512 hexadecimal digits.

    Equal texts have equal fingerprints; case and the white space between words don't matter. A null text
    counts as empty. Texts of fewer than five words are one shingle.
    """
    words, hashes, bins, own, filled = (f"_{part}_{name}" for part in ("words", "hashes", "bins", "own", "filled"))
    shingle = F.xxhash64
    rows = rows.withColumn(words, F.split(F.trim(F.regexp_replace(F.lower(F.coalesce(F.col(text), F.lit(""))), r"\s+", " ")), " "))
    # Each bin's largest possible value joins the hashes, so every bin is there and, once sorted, starts with its least value.
    largest = _array([(b << 56) + REST for b in range(-BINS // 2, BINS // 2)])
    every = F.transform(F.sequence(F.lit(0), F.greatest(F.size(words) - SHINGLE_WORDS, F.lit(0))),
                        lambda i: shingle(*[F.get(words, i + k) for k in range(SHINGLE_WORDS)]))
    rows = rows.withColumn(hashes, F.sort_array(F.concat(every, largest)))
    bin_of = lambda value: F.shiftright(value, 56)
    rows = rows.withColumn(bins, F.filter(hashes, lambda v, i: (i == 0) | (bin_of(v) != bin_of(F.get(hashes, i - 1)))))

    empty = lambda value: value.bitwiseAND(F.lit(REST)) == REST
    drawn = np.random.default_rng(0).integers(0, BINS, (DRAWS, BINS)).tolist()

    def value_at(value: Column, i: Column) -> Column:
        draws = [F.get(bins, F.get(_array(numbers), i)) for numbers in drawn]
        # Sparse texts can miss with every draw; then the filled bin of the least joint hash is taken.
        rest = F.when(F.size(own) > 0, F.array_min(F.transform(
            own, lambda v: F.struct(F.xxhash64(i, bin_of(v)).alias("order"), v.alias("value")))))
        return F.coalesce(*[F.when(~empty(v), v) for v in [value, *draws]], rest["value"])

    rows = rows.withColumn(own, F.filter(bins, lambda v: ~empty(v))).withColumn(filled, F.transform(bins, value_at))
    digits = _array([f"{v:02x}" for v in range(256)])
    low = F.transform(filled, lambda v: F.get(digits, v.bitwiseAND(F.lit(255)).cast("int")))
    return rows.withColumn(name, F.array_join(low, "")).drop(words, hashes, bins, own, filled)


def likeness(one: Column, other: Column) -> Column:
    """Estimated Jaccard similarity, 0 to 1, of the texts behind two fingerprints; null if one is null."""
    values = lambda fingerprint: F.split(fingerprint, r"(?<=\G..)")
    same = F.size(F.filter(F.arrays_zip(values(one).alias("a"), values(other).alias("b")),
                           lambda pair: (pair["a"] == pair["b"]) & (pair["a"] != ""))) / BINS
    chance = 1 / 256
    return F.when(one.isNotNull() & other.isNotNull(), F.greatest(F.lit(0.0), (same - chance) / (1 - chance)))
