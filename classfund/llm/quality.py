"""Quality scores by compression: text like the good examples shrinks more with their dictionary.

Two zstandard dictionaries are trained, one on text labelled good and one on text labelled bad. Each
whole text is compressed piece by piece with both. The difference of the two sizes over their sum,
and how far the text shrinks at all (repeated words shrink most), give the score through a logistic
curve fitted on other labelled texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .storage import read_documents, stored

PIECE_BYTES = 512
DICTIONARY_BYTES = 112_640


def held_out(doc_id: Column, folds: int = 3, fold: int = 1) -> Column:
    """Whether a document belongs to the fold that is kept for testing."""
    return F.crc32(doc_id.cast("string").cast("binary")) % folds == fold


@lru_cache(maxsize=2)
def _compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    data = zstandard.ZstdCompressionDict(dictionary)
    data.precompute_compress(level=3)
    return zstandard.ZstdCompressor(dict_data=data, write_content_size=False, write_dict_id=False)


def pieces(text: str | None) -> list[bytes]:
    data = (text or "").encode()
    return [data[i:i + PIECE_BYTES] for i in range(0, len(data), PIECE_BYTES)]


@dataclass(frozen=True)
class QualityModel:
    good: bytes
    bad: bytes
    centre: tuple[float, ...] = (0.0, 0.0)
    scale: tuple[float, ...] = (1.0, 1.0)
    weights: tuple[float, ...] = (0.0, 1.0, 0.0)

    def features(self, text: str | None) -> tuple[float, float]:
        """Normalised size difference, and compressed share of the text; (0, 1) without text."""
        parts = pieces(text)
        good, bad = (sum(len(_compressor(d).compress(p)) for p in parts) for d in (self.good, self.bad))
        return ((bad - good) / (bad + good), min(good, bad) / sum(map(len, parts))) if parts else (0.0, 1.0)

    def scores(self, features: np.ndarray) -> np.ndarray:
        """Probability that a text is good."""
        scaled = (features.reshape(-1, 2) - self.centre) / self.scale
        return 1 / (1 + np.exp(-np.clip(self.weights[0] + scaled @ np.array(self.weights[1:]), -500, 500)))


def _logistic(features: np.ndarray, labels: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Newton's method with a slight pull to zero, so separable classes end as well."""
    x = np.column_stack([np.ones(len(features)), features])
    w, pull = np.zeros(x.shape[1]), 1e-3 * weights.sum() * np.diag([1e-6, 1, 1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -500, 500)))
        slope = x.T @ (weights * (p - labels)) + pull @ w
        step = np.linalg.solve((x * (weights * np.maximum(p * (1 - p), 1e-9))[:, None]).T @ x + pull, slope)
        w -= np.clip(step, -5, 5)
        if np.abs(step).max() < 1e-8:
            break
    return w


def _dictionary(samples: list[bytes]) -> bytes | None:
    """A dictionary trained on the samples; None if they are too few or too short for one."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes() if samples else None
    except zstandard.ZstdError:
        return None


def _constant(counts: dict[int, int]) -> QualityModel:
    """The model that gives every text the share of good labels."""
    good, bad = (counts.get(q, 0) for q in (1, 0))
    share = good / (good + bad) if good + bad else 0.5
    odds = 500.0 if share == 1 else -500.0 if share == 0 else float(np.log(share / (1 - share)))
    return QualityModel(b"", b"", weights=(odds, 0.0, 0.0))


def fit_quality(documents: DataFrame, labels: DataFrame, examples: int = 3000, samples: int = 6000) -> QualityModel:
    """Fit on ``labels`` (doc_id, quality 1 or 0; others are ignored) joined to ``documents``.

    At most ``examples`` documents of each label are read, picked by a hash of their id; half of
    them give at most ``samples`` pieces to each dictionary, the others fit the curve. So what the
    driver holds never grows with the corpus.

    Where there is nothing to tell good from bad, as a label is missing or its texts are too short or few for a dictionary, the
    model gives every text the same score: the share of good labels among all, or 0.5 without labels.
    """
    known = labels.where(F.col("quality").isin(0, 1)).select("doc_id", F.col("quality").cast("int"))
    counts = {r["quality"]: r["count"] for r in known.groupBy("quality").count().collect()}
    picked = [known.where(F.col("quality") == q).orderBy(F.xxhash64("doc_id"), "doc_id").limit(examples) for q in (0, 1)]
    # At most 2 * examples ids, so a broadcast is always small.
    texts = stored(documents.select("doc_id", "text").join(F.broadcast(picked[0].unionByName(picked[1])), "doc_id")
                   .withColumn("curve", F.xxhash64("doc_id", F.lit("curve")) % 2 == 0), "quality-examples")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text in batch["text"]:
                yield pa.RecordBatch.from_arrays([pa.array(pieces(text.as_py()), pa.binary())], ["piece"])

    found = {}
    for quality in (0, 1):
        own = texts.where(~F.col("curve") & (F.col("quality") == quality)).select("text").mapInArrow(cut, "piece binary")
        rows = own.orderBy(F.xxhash64("piece"), "piece").limit(samples).collect()
        found[quality] = _dictionary([bytes(r["piece"]) for r in rows])
    if None in found.values():
        return _constant(counts)
    model = QualityModel(good=found[1], bad=found[0])
    rows = texts.where("curve").select(judged(F.col("text"), model)["features"].alias("features"), "quality").collect()
    x, y = np.array([r["features"] for r in rows]).reshape(-1, 2), np.array([r["quality"] for r in rows])
    if len(set(y)) < 2:
        return _constant(counts)
    share = np.array([counts[q] / max(1, (y == q).sum()) for q in (0, 1)])  # the corpus's own mix of labels
    centre, scale = x.mean(axis=0), x.std(axis=0) + 1e-9
    weights = _logistic((x - centre) / scale, y, share[y] / share[y].mean())
    return QualityModel(model.good, model.bad, tuple(centre), tuple(scale), tuple(weights))


def judged(text: Column, model: QualityModel) -> Column:
    """A text's ``features`` and ``score`` as a struct; a null text counts as empty."""

    @F.pandas_udf("features array<double>, score double")
    def judge(texts: pd.Series) -> pd.DataFrame:
        features = np.array([model.features(t) for t in texts]).reshape(-1, 2)
        return pd.DataFrame({"features": list(features), "score": model.scores(features)})

    return judge(text)


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Score every document with a model that never saw the held-out fold's labels."""
    documents = read_documents(spark, root).select("doc_id", "text")
    labels = read_documents(spark, root, "labels").select("doc_id", "quality")
    model = fit_quality(documents, labels.where(~held_out(F.col("doc_id"))))
    return documents.withColumn("score", judged(F.col("text"), model)["score"]).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"))
