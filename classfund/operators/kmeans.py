"""k-means for several numbers of clusters at once, with one Spark job for each step.

Points are the distinct rows of a table of coded columns, each with a ``weight``, so a step reads a few thousand rows for
any number of projects. What a step costs is mostly starting its job. Therefore one job moves the centres of every k, each
task adding up its own rows and returning one row per cluster. Steps go on until no centre moves: then every
point is nearest to the mean of its own cluster.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Clusterings start from the best of several ones of at most so many rows, drawn by a hash.
SAMPLE_ROWS = 5000
STARTS, SAMPLE_STEPS = 3, 60
ROWS_PER_TASK = 50_000
Encode = Callable[[np.ndarray], np.ndarray]


def as_numbers(codes: np.ndarray) -> np.ndarray:
    """Codes taken as coordinates."""
    return codes


def one_hot(sizes: list[int]) -> Encode:
    """Codes of columns with ``sizes`` categories as indicator vectors, joined end to end. The last category of a
    column has no indicator."""
    first = np.cumsum([0, *[max(0, size - 1) for size in sizes]])

    def encode(codes: np.ndarray) -> np.ndarray:
        points = np.zeros((len(codes), first[-1]))
        for column, size in enumerate(sizes):
            row = np.flatnonzero(codes[:, column] < size - 1)
            points[row, first[column] + codes[row, column].astype(int)] = 1
        return points

    return encode


@dataclass
class Fit:
    """One clustering: centres of its non-empty clusters, and their weights and sums of squared lengths."""

    centres: np.ndarray
    weights: np.ndarray
    squares: np.ndarray


def distances(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Squared Euclidean distance of every point to every centre."""
    return np.maximum((points**2).sum(axis=1)[:, None] - 2 * points @ centres.T + (centres**2).sum(axis=1), 0)


def _per_task(tuples: DataFrame, dims: list[str], encode: Encode, add: Callable, width: int) -> np.ndarray:
    """The sum over all tasks of what ``add(points, weights)`` returns for batches of rows, an array of ``width`` numbers."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(width)
        for batch in batches:
            total += add(encode(batch[dims].to_numpy(float)), batch["weight"].to_numpy(float))
        yield pd.DataFrame({"total": [total]})

    rows = tuples.select(*dims, "weight").mapInPandas(run, "total array<double>").collect()
    return np.sum([r["total"] for r in rows], axis=0) if rows else np.zeros(width)


def _first_centres(tuples: DataFrame, dims: list[str], encode: Encode, ks: list[int], seed: int) -> dict[int, np.ndarray]:
    """Centres to start from for every k, fitted to a sample: few steps over all rows are left then."""
    rows = tuples.orderBy(F.xxhash64(F.lit(seed), *dims), *dims).limit(SAMPLE_ROWS).select(*dims, "weight").toPandas()
    points, weights = encode(rows[dims].to_numpy(float)), rows["weight"].to_numpy(float)
    draw, best = np.random.default_rng(seed), {}
    for _ in range(STARTS):
        spread = _spread_points(points, weights, max(ks), draw)
        for k in ks:
            centres = spread[:k]
            for _ in range(SAMPLE_STEPS):
                before, centres = centres, _means(_added(points, weights, centres), centres)
                if (before == centres).all():
                    break
            cost = (distances(points, centres).min(axis=1) * weights).sum()
            if k not in best or cost < best[k][0]:
                best[k] = cost, centres
    return {k: centres for k, (_, centres) in best.items()}


def _spread_points(points: np.ndarray, weights: np.ndarray, k: int, draw: np.random.Generator) -> np.ndarray:
    """Up to ``k`` different points, each drawn by weight and squared distance to those before it (k-means++)."""
    chosen, far = [], np.ones(len(points))
    while len(chosen) < k and (far > 0).any():
        chosen.append(draw.choice(len(points), p=weights * far / (weights * far).sum()))
        to_last = ((points - points[chosen[-1]]) ** 2).sum(axis=1)
        far = np.minimum(far, to_last) if len(chosen) > 1 else to_last
    return points[chosen]


def _added(points: np.ndarray, weights: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """For each cluster: weight, squared lengths and coordinates of its points, added up."""
    values = np.column_stack([np.ones(len(points)), (points**2).sum(axis=1), points]) * weights[:, None]
    member = distances(points, centres).argmin(axis=1)[:, None] == np.arange(len(centres))
    return member.T.astype(float) @ values


def _means(sums: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Where the centres move to; those of empty clusters stay."""
    weights = sums[:, :1]
    return np.where(weights > 0, sums[:, 2:] / np.maximum(weights, 1e-300), centres)


def _sums(tuples: DataFrame, dims: list[str], encode: Encode, centres: list[np.ndarray]) -> list[np.ndarray]:
    """What :func:`_added` gives over all rows, for each set of centres."""
    width = centres[0].shape[1] + 2
    total = _per_task(tuples, dims, encode, lambda points, weights: np.concatenate(
        [_added(points, weights, own).ravel() for own in centres]), sum(len(c) for c in centres) * width)
    ends = np.cumsum([len(c) * width for c in centres])[:-1]
    return [part.reshape(-1, width) for part in np.split(total, ends)]


def _farthest(tuples: DataFrame, dims: list[str], encode: Encode, centres: np.ndarray) -> np.ndarray | None:
    """The point farthest from its nearest centre; None if all points lie on centres."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            far = distances(encode(batch[dims].to_numpy(float)), centres).min(axis=1)
            yield batch.assign(far=far).iloc[[far.argmax()]]

    schema = ", ".join(f"{d} double" for d in [*dims, "far"])
    best = (tuples.select(*[F.col(d).cast("double").alias(d) for d in dims]).mapInPandas(run, schema)
            .orderBy(F.desc("far"), *dims).first())
    return encode(np.array([[best[d] for d in dims]]))[0] if best and best["far"] > 1e-9 else None


def fit(tuples: DataFrame, dims: list[str], ks: list[int], seed: int = 1, encode: Encode = as_numbers) -> dict[int, Fit]:
    """A stable clustering of the rows (``dims`` and ``weight``) for every number of clusters in ``ks``.

    All k clusters are non-empty if there are so many different points, and there is one for each point otherwise.
    Read ``tuples`` from storage, as every step reads them again.
    """
    rows = tuples.count()
    if not rows:
        return {k: Fit(np.zeros((0, 0)), np.zeros(0), np.zeros(0)) for k in ks}
    tuples = tuples.coalesce(rows // ROWS_PER_TASK + 1)
    return refined(tuples, dims, _first_centres(tuples, dims, encode, ks, seed), encode)


def refined(tuples: DataFrame, dims: list[str], first: dict[int, np.ndarray], encode: Encode = as_numbers) -> dict[int, Fit]:
    """The stable clusterings that moving each centre to the mean of its points leads to, from the ``first`` centres of every k."""
    moving, done, seen = dict(first), {}, set()
    while moving:
        for (k, centres), sums in zip(list(moving.items()), _sums(tuples, dims, encode, list(moving.values())), strict=True):
            weights, filled, means = sums[:, 0], sums[:, 0] > 0, _means(sums, centres)
            if not filled.all() and (point := _farthest(tuples, dims, encode, means[filled])) is not None:
                means[np.flatnonzero(~filled)[0]] = point
            # Every step brings points nearer to their centres, so only ties and rounding can lead back.
            elif (means == centres).all() or (k, means.tobytes()) in seen:
                done[k] = Fit(means[filled], weights[filled], sums[filled, 1])
                del moving[k]
                continue
            seen.add((k, means.tobytes()))
            moving[k] = means
    return done


def silhouettes(tuples: DataFrame, dims: list[str], fits: dict[int, Fit], encode: Encode = as_numbers) -> dict[int, float | None]:
    """Mean silhouette (squared Euclidean distance) of every clustering, in one job; None for a single cluster.

    The summed distance from x to a cluster of weight n, sum s and squared lengths q is n|x|^2 - 2 x.s + q.
    """
    several = {k: f for k, f in fits.items() if len(f.centres) > 1}

    def add(points: np.ndarray, weights: np.ndarray) -> np.ndarray:
        total, square, row = [weights.sum()], (points**2).sum(axis=1)[:, None], np.arange(len(points))
        for f in several.values():
            own = distances(points, f.centres).argmin(axis=1)
            summed = f.weights * square - 2 * points @ (f.centres * f.weights[:, None]).T + f.squares
            inside = summed[row, own] / np.maximum(f.weights[own] - 1, 1)
            others = summed / f.weights
            others[row, own] = np.inf
            outside = others.min(axis=1)
            score = (outside - inside) / np.maximum(np.maximum(inside, outside), 1e-300)
            total.append((np.where(f.weights[own] > 1, score, 0) * weights).sum())
        return np.array(total)

    if not several:
        return dict.fromkeys(fits)
    weight, *totals = _per_task(tuples, dims, encode, add, len(several) + 1)
    return dict.fromkeys(fits) | {k: float(total / weight) for k, total in zip(several, totals, strict=True)}
