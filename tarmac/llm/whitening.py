"""Whitening of vectors: independent components of unit variance, by shifted CholeskyQR.

The centred rows are never decomposed in one place.  Each pass over them sums the products of
their columns (a Gram matrix), whose Cholesky factor makes the columns nearly orthogonal; solving
with that factor on the way into the next pass improves on it.  The first factors are shifted away
from zero where the columns depend on each other.  The product R of all factors has the singular
values and right vectors of the centred rows, without their errors being squared as in a plain
covariance matrix.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from tarmac.llm.frames import share, written

COMPONENTS = 4
#: Passes that orthogonalise; one or two are enough unless columns depend on each other.
MOST_PASSES = 5
#: Columns this close to orthogonal are so to double precision after their last factor.
ORTHOGONAL = 1e-9
EPS = np.finfo(float).eps


class Centre(NamedTuple):
    """Number of distinct vectors and the exact sum of each of their dimensions."""

    n: int
    sums: tuple[int, ...]

    def subtract(self, x: np.ndarray) -> np.ndarray:
        """``x`` without the mean: the whole part first, exactly, so that large offsets cost no precision."""
        whole = np.array([s // self.n for s in self.sums], dtype=np.longdouble)
        rest = np.array([s % self.n / self.n for s in self.sums])
        return (x - whole).astype(float) - rest

    def deviation(self, x: np.ndarray) -> list[int | None]:
        """Exact sum over the dimensions of ``(n * x - sum) ** 2``; None where a long can't hold it.

        Whole numbers are exact modulo 2**64 whatever overflows on the way, and an estimate in
        doubles tells which results fit.
        """
        size = ((self.n * self.subtract(x)) ** 2).sum(axis=1)
        wrap = np.array([s % 2 ** 64 for s in self.sums], dtype=np.uint64)
        gap = x.view(np.uint64) * np.uint64(self.n % 2 ** 64) - wrap
        exact = (gap * gap).sum(axis=1, dtype=np.uint64)
        return [e if e < 2 ** 63 and s < 1.01 * 2 ** 63 else None for e, s in zip(exact.tolist(), size.tolist())]


class Whitening(NamedTuple):
    """Components by falling variance, one per column; ``explained`` is their share of all variance."""

    centre: Centre
    directions: np.ndarray
    variances: np.ndarray
    explained: np.ndarray

    def apply(self, x: np.ndarray) -> np.ndarray:
        """Coordinates along the components, NaN along one without variance."""
        scale = np.where(self.variances > 0, np.sqrt(self.variances), np.nan)
        return self.centre.subtract(x) @ self.directions / scale


def _matrices(batches, width: int) -> Iterator[np.ndarray]:
    for batch in batches:
        if batch.num_rows:
            yield batch.column(0).flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, width)


def common_width(vectors: DataFrame) -> int | None:
    """The length that most rows of ``vector`` have, the longer of two equally frequent ones."""
    widths = vectors.where(F.size("vector") > 0).groupBy(F.size("vector").alias("width")).count()
    first = widths.orderBy(F.desc("count"), F.desc("width")).first()
    return first and first["width"]


def centre_of(vectors: DataFrame, width: int) -> Centre:
    """Exact sums of whole numbers: each task adds the upper and lower halves of its longs."""
    def halves(batches):
        high, low, n = np.zeros(width, np.int64), np.zeros(width, np.int64), 0
        for x in _matrices(batches, width):
            high, low, n = high + (x >> 32).sum(axis=0), low + (x & 0xFFFFFFFF).sum(axis=0), n + len(x)
        if n:
            yield pa.RecordBatch.from_pydict({"place": np.arange(width), "high": high, "low": low,
                                              "n": np.full(width, n)})

    def total(c):
        return F.sum(F.col(c).cast("decimal(38,0)")).alias(c)
    rows = (vectors.select("vector").mapInArrow(halves, "place long, high long, low long, n long")
            .groupBy("place").agg(total("high"), total("low"), total("n")).orderBy("place").collect())
    return Centre(int(rows[0]["n"]), tuple(int(r["high"]) * 2 ** 32 + int(r["low"]) for r in rows))


def summed_products(vectors: DataFrame, width: int, columns: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The Gram matrix of ``columns(x)`` over all rows; only the matrix itself reaches the driver.

    Every task sums its own rows first.  The partial matrices are then added line by line, each
    line in one task, as a stream.
    """
    def products(batches):
        gram = None
        for x in _matrices(batches, width):
            made = columns(x)
            gram = made.T @ made + (0 if gram is None else gram)
        if gram is not None:
            yield pa.RecordBatch.from_pydict({"line": np.arange(len(gram)), "cells": list(gram)})

    def add(frames):
        lines: dict[int, np.ndarray] = {}
        for frame in frames:
            for line, cells in zip(frame["line"].tolist(), frame["cells"]):
                lines[line] = lines.get(line, 0) + np.asarray(cells)
        if lines:
            yield pd.DataFrame({"line": list(lines), "cells": list(lines.values())})
    shape = "line long, cells array<double>"
    rows = (vectors.select("vector").mapInArrow(products, shape).repartition("line")
            .mapInPandas(add, shape).orderBy("line").collect())
    return np.array([r["cells"] for r in rows])


def _factor(gram: np.ndarray) -> np.ndarray:
    """The upper Cholesky factor of a Gram matrix, shifted by its rounding error where it needs to be.

    Columns are scaled alike first, so that the shift doesn't drown those of small numbers.
    """
    scale = np.sqrt(np.diag(gram))
    even, shift = gram / np.outer(scale, scale), 0.0
    while True:
        try:
            return np.linalg.cholesky(even + shift * np.eye(len(even))).T * scale
        except np.linalg.LinAlgError:
            shift = max(11 * len(even) ** 2 * EPS, 10 * shift)


def fit(vectors: DataFrame, components: int = COMPONENTS) -> Whitening | None:
    """Whitening of the rows of ``vector``: arrays of longs of one length, without nulls.

    None without any vector.  Directions along which the vectors don't vary have variance zero.
    """
    width = common_width(vectors)
    if width is None:
        return None
    centre = centre_of(vectors, width)
    gram = summed_products(vectors, width, centre.subtract)
    live = np.flatnonzero(np.diag(gram) > 0)
    directions, sizes = np.eye(width), np.zeros(width)
    if len(live):
        factor = _factor(gram[np.ix_(live, live)])
        for _ in range(MOST_PASSES):
            gram = summed_products(vectors, width, lambda x: np.linalg.solve(
                factor.T, centre.subtract(x)[:, live].T).T)
            factor = _factor(gram) @ factor
            if np.abs(gram - np.eye(len(live))).max() <= ORTHOGONAL:
                break
        _, sizes[:len(live)], lines = np.linalg.svd(factor)
        sizes[sizes <= sizes[0] * EPS * max(width, 64)] = 0
        directions = np.zeros((width, width))
        directions[live, :len(live)] = lines.T
        directions[np.setdiff1d(np.arange(width), live), np.arange(len(live), width)] = 1
    variances = sizes ** 2 / centre.n
    explained = variances / variances.sum() if variances.any() else np.full(width, np.nan)
    return Whitening(centre, directions[:, :components], variances[:components], explained[:components])


def identity_error(vectors: DataFrame, model: Whitening) -> float | None:
    """How far the covariance of the whitened distinct vectors is from the identity, at worst."""
    live = model.variances > 0
    if not live.any():
        return None
    gram = summed_products(vectors, len(model.centre.sums), lambda x: model.apply(x)[:, live])
    return float(np.abs(gram / model.centre.n - np.eye(int(live.sum()))).max())


def whiten(vectors: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """Every row of ``vectors`` once per component: its coordinate, and how good the whitening is.

    ``vectors`` has ``vec_id`` and ``vector``, an array of longs.  Rows with a null or an empty
    vector, or one of another length than most, are left out; repeated rows stay repeated but
    teach the whitening once.  A component without variance has null coordinates.  Vectors with
    fewer dimensions than ``components`` have one component per dimension.
    """
    spark = vectors.sparkSession
    shape = ("vec_id long, component int, n long, deviation long, whitened double, explained double, "
             "identity_error double")
    rows = vectors.select("vec_id", "vector").where(F.size("vector") > 0)
    width = common_width(rows)
    if width is None:
        return spark.createDataFrame([], shape)
    rows = rows.where(F.size("vector") == width)
    distinct = written(rows.select("vector").distinct(), "distinct-vectors")
    model = fit(distinct, components)
    error = identity_error(distinct, model)
    shared = share(spark, model)

    def project(batches):
        for batch in batches:
            if not batch.num_rows:
                continue
            model = shared.value
            x = next(_matrices([batch.select(["vector"])], width))
            found = model.apply(x)
            k = found.shape[1]
            yield pa.RecordBatch.from_arrays([
                batch.column("vec_id").take(pa.array(np.repeat(np.arange(len(x)), k))),
                pa.array(np.tile(np.arange(1, k + 1), len(x)), pa.int32()),
                pa.array(np.full(len(x) * k, model.centre.n)),
                pa.array([d for d in model.centre.deviation(x) for _ in range(k)], pa.int64()),
                pa.array(found.ravel(), from_pandas=True),
                pa.array(np.tile(model.explained, len(x)), from_pandas=True),
                pa.array([error] * (len(x) * k), pa.float64())],
                names=["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"])
    return rows.mapInArrow(project, shape)
