"""Whitening of embeddings: centre them, turn them to their main components and scale each to variance one.

Entries are held as fixed-point integers, so that counts and sums are exact in whatever order
rows come.  The covariance is summed from centred vectors, one matrix per task, and its
greatest eigenpairs come from ``feast``.  Only sums and that one matrix reach the driver; their size depends on the
length of the vectors, not on their number.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, field, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kairos.llm.feast import greatest_eigenpairs

_LONG = 2.0**62


@dataclass(frozen=True)
class FixedPoint:
    """Integers floor(scale * entry) + offset in place of the entries of a vector."""

    scale: int = 1024
    offset: int = 0

    def read(self, column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each length of vectors: row numbers and a matrix of integers.

        Rows that are NULL, have no entries, or have one that is NULL, not finite or beyond a long are left out.
        """
        column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
        lengths = column.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
        entries = column.flatten().cast(pa.float64()).to_numpy(zero_copy_only=False)
        starts = np.cumsum(lengths) - lengths
        for length in np.unique(lengths[lengths > 0]):
            rows = np.flatnonzero(lengths == length)
            scaled = np.floor(self.scale * entries[starts[rows][:, None] + np.arange(length)])
            usable = (np.abs(scaled) < _LONG / 2).all(1)  # also false for NaN
            if usable.any():
                yield rows[usable], scaled[usable].astype(np.int64) + self.offset


@dataclass(frozen=True)
class Whitening:
    """Number, sums and total variance of the vectors, and their main components as columns with falling variances."""

    form: FixedPoint
    n: int
    sums: tuple[int, ...]
    total: float = 0.0
    variances: np.ndarray = field(default_factory=lambda: np.zeros(0))
    components: np.ndarray = field(default_factory=lambda: np.zeros((0, 0)))
    identity_error: float = 0.0

    def apart(self, x: np.ndarray) -> np.ndarray:
        """n * x - sums, as exact integers."""
        reach = self.n * np.abs(x).max(initial=0).astype(float) + max(map(abs, self.sums))
        kind = np.int64 if reach < _LONG else object
        return x.astype(kind) * self.n - np.array(self.sums, dtype=kind)

    def whiten(self, apart: np.ndarray) -> np.ndarray:
        return (apart / self.n).astype(float) @ self.components / np.sqrt(self.variances)


def _matrices(vectors: DataFrame, column: str, model: Whitening, of: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The mean of v v' over all vectors v = of(n * x - sums)."""
    width = len(of(np.zeros((0, len(model.sums)), np.int64)).T)
    upper = np.triu_indices(width)

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width, width))
        for batch in batches:
            for _, x in model.form.read(batch.column(0)):
                if x.shape[1] == len(model.sums):
                    v = of(model.apart(x))
                    total += v.T @ v
        if total.any():
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(upper[0]))), pa.array(total[upper])], ["at", "value"])

    cells = vectors.select(column).mapInArrow(partial, "at long, value double").groupBy("at").agg(F.sum("value").alias("value"))
    out = np.zeros((width, width))
    for cell in cells.collect():
        out[upper[0][cell["at"]], upper[1][cell["at"]]] = cell["value"] / model.n
    return np.triu(out) + np.triu(out, 1).T


def fit_whitening(vectors: DataFrame, column: str = "embedding", components: int = 8, form: FixedPoint = FixedPoint()) -> Whitening | None:
    """The whitening of all usable vectors in an array column; None when there are none.

    Vectors that are NULL or empty, or hold an entry that is NULL, not finite or too large, don't count.  Where lengths
    differ, only the most frequent one counts (of equally frequent ones the longest).  Components
    without variance are left out, so there can be fewer than asked for.
    """

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[int, tuple[int, np.ndarray]] = {}
        for batch in batches:
            for rows, x in form.read(batch.column(0)):
                # high and low halves are summed apart, which can't overflow
                sums = ((x >> 31).sum(0).astype(object) << 31) + (x & (2**31 - 1)).sum(0).astype(object)
                n, before = found.get(x.shape[1], (0, 0))
                found[x.shape[1]] = n + len(rows), before + sums
        for length, (n, sums) in found.items():
            columns = [np.full(length, length), np.arange(length), np.full(length, n)]
            exact = pa.array([str(s) for s in sums])
            yield pa.RecordBatch.from_arrays([*map(pa.array, columns), exact], ["length", "at", "n", "sum"])

    parts = vectors.select(column).mapInArrow(partial, "length long, at long, n long, sum string")
    exact = F.sum(F.col("sum").cast("decimal(38,0)")).alias("sum")
    totals = parts.groupBy("length", "at").agg(F.sum("n").alias("n"), exact)
    best = totals.where("at = 0").agg(F.max(F.struct("n", "length")).alias("best")).first()["best"]
    if best is None:
        return None
    sums = totals.where(F.col("length") == best["length"]).orderBy("at").collect()
    model = Whitening(form, best["n"], tuple(int(row["sum"]) for row in sums))
    covariance = _matrices(vectors, column, model, lambda apart: (apart / model.n).astype(float))
    variances, main = greatest_eigenpairs(covariance, components)
    model = replace(model, total=float(np.trace(covariance)), variances=variances, components=main)
    if not len(variances):
        return model
    whitened = _matrices(vectors, column, model, model.whiten)
    return replace(model, identity_error=float(np.abs(whitened - np.eye(len(variances))).max()))


def whiten(vectors: DataFrame, model: Whitening | None, column: str = "embedding", key: str = "vec_id") -> DataFrame:
    """One row per usable vector and component: ``key``, component (from 1), n, deviation, whitened, explained and identity_error.

    deviation is the sum over dimensions of (n * x - sum of x) squared, NULL beyond a long; explained is the
    component's share of the total variance; identity_error is how far the covariance of all whitened vectors is from
    the identity at most.  Vectors that don't count in ``fit_whitening`` have no rows.
    """
    source = vectors.select(key, column)
    names = [key, "component", "n", "deviation", "whitened", "explained", "identity_error"]
    types = [source.schema[key].dataType.simpleString(), "int", "long", "long", "double", "double", "double"]
    schema = ", ".join(f"`{name}` {kind}" for name, kind in zip(names, types, strict=True))

    def turn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, x in model.form.read(batch.column(1)) if model else ():
                k = len(model.variances)
                if x.shape[1] != len(model.sums) or not k:
                    continue
                apart = model.apart(x)
                if np.abs(apart.astype(float)).max() ** 2 * x.shape[1] >= _LONG:
                    apart = apart.astype(object)
                squares = [int(s) if s < 2**63 else None for s in (apart**2).sum(1)]
                arrays = [
                    batch.column(0).take(pa.array(np.repeat(rows, k))),
                    pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(rows))),
                    pa.array(np.full(len(rows) * k, model.n)),
                    pa.array(squares, pa.int64()).take(pa.array(np.repeat(np.arange(len(rows)), k))),
                    pa.array(model.whiten(apart).ravel()),
                    pa.array(np.tile(model.variances / model.total, len(rows))),
                    pa.array(np.full(len(rows) * k, model.identity_error)),
                ]
                yield pa.RecordBatch.from_arrays(arrays, names)

    return source.mapInArrow(turn, schema)
