"""Whitens embeddings: uncorrelated components of variance one, strongest first.

Vectors hold whole numbers.  The fit counts every distinct vector once, so
copies do not weigh more.  One pass adds up the vectors, a second the products
of their centred entries; both leave a number or a matrix row a task, whose
size depends on the dimension alone.  The eigenvectors of that matrix are found
on the driver and sent to all tasks, which project the vectors.

Defined cases: vectors that are null, empty or hold a null take no part and
are not returned; vectors of different lengths are an error; with fewer
independent directions than components asked for, there are fewer components,
and none at all for an empty table or a single distinct vector.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerkit.llm.symmetric_eigen import EPS, leading_eigen
from ledgerkit.llm.tables import written
from ledgerkit.llm.vectors import matrix, whole


@dataclass
class Whitening:
    n: int                    # distinct vectors
    floor: np.ndarray         # whole part of each dimension's mean
    rest: np.ndarray          # sum of what the vectors exceed it by, in whole numbers
    components: np.ndarray    # unit eigenvectors, one a row
    eigenvalues: np.ndarray
    explained: np.ndarray     # each component's share of the whole variance
    identity_error: float     # largest entry by which the whitened covariance misses the identity

    def centred(self, vectors: np.ndarray) -> np.ndarray:
        """Distance from the mean; the large common part goes in whole numbers, before any rounding."""
        return (vectors - self.floor) - self.rest / self.n

    def project(self, vectors: np.ndarray) -> np.ndarray:
        return self.centred(vectors) @ (self.components / np.sqrt(self.eigenvalues)[:, None]).T

    def deviation(self, vectors: np.ndarray) -> list[int | None]:
        """Squared distance from the mean times n squared: exact, or null where it does not fit a long."""
        fits = self.n ** 2 * (self.centred(vectors) ** 2).sum(axis=1) < 2.0 ** 63
        exact = ((self.n * np.where(fits[:, None], vectors - self.floor, 0) - self.rest) ** 2).sum(axis=1)
        return [int(d) if f else None for d, f in zip(exact, fits)]


def _mean_products(vectors: DataFrame, n: int, values: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """Mean over all vectors of the products of every two of their ``values``."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                v = values(matrix(batch.column("vector")))
                total = v.T @ v if total is None else total + v.T @ v
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(range(len(total)), pa.int32()), pa.array(total.tolist(), pa.list_(pa.float64()))],
                                             names=["row", "sums"])

    sums = vectors.mapInArrow(add, "row int, sums array<double>").select("row", F.posexplode("sums").alias("column", "value"))
    cells = sums.groupBy("row", "column").agg(F.sum("value").alias("value")).toPandas()  # as many as the dimension squared
    out = np.zeros((cells["row"].max() + 1,) * 2)
    out[cells["row"], cells["column"]] = cells["value"] / n
    return out


def fit(vectors: DataFrame, components: int = 16) -> Whitening | None:
    """The whitening of the distinct values of ``vector``; none if they do not vary."""
    distinct = written(vectors.where(whole(F.col("vector"))).select("vector").distinct(), "distinct-vectors")
    sums = distinct.select(F.posexplode("vector").alias("at", "x")).groupBy("at").agg(F.count("x").alias("n"), F.sum("x").alias("x")).toPandas()
    if sums.empty:
        return None
    if sums["n"].nunique() > 1:
        raise ValueError("vectors of different lengths")
    n, total = int(sums["n"][0]), sums.sort_values("at")["x"].to_numpy(np.int64)
    model = Whitening(n, total // n, total % n, np.zeros((0, len(total))), np.zeros(0), np.zeros(0), 0.0)
    covariance = _mean_products(distinct, n, model.centred)
    spread = float(np.trace(covariance))
    if not spread:
        return None
    values, vectors_ = leading_eigen(covariance, components)
    kept = values > spread * len(total) * EPS
    model.components, model.eigenvalues, model.explained = vectors_[kept], values[kept], values[kept] / spread
    model.identity_error = float(np.abs(_mean_products(distinct, n, model.project) - np.eye(len(model.components))).max())
    return model


def project(vectors: DataFrame, model: Whitening) -> DataFrame:
    """``vectors`` with ``whitened``, a double for each component, and ``deviation`` from the mean."""

    @F.arrow_udf("struct<whitened: array<double>, deviation: bigint>")
    def projected(column: pa.Array) -> pa.Array:
        rows = matrix(column)
        return pa.StructArray.from_arrays([pa.array(model.project(rows).tolist(), pa.list_(pa.float64())), pa.array(model.deviation(rows), pa.int64())],
                                          names=["whitened", "deviation"])

    rows = vectors.where(whole(F.col("vector"))).withColumn("whitened", projected("vector"))
    return rows.withColumns({"deviation": F.col("whitened.deviation"), "whitened": F.col("whitened.whitened")})
