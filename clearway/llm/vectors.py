"""Helpers for columns of vectors."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def usable(rows: DataFrame, vector: str = "embedding") -> DataFrame:
    """Rows whose vector can be compared, with the vector as doubles.

    Left out are vectors that are null, empty or zero or hold null or non-finite
    components.
    """
    value = F.col(vector).cast("array<double>")
    finite = F.forall(value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return rows.withColumn(vector, value).where(
        F.coalesce(finite, F.lit(False)) & F.exists(vector, lambda x: x != 0))


def lengths_of(rows: DataFrame, vector: str = "embedding") -> list[int]:
    """The lengths of vectors that can be compared, the most common one first: one per model in use."""
    counted = usable(rows.select(vector), vector).groupBy(F.size(vector).alias("n")).count()
    return [r["n"] for r in counted.orderBy(F.desc("count"), "n").collect()]


def matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Rows of equal-length lists as a matrix of doubles."""
    if isinstance(column, pa.ChunkedArray):
        column = pa.concat_arrays(column.chunks)
    return column.flatten().to_numpy().reshape(len(column), -1)


def unit(x: np.ndarray) -> np.ndarray:
    """Rows scaled to length 1; the largest component goes first, so that none overflows."""
    x = x / np.abs(x).max(axis=1, keepdims=True)
    return x / np.sqrt((x * x).sum(axis=1, keepdims=True))


def runs(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of every run of equal rows."""
    starts = np.flatnonzero(np.r_[True, (keys[1:] != keys[:-1]).any(axis=1)])
    return starts, np.r_[starts[1:], len(keys)]
