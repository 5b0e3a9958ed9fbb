"""Bounded samples for fitting models and indexes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SCALE = 1 << 40


def hashed_share(*columns: str) -> F.Column:
    """A repeatable pseudo-random number in [0, 1) from the values of ``columns``."""
    return F.pmod(F.xxhash64(*columns, F.lit(71)), F.lit(SCALE)) / F.lit(float(SCALE))


def bounded_sample(rows: DataFrame, most: int, key: str) -> DataFrame:
    """About ``most`` rows chosen by a hash of ``key``, or all if there are fewer."""
    count = rows.count()
    return rows if count <= most else rows.where(hashed_share(key) < most / count)


def held_out(key: str) -> F.Column:
    """True for the fifth of all rows that models never learn from; a null key counts as ''."""
    text = F.coalesce(F.col(key).cast("string"), F.lit(""))
    return F.crc32(F.encode(text, "utf-8")) % 5 == 0
