"""Commodity codes, identifiers and customs regimes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def normalize_hs_code(col: Column | str) -> Column:
    """Normalize a declared commodity code to 10-digit text.

    Spaces are trimmed and one trailing ``.0`` (a code stored as a float) is
    dropped.  Empty text or any non-digit gives NULL.  Longer codes keep their
    first 10 digits; a 9-digit code lost its leading zero and gets it back;
    other lengths stay as they are.
    """
    c = F.col(col) if isinstance(col, str) else col
    t = F.regexp_replace(F.trim(c), r"\.0\z", "")
    n = F.length(t)
    return (
        F.when(~t.rlike(r"\A[0-9]+\z"), F.lit(None).cast("string"))
        .when(n > 10, F.substring(t, 1, 10))
        .when(n == 9, F.concat(F.lit("0"), t))
        .otherwise(t)
    )


def cn8_of(hs_code: Column | str) -> Column:
    """First 8 characters of a normalized code: the trade-statistics key."""
    c = F.col(hs_code) if isinstance(hs_code, str) else hs_code
    return F.substring(c, 1, 8)


def strip_decimal_suffix(col: Column | str) -> Column:
    """Text before the first ``.``: repairs identifiers stored as floats.

    ``'1000.0'`` gives ``'1000'``; text without a dot and NULL are unchanged.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.substring_index(c, ".", 1)


def map_regime(col: Column | str) -> Column:
    """Declaration regime: any value containing ``GVR`` is declared as 4000."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c.contains("GVR"), F.lit("4000")).otherwise(c)
