"""Numbers typed from text, the rounding rule and grouped-number repair."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

PLAIN_NUMBER = r"\A[+-]?[0-9]+(\.[0-9]+)?\z"

# Freight fee used when a shipment's fee is missing or unreadable (EUR).
DEFAULT_FREIGHT_EUR = 1300.0


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def parse_plain_number(col: Column | str, to: str = "decimal(38,10)") -> Column:
    """Read trimmed text as a plain decimal number, else NULL.

    Accepted: an optional sign, digits, and an optional ``.`` followed by
    digits.  Empty text, ``n/a``, decimal commas and units give NULL.
    """
    t = F.trim(_c(col))
    return F.when(t.rlike(PLAIN_NUMBER), t.try_cast(to))


def to_price(col: Column | str) -> Column:
    """Unit price in EUR as decimal(18,4)."""
    return parse_plain_number(col, "decimal(18,4)")


def to_weight(col: Column | str) -> Column:
    """Weight in kilograms as decimal(18,3)."""
    return parse_plain_number(col, "decimal(18,3)")


def to_quantity(col: Column | str) -> Column:
    """Pieces as bigint, truncated toward zero (``'2.9'`` gives 2)."""
    text = F.trim(_c(col))
    return F.when(text.rlike(PLAIN_NUMBER), F.substring_index(text, ".", 1).try_cast("bigint"))


def round_half_even(col: Column | str, scale: int = 2) -> Column:
    """The project's one rounding rule: ``rint(x * 10^scale) / 10^scale``.

    Computed in doubles with ties to even, so 1.015 gives 1.01 (its double
    lies below the tie) and 2.5 gives 2.
    """
    c = _c(col).cast("double")
    if scale == 0:
        return F.rint(c)
    factor = float(10 ** scale)
    return F.rint(c * F.lit(factor)) / F.lit(factor)


def repair_grouped_number(col: Column | str) -> Column:
    """Read numbers that use ``.`` as a thousands separator.

    With a dot: the dots are removed and the digits multiplied by 1, 10 or 100
    when the part after the last dot has 3, 2 or 1 digits
    (``'1.234'`` 1234, ``'1.23'`` 1230, ``'1.2'`` 1200).  With another tail
    length the text is read as a plain number.  Text without a dot is read as
    it is, so ``'12'`` stays 12.  Unreadable text gives NULL.
    """
    t = F.trim(_c(col))
    tail = F.length(F.substring_index(t, ".", -1))
    digits = F.regexp_replace(t, r"\.", "")
    grouped = F.when(digits.rlike(r"\A[+-]?[0-9]+\z"), digits.try_cast("double"))
    plain = parse_plain_number(t, "double")
    return (
        F.when(~t.contains("."), plain)
        .when(tail == 3, grouped)
        .when(tail == 2, grouped * F.lit(10.0))
        .when(tail == 1, grouped * F.lit(100.0))
        .otherwise(plain)
    )


def freight_fee(col: Column | str) -> Column:
    """EU freight fee typed by the operator, or the default when unreadable."""
    return F.coalesce(parse_plain_number(col, "double"), F.lit(DEFAULT_FREIGHT_EUR))


def exact_mean(col: Column | str, scale: int = 10) -> Column:
    """Mean of the non-NULL values, summed exactly as decimals.

    Double sums depend on the order in which partitions are combined; summing
    ``decimal(38, scale)`` values is exact, so the mean (one final division in
    doubles) is the same however the data is split.  NULL when all are NULL.
    """
    c = _c(col)
    total = F.sum(c.cast(f"decimal(38,{scale})")).cast("double")
    return F.try_divide(total, F.count(c).cast("double"))
