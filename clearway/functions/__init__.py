"""Column expressions shared by the operators.

All are built from native Spark functions, so they run inside whole-stage
code generation; none is a Python UDF.
"""

from clearway.functions.codes import (
    cn8_of,
    map_regime,
    normalize_hs_code,
    strip_decimal_suffix,
)
from clearway.functions.numbers import (
    DEFAULT_FREIGHT_EUR,
    exact_mean,
    freight_fee,
    parse_plain_number,
    repair_grouped_number,
    round_half_even,
    to_price,
    to_quantity,
    to_weight,
)
from clearway.functions.text import (
    address_line,
    document_date,
    document_references,
    element_text,
    strip_tags,
)

__all__ = [
    "cn8_of", "map_regime", "normalize_hs_code", "strip_decimal_suffix",
    "DEFAULT_FREIGHT_EUR", "exact_mean", "freight_fee", "parse_plain_number",
    "repair_grouped_number", "round_half_even", "to_price", "to_quantity",
    "to_weight", "address_line", "document_date", "document_references",
    "element_text", "strip_tags",
]
