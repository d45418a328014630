"""Column expressions shared by the operators.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation; none is a Python UDF.
"""

from catchflow.functions.sums import lenient_sum, strict_sum, strict_sum_parts, sum_of_parts
from catchflow.functions.tags import FISHMEAL_HS6, tag_domestic_foreign, tag_fishmeal
from catchflow.functions.text import (
    blank_to_null,
    format_hs_version,
    label_part_a,
    label_part_b,
    pad_hs6,
)

__all__ = [
    "FISHMEAL_HS6",
    "blank_to_null",
    "format_hs_version",
    "label_part_a",
    "label_part_b",
    "lenient_sum",
    "pad_hs6",
    "strict_sum",
    "strict_sum_parts",
    "sum_of_parts",
    "tag_domestic_foreign",
    "tag_fishmeal",
]
