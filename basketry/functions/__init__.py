"""Column expressions shared by the operators.

Everything here builds JVM-side Catalyst expressions, so it stays inside
whole-stage code generation; nothing runs Python per row.
"""

from basketry.functions.money import (
    exact,
    mean_half_up,
    money,
    round_half_up,
    sum_exact,
)
from basketry.functions.timeparse import iso_text, month_text, parse_iso

__all__ = [
    "exact",
    "iso_text",
    "mean_half_up",
    "money",
    "month_text",
    "parse_iso",
    "round_half_up",
    "sum_exact",
]
