"""Column expressions shared by the operators; all run inside the JVM."""

from .numbers import integer_part, leading_number, leading_number_text
from .text import (
    WHITESPACE, ci, ci_min, comma_money, dot_money, plural_units, timestamp_text,
    trim_ws, utf8_prefix,
)

__all__ = [
    "WHITESPACE", "ci", "ci_min", "comma_money", "dot_money", "plural_units",
    "timestamp_text", "trim_ws", "utf8_prefix",
    "integer_part", "leading_number", "leading_number_text",
]
