"""Lenient number reading, as the shop's API reads numbers sent as text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Optional leading white space, optional sign, digits, optional dot and digits.
LEADING_NUMBER = r"^[ \t\n\r\x0b\x0c]*([+-]?[0-9]+(?:\.[0-9]*)?)"


def leading_number_text(c: Column) -> Column:
    """The leading number of a text, as text; NULL when there is none."""
    m = F.regexp_extract(c, LEADING_NUMBER, 1)
    return F.when(c.isNotNull() & (m != ""), m)


def leading_number(c: Column, scale: int = 10) -> Column:
    """The leading number of a text as a decimal; NULL when there is none."""
    return leading_number_text(c).try_cast(f"decimal(38,{scale})")


def integer_part(c: Column) -> Column:
    """Integer part (toward zero) of a decimal, as bigint; NULL when it does not fit."""
    return c.try_cast("bigint")
