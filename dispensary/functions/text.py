"""String expressions: shop collation, trimming, money and unit labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The shop's database compares keys and sorts names ignoring case, accents and
# trailing spaces.  Spark's ICU collation with the same three properties.
SHOP_COLLATION = "UNICODE_CI_AI_RTRIM"

# Characters removed by "trimming white space": space, tab, line feed,
# carriage return, vertical tab and form feed.
WHITESPACE = " \t\n\r\x0b\x0c"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ci(c: Column | str) -> Column:
    """The value under the shop's collation: usable as a join or sort key."""
    return F.collate(_col(c), SHOP_COLLATION)


def ci_min(c: Column | str) -> Column:
    """Aggregate: smallest value under the shop collation, ties by code point."""
    c = _col(c)
    return F.min(F.when(c.isNotNull(), F.struct(ci(c).alias("k"), c.alias("v"))))["v"]


def trim_ws(c: Column | str) -> Column:
    """Remove leading and trailing white space (see ``WHITESPACE``)."""
    return F.btrim(_col(c), F.lit(WHITESPACE))


def comma_money(c: Column | str) -> Column:
    """Money as text with two decimals and a decimal comma, no grouping."""
    return F.regexp_replace(dot_money(c), r"\.", ",")


def dot_money(c: Column | str) -> Column:
    """Money as text with two decimals and a decimal dot, no grouping."""
    return _col(c).cast("decimal(38,2)").cast("string")


def timestamp_text(c: Column | str) -> Column:
    """Timestamp rendered as ``YYYY-MM-DD HH:MM:SS``."""
    return F.date_format(_col(c), "yyyy-MM-dd HH:mm:ss")


# Russian forms of the word "item" after a count: one, few, many.
UNIT_WORDS = ("товар", "товара", "товаров")


def plural_units(n: Column | str, words: tuple[str, str, str] = UNIT_WORDS) -> Column:
    """Russian plural form for a count: 1 товар, 2 товара, 5 товаров, 11 товаров."""
    n = _col(n)
    n10 = F.abs(n) % 10
    n100 = F.abs(n) % 100
    return (F.when((n10 == 1) & (n100 != 11), F.lit(words[0]))
            .when(n10.between(2, 4) & ~n100.between(12, 14), F.lit(words[1]))
            .otherwise(F.lit(words[2])))


def _byte_at(b: Column, pos: int) -> Column:
    return F.conv(F.hex(F.substring(b, pos, 1)), 16, 10).cast("int")


def utf8_prefix(c: Column | str, max_bytes: int) -> Column:
    """The longest prefix of at most ``max_bytes`` UTF-8 bytes, never cutting a character.

    If the first dropped byte is a continuation byte (10xxxxxx), the cut moves
    back to the start of that character: at most three steps.
    """
    c = _col(c)
    b = F.encode(c, "UTF-8")

    def cont(pos: int) -> Column:
        v = _byte_at(b, pos)
        return v.isNotNull() & (v >= 128) & (v < 192)

    n = max_bytes
    cut = (F.when(~cont(n + 1), F.lit(n))
           .when(~cont(n), F.lit(n - 1))
           .when(~cont(n - 1), F.lit(n - 2))
           .otherwise(F.lit(n - 3)))
    return (F.when(F.octet_length(c) <= max_bytes, c)
            .otherwise(F.decode(F.substring(b, F.lit(1), cut), "UTF-8")))


def ntz_literal(value) -> Column:
    """A ``timestamp_ntz`` literal of a naive ``datetime`` (or NULL), independent of any time zone.

    A bare ``lit(datetime)`` is a zoned timestamp, read in the process's zone
    and converted in the session's; going through text keeps the wall clock.
    """
    if value is None:
        return F.lit(None).cast("timestamp_ntz")
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")
