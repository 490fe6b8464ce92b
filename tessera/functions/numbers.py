"""Number grammars for text fields, and safe arithmetic.

Raw extracts keep every field as text. Two grammars decide which texts are
numbers:

* a **plain decimal** is an optional '-', ASCII digits with at most one '.',
  and at least one digit after it, nothing else (``5``, ``-5``, ``.5``,
  ``007``; not ``+5``, ``5.``, ``1e3``, `` 5``, ``NaN``);
* a **readable number** adds an optional '+', an exponent, a trailing '.'
  and surrounding white space (``1.2e+05``, `` 123``, ``+50``, ``12.``), but
  never ``NaN`` or ``Infinity``.

Texts are checked with an anchored regular expression before they are cast,
so a bad field never raises under ANSI mode and never depends on it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# \z anchors at the very end, so a trailing line break is not accepted.
PLAIN_DECIMAL = r"^-?[0-9]*\.?[0-9]+\z"
READABLE_NUMBER = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*\z"
ASCII_INTEGER = r"^[0-9]+\z"
FOUR_DIGIT_YEAR = r"^[0-9]{4}\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_plain_decimal(c: Column | str) -> Column:
    """True when the text is a plain decimal; false for null."""
    return F.coalesce(_col(c).rlike(PLAIN_DECIMAL), F.lit(False))


def is_readable_number(c: Column | str) -> Column:
    """True when the text reads as a finite number; false for null."""
    return F.coalesce(_col(c).rlike(READABLE_NUMBER), F.lit(False))


def plain_decimal(c: Column | str) -> Column:
    """The value of a plain decimal as a double, null for any other text."""
    c = _col(c)
    return F.when(is_plain_decimal(c), c.cast("double"))


def readable_number(c: Column | str) -> Column:
    """The value of a readable number as a double, null for any other text."""
    c = _col(c)
    return F.when(is_readable_number(c), F.trim(c).try_cast("double"))


def readable_or_zero(c: Column | str) -> Column:
    """A readable number, with blank or null counting as 0; null when unreadable."""
    c = _col(c)
    return F.when(c.isNull() | (c == F.lit("")), F.lit(0.0)).otherwise(readable_number(c))


def ascii_bigint(c: Column | str) -> Column:
    """A non-negative decimal integer of ASCII digits that fits in 64 bits, else null."""
    c = _col(c)
    return F.when(c.rlike(ASCII_INTEGER), c.try_cast("bigint"))


def ieee_divide(num: Column, den: Column) -> Column:
    """Division with IEEE rules: x/0 is +-Infinity, with the sign of both
    numbers (a zero can be negative), and 0/0 (or NaN) is NaN.

    Spark's ``/`` raises or returns null on a zero divisor, so the zero case is
    spelled out.
    """
    inf = F.lit(float("inf"))
    nan = F.lit(float("nan"))
    return (
        F.when(den.isNull() | num.isNull(), F.lit(None).cast("double"))
        .when(den != F.lit(0.0), num / den)
        .when(F.isnan(num) | (num == F.lit(0.0)), nan)
        .when((num > F.lit(0.0)) == (den.cast("string") != F.lit("-0.0")), inf)
        .otherwise(-inf)
    )


def usable_double(c: Column | str) -> Column:
    """A double with NaN turned into null, so aggregates skip it."""
    c = _col(c)
    return F.nanvl(c, F.lit(None).cast("double"))


def parse_number(c: Column | str, blank_as_zero: bool = False) -> Column:
    """A readable number as a double (null when unreadable); with
    ``blank_as_zero`` a blank or null field reads as 0."""
    return readable_or_zero(c) if blank_as_zero else readable_number(c)


def unit_price(value: Column, quantity: Column, on_zero: str = "ieee") -> Column:
    """value / quantity. ``on_zero='ieee'`` gives +-Infinity or NaN for a zero
    quantity; ``on_zero='skip'`` gives null, so a mean leaves the row out."""
    if on_zero == "ieee":
        return ieee_divide(value, quantity)
    if on_zero == "skip":
        return F.when(quantity != F.lit(0.0), value / quantity)
    raise ValueError(f"on_zero must be 'ieee' or 'skip', not {on_zero!r}")
