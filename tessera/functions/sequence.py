"""Column expressions for DNA sequence lines.

A sequence line's symbols are its characters other than space, tab, CR and
LF. Counting a symbol class is done with string lengths (``length(s) -
length(replace(s, 'A', ''))``), which keeps the work in generated JVM code
instead of exploding one row per base.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WHITESPACE = "[ \t\r\n]"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_header(c: Column | str) -> Column:
    """A FASTA header line starts with '>'."""
    return _col(c).startswith(">")


def symbols(c: Column | str) -> Column:
    """The line with white space (space, tab, CR, LF) removed; case kept."""
    return F.regexp_replace(_col(c), WHITESPACE, "")


def count_matching(c: Column | str, char_class: str) -> Column:
    """Number of characters of ``c`` in the regex character class (code points)."""
    c = _col(c)
    return (F.length(c) - F.length(F.regexp_replace(c, char_class, ""))).cast("bigint")


def symbol_list(c: Column | str) -> Column:
    """Array of the single-character symbols of a cleaned line, by code point."""
    return F.regexp_extract_all(_col(c), F.lit("(?s)(.)"), 1)
