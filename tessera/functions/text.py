"""Column expressions for word tokens.

Every text query in the library shares one tokenizer: lower-case the line,
delete ASCII digits and fifteen punctuation characters (deleted, not replaced
by a space), split on space, CR and LF only, and drop empty tokens. Tabs,
non-breaking and zero-width spaces and all other symbols stay inside tokens.

All expressions here except :func:`nfc` are built-in Spark functions, so
they run inside whole-stage code generation on the executors.
"""

from __future__ import annotations

import unicodedata

import pandas as pd

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Characters deleted from a line before it is split: ASCII digits and the
# fifteen characters , . : ; ' " ( ) ! ? ^ $ * % -
STRIPPED_CHARS = ",.:;'\"()!?^$*%-"
STRIP_PATTERN = "[,.:;'\"()!?^$*%0-9-]"

# Token separators: the space, carriage return and line feed characters only.
SPLIT_PATTERN = "[ \r\n]"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def lowercase(c: Column | str) -> Column:
    """Full-Unicode lower case, independent of the session's locale."""
    return F.lower(_col(c))


def strip_punctuation_digits(c: Column | str) -> Column:
    """Delete ASCII digits and the fifteen listed punctuation characters."""
    return F.regexp_replace(_col(c), STRIP_PATTERN, "")


def normalize_line(c: Column | str) -> Column:
    """Lower-case a line and delete digits and punctuation."""
    return strip_punctuation_digits(lowercase(c))


def token_array(c: Column | str) -> Column:
    """Array of the non-empty tokens of a line, in line order."""
    parts = F.split(normalize_line(c), SPLIT_PATTERN)
    return F.filter(parts, lambda t: t != F.lit(""))


def token_length(c: Column | str) -> Column:
    """Token length in Unicode code points (an emoji counts as one)."""
    return F.length(_col(c))


def nfc(c: Column | str) -> Column:
    """Unicode normalization form NFC, so composed and decomposed accents agree.

    Spark has no built-in normalizer, so this is the one Python step of the
    text queries: an Arrow-batched pandas UDF around ``unicodedata``.
    """
    return _nfc_udf(_col(c))


@F.pandas_udf(T.StringType())
def _nfc_udf(s: pd.Series) -> pd.Series:
    return s.map(lambda v: None if v is None else unicodedata.normalize("NFC", v))
