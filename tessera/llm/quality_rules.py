"""Quality rules as a ledger of failure bits.

Every rule is evaluated once per document. The ledger keeps the measurements and
one bit per failed rule; which bits reject a document is decided afterwards by a
policy, a named version of a set of rules. Changing a policy, or asking what each
of its rules rejects alone, therefore never reads a text again.
"""

from __future__ import annotations

from functools import lru_cache, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from . import spans

WINDOW_WORDS = 8
SYMBOLS = "#*$%&|<>"
MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_upper", "n_letters", "n_shouted")


def rules(measures: Column) -> dict[str, Column]:
    """Name and failure condition of each rule on a struct of measurements. A
    rule's place is its bit, so new rules go to the end."""
    m = {name: measures[name] for name in MEASURES}
    n = m["n_words"]
    return {
        "few_words": n < 20,
        "repeated_passages": 100 * m["n_repeat_words"] > 30 * n,
        "many_symbols": 10 * m["n_symbols"] > n,
        "repeated_lines": 100 * m["n_dup_lines"] > 50 * m["n_lines"],
        "word_length": (m["word_chars"] < 2 * n) | (m["word_chars"] > 16 * n),
        "shouting": 100 * m["n_upper"] > 50 * m["n_letters"],
        "exclamations": 10 * m["n_shouted"] > n,
    }


#: Rules that reject a document, by policy version.
POLICIES = {
    "base": ("few_words", "repeated_passages"),
    "2": ("few_words", "repeated_passages", "many_symbols", "repeated_lines", "word_length", "shouting", "exclamations"),
}
CURRENT_POLICY = "2"
#: Bit of each rule, in the order of ``rules``.
BITS = {name: bit for bit, name in enumerate(POLICIES["2"])}


def _table(characters: str) -> np.ndarray:
    found = np.zeros(256, dtype=bool)
    found[[ord(c) for c in characters]] = True
    return found


_SYMBOL = _table(SYMBOLS)
#: No letter has a code point from here on.
LETTERS_END = 0x40000


@lru_cache(maxsize=1)
def _letter_tables() -> tuple[np.ndarray, np.ndarray]:
    """For each code point, whether it is an upper-case letter, and any letter."""
    characters = [chr(c) for c in range(LETTERS_END + 1)]
    return tuple(np.array([c.isalpha() and test(c) for c in characters]) for test in (str.isupper, str.isalpha))


def _letters(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each byte of UTF-8, whether an upper-case letter, or any, begins there."""
    upper, letter = _letter_tables()
    ascii_only = data < 0x80
    flags = [table[:256][data] & ascii_only for table in (upper, letter)]
    lead = np.flatnonzero(data >= 0xC0)
    if len(lead):
        first = data[lead].astype(np.int32)
        a, b, c = (data[np.minimum(lead + k, len(data) - 1)].astype(np.int32) & 0x3F for k in (1, 2, 3))
        short, middle = (first & 0x1F) << 6 | a, (first & 0x0F) << 12 | a << 6 | b
        point = np.where(first < 0xE0, short, np.where(first < 0xF0, middle, (first & 0x07) << 18 | a << 12 | b << 6 | c))
        point = np.minimum(point, LETTERS_END)
        for found, table in zip(flags, (upper, letter), strict=True):
            found[lead] = table[point]
    return flags[0], flags[1]


def _repeats(hashes: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each hash, how often its owner has it, and whether it is a later one."""
    codes, first = spans.distinct(spans.mix(hashes ^ spans.mix(owner.astype(np.uint64))))
    return np.bincount(codes, minlength=len(first))[codes] if len(codes) else codes, first[codes] != np.arange(len(codes))


def measure(column: pa.Array) -> pa.Array:
    """The measurements of each text, as a struct of long values."""
    data, ends = spans.text_bytes(column)
    starts, stops, of_text = spans.words(data, ends)
    per_text = lambda flags, at=ends: np.diff(np.concatenate([[0], np.cumsum(flags)])[at])
    n_words = np.diff(of_text)
    inside = np.zeros(len(data) + 1, dtype=np.int8)
    inside[starts] += 1
    inside[stops] -= 1
    inside = np.cumsum(inside[:-1], dtype=np.int8) > 0
    doc = np.repeat(np.arange(len(n_words)), n_words)

    # windows of words that occur twice or more in their text
    hashes = spans.span_hashes(data, starts, stops)
    count = max(0, len(hashes) - WINDOW_WORDS + 1)
    window = np.zeros(count, dtype=np.uint64)
    for k in range(WINDOW_WORDS):
        window = spans.mix(window * np.uint64(3) + hashes[k : k + count])
    whole = np.flatnonzero(doc[:count] == doc[WINDOW_WORDS - 1 :][:count]) if count else np.zeros(0, dtype=np.int64)
    again = whole[_repeats(window[whole], doc[whole])[0] >= 2]
    cover = np.zeros(len(hashes) + 1, dtype=np.int64)
    np.add.at(cover, again, 1)
    np.add.at(cover, again + WINDOW_WORDS, -1)
    repeated = np.cumsum(cover[:-1]) > 0

    # lines that hold a word
    opens = spans.text_starts(len(data), ends)
    opens[1:] |= data[:-1] == 0x0A
    begin = np.flatnonzero(opens)
    close = np.append(begin[1:], len(data))[: len(begin)]
    close = close - (data[close - 1] == 0x0A)
    full = np.searchsorted(starts, close) > np.searchsorted(starts, begin)
    begin, close = begin[full], close[full]
    line_doc = np.searchsorted(ends, begin, side="right") - 1
    later = _repeats(spans.span_hashes(data, begin, close), line_doc)[1]
    lines_of = np.searchsorted(begin, ends)

    upper, letter = _letters(data)
    shouted = data[stops - 1] == ord("!") if len(stops) else np.zeros(0, dtype=bool)
    values = {
        "n_words": n_words,
        "word_chars": per_text(inside & ((data & 0xC0) != 0x80)),
        "n_symbols": per_text(_SYMBOL[data]),
        "n_dup_lines": per_text(later, lines_of),
        "n_repeat_words": per_text(repeated, of_text),
        "n_lines": np.diff(lines_of),
        "n_upper": per_text(upper),
        "n_letters": per_text(letter),
        "n_shouted": per_text(shouted, of_text),
    }
    return pa.StructArray.from_arrays([pa.array(values[m].astype(np.int64)) for m in MEASURES], names=MEASURES)


_MEASURED = pa.struct([(m, pa.int64()) for m in MEASURES])


@F.arrow_udf(T.StructType([T.StructField(m, T.LongType()) for m in MEASURES]))
def _measured(text: pa.Array) -> pa.Array:
    return spans.by_slices(text, measure, _MEASURED)


def failed_bits(measures: Column) -> Column:
    """One bit per rule that the measurements fail."""
    bits = [F.when(fails, F.lit(1 << bit)).otherwise(F.lit(0)) for bit, fails in enumerate(rules(measures).values())]
    return reduce(Column.bitwiseOR, bits).cast("bigint")


def ledger(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """The table with the text replaced by its measurements and ``failed``, the
    bits of the rules it fails. Columns of these names are replaced.

    A null or empty text has no words, so it fails ``few_words``. Repeated rows
    have an entry each.
    """
    others = [c for c in docs.columns if c != text_col and c.lower() not in (*MEASURES, "failed")]
    measures = spans.free_name("_measures", others)
    measured = docs.select(*others, _measured(text_col).alias(measures))
    return measured.select(*others, f"{measures}.*", failed_bits(F.col(measures)).alias("failed"))


def policy_bits(version: str) -> int:
    return sum(1 << BITS[name] for name in POLICIES[version])


def passes(failed: Column, version: str = CURRENT_POLICY) -> Column:
    """True where failure bits hold no rule of the policy."""
    return failed.bitwiseAND(F.lit(policy_bits(version))) == 0


def keep_passing(docs: DataFrame, text_col: str = "text", version: str = CURRENT_POLICY) -> DataFrame:
    """The documents that the policy keeps, with their columns as they are."""
    measures = spans.free_name("_measures", docs.columns)
    judged = docs.withColumn(measures, _measured(text_col))
    return judged.where(passes(failed_bits(F.col(measures)), version)).select(*docs.columns)


def ablation(entries: DataFrame, version: str = CURRENT_POLICY) -> DataFrame:
    """Per rule of the policy: documents that fail it, and documents that only
    this rule rejects, which the policy without it would keep."""
    patterns = entries.groupBy(F.col("failed").bitwiseAND(F.lit(policy_bits(version))).alias("bits")).count()

    def line(name: str) -> Column:
        bit = F.lit(1 << BITS[name])
        total = lambda which: F.coalesce(F.sum(F.when(which, F.col("count"))), F.lit(0))
        return F.struct(
            F.lit(name).alias("rule"),
            total(F.col("bits").bitwiseAND(bit) != 0).alias("fails"),
            total(F.col("bits") == bit).alias("rejects_alone"),
        )

    return patterns.agg(F.array(*map(line, POLICIES[version])).alias("lines")).select(F.inline("lines"))
