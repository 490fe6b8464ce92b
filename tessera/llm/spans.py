"""Whole columns of text as byte arrays, cut into words without Python strings.

The text operators look at every word of every document. Making a Python
string per word would cost more than the work itself, so an Arrow text column
is read as one byte array, words are (start, end) pairs in it, and a word is
known by a 64-bit hash of its bytes, which is the same in every task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa

SLICE_BYTES = 4 << 20
#: Bytes of a span that are hashed one block after another.
SHORT_SPAN = 40
#: Space, tab, line feed, vertical tab, form feed and carriage return.
_BLANK = np.zeros(256, dtype=bool)
_BLANK[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32
_LOW_BYTES = np.array([(1 << (8 * n)) - 1 for n in range(8)] + [(1 << 64) - 1], dtype=np.uint64)


def free_name(name: str, columns: Iterable[str]) -> str:
    """``name``, made longer until no column has it, in whatever case."""
    taken = {c.lower() for c in columns}
    while name.lower() in taken:
        name += "_"
    return name


def row_ranges(ends: np.ndarray, most: int) -> Iterator[tuple[int, int]]:
    """First row and number of rows of consecutive parts that hold about ``most``
    elements (one row at least); row k holds those from ends[k] to ends[k + 1]."""
    at, rows = 0, len(ends) - 1
    while at < rows:
        upto = max(at + 1, int(np.searchsorted(ends, ends[at] + most, side="right")) - 1)
        yield at, upto - at
        at = upto


def slices(column: pa.Array, most: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """The column in consecutive slices of about ``most`` bytes (one text at
    least), so that the memory a task needs does not follow its batch size."""
    if len(column):
        whole = column.cast(pa.large_string())
        ends = np.frombuffer(whole.buffers()[1], dtype=np.int64)[whole.offset : whole.offset + len(whole) + 1]
        yield from (column.slice(at, rows) for at, rows in row_ranges(ends, most))


def by_slices(column: pa.Array, work: Callable[[pa.Array], pa.Array], kind: pa.DataType) -> pa.Array:
    """``work`` applied to every slice of the column, as one array."""
    return pa.concat_arrays([pa.array([], type=kind), *(work(part) for part in slices(column))])


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts in a row, and the offset where each begins
    (with the end of the last); a null counts as an empty text."""
    column = column.fill_null("").cast(pa.large_string())
    _, ends, data = column.buffers()
    if not len(column) or data is None:
        return np.zeros(0, dtype=np.uint8), np.zeros(len(column) + 1, dtype=np.int64)
    ends = np.frombuffer(ends, dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    return np.frombuffer(data, dtype=np.uint8)[ends[0] : ends[-1]], ends - ends[0]


def text_starts(size: int, ends: np.ndarray) -> np.ndarray:
    """True at the first byte of every text that has one."""
    first = np.zeros(size + 1, dtype=bool)
    first[ends[:-1]] = True
    return first[:size]


def lower_ascii(data: np.ndarray) -> np.ndarray:
    return _LOWER[data]


def words(data: np.ndarray, ends: np.ndarray, blank: np.ndarray = _BLANK) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every maximal run of non-blank bytes within a text,
    and for each text the index of its first word (with the word total last).
    ``blank`` tells for each byte value whether it separates words."""
    ink = ~blank[data]
    starts = ink.copy()
    starts[1:] &= ~ink[:-1] | text_starts(len(data), ends)[1:]
    stops = ink.copy()
    stops[:-1] &= ~ink[1:] | text_starts(len(data), ends)[1:]
    starts, stops = np.flatnonzero(starts), np.flatnonzero(stops) + 1
    return starts, stops, np.searchsorted(starts, ends)


def mix(h: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit numbers that spreads every bit."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def span_hashes(data: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """64-bit hash of the bytes of each span. The first bytes are mixed in eight
    at a time; what a long span has beyond them is hashed in one step, as a sum of
    its blocks, each mixed with its place."""
    padded = np.concatenate([data, np.zeros(8, dtype=np.uint8)])
    eights = np.ndarray((len(data) + 1,), dtype="<u8", buffer=padded, strides=(1,))
    left = stops - starts
    h = mix(left.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15))
    h = mix(h ^ (eights[starts] & _LOW_BYTES[np.minimum(left, 8)])) if len(starts) else h
    at = 8
    longer = np.flatnonzero(left > at)
    while longer.size and at < SHORT_SPAN:
        part = eights[starts[longer] + at] & _LOW_BYTES[np.minimum(left[longer] - at, 8)]
        h[longer] = mix(h[longer] * np.uint64(3) ^ part)
        at += 8
        longer = longer[left[longer] > at]
    if longer.size:
        blocks = (left[longer] - at + 7) // 8
        place = ragged(np.zeros(len(longer), dtype=np.int64), blocks)
        begin = np.repeat(starts[longer] + at, blocks) + 8 * place
        part = eights[begin] & _LOW_BYTES[np.minimum(np.repeat(stops[longer], blocks) - begin, 8)]
        mixed = mix(part ^ mix(place.astype(np.uint64) + np.uint64(1)))
        h[longer] = mix(h[longer] * np.uint64(3) ^ np.add.reduceat(mixed, prefix(blocks)[:-1]))
    return h


def span_texts(data: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> pa.Array:
    """The spans as an Arrow column of texts."""
    lengths = stops - starts
    flat = data[ragged(starts, lengths)]
    return pa.Array.from_buffers(pa.large_string(), len(starts), [None, pa.py_buffer(prefix(lengths)), pa.py_buffer(flat)]).cast(pa.string())


def distinct(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each span the number of its distinct value, and for each distinct
    value the index of the first span that has it."""
    codes, values = pd.factorize(hashes)
    first = np.zeros(len(values), dtype=np.int64)
    first[codes[::-1]] = np.arange(len(codes) - 1, -1, -1)
    return codes, first


def ragged(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Indexes of all elements of the given runs, one run after another."""
    total = int(lengths.sum())
    before = np.cumsum(lengths) - lengths
    return np.arange(total, dtype=np.int64) + np.repeat(starts - before, lengths)


def prefix(lengths: np.ndarray) -> np.ndarray:
    """Offsets of consecutive runs of these lengths, with the total last."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])
