"""Fingerprints from the phrases of a Lempel-Ziv parse.

A text is parsed as a compressor would do it: each phrase is the shortest run of
bytes that isn't a phrase yet. Texts that compress well together share phrases,
so the overlap of their phrase sets measures that likeness without compressing
anything twice. The set is kept as one minimum hash for each of 128 bins.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from . import spans

BINS = 128
EMPTY = 0xFFFF


def phrases(data: bytes) -> set[int]:
    """Hashes of the phrases; the last one may be cut short and then isn't new."""
    known: set[int] = set()
    add, phrase = known.add, 0
    for byte in data:
        phrase = (phrase * 1000003 + byte + 1) & 0x0FFFFFFFFFFFFFFF
        if phrase not in known:
            add(phrase)
            phrase = 0
    return known


def minimum_hashes(data: bytes) -> np.ndarray:
    """For each bin the smallest hash that falls in it, in 16 bits."""
    least = np.full(BINS, EMPTY, dtype=np.uint16)
    found = phrases(data)
    hashes = spans.mix(np.fromiter(found, dtype=np.uint64, count=len(found)))
    bins = (hashes & np.uint64(BINS - 1)).astype(np.int64)
    # smallest by the high bits, known by the low ones; 0xFFFF means empty
    order = np.lexsort((hashes, bins))
    first = order[np.append(True, np.diff(bins[order]) > 0)] if len(order) else order
    least[bins[first]] = (hashes[first] >> np.uint64(7)) % np.uint64(EMPTY)
    return least


def fingerprint(column: pa.Array) -> pa.Array:
    """Hexadecimal fingerprint of each text; null and empty texts share the one
    in which every bin is empty."""
    return pa.array([minimum_hashes((t or "").encode()).astype(">u2").tobytes().hex() for t in column.to_pylist()], type=pa.string())


def likeness(left: pa.Array, right: pa.Array) -> pa.Array:
    """Share of the bins filled in either fingerprint that agree, from 0 to 1.
    Two empty texts are alike; a null fingerprint gives null."""
    out = []
    for a, b in zip(left.to_pylist(), right.to_pylist(), strict=True):
        if a is None or b is None:
            out.append(None)
            continue
        x, y = (np.frombuffer(bytes.fromhex(f), dtype=">u2") for f in (a, b))
        filled = (x != EMPTY) | (y != EMPTY)
        out.append(float((x == y)[filled].mean()) if filled.any() else 1.0)
    return pa.array(out, type=pa.float64())


def fingerprint_column() -> Callable[[Column | str], Column]:
    """``fingerprint`` as a column function."""
    return F.arrow_udf(lambda text: fingerprint(text), "string")


def likeness_column() -> Callable[[Column | str, Column | str], Column]:
    """``likeness`` as a column function."""
    return F.arrow_udf(lambda a, b: likeness(a, b), "double")
