"""Byte-level byte-pair encoding and decoding of whole text columns.

A text is cut into words by the rules of the vocabulary's split pattern. A word
holds its parts and the ranks of adjacent pairs in two contiguous arrays; the
smallest rank is searched again and again, its boundary deleted and the ranks
beside it renewed, until no pair has a rank. All different words of a slice of
texts go through this together, one row each, so a word that a slice repeats is
merged once. Words too long for the arrays keep a heap of ranks instead.

The tokenizer comes from the JSON file of a published vocabulary; the file must
be readable where the session runs and is sent to the tasks with the function.
"""

from __future__ import annotations

import heapq
import json
import re
import unicodedata
from collections.abc import Callable
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from . import spans

LETTER, NUMBER, SPACE, OTHER = 1, 2, 3, 4
#: Code points with the Unicode property White_Space.
WHITE_SPACE = [*range(0x09, 0x0E), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]
#: First and last code points of the letters and numbers that Unicode 16.0 added; the
#: tables of Python 3.13 and before lack them.
NEW_LETTERS = [
    (0x1C89, 0x1C8A), (0xA7CB, 0xA7CD), (0xA7DA, 0xA7DC), (0x105C0, 0x105F3), (0x10D4A, 0x10D65), (0x10D6F, 0x10D85), (0x10EC2, 0x10EC4),
    (0x11380, 0x11389), (0x1138B, 0x1138B), (0x1138E, 0x1138E), (0x11390, 0x113B5), (0x113B7, 0x113B7), (0x113D1, 0x113D1), (0x113D3, 0x113D3),
    (0x11BC0, 0x11BE0), (0x13460, 0x143FA), (0x16100, 0x1611D), (0x16D40, 0x16D6C), (0x18CFF, 0x18CFF), (0x1E5D0, 0x1E5ED), (0x1E5F0, 0x1E5F0),
]
NEW_NUMBERS = [
    (0x10D40, 0x10D49), (0x116D0, 0x116E3), (0x11BF0, 0x11BF9), (0x16130, 0x16139), (0x16D70, 0x16D79), (0x1CCF0, 0x1CCF9), (0x1E5F1, 0x1E5FA),
]
NO_RANK = np.int32(2**31 - 1)
LONG_WORD = 64


@lru_cache(maxsize=1)
def _classes() -> np.ndarray:
    """Letter, number, space or other for each code point."""
    kinds = {"L": LETTER, "N": NUMBER}
    table = np.array([kinds.get(unicodedata.category(chr(c))[0], OTHER) for c in range(0x110000)], dtype=np.uint8)
    for kind, added in ((LETTER, NEW_LETTERS), (NUMBER, NEW_NUMBERS)):
        for first, last in added:
            table[first : last + 1] = kind
    table[WHITE_SPACE] = SPACE
    return table


def byte_symbols() -> dict[str, int]:
    """The printable characters that stand for bytes in such vocabularies:
    printable Latin-1 bytes stand for themselves, the rest follow from 256."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


class BytePairTokenizer:
    """Encodes and decodes Arrow columns with a byte-level BPE vocabulary."""

    def __init__(self, path: str) -> None:
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        of = byte_symbols()
        vocab = spec["model"]["vocab"]
        pairs = [m if isinstance(m, list) else m.split(" ") for m in spec["model"]["merges"]]
        # tasks use the classes of the session, whatever their own Python knows
        self.classes = _classes()
        self.special = {t["content"].encode(): t["id"] for t in spec["added_tokens"]}
        pieces: dict[int, bytes] = {i: bytes(of[c] for c in piece) for piece, i in vocab.items()}
        pieces |= {i: piece for piece, i in self.special.items()}
        in_order = [pieces.get(i, b"") for i in range(max(pieces) + 1)]
        self.size = len(in_order)
        self.piece_bytes = np.frombuffer(b"".join(in_order), dtype=np.uint8)
        self.piece_at = spans.prefix(np.array([len(p) for p in in_order]))
        self.byte_ids = np.zeros(256, dtype=np.int32)
        self.byte_ids[[of[c] for c in of]] = [vocab[c] for c in of]
        keys = np.array([vocab[a] * self.size + vocab[b] for a, b in pairs], dtype=np.int64)
        order = np.argsort(keys)
        self.pair_keys, self.pair_ranks = keys[order], order.astype(np.int32)
        self.merged = np.array([vocab[a + b] for a, b in pairs], dtype=np.int32)

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of each pair of ids, NO_RANK where the two never merge."""
        keys = left.astype(np.int64) * self.size + right
        at = np.minimum(np.searchsorted(self.pair_keys, keys), len(self.pair_keys) - 1)
        return np.where((self.pair_keys[at] == keys) & (left >= 0) & (right >= 0), self.pair_ranks[at], NO_RANK)

    def merge_short(self, parts: np.ndarray) -> np.ndarray:
        """Merge words given as rows of byte ids, filled up with -1."""
        out = parts.copy()
        rows, ranks = np.arange(len(parts)), self.ranks(parts[:, :-1], parts[:, 1:])
        while True:
            at = ranks.argmin(axis=1)
            best = ranks[np.arange(len(rows)), at]
            busy = best != NO_RANK
            out[rows[~busy]] = parts[~busy]
            if not busy.any():
                return out
            rows, parts, ranks, at, best = rows[busy], parts[busy], ranks[busy], at[busy], best[busy]
            every = np.arange(len(rows))
            parts[every, at] = self.merged[best]
            # delete the boundary after ``at``: what follows moves one place up
            later = np.arange(parts.shape[1] - 1) > at[:, None]
            parts[:, :-1] = np.where(later, parts[:, 1:], parts[:, :-1])
            parts[:, -1] = -1
            moved = np.concatenate([ranks[:, 1:], np.full((len(rows), 1), NO_RANK)], axis=1)
            ranks = np.where(later, moved, ranks)
            last = at + 1 >= parts.shape[1]
            after = np.where(last, -1, parts[every, np.minimum(at + 1, parts.shape[1] - 1)])
            in_row = at < ranks.shape[1]
            ranks[every[in_row], at[in_row]] = self.ranks(parts[every, at], after)[in_row]
            has = np.flatnonzero(at > 0)
            ranks[has, at[has] - 1] = self.ranks(parts[has, at[has] - 1], parts[has, at[has]])

    def merge_long(self, word: bytes) -> list[int]:
        """Merge one long word with a heap of (rank, position)."""
        parts = self.byte_ids[np.frombuffer(word, dtype=np.uint8)].tolist()
        after, before = [*range(1, len(parts)), -1], [*range(-1, len(parts) - 1)]
        first = self.ranks(np.array(parts[:-1]), np.array(parts[1:]))
        heap = [(int(r), i, parts[i], parts[i + 1]) for i, r in enumerate(first) if r != NO_RANK]
        heapq.heapify(heap)
        known: dict[tuple[int, int], int] = {}
        while heap:
            rank, i, left, right = heapq.heappop(heap)
            j = after[i]
            if j < 0 or parts[i] != left or parts[j] != right:
                continue
            parts[i], parts[j], after[i] = int(self.merged[rank]), -1, after[j]
            if after[i] >= 0:
                before[after[i]] = i
            for a, b in ((before[i], i), (i, after[i])):
                if a >= 0 and b >= 0:
                    pair = (parts[a], parts[b])
                    if pair not in known:
                        known[pair] = int(self.ranks(np.array([pair[0]]), np.array([pair[1]]))[0])
                    if known[pair] != NO_RANK:
                        heapq.heappush(heap, (known[pair], a, *pair))
        return [p for p in parts if p >= 0]

    def word_starts(self, data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, dict[int, int]]:
        """Where words begin, and the ids of control tokens by their start."""
        size = len(data)
        table = self.classes
        kind = table[:256][np.minimum(data, 127)]
        lead = np.flatnonzero(data >= 0xC0)
        if lead.size:
            code = data[lead].astype(np.int64)
            more = 1 + (code >= 0xE0) + (code >= 0xF0)
            code &= 0x3F >> more
            for k in (1, 2, 3):
                some = more >= k
                code[some] = code[some] << 6 | (data[lead[some] + k] & 0x3F)
            for k in range(4):
                kind[lead[more >= k] + k] = table[code[more >= k]]
        fresh = spans.text_starts(size, ends)
        control: dict[int, int] = {}
        raw = data.tobytes() if self.special else b""
        for token in self.special:
            for found in re.finditer(re.escape(token), raw):
                a, z = found.span()
                if not fresh[a + 1 : z].any():
                    control[a] = self.special[token]
                    fresh[a] = True
                    if z < size:
                        fresh[z] = True
        begins = fresh.copy()
        begins[1:] |= kind[1:] != kind[:-1]
        # the last white space before a word is its own, or a blank part of the word
        word = np.flatnonzero((kind[1:] != SPACE) & (kind[:-1] == SPACE) & ~fresh[1:]) + 1
        back = word - 1
        for _ in range(3):
            back = back - ((data[back] & 0xC0) == 0x80)
        begins[back] = True
        begins[word] = data[word - 1] != 0x20
        # 's 't 'm 'd 're 've 'll where a word begins with the apostrophe
        mark = np.flatnonzero((data == 0x27) & begins)
        ahead = np.concatenate([data, np.zeros(3, np.uint8)])
        new = np.concatenate([fresh, np.ones(3, bool)])
        one, two = ahead[mark + 1], ahead[mark + 2]
        single = np.isin(one, np.frombuffer(b"stmd", np.uint8)) & ~new[mark + 1]
        double = ((np.isin(one, np.frombuffer(b"rv", np.uint8)) & (two == ord("e"))) | ((one == ord("l")) & (two == ord("l")))) & ~new[mark + 1] & ~new[mark + 2]
        for hit, n in ((mark[single], 2), (mark[double], 3)):
            begins[hit + 1] = False
            begins[(hit + n)[hit + n < size]] = True
        for a, token in control.items():
            begins[a + 1 : a + self.piece_at[token + 1] - self.piece_at[token]] = False
        return np.flatnonzero(begins), control

    def _encode(self, column: pa.Array) -> pa.Array:
        data, ends = spans.text_bytes(column)
        starts, control = self.word_starts(data, ends)
        stops = np.append(starts[1:], len(data))[: len(starts)]
        codes, first = spans.distinct(spans.span_hashes(data, starts, stops))
        begin, length = starts[first], (stops - starts)[first]
        counts = np.zeros(len(first), dtype=np.int64)
        found: list[tuple[np.ndarray, np.ndarray]] = []
        low = 0
        for most in (4, 8, 12, 16, 24, 32, LONG_WORD):
            some = np.flatnonzero((length > low) & (length <= most))
            low = most
            if some.size:
                at = np.minimum(begin[some][:, None] + np.arange(most), len(data) - 1)
                inside = np.arange(most) < length[some][:, None]
                parts = self.merge_short(np.where(inside, self.byte_ids[data[at]], np.int32(-1)))
                counts[some] = (parts >= 0).sum(axis=1)
                found.append((some, parts[parts >= 0]))
        for k in np.flatnonzero(length > LONG_WORD).tolist():
            parts = self.merge_long(data[begin[k] : begin[k] + length[k]].tobytes())
            counts[k] = len(parts)
            found.append((np.array([k]), np.array(parts, dtype=np.int32)))
        if control:
            codes = codes.copy()
            codes[np.searchsorted(starts, list(control))] = len(counts) + np.arange(len(control))
            found.append((len(counts) + np.arange(len(control)), np.array(list(control.values()), dtype=np.int32)))
            counts = np.append(counts, np.ones(len(control), dtype=np.int64))
        place = spans.prefix(counts)
        flat = np.zeros(place[-1], dtype=np.int32)
        for some, parts in found:
            flat[spans.ragged(place[some], counts[some])] = parts
        per_word = counts[codes]
        ids = flat[spans.ragged(place[codes], per_word)]
        edges = spans.prefix(per_word)[np.searchsorted(starts, ends)]
        return pa.ListArray.from_arrays(pa.array(edges.astype(np.int32)), pa.array(ids))

    def encode(self, column: pa.Array) -> pa.Array:
        """Token ids of each text; a null or empty text has none."""
        return spans.by_slices(column, self._encode, pa.list_(pa.int32()))

    def _decode(self, column: pa.Array) -> pa.Array:
        ids = column.flatten().fill_null(-1).to_numpy(zero_copy_only=False)
        counts = column.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
        known = (ids >= 0) & (ids < self.size)
        ids = np.where(known, ids, 0)
        lengths = np.where(known, np.diff(self.piece_at)[ids], 0)
        data = self.piece_bytes[spans.ragged(self.piece_at[ids], lengths)]
        edges = spans.prefix(lengths)[spans.prefix(counts)]
        raw = pa.Array.from_buffers(pa.large_binary(), len(column), [None, pa.py_buffer(edges), pa.py_buffer(data)])
        try:
            return raw.cast(pa.large_string()).cast(pa.string())
        except pa.ArrowInvalid:
            return pa.array([b.decode("utf-8", "replace") for b in raw.to_pylist()], type=pa.string())

    def decode(self, column: pa.Array) -> pa.Array:
        """Text of each list of ids, control tokens included. Bytes that are not
        UTF-8 become the replacement character; a null list gives an empty text."""
        ends = spans.prefix(column.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))
        parts = (self._decode(column.slice(at, rows)) for at, rows in spans.row_ranges(ends, spans.SLICE_BYTES // 4))
        return pa.concat_arrays([pa.array([], type=pa.string()), *parts])


def encoder(tokenizer: BytePairTokenizer) -> Callable[[Column | str], Column]:
    """A column function: text to its token ids (array of int)."""

    @F.arrow_udf("array<int>")
    def encode(text: pa.Array) -> pa.Array:
        return tokenizer.encode(text)

    return encode


def decoder(tokenizer: BytePairTokenizer) -> Callable[[Column | str], Column]:
    """A column function: token ids to the text they stand for."""

    @F.arrow_udf("string")
    def decode(ids: pa.Array) -> pa.Array:
        return tokenizer.decode(ids)

    return decode
