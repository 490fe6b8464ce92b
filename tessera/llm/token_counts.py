"""Token counts under a unigram vocabulary, without making the tokens.

An Aho-Corasick automaton finds all vocabulary pieces in a word in one pass. For
each position only the best score and its number of pieces are kept, so nothing
has to be traced back. Of equal scores the segmentation whose last piece begins
first stays, as unigram tokenizers decide it. A character that no piece of one
character covers costs ten more than the worst piece and counts as its UTF-8
bytes.

No piece has the space mark after another character, so the best segmentation of
a text is that of its words, and a word that a slice of texts repeats is counted
once. If a vocabulary has such a piece, texts are not cut.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import lru_cache
from typing import TYPE_CHECKING

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from . import spans

if TYPE_CHECKING:
    import ahocorasick

SPACE_MARK = "▁"
UNKNOWN_COST = 10.0


def read_pieces(path: str) -> tuple[tuple[str, float], ...]:
    """Text pieces and scores of a SentencePiece model file, without control,
    byte and unknown pieces."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    ids = [i for i in range(model.get_piece_size()) if not (model.is_control(i) or model.is_byte(i) or model.is_unknown(i) or model.is_unused(i))]
    return tuple((model.id_to_piece(i), float(model.get_score(i))) for i in ids)


@lru_cache(maxsize=2)
def _automaton(pieces: tuple[tuple[str, float], ...]) -> tuple[ahocorasick.Automaton, float, bool]:
    import ahocorasick

    found = ahocorasick.Automaton()
    for piece, score in pieces:
        found.add_word(piece, (len(piece), score))
    found.make_automaton()
    by_word = not any(SPACE_MARK in piece.lstrip(SPACE_MARK) for piece, _ in pieces)
    return found, min(score for _, score in pieces) - UNKNOWN_COST, by_word


def count_pieces(word: str, automaton: ahocorasick.Automaton, unknown: float) -> int:
    """Pieces in the best segmentation of ``word``."""
    size = len(word)
    best, count = [0.0] + [float("-inf")] * size, [0] * (size + 1)
    closed, single = 0, False
    for last, (length, score) in automaton.iter(word):
        while closed < last:  # the positions before this match are complete
            closed += 1
            if not single and best[closed - 1] + unknown > best[closed]:
                best[closed], count[closed] = best[closed - 1] + unknown, count[closed - 1] + len(word[closed - 1].encode())
            single = False
        # matches come longest first, so an equal later one begins later
        total = best[last + 1 - length] + score
        if total > best[last + 1]:
            best[last + 1], count[last + 1] = total, count[last + 1 - length] + 1
        single = single or length == 1
    while closed < size:
        closed += 1
        if not single and best[closed - 1] + unknown > best[closed]:
            best[closed], count[closed] = best[closed - 1] + unknown, count[closed - 1] + len(word[closed - 1].encode())
        single = False
    return count[size]


def count_tokens(column: pa.Array, pieces: tuple[tuple[str, float], ...]) -> pa.Array:
    """Number of tokens of each text, as the tokenizer sees it: with a space mark
    before it and for every space. A null or empty text has none."""
    automaton, unknown, by_word = _automaton(pieces)
    data, ends = spans.text_bytes(column)
    starts = spans.text_starts(len(data), ends)
    fresh = starts.copy()
    if by_word and len(data):
        starts[1:] |= (data[1:] == 0x20) & (data[:-1] != 0x20)
    begin = np.flatnonzero(starts)
    close = np.append(begin[1:], len(data))[: len(begin)]
    first_word = fresh[begin]
    codes, first = spans.distinct(spans.span_hashes(data, begin, close) + first_word.astype(np.uint64))
    counts = np.array([
        count_pieces(SPACE_MARK * bool(first_word[k]) + data[begin[k] : close[k]].tobytes().decode().replace(" ", SPACE_MARK), automaton, unknown)
        for k in first.tolist()
    ], dtype=np.int64)
    total = np.concatenate([[0], np.cumsum(counts[codes] if len(codes) else counts)])
    return pa.array(np.diff(total[np.searchsorted(begin, ends)]))


def counter(pieces: tuple[tuple[str, float], ...]) -> Callable[[Column | str], Column]:
    """A column function: text to its number of tokens."""

    @F.arrow_udf("bigint")
    def count(text: pa.Array) -> pa.Array:
        return spans.by_slices(text, lambda part: count_tokens(part, pieces), pa.int64())

    return count
