"""Passages that several files share word for word.

A passage counts if it is complete: neither the word before it nor the one after it is
the same at all its places. Only places whose passages so far differ in the word before
them can start such a passage, and a longer passage differs less often than the part it
begins with. So starts are tried with the least length first, and those that are left
with all lengths up to twice as much, then twice as much again. A copy of many pages has
few starts, and the number of steps grows with the logarithm of the longest passage.

Most words of a text start nothing that is found elsewhere. They are told by a slim row,
a passage's key and the word before it, which goes once to the others with that key; only
what is left is described in full.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions import text as tx
from tessera.operators.scans import running_sum
from tessera.session import materialize

#: Words of a file that are stored together.
CHUNK = 1 << 10
#: Passages that one group of starts is tried with at most; a multiple of CHUNK.
TRIED = 1 << 18
#: Odd factors that mix words into the two halves of a passage's key.
_MIX = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F], dtype=np.uint64)
#: Keys of the two hashes of a word.
_HASHES = ("passages, first.", "passages, second")
_PASSAGE = pa.schema([
    ("file_name", pa.string()), ("at", pa.int64()), ("size", pa.int32()), ("key_a", pa.int64()), ("key_b", pa.int64()),
    ("before", pa.int64()), ("after", pa.int64()),
])
_PASSAGE_DDL = "file_name string, at long, size int, key_a long, key_b long, before long, after long"
_KEY = ["size", "key_a", "key_b"]
_OPENING_DDL = "key_a long, before long, file_name string, block long"


def word_chunks(lines: DataFrame, chunk: int = CHUNK) -> DataFrame:
    """``file_name``, ``chunk``, ``text``: the words of each file in the order of
    ``line_no`` (then ``line_id``), cut after every ``chunk`` words and joined by spaces."""
    words = tx.token_array("value")
    held = lines.select("file_name", "line_no", "line_id", F.array_join(words, " ").alias("text"), F.size(words).alias("n")).where("n > 0")
    placed = running_sum(held, ["file_name"], "line_no", "n", "end", then="line_id").withColumn("start", F.col("end") - F.col("n"))
    touched = F.sequence(F.floor(F.col("start") / chunk), F.floor((F.col("end") - 1) / chunk))
    parts = placed.select("file_name", "start", "n", "text", F.explode(touched).alias("chunk"))
    low, part = _overlap(F.col("start"), F.col("n"), chunk, F.col("start"))
    parts = parts.select("file_name", "chunk", low.alias("low"), part.alias("part"))
    return parts.groupBy("file_name", "chunk").agg(_in_order("low", "part").alias("text"))


def _overlap(start: Column, n: Column, chunk: int, origin: Column) -> tuple[Column, Column]:
    """Where ``n`` words from ``start`` on enter this row's chunk, and those of ``text``
    (whose first one stands at ``origin``) that lie in both."""
    low = F.greatest(start, F.col("chunk") * chunk)
    high = F.least(start + n, (F.col("chunk") + 1) * chunk)
    return low, F.array_join(F.slice(F.split("text", " "), (low - origin + 1).cast("int"), (high - low).cast("int")), " ")


def _in_order(place: str, text: str) -> Column:
    """The texts of a group as one, in the order of their places."""
    return F.array_join(F.transform(F.array_sort(F.collect_list(F.struct(place, text))), lambda p: p[text]), " ")


def _short_words(text: str) -> Column:
    """The text with a digest for each word of more than 64 characters, so that a block's
    size is bounded. Digests hold digits and are therefore never words themselves."""
    short = F.transform(F.split(text, " "), lambda w: F.when(F.length(w) > 64, F.sha2(w, 256)).otherwise(w))
    return F.when(F.col(text).rlike("[^ ]{65}"), F.array_join(short, " ")).otherwise(F.col(text))


def _word_hashes(texts: pa.ChunkedArray) -> list[np.ndarray]:
    """Two hashes of each word of consecutive texts."""
    words = pc.split_pattern(texts.combine_chunks(), " ").flatten().dictionary_encode()
    different, at = words.dictionary.to_numpy(zero_copy_only=False), words.indices.to_numpy()
    return [pd.util.hash_array(different, hash_key=key, categorize=False)[at] for key in _HASHES]


def passages_from(shortest: int, longest: int, chunk: int):
    """For a group of starts and the words from there on, all passages of these lengths."""

    def work(key: tuple[pa.Scalar, ...], starts: pa.Table, pieces: pa.Table) -> pa.Table:
        if not len(starts):
            return _PASSAGE.empty_table()
        pieces = pieces.sort_by("chunk")
        origin = pieces["chunk"][0].as_py() * chunk
        words = _word_hashes(pieces["text"])
        first, count = starts["first"].to_numpy(), starts["count"].to_numpy()
        at = np.repeat(first - origin - np.cumsum(count) + count, count) + np.arange(count.sum())
        keys = [np.zeros(len(at), dtype=np.uint64) for _ in words]
        found = []
        for size in range(1, longest + 1):
            inside = at + size <= len(words[0])
            at, keys = at[inside], [k[inside] for k in keys]
            for i, factor in enumerate(_MIX):
                keys[i] = (keys[i] ^ words[i][at + size - 1]) * factor
                keys[i] ^= keys[i] >> np.uint64(29)
            if size >= shortest:
                found.append(_rows(key[0].as_py(), at, size, keys, words[0].view(np.int64), origin))
        return pa.concat_tables(found)

    return work


def _rows(file: str, at: np.ndarray, size: int, keys: list[np.ndarray], words: np.ndarray, origin: int) -> pa.Table:
    """Passages of one length with the words beside them. The start and the end of a
    file count as a word that no other file has."""
    last, edge = len(words) - 1, _word_hashes(pa.chunked_array([[file.replace(" ", "\n") + "\n"]]))[0].view(np.int64)
    before = np.where(at == 0, edge, words[np.maximum(at - 1, 0)])
    after = np.where(at + size > last, edge, words[np.minimum(at + size, last)])
    columns = [pa.repeat(pa.scalar(file, pa.string()), len(at)), at + origin, np.full(len(at), size, dtype=np.int32), *(k.view(np.int64) for k in keys), before, after]
    return pa.table(columns, schema=_PASSAGE)


def keys_from(size: int, block: int, chunk: int):
    """For the words of a block, the keys of all passages of this length with the words
    before them. Of each key two at most are left, the least and the greatest word."""

    def work(key: tuple[pa.Scalar, ...], pieces: pa.Table) -> pa.Table:
        found = _passages_of_block(key, pieces, size, block, chunk)
        keys, before = found["key_a"].to_numpy(), found["before"].to_numpy()
        order = np.lexsort((before, keys))
        other = keys[order][1:] != keys[order][:-1]
        ends = order[np.append(True, other) | np.append(other, True)] if len(order) else order
        file, number = (pa.repeat(k, len(ends)) for k in key)
        return pa.table({"key_a": keys[ends], "before": before[ends], "file_name": file, "block": number})

    return work


def passages_with(size: int, block: int, chunk: int):
    """For the words of a block, the passages of this length that have a listed key."""

    def work(key: tuple[pa.Scalar, ...], listed: pa.Table, pieces: pa.Table) -> pa.Table:
        if not len(listed):
            return _PASSAGE.empty_table()
        found = _passages_of_block(key, pieces, size, block, chunk)
        return found.filter(pc.is_in(found["key_a"], listed["key_a"].combine_chunks()))

    return work


def _passages_of_block(key: tuple[pa.Scalar, ...], pieces: pa.Table, size: int, block: int, chunk: int) -> pa.Table:
    """The passages of one length at every word of a block."""
    everywhere = pa.table({"first": [key[1].as_py() * block], "count": [block]})
    return passages_from(size, size, chunk)(key, everywhere, pieces)


def _in_blocks(chunks: DataFrame, block: int, longest: int, chunk: int) -> DataFrame:
    """The text for each block, from one word before it to one after its last passage."""
    first = F.greatest(F.ceil((F.col("chunk") * chunk - longest) / block) - 1, F.lit(0))
    return chunks.withColumn("block", F.explode(F.sequence(first, F.floor((F.col("chunk") + 1) * chunk / block))))


def _pieces(dealt: DataFrame) -> DataFrame:
    return dealt.select(F.col("file_name").alias("text_file"), F.col("block").alias("text_block"), "chunk", _short_words("text").alias("text"))


def _try_lengths(chunks: DataFrame, starts: DataFrame, shortest: int, longest: int, chunk: int, tried: int) -> DataFrame:
    """All passages of these lengths at ``starts`` (``file_name``, ``first``, ``count``)."""
    block = max(1, tried // (longest - shortest + 1))
    starts = starts.withColumn("block", F.floor(F.col("first") / block))
    if block >= chunk + longest:  # few pieces of text go to two blocks: all are dealt out
        dealt = _in_blocks(chunks, block, longest, chunk)
    else:
        low, high = F.greatest(F.col("block") * block - 1, F.lit(0)), (F.col("block") + 1) * block + longest
        read = F.sequence(F.floor(low / chunk), F.floor(high / chunk))
        needed = starts.select("file_name", "block").distinct().select("file_name", "block", F.explode(read).alias("chunk"))
        dealt = needed.join(chunks, ["file_name", "chunk"])
    groups = starts.groupBy("file_name", "block").cogroup(_pieces(dealt).groupBy("text_file", "text_block"))
    return groups.applyInArrow(passages_from(shortest, longest, chunk), _PASSAGE_DDL)


def _first_passages(chunks: DataFrame, size: int, chunk: int, tried: int) -> DataFrame:
    """All passages of the least length that differ in the word before them. The text is
    dealt out once, for finding their keys and for describing them."""
    block = max(tried, chunk + size)
    pieces = _pieces(_in_blocks(chunks, block, size, chunk)).groupBy("text_file", "text_block")
    openings = _openings(pieces.applyInArrow(keys_from(size, block, chunk), _OPENING_DDL))
    return openings.groupBy("file_name", "block").cogroup(pieces).applyInArrow(passages_with(size, block, chunk), _PASSAGE_DDL)


def _openings(keys: DataFrame) -> DataFrame:
    """Keys of those passages that differ in the word before them, with their blocks. A
    frequent passage has two rows a block at most, so few of them meet in one task."""
    alike = Window.partitionBy("key_a")
    beside = keys.select("*", F.min("before").over(alike).alias("least"), F.max("before").over(alike).alias("most"))
    return beside.where("least != most").select("file_name", "block", "key_a")


def _shared(passages: DataFrame) -> DataFrame:
    """Passages of two or more files that differ in the word before them; ``complete``
    where they differ in the word after them too."""
    beside = [(f, f"{name}_{side}", side) for side in ("before", "after") for name, f in (("least", F.min), ("most", F.max))]
    # by file first, so that a frequent passage leaves one row a file
    by_file = passages.groupBy(*_KEY, "file_name").agg(
        F.count(F.lit(1)).alias("n"), F.min("at").alias("at"), *[f(side).alias(name) for f, name, side in beside]
    )
    places = by_file.groupBy(*_KEY).agg(
        F.sum("n").alias("occurrences"), F.count(F.lit(1)).alias("files"), F.min(F.struct("file_name", "at")).alias("place"),
        *[f(name).alias(name) for f, name, _ in beside],
    )
    return places.where("files > 1 and least_before != most_before").select(
        *_KEY, "occurrences", "files", "place.file_name", "place.at", (F.col("least_after") != F.col("most_after")).alias("complete")
    )


def repeated_passages(lines: DataFrame, least: int = 4, chunk: int = CHUNK, tried: int = TRIED) -> DataFrame:
    """``passage``, ``tokens``, ``occurrences``, ``files``: every passage of at least
    ``least`` words that two or more files hold and that no longer passage covers at
    all its places.

    Passages run across lines, never across files. Null and empty lines hold no words;
    lines without a file name or number don't count. Passages are told apart by 128 bits.
    The work grows with the words of the text and the lengths of passages at their
    starts; text that repeats itself at every word (one word a thousand times, in two
    files) has as many passages as words, and each is a row.
    """
    chunks = materialize(word_chunks(lines, chunk))
    passages = materialize(_first_passages(chunks, least, chunk, tried))
    longest = least
    complete = []
    while True:
        shared = materialize(_shared(passages))
        complete.append(shared.where("complete"))
        growing = shared.where(F.col("size") == longest)
        if growing.isEmpty():
            break
        starts = passages.join(growing.select(*_KEY), _KEY, "left_semi").select("file_name", F.col("at").alias("first"), F.lit(1).alias("count"))
        shortest, longest = longest + 1, 2 * longest
        passages = materialize(_try_lengths(chunks, starts, shortest, longest, chunk, tried))
    return _with_words(reduce(DataFrame.unionAll, complete), chunks, chunk)


def _with_words(found: DataFrame, chunks: DataFrame, chunk: int) -> DataFrame:
    """The words of each passage, read at its first place."""
    touched = F.sequence(F.floor(F.col("at") / chunk), F.floor((F.col("at") + F.col("size") - 1) / chunk))
    parts = found.withColumn("chunk", F.explode(touched)).join(chunks, ["file_name", "chunk"])
    _, part = _overlap(F.col("at"), F.col("size"), chunk, F.col("chunk") * chunk)
    parts = parts.select(*_KEY, "occurrences", "files", "chunk", part.alias("part"))
    return parts.groupBy(*_KEY, "occurrences", "files").agg(_in_order("chunk", "part").alias("passage")).select(
        "passage", F.col("size").cast("bigint").alias("tokens"), "occurrences", "files"
    )
