"""How far the sources of a corpus differ in their words.

Crawled corpora repeat texts across and within sources. Identical texts of a
language are therefore collapsed first: each is cut into terms once, and what it
adds to a source's counts is weighted by its copies there. The counts of all
sources then give every term a smoothed share per source, in whole billionths, and
two sources are as far apart as these shares differ in sum.

A source lacks most terms of its language, and all terms it lacks have one and the
same share. The sum over all terms thus follows from the terms that either source
has, so a pair costs no more than its terms, whatever the size of the vocabulary.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import fresh_work_path, materialize
from . import spans

#: Documents of a language that must have a term for it to count.
LEAST_DOCS = 30
#: Added to the count of every term.
SMOOTHING = 5
#: Terms reported per source.
TOP_TERMS = 50
#: Entries (a term of a source) that one task compares.
BLOCK_ENTRIES = 200_000

#: Bytes outside terms: ASCII other than letters.
_NO_TERM = np.zeros(256, dtype=bool)
_NO_TERM[[*range(0x00, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)]] = True
_COUNTS = "lang string, source string, term string, n long, docs long"


def _alphabetical(data: np.ndarray, starts: np.ndarray, stops: np.ndarray, codes: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number the distinct terms by their first eight bytes."""
    at = starts[first]
    head = np.zeros(len(first), dtype=np.uint64)
    for k in range(8):
        byte = np.where(at + k < stops[first], data[np.minimum(at + k, len(data) - 1)], 0) if len(at) else head
        head = head << np.uint64(8) | byte.astype(np.uint64)
    order = np.argsort(head)
    place = np.empty(len(order), dtype=np.int64)
    place[order] = np.arange(len(order))
    return place[codes], first[order]


def term_counts(texts: pa.Array, langs: pa.Array, copies: pa.Array) -> pa.RecordBatch:
    """Terms of each (language, source) with their occurrences and documents.
    ``copies`` lists for each text its sources and how often each has it."""
    data, ends = spans.text_bytes(texts)
    data = spans.lower_ascii(data)
    starts, stops, of_text = spans.words(data, ends, _NO_TERM)
    codes, first = spans.distinct(spans.span_hashes(data, starts, stops))
    codes, first = _alphabetical(data, starts, stops, codes, first)
    size = max(len(first), 1)
    text = np.repeat(np.arange(len(texts), dtype=np.int64), np.diff(of_text))
    keys, times = np.unique(text * size + codes, return_counts=True)
    text, term = keys // size, keys % size

    # a text's terms count once for each of its sources
    edges = spans.prefix(copies.value_lengths().to_numpy())
    flat = copies.flatten()
    lang = langs.dictionary_encode()
    source = flat.field("source").dictionary_encode()
    group = np.repeat(lang.indices.to_numpy(), np.diff(edges)) * np.int64(max(len(source.dictionary), 1)) + source.indices.to_numpy()
    weight = flat.field("copies").to_numpy()
    many = np.diff(edges)[text]
    owner = spans.ragged(edges[:-1][text], many)
    place, found = pd.factorize(group[owner] * size + np.repeat(term, many))
    docs = np.bincount(place, weights=weight[owner], minlength=len(found)).astype(np.int64)
    n = np.bincount(place, weights=weight[owner] * np.repeat(times, many), minlength=len(found)).astype(np.int64)
    order = np.argsort(found)  # neighbours that are alike take less room in a shuffle
    docs, n, which, group = docs[order], n[order], found[order] % size, found[order] // size
    return pa.record_batch({
        "lang": lang.dictionary.take(pa.array(group // max(len(source.dictionary), 1))),
        "source": source.dictionary.take(pa.array(group % max(len(source.dictionary), 1))),
        "term": spans.span_texts(data, starts[first], stops[first]).take(pa.array(which)),
        "n": pa.array(n),
        "docs": pa.array(docs),
    })


def _count_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        at = 0
        for part in spans.slices(batch["text"]):
            yield term_counts(part, batch["lang"].slice(at, len(part)), batch["copies"].slice(at, len(part)))
            at += len(part)


def count_terms(docs: DataFrame) -> DataFrame:
    """Occurrences and documents of every term, per language and source, from
    columns lang, source and text without nulls."""
    keyed = docs.where("text != ''").withColumn("key", F.substring(F.unhex(F.sha2("text", 256)), 1, 16))
    per_source = keyed.groupBy("lang", "key", "source").agg(F.count("*").alias("copies"))
    copies = per_source.groupBy("lang", "key").agg(F.collect_list(F.struct("source", "copies")).alias("copies"))
    texts = keyed.groupBy("lang", "key").agg(F.first("text").alias("text"))
    once = texts.join(copies, ["lang", "key"]).select("lang", "text", "copies")
    return once.mapInArrow(_count_batches, _COUNTS).groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))


def share(n: str, total: str, terms: str, smoothing: int = SMOOTHING) -> Column:
    """Smoothed share of a term in billionths, 1 at least, in whole numbers."""
    return F.expr(f"cast(1 + (cast(1000000000 as decimal(20, 0)) * ({n} + {smoothing})) div ({total} + {smoothing} * {terms}) as bigint)")


def _distances(key: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
    """For each ordered pair of sources of a language, the sum of the differences
    of their shares over the terms of one block.

    Rows without a term name the sources, with the share of a term they lack."""
    is_source = pc.is_null(rows["term"])
    sources = rows.filter(is_source).sort_by("source")
    entries = rows.filter(pc.invert(is_source))
    names = sources["source"].combine_chunks()
    lacking = sources["p"].to_numpy()
    term = entries["term"].combine_chunks().dictionary_encode()
    count, terms = len(names), len(term.dictionary)
    owner = pc.index_in(entries["source"].combine_chunks(), names).to_numpy()
    order = np.argsort(owner, kind="stable")
    owner, at, p = owner[order], term.indices.to_numpy()[order], entries["p"].to_numpy()[order]
    edges = np.searchsorted(owner, np.arange(count + 1))
    total = np.zeros((count, count), dtype=np.int64)
    for k in range(count):
        own = np.full(terms, lacking[k], dtype=np.int64)
        own[at[edges[k] : edges[k + 1]]] = p[edges[k] : edges[k + 1]]
        # as if the others had no term: sums over the sorted shares of this source
        mine = np.sort(p[edges[k] : edges[k + 1]])
        sums, below = spans.prefix(mine), np.searchsorted(mine, lacking)
        apart = lacking * below - sums[below] + (sums[-1] - sums[below]) - lacking * (len(mine) - below)
        apart += (terms - len(mine)) * np.abs(lacking - lacking[k])
        # what the terms of each other source change in that
        change = np.abs(p - own[at]) - np.abs(lacking[owner] - own[at])
        sums = spans.prefix(change)
        total[k] = apart + sums[edges[1:]] - sums[edges[:-1]]
    left, right = np.nonzero(~np.eye(count, dtype=bool))
    return pa.table({
        "lang": pa.array([key[0].as_py()] * len(left), type=pa.string()),
        "source": names.take(pa.array(left)),
        "item": names.take(pa.array(right)),
        "value": pa.array(total[left, right]),
    })


def divergence(
    docs: DataFrame,
    text_col: str = "text",
    lang_col: str = "lang",
    source_col: str = "source",
    least_docs: int = LEAST_DOCS,
    top_terms: int = TOP_TERMS,
) -> DataFrame:
    """How far each source of a language is from the others, and its own terms.

    ``part`` 'pair' gives for each other source (``item``) the summed difference of
    the shares of all terms that ``least_docs`` documents of the language have;
    'term' gives the ``top_terms`` terms that the source has more often than its
    language, with the difference. ``rank`` counts from the largest ``value``.

    Null texts, languages and sources count as empty ones; repeated rows count each.
    A source without terms has every share alike; a language without terms that are
    frequent enough has distances of 0. An empty table gives no rows.
    """
    docs = docs.select(*(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(name) for c, name in ((lang_col, "lang"), (source_col, "source"), (text_col, "text"))))
    of_term = Window.partitionBy("lang", "term")
    counted = count_terms(docs).select("*", F.sum("docs").over(of_term).alias("lang_docs"), F.sum("n").over(of_term).alias("lang_n"))
    path = fresh_work_path(docs.sparkSession, "kept-terms")
    counted.where(F.col("lang_docs") >= least_docs).select("lang", "source", "term", "n", "lang_n").write.parquet(path)
    kept = docs.sparkSession.read.parquet(path)

    langs = kept.groupBy("lang", "term").agg(F.first("lang_n").alias("n"), F.count("*").alias("entries")).groupBy("lang").agg(
        F.count("*").alias("terms"), F.sum("n").alias("lang_total"), F.sum("entries").alias("entries")
    )
    sources = docs.select("lang", "source").distinct().join(kept.groupBy("lang", "source").agg(F.sum("n").alias("total")), ["lang", "source"], "left")
    sources = materialize(
        sources.join(langs, "lang", "left").fillna(0, ["total", "terms", "lang_total", "entries"])
        .withColumn("blocks", (1 + F.col("entries") / BLOCK_ENTRIES).cast("int"))
    )
    placed = kept.join(sources, ["lang", "source"]).withColumn("p", share("n", "total", "terms"))

    lacking = F.when(F.col("terms") > 0, share("0", "total", "greatest(terms, 1)")).otherwise(0)
    members = sources.select("lang", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"), "source", F.lit(None).cast("string").alias("term"), lacking.alias("p"))
    entries = placed.select("lang", F.expr("cast(pmod(xxhash64(term), blocks) as int)").alias("block"), "source", "term", "p")
    apart = entries.unionByName(members).groupBy("lang", "block").applyInArrow(_distances, "lang string, source string, item string, value long")
    pairs = apart.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))

    ahead = placed.withColumn("value", F.col("p") - share("lang_n", "lang_total", "terms")).where("value > 0")
    ranked = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    found = lambda rows, part: rows.select("lang", "source", F.lit(part).alias("part"), "item", "value", F.row_number().over(ranked).alias("rank"))
    return found(pairs, "pair").unionByName(found(ahead.withColumn("item", F.col("term")), "term").where(F.col("rank") <= top_terms))
