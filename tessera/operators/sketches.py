"""Approximate answers in bounded memory.

* distinct counts use the HyperLogLog sketch of Apache DataSketches
  (``hll_sketch_agg``), whose exact list mode makes small counts exact and
  whose large-count error at ``lg_k = 14`` is under 1 % (one standard error);
* quantiles use Spark's Greenwald-Khanna ``percentile_approx``, which returns
  values present in the group with rank error at most n / accuracy;
* frequent words use Misra-Gries summaries: each task keeps at most ``m``
  counters, and summing the summaries of all tasks under-counts any word by at
  most T / (m + 1), T being the number of tokens.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.operators.words import tokens


def approx_distinct(df: DataFrame, col: str, keys: list[str] | None = None, lg_k: int = 14) -> DataFrame:
    """``keys`` and ``estimate``: HLL estimate of the distinct values of ``col``."""
    est = F.hll_sketch_estimate(F.hll_sketch_agg(F.col(col), lg_k)).cast("double")
    if keys:
        return df.groupBy(*keys).agg(est.alias("estimate"))
    return df.agg(est.alias("estimate"))


def approx_distinct_words(lines: DataFrame, text_col: str = "value") -> DataFrame:
    """One row, ``words_estimate``: estimated number of distinct tokens."""
    return approx_distinct(tokens(lines, text_col=text_col), "word").withColumnRenamed(
        "estimate", "words_estimate"
    )


def approx_quantiles(
    df: DataFrame, col: str, keys: list[str], qs: dict[str, float], accuracy: int = 10000
) -> DataFrame:
    """``keys``, ``n`` and one column per named quantile of ``col``."""
    pct = F.percentile_approx(col, F.array(*[F.lit(q) for q in qs.values()]), accuracy)
    g = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"), pct.alias("_q"))
    return g.select(*keys, "n", *[F.col("_q")[i].alias(name) for i, name in enumerate(qs)])


def _misra_gries(m: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counters = pd.Series(dtype="int64")
        for pdf in batches:
            words = pdf["word"]
            counters = counters.add(words.value_counts(), fill_value=0).astype("int64")
            if len(counters) > m:
                # Misra-Gries step: drop the (m+1)-th largest count from every
                # counter and keep the positive ones; at most m remain.
                cut = counters.nlargest(m + 1).iloc[-1]
                counters = counters[counters > cut] - cut
        out = pd.DataFrame({"word": counters.index.astype(object), "n": counters.values})
        yield out

    return run


def heavy_hitters(
    words: DataFrame, share: float = 0.001, m: int = 20000, word_col: str = "word"
) -> DataFrame:
    """``word``, ``n_estimate`` for every word holding at least ``share`` of tokens.

    Each task summarizes its tokens with at most ``m`` counters; the summaries
    are summed per word. An estimate is at most T / (m + 1) below the exact
    count, so reporting estimates of at least ``share * T - T / (m + 1)`` finds
    every frequent word and no word below that bound.
    """
    summaries = words.select(F.col(word_col).alias("word")).mapInPandas(
        _misra_gries(m), "word string, n long"
    )
    merged = summaries.groupBy("word").agg(F.sum("n").alias("n"))
    # The token total is a plain count on the JVM side, so the Python
    # summary pass runs once.
    total = words.agg(F.count(F.lit(1))).scalar()
    bound = F.lit(share) * total - total / F.lit(m + 1)
    return merged.where(F.col("n") >= bound).select(
        "word", F.col("n").cast("double").alias("n_estimate")
    )


def word_heavy_hitters(lines: DataFrame, share: float = 0.001, text_col: str = "value") -> DataFrame:
    """Frequent words of a text collection with estimated counts."""
    return heavy_hitters(tokens(lines, text_col=text_col), share=share)
