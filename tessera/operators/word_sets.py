"""Sets of words that often share a line."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions import text as tx
from tessera.session import materialize


def frequent_word_sets(lines: DataFrame, percent: int = 1, text_col: str = "value") -> DataFrame:
    """``words``, ``size``, ``lines``: every set of two or more different words that at
    least ``percent`` of 100 lines hold, its words in code-point order.

    A frequent-pattern tree is grown per group of frequent words, so the sets are
    counted without listing those of a line. Lines without words count in the total.

    A set can't be more frequent than its words. So lines are read as the numbers of
    their frequent words; at a hundredth of all lines, these are at most a hundred times
    as many as a line has words on average. Lines with fewer than two hold no set.
    """
    held = lines.select(F.array_distinct(tx.token_array(text_col)).alias("items"))
    total = lines.count()
    least = max(1, -(-percent * total // 100))
    often = held.select(F.explode("items").alias("word")).groupBy("word").count().where(F.col("count") >= least)
    frequent = sorted(row["word"] for row in often.collect())
    chosen = held.select(numbers_of(frequent)("items").alias("items")).where(F.size("items") > 1).persist()
    try:
        # half a line below the least number, so that rounding can't shift the limit
        share = min(1.0, (least - 0.5) / max(chosen.count(), 1))
        sets = FPGrowth(itemsCol="items", minSupport=share, minConfidence=1.0).fit(chosen).freqItemsets
        sets = materialize(sets.where((F.size("items") > 1) & (F.col("freq") >= least)))
    finally:
        chosen.unpersist()
    word = F.array(*map(F.lit, frequent)).cast("array<string>")
    return sets.select(
        F.array_join(F.transform(F.array_sort("items"), lambda n: F.get(word, n)), " ").alias("words"), F.size("items").alias("size"), F.col("freq").alias("lines")
    )


def numbers_of(known: list[str]):
    """A column function: word lists to the places in ``known`` of those words that it has."""
    known = pa.array(known, type=pa.string())

    @F.arrow_udf("array<int>")
    def numbers(words: pa.Array) -> pa.Array:
        found = pc.index_in(words.flatten(), known)
        ends = np.cumsum(np.append(0, pc.fill_null(pc.list_value_length(words), 0)))
        kept = np.cumsum(np.append(0, found.is_valid()))
        return pa.ListArray.from_arrays(pa.array(kept[ends].astype(np.int32)), found.drop_null())

    return numbers
