"""Word statistics over text lines.

Input is a DataFrame of lines with a text column (``value`` by default) and,
for the per-file and per-line queries, ``file_name`` and ``line_id``. Every
query tokenizes with :func:`tessera.functions.text.token_array`, so they all
agree on what a word is.

Scale notes: a word count is an ``explode`` followed by a hash aggregate with
map-side partial counts, so a very frequent word (or a file holding a fifth of
all lines) is combined on each executor before the shuffle. The pairs of a line
are made inside one task, without a self-join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions import text as tx
from tessera.session import fresh_work_path, materialize

#: Groups of words whose pairs are counted together.
PAIR_GROUPS = 256


def tokens(
    lines: DataFrame,
    keep: Sequence[str] = (),
    text_col: str = "value",
    with_pos: bool = False,
    normalize: bool = False,
) -> DataFrame:
    """One row per token occurrence: the ``keep`` columns, ``word`` and, with
    ``with_pos``, its 0-based position ``pos`` among the line's tokens."""
    src = F.col(text_col)
    if normalize:
        src = tx.nfc(src)
    arr = tx.token_array(src)
    if with_pos:
        return lines.select(*keep, F.posexplode(arr).alias("pos", "word")).withColumn(
            "pos", F.col("pos").cast("int")
        )
    return lines.select(*keep, F.explode(arr).alias("word"))


def filter_empty_tokens(toks: DataFrame, word_col: str = "word") -> DataFrame:
    """Drop empty tokens (the tokenizer already leaves none out of its arrays)."""
    return toks.where(F.col(word_col) != F.lit(""))


def filter_min_length(toks: DataFrame, min_len: int = 2, word_col: str = "word") -> DataFrame:
    """Keep tokens of at least ``min_len`` code points."""
    return toks.where(tx.token_length(word_col) >= min_len)


def word_count(lines: DataFrame, text_col: str = "value", normalize: bool = False) -> DataFrame:
    """``word``, ``n``: occurrences of each distinct token."""
    return (
        tokens(lines, text_col=text_col, normalize=normalize)
        .groupBy("word")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def word_count_normalized(lines: DataFrame, text_col: str = "value") -> DataFrame:
    """Word count after NFC normalization: composed and decomposed accents agree."""
    return word_count(lines, text_col=text_col, normalize=True)


def word_length_histogram(
    lines: DataFrame, min_len: int = 2, text_col: str = "value"
) -> DataFrame:
    """``word_len``, ``n``: token occurrences per length in code points."""
    t = tokens(lines, text_col=text_col).select(tx.token_length("word").alias("word_len"))
    return (
        t.where(F.col("word_len") >= min_len)
        .groupBy("word_len")
        .agg(F.count(F.lit(1)).alias("n"))
        .select(F.col("word_len").cast("int"), "n")
    )


def text_tokens(lines: DataFrame, text_col: str = "value") -> DataFrame:
    """``line_id``, ``pos``, ``word``: every token occurrence with its position."""
    return tokens(lines, keep=["line_id"], text_col=text_col, with_pos=True)


def word_count_per_file(lines: DataFrame, text_col: str = "value") -> DataFrame:
    """``file_name``, ``word``, ``n``: occurrences per source file."""
    return (
        tokens(lines, keep=["file_name"], text_col=text_col)
        .groupBy("file_name", "word")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def word_document_frequency(lines: DataFrame, text_col: str = "value") -> DataFrame:
    """``word``, ``files``, ``lines``, ``n``: files and lines containing each word.

    A line's words are sorted in the task that reads it, where the first of
    equal ones is marked, so that no (word, line) pair has to be shuffled.
    """
    sorted_words = lines.select("file_name", F.sort_array(tx.token_array(text_col)).alias("w"))
    marked = F.transform(
        "w", lambda word, i: F.struct(word.alias("word"), ((i == 0) | (word != F.get("w", i - 1))).cast("int").alias("first"))
    )
    per_file = sorted_words.select("file_name", F.inline(marked)).groupBy("word", "file_name").agg(
        F.sum("first").alias("lines"), F.count(F.lit(1)).alias("n")
    )
    return per_file.groupBy("word").agg(
        F.count(F.lit(1)).alias("files"),
        F.sum("lines").cast("bigint").alias("lines"),
        F.sum("n").cast("bigint").alias("n"),
    )


def word_tf_idf(lines: DataFrame, text_col: str = "value") -> DataFrame:
    """``file_name``, ``word``, ``n``, ``tf``, ``idf``, ``tf_idf`` per file and word.

    tf = n / tokens of the file, idf = ln(files / files containing the word).
    The (file, word) counts are written once and feed three branches: the
    per-file token totals, the per-word file counts and the result.
    """
    counts = materialize(word_count_per_file(lines, text_col=text_col))
    n_files = lines.agg(F.countDistinct("file_name")).scalar()
    file_tokens = counts.groupBy("file_name").agg(F.sum("n").alias("file_tokens"))
    df = counts.groupBy("word").agg(F.count(F.lit(1)).alias("df"))
    out = counts.join(file_tokens, "file_name").join(df, "word")
    tf = F.col("n") / F.col("file_tokens")
    idf = F.log(n_files / F.col("df"))
    return out.select(
        "file_name", "word", "n", tf.alias("tf"), idf.alias("idf"), (tf * idf).alias("tf_idf")
    )


def top_k_by_rank(df: DataFrame, value: str, k: int, partition: Sequence[str] = ()) -> DataFrame:
    """Rows whose ``rank`` (1 + rows with a strictly larger ``value``) is at most k.

    Ties at the boundary are kept. Spark turns the ``rank <= k`` filter into a
    partial group limit before the shuffle, so each task forwards at most k
    rows (plus ties) per partition key.
    """
    w = Window.partitionBy(*partition).orderBy(F.col(value).desc())
    return df.withColumn("rank", F.rank().over(w).cast("int")).where(F.col("rank") <= k)


def word_top_k(lines: DataFrame, k: int = 100, text_col: str = "value") -> DataFrame:
    """``word``, ``n``, ``rank``: the k most frequent words, ties at the boundary kept."""
    return top_k_by_rank(word_count(lines, text_col=text_col), "n", k)


def word_bigram_count(lines: DataFrame, text_col: str = "value") -> DataFrame:
    """``first``, ``second``, ``n``: adjacent token pairs within a line.

    Tokens never hold a space, so each pair is counted under the one exact
    key "first second" and split back after the count.
    """
    t = F.col("t")
    adjacent = lines.select(tx.token_array(text_col).alias("t")).select(
        F.explode(
            F.transform(
                F.slice(t, 1, F.greatest(F.size(t) - 1, F.lit(0))),
                lambda w, i: F.struct(w.alias("first"), F.element_at(t, i + 2).alias("second")),
            )
        ).alias("p")
    )
    pairs = adjacent.select(F.concat("p.first", F.lit(" "), "p.second").alias("pair"))
    counts = pairs.groupBy("pair").agg(F.count(F.lit(1)).alias("n"))
    return counts.select(
        F.substring_index("pair", " ", 1).alias("first"),
        F.substr("pair", F.instr("pair", " ") + F.lit(1)).alias("second"),
        "n",
    )


def distinct_word_count(lines: DataFrame, text_col: str = "value") -> DataFrame:
    """One row: ``lines``, ``tokens``, ``words`` (distinct) and ``hapax`` (words seen once)."""
    counts = word_count(lines, text_col=text_col)
    n_lines = lines.agg(F.count(F.lit(1))).scalar()
    return counts.agg(
        n_lines.cast("bigint").alias("lines"),
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("tokens"),
        F.count(F.lit(1)).alias("words"),
        F.count(F.when(F.col("n") == 1, True)).alias("hapax"),
    )


def line_stats_per_file(lines: DataFrame, text_col: str = "value") -> DataFrame:
    """Per file: ``lines``, ``empty_lines``, ``tokens``, ``max_chars``, ``last_line``."""
    v = F.col(text_col)
    return lines.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(v == F.lit(""), True)).alias("empty_lines"),
        F.sum(F.size(tx.token_array(v))).cast("bigint").alias("tokens"),
        F.max(F.length(v)).cast("int").alias("max_chars"),
        F.max("line_no").alias("last_line"),
    )


def word_cooccurrence_in_line(lines: DataFrame, text_col: str = "value") -> DataFrame:
    """``word_a``, ``word_b``, ``lines``: lines in which two different words occur.

    Far more pairs are counted than there are words, so the pairs are made and
    counted as numbers. Each distinct word gets one, stored once so that every
    step sees the same, and the words come back when the pairs are counted.

    A line has far more pairs than words. So pairs are made where they are counted: the
    words are dealt into ``PAIR_GROUPS`` groups, and a line goes once to each group that
    it has words of, which counts the pairs that begin with these.
    """
    spark, path = lines.sparkSession, fresh_work_path(lines.sparkSession, "word-numbers")
    words = tokens(lines, text_col=text_col).distinct()
    words.withColumn("id", F.monotonically_increasing_id()).write.parquet(path)
    numbers = spark.read.parquet(path)
    per_line = (
        inverted_index_postings(lines, text_col).join(numbers, "word")
        .groupBy("line_id").agg(F.array_sort(F.collect_set("id")).alias("w"))
    )
    group = lambda word: F.pmod(word, F.lit(PAIR_GROUPS)).cast("int")
    groups = per_line.where(F.size("w") > 1).select("w", F.transform("w", group).alias("of"))
    dealt = groups.select("w", "of", F.explode(F.array_distinct("of")).alias("group"))
    # what stands before the group's first word begins no pair of this group
    dealt = dealt.select("group", F.slice("w", F.array_position("of", F.col("group")).cast("int"), F.size("w")).alias("w"))
    # as many tasks as groups: these rows are small, the pairs made of them are not
    dealt = dealt.repartition(PAIR_GROUPS, "group")
    own = F.filter(F.sequence(F.lit(1), F.size("w")), lambda i: group(F.get("w", i - 1)) == F.col("group"))
    firsts = dealt.select("group", "w", F.explode(own).alias("i"))
    pairs = firsts.select("group", F.get("w", F.col("i") - 1).alias("a"), F.explode(F.slice("w", F.col("i") + 1, F.size("w"))).alias("b"))
    counts = pairs.groupBy("group", "a", "b").agg(F.count(F.lit(1)).alias("lines")).drop("group")
    for side in ("a", "b"):
        counts = counts.join(numbers.select(F.col("id").alias(side), F.col("word").alias(f"of_{side}")), side)
    return counts.select(F.least("of_a", "of_b").alias("word_a"), F.greatest("of_a", "of_b").alias("word_b"), "lines")


def inverted_index_postings(lines: DataFrame, text_col: str = "value") -> DataFrame:
    """``word``, ``line_id``: one row per distinct (word, line) pair.

    This is the scalable form of the index: stored bucketed or sorted by word,
    a lookup reads only the rows of the words it asks for. ``line_id`` is unique,
    so repeats of a word are removed within its line, without a shuffle.
    """
    return lines.select(F.explode(F.array_distinct(tx.token_array(text_col))).alias("word"), "line_id")


def inverted_index(lines: DataFrame, text_col: str = "value") -> DataFrame:
    """``word``, ``line_ids`` (ascending, distinct), ``lines``: lines holding each word."""
    postings = inverted_index_postings(lines, text_col=text_col)
    return postings.groupBy("word").agg(
        F.array_sort(F.collect_list("line_id")).alias("line_ids"),
        F.count(F.lit(1)).alias("lines"),
    )


def parse_count_lines(shards: DataFrame, line_col: str = "line") -> DataFrame:
    """Stored ``word<TAB>count`` lines split into ``key``/``value`` with ``count``
    (null unless the value is ASCII digits fitting 64 bits) and ``valid``."""
    from tessera.functions.numbers import ascii_bigint
    from tessera.sources.text import parse_key_value

    parsed = parse_key_value(shards, line_col)
    count = ascii_bigint("value")
    valid = F.col("value").isNotNull() & (F.col("key") != F.lit("")) & count.isNotNull()
    return parsed.withColumn("count", count).withColumn("valid", valid)


def merge_word_counts(shards: DataFrame, line_col: str = "line") -> DataFrame:
    """``word``, ``n``, ``shards``: valid stored counts summed per word over shards.

    Counts are combined per (word, shard) on each executor before the
    shuffle, like a combiner, so a word found in every shard moves once per
    task rather than once per line.
    """
    valid = parse_count_lines(shards, line_col).where("valid")
    per_shard = valid.groupBy(F.col("key").alias("word"), "shard_file").agg(F.sum("count").alias("n"))
    return per_shard.groupBy("word").agg(
        F.sum("n").cast("bigint").alias("n"), F.count(F.lit(1)).alias("shards")
    )


def word_count_per_run(shards: DataFrame, line_col: str = "line") -> DataFrame:
    """``run``, ``word``, ``n``, ``shards``: valid stored counts per run (the
    folder part of ``shard_file``) and word, with the run's shards holding it."""
    valid = parse_count_lines(shards, line_col).where("valid").select(
        F.regexp_extract("shard_file", r"^(.*)/[^/]*$", 1).alias("run"),
        F.col("key").alias("word"),
        "shard_file",
        "count",
    )
    per_shard = valid.groupBy("run", "word", "shard_file").agg(F.sum("count").alias("n"))
    return per_shard.groupBy("run", "word").agg(
        F.sum("n").cast("bigint").alias("n"), F.count(F.lit(1)).alias("shards")
    )


def invalid_count_lines(shards: DataFrame, line_col: str = "line") -> DataFrame:
    """``shard_file``, ``line_no``, ``line`` of stored lines that hold no valid count."""
    parsed = parse_count_lines(shards, line_col)
    return parsed.where(~F.col("valid")).select("shard_file", "line_no", line_col)


def stored_count_check(lines: DataFrame, shards: DataFrame) -> DataFrame:
    """``word``, ``counted_n``, ``stored_n``, ``difference``: stored word totals
    against a fresh count, for every word that either has."""
    counted = word_count(lines).select("word", F.col("n").alias("counted"))
    stored = merge_word_counts(shards).select("word", F.col("n").alias("stored"))
    zero = lambda c: F.coalesce(c, F.lit(0).cast("bigint"))
    return counted.join(stored, "word", "full").select(
        "word", zero("counted").alias("counted_n"), zero("stored").alias("stored_n"), (zero("stored") - zero("counted")).alias("difference")
    )


def spelling_suggestions(lines: DataFrame) -> DataFrame:
    """``word``, ``n``, ``suggestion``, ``suggestion_n``: for each word the most
    frequent word that is one inserted, deleted or replaced character away, where
    that word is the more frequent one.

    Words that differ in one character are equal without it, and a word with one
    character more is equal to the other after losing it. So each word goes out once
    whole and once without each of its characters, and the best word that meets it
    under a key is found without making pairs. A key has few words: they differ in
    one character. Words travel as numbers in their own order and long keys as
    digests, so that a token of many thousand characters stays small.
    """
    numbered = F.monotonically_increasing_id().alias("id")
    counts = materialize(word_count(lines).orderBy("word").select("word", "n", numbered))
    short = lambda key: F.when(F.length(key) < 32, key).otherwise(F.md5(key)).alias("key")
    cut = F.transform(
        F.sequence(F.lit(1), F.length("word")),
        lambda i: F.struct(i.alias("at"), short(F.concat(F.substr("word", F.lit(1), i - 1), F.substr("word", i + 1)))),
    )
    whole = F.array(F.struct(F.lit(0).alias("at"), short(F.col("word"))))
    keyed = counts.select("id", "n", F.inline(F.concat(whole, cut)))
    best = lambda which, *keys: F.min(F.when(which, F.struct((-F.col("n")).alias("less"), "id"))).over(Window.partitionBy(*keys))
    is_cut = F.col("at") > 0
    met = keyed.select(
        "id", "n",
        F.when(is_cut, best(is_cut, "key", "at")).alias("replaced"),
        best(~is_cut, "key").alias("shorter"),
        F.when(~is_cut, best(is_cut, "key")).alias("longer"),
    )
    # the least (-n, id) is the most frequent word, of equal ones the first
    found = met.groupBy("id", "n").agg(F.min(F.least("replaced", "shorter", "longer")).alias("s"))
    found = found.where(-F.col("s.less") > F.col("n")).select("id", F.col("s.id").alias("other"))
    others = counts.select(F.col("id").alias("other"), F.col("word").alias("suggestion"), F.col("n").alias("suggestion_n"))
    return found.join(others, "other").join(counts, "id").select("word", "n", "suggestion", "suggestion_n")
