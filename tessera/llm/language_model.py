"""Scores of texts by a language model trained on the corpus itself.

The words of all training texts are counted once. From that table follow the unigram
score that serves as a yardstick, and how often each subword occurs. The model is a
small causal self-attention network over subwords (``attention_model``): all training
texts, whole, are dealt to workers, whose number grows with the corpus; these train from
the same weights, which are averaged after each round. Every text is then scored
whole, in overlapping windows.

Counts of frequent words travel with the scoring function in a table of bounded size;
the other words of a text are looked up by a join.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import fresh_work_path
from . import attention_model, spans
from .attention_model import CODES
from .bpe import BytePairTokenizer

#: Most words whose counts travel with the scoring function.
TABLE_WORDS = 1 << 20
#: The network sees every training token once, and in a small corpus as often as it takes
#: to see this many, up to so many times.
LEAST_LESSONS, MOST_PASSES = 4_000_000, 16
#: Tokens that one worker trains on, and share and learning rate of each round.
WORKER_TOKENS = 4_000_000
ROUNDS = ((0.08, 0.02), (0.17, 0.016), (0.35, 0.01), (0.4, 0.004))
#: Parts in which weights are averaged.
WEIGHT_PARTS = 64


@dataclass
class Words:
    """The words of consecutive texts: for each its number among the distinct ones,
    where each text's begin, and the distinct words with their hashes."""

    codes: np.ndarray
    of_text: np.ndarray
    hashes: np.ndarray
    texts: pa.Array


def read_words(texts: pa.Array) -> Words:
    """Words between white space, with A-Z in lower case."""
    data, ends = spans.text_bytes(texts)
    data = spans.lower_ascii(data)
    starts, stops, of_text = spans.words(data, ends)
    hashes = spans.span_hashes(data, starts, stops)
    codes, first = spans.distinct(hashes)
    return Words(codes, of_text, hashes[first], spans.span_texts(data, starts[first], stops[first]))


def _count_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in spans.slices(batch.column(0)):
            words = read_words(part)
            yield pa.record_batch({"word": words.texts, "n": pa.array(np.bincount(words.codes, minlength=len(words.texts)).astype(np.int64))})


def subwords(words: pa.Array, tokenizer: BytePairTokenizer) -> pa.Array:
    """Subword ids of each word, encoded by itself with a space before it."""
    return tokenizer.encode(pc.binary_join_element_wise(pa.scalar(" "), words, pa.scalar("")))


@dataclass
class Vocabulary:
    """The network's code of each subword id (the id after the last is the end of a
    text). Frequent ids have codes of their own; the others share the last code, and
    ``rest`` is the logarithm of an id's share in it."""

    codes: np.ndarray
    rest: np.ndarray
    counts: np.ndarray

    @property
    def end(self) -> int:
        return int(self.codes[-1])


def make_vocabulary(counts: np.ndarray, opens_word: np.ndarray) -> Vocabulary:
    """Codes by count, ids that open a word before those that go on with one."""
    often = counts.astype(np.float64).copy()
    often[-1] = np.inf  # the end of a text always has a code
    top = np.argsort(-often, kind="stable")[: CODES - 1]
    top = top[np.lexsort((-often[top], ~opens_word[top]))]
    codes = np.full(len(counts), CODES - 1, dtype=np.int32)
    codes[top] = np.arange(len(top))
    others = codes == CODES - 1
    rest = np.where(others, np.log((counts + 1.0) / max((counts[others] + 1.0).sum(), 1.0)), 0.0)
    return Vocabulary(codes, rest, np.bincount(codes, weights=counts, minlength=CODES))


def encode(words: Words, tokenizer: BytePairTokenizer, vocabulary: Vocabulary) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Codes of all texts, each closed by the end, where each text begins, and the
    logarithms that its ids without a code of their own add."""
    ids = subwords(words.texts, tokenizer)
    lengths, flat = ids.value_lengths().to_numpy(), ids.flatten().to_numpy()
    begin = spans.prefix(lengths)
    rest = np.diff(np.concatenate([[0.0], np.cumsum(vocabulary.rest[flat])])[begin])
    rest = np.diff(np.concatenate([[0.0], np.cumsum(rest[words.codes])])[words.of_text])
    flat, lengths = np.append(flat, len(vocabulary.codes) - 1), np.append(lengths, 1)  # the end is one more word
    sequence = np.insert(words.codes, words.of_text[1:], len(lengths) - 1)
    each = lengths[sequence]
    codes = vocabulary.codes[flat][spans.ragged(begin[sequence], each)]
    return codes, spans.prefix(each)[words.of_text + np.arange(len(words.of_text))], rest


def _subword_counts(counts: DataFrame, tokenizer: BytePairTokenizer) -> np.ndarray:
    """How often each subword id occurs, given the counts of all words."""

    def work(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(tokenizer.size)
        for batch in batches:
            ids = subwords(batch["word"], tokenizer)
            times = np.repeat(batch["n"].to_numpy(), ids.value_lengths().to_numpy())
            total += np.bincount(ids.flatten().to_numpy(), weights=times, minlength=tokenizer.size)
        found = np.flatnonzero(total)
        yield pa.record_batch({"id": pa.array(found.astype(np.int32)), "n": pa.array(total[found])})

    total = np.zeros(tokenizer.size + 1)
    for i, n in counts.mapInArrow(work, "id int, n double").groupBy("id").agg(F.sum("n")).collect():
        total[i] = n
    return total


def _lessons(texts: DataFrame, tokenizer: BytePairTokenizer, vocabulary: Vocabulary, passes: int) -> DataFrame:
    """Windows of codes to train on: all of every text, ``passes`` times."""

    def work(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in spans.slices(batch.column(0)):
                codes, edges, _ = encode(read_words(part), tokenizer, vocabulary)
                some = attention_model.windows(codes, edges, vocabulary.end).astype(np.int16)
                rows = pa.record_batch({"codes": pa.array([row.tobytes() for row in some], type=pa.binary())})
                yield from [rows] * passes

    return texts.select("text").mapInArrow(work, "codes binary")


def _train_round(lessons: DataFrame, weights: dict[str, np.ndarray], rate: float) -> dict[str, np.ndarray]:
    """Each worker trains on its windows; the result is the mean of their weights,
    each counted by its windows."""
    names = list(weights)

    def work(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by([("place", "ascending"), ("codes", "ascending")])
        some = np.stack([np.frombuffer(row, dtype=np.int16) for row in rows["codes"].to_pylist()]).astype(np.int32)
        trained = attention_model.train(weights, some, rate)
        parts = np.array_split(np.concatenate([trained[name].ravel() for name in names]), WEIGHT_PARTS)
        return pa.table({"part": pa.array(range(WEIGHT_PARTS), type=pa.int32()), "windows": pa.array([len(some)] * WEIGHT_PARTS), "weights": pa.array([p.tobytes() for p in parts], type=pa.binary())})

    def mean(rows: pa.Table) -> pa.Table:
        count = rows["windows"].to_numpy()
        total = sum(n * np.frombuffer(part.as_py(), dtype=np.float32).astype(np.float64) for n, part in zip(count, rows["weights"]))
        return pa.table({"part": rows["part"][:1], "weights": pa.array([(total / count.sum()).astype(np.float32).tobytes()], type=pa.binary())})

    trained = lessons.groupBy("worker").applyInArrow(work, "part int, windows long, weights binary")
    found = trained.groupBy("part").applyInArrow(mean, "part int, weights binary").toArrow().sort_by("part")
    if not len(found):
        return weights
    flat = np.frombuffer(b"".join(found["weights"].to_pylist()), dtype=np.float32)
    ends = spans.prefix(np.array([weights[name].size for name in names]))
    return {name: flat[a:z].reshape(weights[name].shape) for name, a, z in zip(names, ends[:-1], ends[1:], strict=True)}


def train(texts: DataFrame, tokenizer: BytePairTokenizer, vocabulary: Vocabulary, least: int = LEAST_LESSONS) -> attention_model.Scorer:
    """Train the network on texts without nulls (column ``text``)."""
    weights = attention_model.start(vocabulary.counts)
    tokens = max(vocabulary.counts.sum(), 1.0)
    passes = min(MOST_PASSES, max(1, math.ceil(least / tokens)))
    workers = max(1, round(passes * tokens / WORKER_TOKENS))
    place = F.pmod(F.col("place"), F.lit(1 << 20)) / float(1 << 20)
    turn, upto = F.lit(len(ROUNDS) - 1), 1.0
    for k in range(len(ROUNDS) - 1, 0, -1):
        upto -= ROUNDS[k][0]
        turn = F.when(place < upto, k - 1).otherwise(turn)
    path = fresh_work_path(texts.sparkSession, "lessons")
    (
        _lessons(texts, tokenizer, vocabulary, passes).withColumn("place", F.xxhash64("codes"))
        .withColumn("worker", F.pmod(F.xxhash64("place"), F.lit(workers)).cast("int")).withColumn("turn", turn).write.parquet(path)
    )
    lessons = texts.sparkSession.read.parquet(path)
    for k, (_, rate) in enumerate(ROUNDS):
        weights = _train_round(lessons.where(F.col("turn") == k).drop("turn"), weights, rate)
    return attention_model.Scorer(weights)


def _scoring(scorer: attention_model.Scorer, tokenizer: BytePairTokenizer, vocabulary: Vocabulary, frequent: pa.Table) -> Callable[[str], Column]:
    """A column function: text to its number of words, the score, the summed
    logarithms of its frequent words' counts, and its other words."""
    data, ends = spans.text_bytes(frequent["word"].combine_chunks())
    hashes = spans.span_hashes(data, ends[:-1], ends[1:])
    order = np.argsort(hashes)
    hashes, logs = hashes[order], np.log10(frequent["n"].to_numpy()[order] + 1.0)

    def work(texts: pa.Array) -> pa.Array:
        words = read_words(texts)
        codes, edges, rest = encode(words, tokenizer, vocabulary)
        score = (scorer.text_scores(codes, edges, vocabulary.end) + rest) / np.log(10)
        at = np.minimum(np.searchsorted(hashes, words.hashes), max(len(hashes) - 1, 0))
        known = hashes[at] == words.hashes if len(hashes) else np.zeros(len(at), dtype=bool)
        per_text = lambda values: np.diff(np.concatenate([[0], np.cumsum(values[words.codes])])[words.of_text])
        found = np.where(known, logs[at], 0.0) if len(hashes) else np.zeros(len(at))
        other = np.flatnonzero(~known[words.codes])
        others = pa.ListArray.from_arrays(pa.array(np.searchsorted(other, words.of_text).astype(np.int32)), words.texts.take(pa.array(words.codes[other])))
        columns = {"words": pa.array(np.diff(words.of_text)), "known": pa.array(per_text(known.astype(np.int64))), "logs": pa.array(per_text(found)), "score": pa.array(score), "others": others}
        return pa.StructArray.from_arrays(list(columns.values()), names=list(columns))

    kind = pa.struct([("words", pa.int64()), ("known", pa.int64()), ("logs", pa.float64()), ("score", pa.float64()), ("others", pa.list_(pa.string()))])
    return F.arrow_udf(lambda text: spans.by_slices(text, work, kind), "struct<words: long, known: long, logs: double, score: double, others: array<string>>")


def frequent_words(counts: DataFrame) -> pa.Table:
    """All words that occur at least 2^k times, for the smallest k that gives no
    more than ``TABLE_WORDS`` words."""
    sizes = counts.agg(*(F.count_if(F.col("n") >= 1 << k).alias(str(k)) for k in range(63))).first()
    least = next(k for k in range(63) if sizes[k] <= TABLE_WORDS)
    return counts.where(F.col("n") >= 1 << least).toArrow()


def score_texts(docs: DataFrame, training: Column, tokenizer: BytePairTokenizer, text_col: str = "text", least_lessons: int = LEAST_LESSONS) -> DataFrame:
    """The table with its text replaced by scores, from what the rows for which
    ``training`` is true teach. Columns of these names are replaced:

    ``n_tokens``, words and the end of the text; ``n_known``, those that training
    texts hold; ``train_tokens``, their number in all training texts;
    ``base_score``, the text's log10 probability by counts of single words, 1 added
    to each; and ``score``, its log10 probability by the network.

    A null text counts as an empty one, which consists of its end. Repeated rows have a
    score each, alike to about six digits (sums in single precision depend on what is
    scored together), and train as often as they occur. Without training rows
    nothing is known and the base score is 0. An empty table gives no rows.
    """
    spark, made = docs.sparkSession, ("n_tokens", "n_known", "train_tokens", "base_score", "score")
    others = [c for c in docs.columns if c != text_col and c.lower() not in made]
    texts = docs.where(training).select(F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    path = fresh_work_path(spark, "word-counts")
    texts.mapInArrow(_count_words, "word string, n long").groupBy("word").agg(F.sum("n").alias("n")).write.parquet(path)
    counts = spark.read.parquet(path)
    ends = texts.count()
    total, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    total, distinct = total + ends, distinct + (ends > 0)

    ids = _subword_counts(counts, tokenizer)
    ids[-1] = ends
    opens_word = np.append(tokenizer.piece_bytes[np.minimum(tokenizer.piece_at[:-1], len(tokenizer.piece_bytes) - 1)] == 0x20, True)
    vocabulary = make_vocabulary(ids, opens_word)
    scorer = train(texts, tokenizer, vocabulary, least_lessons)

    own, row = spans.free_name("own", others), spans.free_name("row", others)
    path = fresh_work_path(spark, "scores")
    scoring = _scoring(scorer, tokenizer, vocabulary, frequent_words(counts))
    docs.select(*others, scoring(text_col).alias(own)).withColumn(row, F.monotonically_increasing_id()).write.parquet(path)
    scored = spark.read.parquet(path)

    looked_up = (
        scored.select(F.col(row).alias("row"), F.explode(F.col(own)["others"]).alias("word")).join(counts, "word")
        .groupBy("row").agg(F.count("*").alias("known"), F.sum(F.log10(F.col("n") + 1.0)).alias("logs"))
    )
    more = looked_up.select(F.col("row").alias(row), F.struct("known", "logs").alias(spans.free_name("more", [*others, own, row])))
    added = more.columns[1]
    also = lambda name: F.coalesce(F.col(added)[name], F.lit(0))
    n_tokens = F.col(own)["words"] + 1
    base = F.col(own)["logs"] + also("logs") + float(np.log10(ends + 1)) - n_tokens * float(np.log10(total + distinct + 1))
    return scored.join(more, row, "left").select(
        *others,
        n_tokens.alias("n_tokens"),
        (F.col(own)["known"] + also("known") + int(ends > 0)).alias("n_known"),
        F.lit(total).cast("bigint").alias("train_tokens"),
        base.alias("base_score"),
        F.col(own)["score"].alias("score"),
    )
