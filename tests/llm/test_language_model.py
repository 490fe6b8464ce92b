"""Language-model scores against plain counts. All texts are made up."""

import math
import os
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tessera.llm import attention_model as am
from tessera.llm import language_model as lm
from tessera.llm.bpe import BytePairTokenizer

FOLDER = os.environ.get("TOKENIZER_DIR")
needs_vocabulary = pytest.mark.skipif(not FOLDER, reason="TOKENIZER_DIR is not set")
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def trained(seed=4, windows=400):
    draw = np.random.default_rng(seed)
    # a code is often followed by the next one
    codes = np.where(draw.random(windows * am.STEP) < 0.7, np.arange(windows * am.STEP) % 90, draw.integers(0, 90, windows * am.STEP)).astype(np.int32)
    some = am.windows(codes, np.array([0, len(codes)]), 99)
    return am.train(am.start(np.bincount(codes, minlength=am.CODES)), np.tile(some, (20, 1)), 0.01), codes


def test_every_code_is_scored_in_one_window():
    lengths = np.array([0, 1, am.STEP, am.STEP + 1, 100])
    edges = np.concatenate([[0], np.cumsum(lengths)])
    codes = np.arange(edges[-1], dtype=np.int32)
    some = am.windows(codes, edges, 4000)
    targets = some[:, am.WINDOW - am.STEP + 1 :].ravel()
    assert targets[targets != am.NOTHING].tolist() == codes.tolist()
    last = some[-1]
    inside = last[last != am.NOTHING]
    assert (np.diff(inside) == 1).all() and inside[-1] == codes[-1]


def test_probabilities_of_all_codes_sum_to_one_and_training_helps():
    weights, codes = trained()
    edges = np.array([0, 5])
    scorer = am.Scorer(weights)
    every = np.tile(codes[:5], (am.CODES, 1))
    every[:, 4] = np.arange(am.CODES)
    scores = scorer.text_scores(every.ravel(), np.arange(am.CODES + 1) * 5, 99)
    before = scorer.text_scores(codes[:4], np.array([0, 4]), 99)[0]
    assert math.isclose(np.exp(scores - before).sum(), 1, rel_tol=1e-3)
    untrained = am.Scorer(am.start(np.bincount(codes, minlength=am.CODES)))
    whole = np.array([0, len(codes)])
    assert scorer.text_scores(codes, whole, 99)[0] > 0.7 * untrained.text_scores(codes, whole, 99)[0]
    assert scorer.text_scores(codes[:5], edges, 99)[0] == pytest.approx(scores[codes[4]], rel=1e-4)


def test_training_follows_adam_and_leaves_the_given_weights():
    codes = np.random.default_rng(2).integers(0, 300, 3 * am.BATCH * am.STEP).astype(np.int32)
    some = am.windows(codes, np.array([0, len(codes)]), 999)
    given = am.start(np.bincount(codes, minlength=am.CODES))
    kept = {name: value.copy() for name, value in given.items()}
    found = am.train(given, some, 0.01)
    w, mean, square = dict(kept), dict.fromkeys(kept, 0.0), dict.fromkeys(kept, 0.0)
    for step in (1, 2, 3):
        slopes = am.gradients(w, some[(step - 1) * am.BATCH : step * am.BATCH])
        for name, g in slopes.items():
            mean[name] = 0.9 * mean[name] + 0.1 * g
            square[name] = 0.99 * square[name] + 0.01 * g * g
            w[name] = (w[name] - 0.01 * step / 20 * (mean[name] / (1 - 0.9**step)) / (np.sqrt(square[name] / (1 - 0.99**step)) + 1e-8)).astype(np.float32)
    for name, value in kept.items():
        assert np.array_equal(given[name], value)
        assert not np.array_equal(found[name], value)
        assert np.abs(found[name] - w[name]).mean() < 1e-5


def by_hand(rows):
    """Known words and base score of each text, from texts and whether they train."""
    split = lambda t: [w.translate({c: c + 32 for c in range(65, 91)}) for w in WORD.findall(t or "")] + [None]
    counts = Counter(w for text, training in rows if training for w in split(text))
    total, distinct = sum(counts.values()), len(counts)
    return [
        (len(split(t)), sum(counts[w] > 0 for w in split(t)), total, sum(math.log10((counts[w] + 1) / (total + distinct + 1)) for w in split(t)))
        for t, _ in rows
    ]


@needs_vocabulary
def test_scores_equal_plain_counts(spark, monkeypatch):
    draw = random.Random(8)
    words = ["the", "The", "über", "漢字", "x", "<|endoftext|>", "don't", " ", "a ", *(f"w{k}" for k in range(60))]
    texts = [" \n".join(draw.choice(words[: 10 + 10 * (i % 6)]) for _ in range(draw.randint(0, 60))) for i in range(80)]
    texts += [None, "", " \t", "only held out", "long" * 3000, texts[0], texts[0]]
    rows = [(t, i % 5 != 3) for i, t in enumerate(texts)]
    docs = spark.createDataFrame([(i, t, training, 1.5) for i, (t, training) in enumerate(rows)], "row int, text string, own boolean, words double").repartition(3)
    tokenizer = BytePairTokenizer(f"{FOLDER}/byte_bpe_50k.json")
    for most in (1 << 20, 10):
        monkeypatch.setattr(lm, "TABLE_WORDS", most)
        found = sorted(lm.score_texts(docs, F.col("own"), tokenizer, least_lessons=2000).collect(), key=lambda r: r.row)
        assert [(r.n_tokens, r.n_known, r.train_tokens) for r in found] == [w[:3] for w in by_hand(rows)]
        assert [r.base_score for r in found] == pytest.approx([w[3] for w in by_hand(rows)])
        assert all(-1e6 < r.score < 0 for r in found) and found[0].score == pytest.approx(found[-1].score, rel=1e-5)
    assert found[0].words == 1.5


@needs_vocabulary
def test_the_network_trains_on_every_text(spark, monkeypatch):
    tokenizer = BytePairTokenizer(f"{FOLDER}/byte_bpe_50k.json")
    texts = [f"text number {k} " + "and so on " * (k % 30) for k in range(200)]
    vocabulary = lm.make_vocabulary(np.ones(tokenizer.size + 1), np.ones(tokenizer.size + 1, dtype=bool))
    codes, edges, _ = lm.encode(lm.read_words(pa.array(texts)), tokenizer, vocabulary)
    seen = []
    monkeypatch.setattr(lm, "_train_round", lambda lessons, weights, rate: seen.extend(bytes(r.codes) for r in lessons.collect()) or weights)
    lm.train(spark.createDataFrame([(t,) for t in texts], "text string").repartition(3), tokenizer, vocabulary, least=1)
    assert sorted(seen) == sorted(row.tobytes() for row in am.windows(codes, edges, vocabulary.end).astype(np.int16))


@needs_vocabulary
def test_tables_without_training_rows(spark):
    tokenizer = BytePairTokenizer(f"{FOLDER}/byte_bpe_50k.json")
    docs = spark.createDataFrame([(1, "some words"), (2, None)], "doc_id long, text string")
    found = sorted(lm.score_texts(docs, F.lit(False), tokenizer).collect())
    assert [(r.n_tokens, r.n_known, r.train_tokens, r.base_score) for r in found] == [(3, 0, 0, 0.0), (1, 0, 0, 0.0)]
    assert lm.score_texts(docs.limit(0), F.lit(True), tokenizer).count() == 0
