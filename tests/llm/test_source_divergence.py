"""Distances between sources against a plain count. All texts are made up."""

import random
import re
from collections import Counter, defaultdict

from tessera.llm.source_divergence import divergence

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
UPPER = {c: c + 32 for c in range(65, 91)}


def by_hand(rows, least, top=50):
    counts, docs, groups = defaultdict(Counter), defaultdict(Counter), defaultdict(set)
    for text, lang, source in ((t or "", la or "", s or "") for t, la, s in rows):
        terms = [t.translate(UPPER) for t in TERM.findall(text)]
        counts[lang, source].update(terms)
        docs[lang].update(set(terms))
        groups[lang].add(source)
    found = {}
    for lang, sources in groups.items():
        kept = {t for t, n in docs[lang].items() if n >= least}
        of = {s: {t: counts[lang, s][t] for t in kept} for s in sources}
        shares = lambda c: {t: 1 + 1000000000 * (c[t] + 5) // (sum(c.values()) + 5 * len(kept)) for t in kept}
        whole = shares({t: sum(of[s][t] for s in sources) for t in kept})
        p = {s: shares(of[s]) for s in sources}
        for s in sources:
            parts = {
                "pair": {o: sum(abs(p[s][t] - p[o][t]) for t in kept) for o in sources - {s}},
                "term": {t: p[s][t] - whole[t] for t in kept if of[s][t] and p[s][t] > whole[t]},
            }
            for part, values in parts.items():
                order = sorted(values.items(), key=lambda v: (-v[1], v[0].encode()))
                for rank, (item, value) in enumerate(order[: top if part == "term" else None], 1):
                    found[lang, s, part, item] = (value, rank)
    return found


def made_rows(count, seed=3):
    draw = random.Random(seed)
    words = ["the", "The", "été", "ÉTÉ", "漢字", "x1y", "don't", "_a_", "zug", "\x00b", "😀", *(f"{a}{b}" for a in "pqrst" for b in "aeiou")]
    rows = []
    for _ in range(count):
        source = draw.choice(["a", "b", "c", None, ""])
        text = " ".join(draw.choice(words[: 8 + 7 * len(source or "")] + words[-5:]) for _ in range(draw.randint(0, 30)))
        rows.append((text, draw.choice(["en", "en", "de", None]), source))
    copies = [(rows[0][0] or "copied text", "en", draw.choice("abc")) for _ in range(40)]
    return [*rows, *copies, (None, "en", "only null"), ("rare", "fr", "a"), ("rare too", "fr", "b"), ("alone", "it", "a"), ("w" * 5000, "en", "a")]


def test_divergence_equals_a_plain_count(spark, monkeypatch):
    rows = made_rows(300)
    docs = spark.createDataFrame([(*r, i) for i, r in enumerate(rows)], "text string, lang string, source string, value long").repartition(5)
    for entries in (200_000, 20):
        monkeypatch.setattr("tessera.llm.source_divergence.BLOCK_ENTRIES", entries)
        got = divergence(docs, least_docs=10, top_terms=7).collect()
        assert {(r.lang, r.source, r.part, r["item"]): (r.value, r.rank) for r in got} == by_hand(rows, 10, 7)
        assert len(got) == len(by_hand(rows, 10, 7))


def test_empty_table_gives_no_rows(spark):
    assert divergence(spark.createDataFrame([], "text string, lang string, source string")).count() == 0
