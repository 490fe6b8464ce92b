"""Rejections by rule against plain Python. All texts are made up."""

from tessera.llm.policy_ablation import DEFAULT_POLICY, ablation, rejections

GOOD = "plain words that tell of nothing at all " * 8


def by_hand(text):
    words = (text or "").split()
    if not words:
        return {"word_count"}
    lines = [line for line in text.split("\n") if line.strip()]
    symbols = text.replace("...", "#").replace("…", "#").count("#")
    fails = {
        "word_count": not 50 <= len(words) <= 100_000,
        "word_length": not 3 <= sum(map(len, words)) / len(words) <= 10,
        "symbols": symbols / len(words) > 0.1,
        "letters": sum(any(c.isalpha() for c in w) for w in words) / len(words) < 0.8,
        "repeated_lines": 1 - len(set(lines)) / len(lines) > 0.3,
    }
    return {rule for rule, failed in fails.items() if failed}


def test_rejections_equal_plain_python(spark):
    texts = [
        None, "", " \n\t", GOOD, "too short", "a b " * 40, "слово и дело " * 30, GOOD + "#" * 7, GOOD + "....... … # " * 3, "12 345 word " * 30,
        "one line of some words\n" * 20, "one line of some words\n \n\n" * 2 + GOOD, "x" * 300_000, "no break spaces " * 30, "word " * 100_001, "1" * 5000 + " " + GOOD,
        "same\n" * 3 + "\n".join(f"line number {i} of words" for i in range(7)) + " and so on" * 9, "😀 " * 60, GOOD,
    ]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, rule string")
    found = rejections(docs)
    rows = found.collect()
    expected = {i: by_hand(t) for i, t in enumerate(texts)}
    assert {(r.doc_id, r.rule) for r in rows} == {(i, rule) for i, rules in expected.items() for rule in rules}
    assert all(r.only_this == (len(expected[r.doc_id]) == 1) for r in rows)
    report = {r.rule: (r.failed, r.only_this) for r in ablation(found).collect()}
    assert report == {
        rule: (sum(rule in e for e in expected.values()), sum(e == {rule} for e in expected.values())) for rule in DEFAULT_POLICY
    }


def test_every_rule_has_a_row_and_a_policy_can_be_changed(spark):
    docs = spark.createDataFrame([(1, "one two")], "doc_id long, text string")
    assert {tuple(r) for r in ablation(rejections(docs.where("false"))).collect()} == {(rule, 0, 0) for rule in DEFAULT_POLICY}
    policy = {"long": "n_words > 1", "symbols": DEFAULT_POLICY["symbols"]}
    assert {tuple(r) for r in ablation(rejections(docs, policy), policy).collect()} == {("long", 1, 1), ("symbols", 0, 0)}
