"""What each rule of a text policy rejects, and what it alone rejects.

A policy is a set of named conditions on measurements of a text. All are built-in
functions, so a policy is tuned by editing conditions and running the report again.
Words are what white space separates, lines what line feeds separate; lines without a
word don't count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Conditions under which a text fails, by rule, as SQL on the measurements below.
#: ``word_count`` is the one rule for texts without words.
DEFAULT_POLICY = {
    "word_count": "n_words < 50 or n_words > 100000",
    "word_length": "n_chars < 3 * n_words or n_chars > 10 * n_words",
    "symbols": "10 * n_symbols > n_words",
    "letters": "100 * n_lettered < 80 * n_words",
    "repeated_lines": "100 * n_repeated > 30 * n_lines",
}
FOR_EMPTY_TEXTS = "word_count"


def measurements(text: Column) -> dict[str, Column]:
    """Words, their code points, hashes and ellipses, words with a letter of any
    script, lines, and lines equal to an earlier one."""
    text = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: F.rlike(line, F.lit(r"(?U)\S")))
    return {
        "n_words": F.regexp_count(text, F.lit(r"(?U)\S++")),
        "n_chars": F.length(F.regexp_replace(text, r"(?U)\s++", "")),
        "n_symbols": F.regexp_count(text, F.lit(r"#|\.\.\.|…")),
        "n_lettered": F.regexp_count(text, F.lit(r"(?U)\p{L}\S*+")),
        "n_lines": F.size(lines),
        "n_repeated": F.size(lines) - F.size(F.array_distinct(lines)),
    }


def rejections(docs: DataFrame, policy: dict[str, str] | None = None, text_col: str = "text") -> DataFrame:
    """``doc_id``, ``rule``, ``only_this``: a row for each rule that a document fails,
    marked where no other rule rejects it.

    A null text, or one without words, fails ``word_count`` alone. Repeated rows are
    judged one by one.
    """
    policy = DEFAULT_POLICY if policy is None else policy
    measured = docs.select("doc_id", *[m.cast("bigint").alias(name) for name, m in measurements(F.col(text_col)).items()])
    fails = [F.when(F.expr(f"({fails}) and (n_words > 0 or {str(rule == FOR_EMPTY_TEXTS).lower()})"), F.lit(rule)) for rule, fails in policy.items()]
    failed = measured.select("doc_id", F.array_compact(F.array(*fails)).alias("rules"))
    return failed.select("doc_id", F.explode("rules").alias("rule"), (F.size("rules") == 1).alias("only_this"))


def ablation(rejected: DataFrame, policy: dict[str, str] | None = None) -> DataFrame:
    """``rule``, ``failed``, ``only_this``: a row for each rule of the policy with its
    rejections, and those that a policy without the rule would admit again."""
    counts = rejected.groupBy("rule").agg(F.count(F.lit(1)).alias("failed"), F.count_if("only_this").alias("only_this"))
    rules = rejected.sparkSession.createDataFrame([(rule,) for rule in (DEFAULT_POLICY if policy is None else policy)], "rule string")
    return rules.join(counts, "rule", "left").na.fill(0)
