"""Fold word-count runs into a stored totals table, once per run.

The totals table is kept as numbered versions under one folder, next to a log
of applied runs. Applying a run reads the current version, merges the run's
per-word counts into it (a full outer join keyed by word), writes the next
version into a new attempt folder and then adds a log entry naming the run,
the version and the attempt; the log entry is the commit. A run already in
the log is skipped, and a crash before the log entry leaves only an
uncommitted attempt that readers ignore, so every run counts exactly once.
Nothing is ever overwritten or deleted.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.sources.fs import has_data, new_attempt_name

TOTALS = "word string, n bigint, runs bigint"


def _log_path(base: str) -> str:
    return f"{base}/_runs"


def _version_path(base: str, version: int, attempt: str) -> str:
    return f"{base}/version={version:08d}/attempt={attempt}"


def applied_runs(spark: SparkSession, base: str) -> DataFrame | None:
    """The log of applied runs (``run``, ``version``, ``attempt``), or None before the first."""
    log = _log_path(base)
    if not has_data(spark, log):
        return None
    return spark.read.parquet(log).select("run", "version", "attempt")


def current_version(spark: SparkSession, base: str) -> tuple[int, str | None]:
    """(version, attempt) of the current totals; (0, None) before the first run."""
    log = applied_runs(spark, base)
    if log is None:
        return 0, None
    row = log.orderBy(F.col("version").desc(), F.col("attempt")).select("version", "attempt").first()
    return int(row["version"]), row["attempt"]


def read_totals(spark: SparkSession, base: str) -> DataFrame:
    """The current totals: ``word``, ``n``, ``runs``."""
    v, attempt = current_version(spark, base)
    if v == 0:
        return spark.createDataFrame([], TOTALS)
    return spark.read.parquet(_version_path(base, v, attempt)).select("word", "n", "runs")


def apply_run(spark: SparkSession, base: str, run: str, counts: DataFrame) -> bool:
    """Merge one run's per-word ``counts`` (``word``, ``n``) into the totals.

    Returns False when the run was applied before (nothing changes).
    """
    return apply_runs(spark, base, [(run, counts)]) == [run]


def apply_runs(spark: SparkSession, base: str, runs: Iterable[tuple[str, DataFrame]]) -> list[str]:
    """Merge runs (name and per-word counts) into the totals, one after the other, and
    return the names of those that were not applied before.

    The log grows by an entry per run, so it is read once, before the first.
    """
    log = applied_runs(spark, base)
    applied = set() if log is None else {row["run"] for row in log.select("run").collect()}
    v, attempt = current_version(spark, base)
    added = []
    for run, counts in runs:
        if run not in applied:
            attempt = _merge(spark, base, run, counts, v, attempt)
            v += 1
            applied.add(run)
            added.append(run)
    return added


def _merge(spark: SparkSession, base: str, run: str, counts: DataFrame, v: int, attempt: str | None) -> str:
    """Write version ``v + 1``, the current totals with one more run, and log it."""
    run_counts = counts.groupBy("word").agg(F.sum("n").alias("rn"))
    if v == 0:
        merged = run_counts.select("word", F.col("rn").alias("n"), F.lit(1).cast("bigint").alias("runs"))
    else:
        old = spark.read.schema(TOTALS).parquet(_version_path(base, v, attempt))
        merged = old.join(run_counts, "word", "full_outer").select(
            "word",
            (F.coalesce("n", F.lit(0)) + F.coalesce("rn", F.lit(0))).cast("bigint").alias("n"),
            (F.coalesce("runs", F.lit(0)) + F.when(F.col("rn").isNotNull(), 1).otherwise(0))
            .cast("bigint")
            .alias("runs"),
        )
    new_attempt = new_attempt_name()
    merged.write.parquet(_version_path(base, v + 1, new_attempt))
    entry = spark.createDataFrame([(run, v + 1, new_attempt)], "run string, version int, attempt string")
    entry.coalesce(1).write.parquet(f"{_log_path(base)}/entry={new_attempt}")
    return new_attempt
