"""Streaming jobs: results after restarts equal the batch results."""

from tessera.operators import words
from tessera.streaming import upsert


def _split_into_files(df, folder, parts):
    """Write ``df`` as ``parts`` Parquet files in separate arrivals."""
    chunks = df.randomSplit([1.0] * parts, seed=5)
    for i, c in enumerate(chunks):
        c.coalesce(1).write.mode("overwrite").parquet(f"{folder}/arrival_{i:03d}")
    return chunks


def test_totals_count_files_that_lie_in_no_folder(spark, scratch):
    from tessera.plans import catalog

    rows = [("part-0", 1, "word\t2"), ("r/part-0", 1, "word\t3"), ("/part-0", 1, "word\t4")]  # made-up stored counts
    spark.createDataFrame(rows, "shard_file string, line_no long, line string").write.parquet(f"{scratch}/word_count_shards.parquet")
    assert [tuple(r) for r in catalog.word_totals_upsert(spark, scratch).collect()] == [("word", 9, 2)]


def test_upsert_applies_each_run_once(spark, scratch):
    base = f"{scratch}/totals"
    run_a = spark.createDataFrame([("x", 2), ("y", 3)], "word string, n long")
    run_b = spark.createDataFrame([("y", 4), ("z", 1)], "word string, n long")
    assert upsert.apply_run(spark, base, "a", run_a)
    assert upsert.apply_run(spark, base, "b", run_b)
    assert not upsert.apply_run(spark, base, "a", run_a)
    got = sorted(map(tuple, upsert.read_totals(spark, base).collect()))
    assert got == [("x", 2, 1), ("y", 7, 2), ("z", 1, 1)]
    other = f"{scratch}/other"
    upsert.apply_run(spark, other, "b", run_b)
    upsert.apply_run(spark, other, "a", run_a)
    assert sorted(map(tuple, upsert.read_totals(spark, other).collect())) == got


def test_the_log_of_runs_is_read_once_for_all_runs(spark, scratch, monkeypatch):
    reads, read = [], upsert.applied_runs
    monkeypatch.setattr(upsert, "applied_runs", lambda *args: reads.append(args) or read(*args))
    runs = [(f"run {k}", spark.createDataFrame([("x", k), ("y", 1)], "word string, n long")) for k in range(4)]
    assert upsert.apply_runs(spark, f"{scratch}/totals", runs[:1]) == ["run 0"]
    reads.clear()
    assert upsert.apply_runs(spark, f"{scratch}/totals", [*runs, runs[2]]) == ["run 1", "run 2", "run 3"]
    assert len(reads) <= 2
    assert sorted(map(tuple, upsert.read_totals(spark, f"{scratch}/totals").collect())) == [("x", 6, 4), ("y", 4, 4)]
