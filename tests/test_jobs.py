"""File jobs: key<TAB>value folders round-trip, keep order and refuse to overwrite."""

import glob
import os

import pytest
from pyspark.sql import functions as F

from tessera.plans import jobs
from tessera.sources.text import scan_key_value


def _text_lines(folder):
    out = []
    for p in sorted(glob.glob(f"{folder}/part-*")):
        with open(p, encoding="utf-8") as fh:
            out.extend(fh.read().splitlines())
    return out


def _write(path, text):
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(text)


def test_word_count_job(spark, scratch):
    _write(f"{scratch}/in.txt", "b a\nA, c b\n\nzé Zé\n")
    jobs.run_word_count(spark, f"{scratch}/in.txt", f"{scratch}/out")
    lines = _text_lines(f"{scratch}/out")
    assert lines == ["a\t2", "b\t2", "c\t1", "zé\t2"]
    with pytest.raises(Exception):
        jobs.run_word_count(spark, f"{scratch}/in.txt", f"{scratch}/out")
    back = scan_key_value(spark, f"{scratch}/out").select("key", F.col("value").cast("long"))
    assert sorted(map(tuple, back.collect())) == [("a", 2), ("b", 2), ("c", 1), ("zé", 2)]


def test_smoke_and_histogram_jobs(spark, scratch):
    _write(f"{scratch}/in.txt", "um dois tres\nquatro\n")
    jobs.run_smoke_label(spark, f"{scratch}/in.txt", f"{scratch}/smoke")
    assert _text_lines(f"{scratch}/smoke") == ["Big Data eh legal\t10"]
    jobs.run_word_length_histogram(spark, f"{scratch}/in.txt", f"{scratch}/hist")
    assert _text_lines(f"{scratch}/hist") == ["2\t1", "4\t2", "6\t1"]


def test_fire_jobs_read_fixed_schema(spark, scratch):
    # Readings made up for this test.
    _write(f"{scratch}/fires.csv", "1,2,jan,mon,80,10,50,2,10,40,3.5,0,0\n"
           "3,4,feb,sun,81,11,51,3,20,41,1.5,0,2\n5,6,feb,wed,82,12,52,4,30.5,42,2,0,0\n")
    jobs.run_fire_mean_temperature(spark, f"{scratch}/fires.csv", f"{scratch}/mean")
    key, value = _text_lines(f"{scratch}/mean")[0].split("\t")
    assert key == "media" and float(value) == pytest.approx(60.5 / 3)
    jobs.run_fire_monthly_maxima(spark, f"{scratch}/fires.csv", f"{scratch}/max")
    assert _text_lines(f"{scratch}/max") == [
        "anual\ttemperatura=30.5, vento=3.5", "feb\ttemperatura=30.5, vento=2.0", "jan\ttemperatura=10.0, vento=3.5"]


def test_trade_count_and_value_jobs(spark, scratch):
    _write(f"{scratch}/t.csv", "Brazil;2016;020;a;Export;100;0;kg;10;grain\n"
           "Brazil;2016;030;c;Export;800;0;kg;40;grain\nChile;2015;010;d;Import;n/a;;items;;fruit\nChile;2015;010;d;Import;30;;items;;fruit\n")
    run = lambda job, name: (job(spark, f"{scratch}/t.csv", f"{scratch}/{name}"), _text_lines(f"{scratch}/{name}"))[1]
    assert run(jobs.run_trade_country_count, "country") == ["Brazil\t2"]
    assert run(jobs.run_trade_count_per_year, "years") == ["2015\t2", "2016\t2"]
    assert run(jobs.run_trade_mean_value_per_year, "means") == ["2015\t30.0", "2016\t450.0"]
    assert [line.split("\t")[1] for line in run(jobs.run_trade_max_value, "most")] == ["30.0", "800.0"]


def test_shard_merge_keeps_bad_lines_with_their_place(spark, scratch):
    os.makedirs(f"{scratch}/runs")
    _write(f"{scratch}/runs/part-r-00000", "um\t2\n\t7\ndois 3\n")
    jobs.run_shard_merge(spark, f"{scratch}/runs", f"{scratch}/merged", f"{scratch}/invalid")
    assert _text_lines(f"{scratch}/merged") == ["um\t2"]
    bad = sorted((r["line_no"], r["line"]) for r in spark.read.parquet(f"{scratch}/invalid").collect())
    assert bad == [(2, "\t7"), (3, "dois 3")]


def test_trade_jobs(spark, scratch):
    _write(f"{scratch}/t.csv", "Brazil;2016;020;a, b;Export;100;0;kg;10;grain\n"
           "Brazil;2016;030;c;Export;800;0;kg;40;grain\nChile;2015;010;d;Import;n/a;;kg;;fruit\n")
    jobs.run_trade_count_per_flow_year(spark, f"{scratch}/t.csv", f"{scratch}/fy")
    assert _text_lines(f"{scratch}/fy") == ["Export 2016\t2", "Import 2015\t1"]
    jobs.run_trade_top_commodity_per_flow(spark, f"{scratch}/t.csv", f"{scratch}/top")
    assert _text_lines(f"{scratch}/top") == ["Export\t40.0 030"]
    _, left_out = jobs.run_trade_mean_unit_price(spark, f"{scratch}/t.csv", f"{scratch}/mup")
    text = open(glob.glob(f"{scratch}/mup/part-*")[0], encoding="utf-8").read()
    assert text == "Key1: 2016\nkey2: grain\nKey3: kg\nResultado: \t15.0\n" and left_out == 0
    typed = jobs.run_trade_typed_load(spark, f"{scratch}/t.csv", f"{scratch}/typed", f"{scratch}/quar")
    assert typed.count() == 2
    assert spark.read.parquet(f"{scratch}/quar").first()["reason"] == "bad_trade_usd"
    assert sorted(spark.read.parquet(f"{scratch}/typed").columns)[-1] == "year"


def test_fasta_entropy_two_stages(spark, scratch):
    _write(f"{scratch}/s.fa", ">h one\nACGT\nacgt\n\n>h2\nAAAA\n")
    jobs.run_fasta_entropy(spark, f"{scratch}/s.fa", f"{scratch}/counts", f"{scratch}/bits")
    assert _text_lines(f"{scratch}/counts") == ["A\t6", "C\t2", "G\t2", "T\t2"]
    bits = {l.split("\t")[0]: float(l.split("\t")[1]) for l in _text_lines(f"{scratch}/bits")}
    assert bits["A"] == pytest.approx(0.5)


def test_shard_merge_job(spark, scratch):
    import os

    os.makedirs(f"{scratch}/runs/r1")
    _write(f"{scratch}/runs/r1/part-r-00000", "al\t2\n\t7\nbe\t3\r\n")
    _write(f"{scratch}/runs/r1/part-r-00001", "al\t5\nbad line\n")
    jobs.run_shard_merge(spark, f"{scratch}/runs/r1", f"{scratch}/merged", f"{scratch}/invalid")
    assert _text_lines(f"{scratch}/merged") == ["al\t7", "be\t3"]
    assert spark.read.parquet(f"{scratch}/invalid").count() == 2


def test_table_writers(spark, scratch):
    import datetime as dt

    lines = spark.createDataFrame(
        [(1, "f", 1, "b a"), (2, "f", 2, "a c"), (3, "g", 1, "c")],
        "line_id long, file_name string, line_no long, value string",
    )
    jobs.run_inverted_index(spark, lines, f"{scratch}/index")
    index = {r["word"]: list(r["line_ids"]) for r in spark.read.parquet(f"{scratch}/index").collect()}
    assert index == {"a": [1, 2], "b": [1], "c": [2, 3]}

    fasta = spark.createDataFrame(
        [(1, "x.fa", 1, ">id1 desc"), (2, "x.fa", 2, "ACGT\r"), (3, "x.fa", 3, "gg  ")],
        "line_id long, file_name string, line_no long, value string",
    )
    jobs.run_fasta_records_table(spark, fasta, f"{scratch}/records")
    rec = spark.read.parquet(f"{scratch}/records").first()
    assert (rec["seq_id"], rec["description"], rec["sequence"], rec["length"]) == ("id1", "desc", "ACGTgg", 6)

    t = dt.datetime(2017, 1, 1)
    schema = ("reading_id long, x int, y int, month string, day string, ffmc double, dmc double, dc double, "
              "isi double, temp double, rh int, wind double, rain double, area double, loaded_at timestamp")
    readings = spark.createDataFrame(
        [(1, 1, 2, "aug", "mon", 1.0, 1.0, 1.0, 1.0, 20.0, 40, 2.0, 0.0, 0.0, t),
         (2, 1, 2, "Aug", "mon", 1.0, 1.0, 1.0, 1.0, 20.0, 40, 2.0, 0.0, 0.0, t)], schema)
    jobs.run_fire_typed_load(spark, readings, f"{scratch}/valid", f"{scratch}/quarantine")
    assert [r["reading_id"] for r in spark.read.parquet(f"{scratch}/valid").collect()] == [1]
    q = spark.read.parquet(f"{scratch}/quarantine").collect()
    assert [(r["reading_id"], r["reason"]) for r in q] == [(2, "bad_month")]


def test_numbered_lines_across_splits(spark, scratch):
    import random

    from tessera.sources.text import scan_numbered_lines

    rng = random.Random(4)
    files = {}
    for name in ("a.fa", "b.fa"):
        # Made-up FASTA text, long enough to be read as several splits.
        rows = []
        for r in range(30):
            rows.append(f">rec{r} note")
            rows.extend("".join(rng.choice("ACGTN") for _ in range(70)) for _ in range(rng.randint(3, 40)))
        files[name] = rows
        _write(f"{scratch}/{name}", "\n".join(rows) + "\n")
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "8192")
    try:
        got = scan_numbered_lines(spark, scratch).collect()
        jobs.run_fasta_records_from_files(spark, scratch, f"{scratch}/records_out")
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    by_file = {}
    for r in got:
        by_file.setdefault(r["file_name"].rsplit("/", 1)[1], {})[r["line_no"]] = r["value"]
    for name, rows in files.items():
        assert by_file[name] == {i + 1: v for i, v in enumerate(rows)}
    records = spark.read.parquet(f"{scratch}/records_out")
    assert records.count() == 60
    first = records.where("record_no = 1").collect()
    for r in first:
        name = r["file_name"].rsplit("/", 1)[1]
        rows = files[name]
        nxt = rows.index(">rec1 note")
        assert r["sequence"] == "".join(rows[1:nxt])
