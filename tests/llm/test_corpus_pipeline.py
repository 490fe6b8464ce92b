"""The stages of the corpus pipeline over documents made up for the test."""

import os
import random

import pytest

import corpus_pipeline
from tessera.llm import html_wrappers

COLUMNS = "doc_id long, text string, lang string, _measures string, kept string, id long, _label string"
pytestmark = pytest.mark.skipif(not os.environ.get("TOKENIZER_DIR"), reason="TOKENIZER_DIR is not set")


def sentence(draw, words):
    return " ".join(f"{draw.choice(words)}{draw.randint(0, 400)}" for _ in range(60))


@pytest.fixture(scope="module")
def texts():
    """Good texts, with a repeated and a nearly repeated one, bad ones, and odd rows."""
    draw = random.Random(8)
    good = [sentence(draw, ("river", "stone", "cloud")) for _ in range(80)]
    bad = ["$$ buy now! " * 20 for _ in range(40)]
    near = good[0].rsplit(" ", 1)[0] + " changed"
    return [*good, good[1], near, *bad, None, "", " \n"]


def tables(spark, folder, texts):
    rows = [(i, t, None, "own", None, i, "x") for i, t in enumerate(texts)]
    spark.createDataFrame(rows, COLUMNS).write.parquet(f"{folder}/documents.parquet")
    labels = [(i, int(i < 82), 0) for i in range(len(texts)) if i % 4]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return folder


def test_stages_keep_columns_and_drop_what_they_should(spark, scratch, texts):
    folder = tables(spark, scratch, texts)
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder)
        assert docs.schema.simpleString() == spark.read.parquet(f"{folder}/documents.parquet").schema.simpleString()
    left = docs.collect()
    assert sorted(r["doc_id"] for r in left) == list(range(80))
    assert {r["_measures"] for r in left} == {"own"}


def test_pipeline_packs_each_kept_document(spark, scratch, texts):
    packed = corpus_pipeline.run(spark, tables(spark, scratch, texts)).groupBy("doc_id").agg({"length": "sum", "doc_tokens": "max"}).collect()
    assert sorted(r["doc_id"] for r in packed) == list(range(80))
    assert all(r["sum(length)"] == r["max(doc_tokens)"] for r in packed)


def test_pipeline_of_an_empty_table(spark, scratch):
    assert corpus_pipeline.run(spark, tables(spark, scratch, [])).count() == 0


def test_repeated_rows_without_an_id_stay(spark, texts):
    rows = spark.createDataFrame([(None, texts[0])] * 2 + [(7, None)], "doc_id long, text string")
    assert corpus_pipeline.keep_distinct(spark, rows, "").count() == 3


def test_one_row_of_each_group_stays_where_ids_repeat(spark, texts):
    rows = [(1, texts[0]), (2, texts[0]), (2, texts[1]), (3, texts[2]), (3, texts[2])]
    left = corpus_pipeline.keep_distinct(spark, spark.createDataFrame(rows, "doc_id long, text string"), "").collect()
    assert sorted(map(tuple, left)) == sorted([rows[0], rows[2], rows[3]])


def test_page_columns_with_names_in_use(spark):
    pages = spark.createDataFrame([("http://a.org", "<p>One</p>", "own", 5)], "url string, html string, _host string, _wrapper int")
    assert [tuple(r) for r in html_wrappers.extract_main_text(pages).collect()] == [("http://a.org", "own", 5, "One")]
