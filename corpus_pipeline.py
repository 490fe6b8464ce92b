"""A training corpus from raw documents, in four stages.

Each stage takes the documents that the one before it kept: low quality by the
classifier goes first, then what fails the quality rules, then all but one of
each group of near duplicates; the rest is packed into training sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm import near_duplicates, packing, quality_model, quality_rules, spans
from tessera.llm.queries import LEAST_SCORE, byte_pair_tokenizer
from tessera.session import fresh_work_path, materialize
from tessera.sources.tables import read_table


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that a classifier fitted to the labels of the tables accepts."""
    model = quality_model.train(docs.select("doc_id", "text"), read_table(spark, sf_dir, "labels"))
    return docs.where(quality_model.scorer(model)("text") >= LEAST_SCORE)


def keep_well_formed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that fail no rule of the current policy."""
    return quality_rules.keep_passing(docs)


def keep_distinct(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One row of each group of documents that share four fifths of their five-word
    runs, the one with the smallest id. Rows are told apart by id and text, as an id
    may stand on different texts; a row without an id stays."""
    key = spans.free_name("_row", docs.columns)
    row = F.unhex(F.md5(F.to_json(F.struct("doc_id", "text"))))
    keyed = docs.withColumn(key, F.when(F.col("doc_id").isNotNull(), row))
    named = keyed.where(F.col(key).isNotNull()).groupBy(key).agg(F.min("doc_id").alias("doc_id"), F.count("*").alias("rows"))
    found = near_duplicates.near_duplicates(keyed, key).where(F.col(key).isNotNull()).select(key, "component_id").distinct()
    members = materialize(named.join(found, key))
    first = members.groupBy("component_id").agg(F.min(F.struct("doc_id", key)).alias("first")).select(F.col(f"first.{key}").alias(key))
    dropped = members.select(key).join(first, key, "left_anti")
    kept = keyed.join(dropped, key, "left_anti")
    repeated = members.where("rows > 1").select(key)
    if not repeated.isEmpty():
        kept = kept.join(repeated, key, "left_anti").unionByName(kept.join(repeated, key, "left_semi").dropDuplicates([key]))
    return kept.select(*docs.columns)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token sequences of the documents, one row per piece."""
    return packing.pack_documents(docs, byte_pair_tokenizer())


STAGES = [
    ("quality classifier", keep_good),
    ("quality rules", keep_well_formed),
    ("near duplicates", keep_distinct),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table; each result is written to the shared
    work folder and read again, so a lost executor never repeats a stage."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = fresh_work_path(spark, name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
