"""The text operators over a folder of tables, one function per query."""

from __future__ import annotations

import os
import zlib

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import fresh_work_path
from ..sources.tables import read_table
from . import bpe, embedding_whitening, html_wrappers, language_model, near_duplicates, packing, policy_ablation, quality_model, quality_rules, sharding, source_divergence, token_counts

#: Least score of a document that counts as good.
LEAST_SCORE = 0.3


def byte_pair_tokenizer(folder: str | None = None) -> bpe.BytePairTokenizer:
    """The byte-level tokenizer of a folder of vocabularies (TOKENIZER_DIR)."""
    return bpe.BytePairTokenizer(os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def encode_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Encode every document, decode the ids again, and give digests of both."""
    tokenizer = byte_pair_tokenizer()
    encoded = read_table(spark, tables, "documents").select("doc_id", bpe.encoder(tokenizer)("text").alias("ids"))
    return encoded.select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2(bpe.decoder(tokenizer)("ids"), 256).alias("decoded_sha256"),
    )


def judge_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Measurements, failed rules and verdict of every document."""
    entries = quality_rules.ledger(read_table(spark, tables, "documents").select("doc_id", "text"))
    base = ~quality_rules.passes(F.col("failed"), "base")
    return entries.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        base.alias("base_failed"),
        (~base & quality_rules.passes(F.col("failed"))).alias("kept"),
        "failed",
    )


def shard_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Eight shards of near-equal bytes that keep equal texts together."""
    placed = sharding.shard_documents(read_table(spark, tables, "documents"))
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def pack_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Training sequences of 1024 tokens over all documents, one row per piece."""

    @F.arrow_udf("bigint")
    def checksum(ids: pa.Array) -> pa.Array:
        edges, flat = ids.offsets.to_numpy(), ids.values.to_numpy().astype("<u4")
        return pa.array([zlib.crc32(flat[a:z]) for a, z in zip(edges[:-1], edges[1:], strict=True)], type=pa.int64())

    pieces = packing.pack_documents(read_table(spark, tables, "documents"), byte_pair_tokenizer())
    return pieces.select("doc_id", "start", "length", checksum("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def near_duplicate_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Groups of documents that share four fifths of their word pairs."""
    return near_duplicates.near_duplicates(read_table(spark, tables, "documents"), width=2)


def page_texts(spark: SparkSession, tables: str) -> DataFrame:
    """Main text of every page."""
    return html_wrappers.extract_main_text(read_table(spark, tables, "pages")).withColumn("n_chars", F.length("text").cast("bigint"))


def score_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Quality score of every document; a fifth of the labels is held out."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    docs = read_table(spark, tables, "documents").select("doc_id", "text")
    model = quality_model.train(docs, read_table(spark, tables, "labels").where(~held_out))
    scored = docs.select("doc_id", held_out.alias("held_out"), quality_model.scorer(model)("text").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= LEAST_SCORE).cast("int"))


def count_document_tokens(spark: SparkSession, tables: str) -> DataFrame:
    """Number of unigram tokens of every document."""
    pieces = token_counts.read_pieces(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    return read_table(spark, tables, "documents").select("doc_id", token_counts.counter(pieces)("text").alias("n_tokens"))


def score_language(spark: SparkSession, tables: str) -> DataFrame:
    """Log probability of every document by a model of the corpus and by single
    words; a seventh of the documents is held out from training."""
    docs = read_table(spark, tables, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    return language_model.score_texts(docs.select("doc_id", held_out.alias("held_out"), "text"), ~F.col("held_out"), byte_pair_tokenizer())


def whiten_embeddings(spark: SparkSession, tables: str) -> DataFrame:
    """The eight largest components of every embedding, uncorrelated and scaled.

    ``deviation`` is null where it exceeds 64 bits; the operator itself returns it whole."""
    white = embedding_whitening.whiten(read_table(spark, tables, "embeddings").select("vec_id", "embedding"))
    parts = F.posexplode(F.arrays_zip("whitened", "explained")).alias("at", "part")
    deviation = F.expr("try_cast(deviation as bigint)").alias("deviation")
    return white.select("vec_id", "n", deviation, "identity_error", parts).select(
        "vec_id", (F.col("at") + 1).alias("component"), "n", "deviation", "part.whitened", "part.explained", "identity_error"
    )


def audit_sources(spark: SparkSession, tables: str) -> DataFrame:
    """How far the sources of each language differ, and what sets each apart."""
    return source_divergence.divergence(read_table(spark, tables, "documents").select("text", "lang", "source"))


def ablate_policy(spark: SparkSession, tables: str) -> DataFrame:
    """Documents that each rule of the default policy rejects, and that it alone does.

    The rejections are written as a table of doc_id, rule and only_this, for reading
    what a rule would admit again; the report counts its rows."""
    path = fresh_work_path(spark, "policy-rejections")
    policy_ablation.rejections(read_table(spark, tables, "documents")).write.parquet(path)
    return policy_ablation.ablation(spark.read.parquet(path))
