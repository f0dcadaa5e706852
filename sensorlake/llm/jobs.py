"""The operators applied to a folder of tables, whole, with production parameters.

Every job takes the session and the folder that holds ``documents.parquet`` and the other
tables, and returns a DataFrame.  Long columns are given as SHA-256 digests where the
result is for comparing runs; the operators themselves return texts, ids and intervals.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake.context import new_run_dir
from sensorlake.llm import (
    class_model, exact_dedup, mixing, near_dedup, nearest, page_text, passages, phrases, sentencepieces,
    sharding, simhash, toxicity)
from sensorlake.llm.common import read_table

PIECE_MODEL = "piece_bpe_32k.model"
SHARDS = 40
TOXIC_FROM = 0.7


def piece_model() -> str:
    """The SentencePiece model in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], PIECE_MODEL)


def id_remainder(n: int) -> Column:
    """CRC-32 of doc_id as text, modulo ``n``; 0 for a null id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % n, F.lit(0))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents and the family of near-duplicates (similarity 0.85 or more) each belongs to."""
    return near_dedup.near_duplicates(read_table(spark, tables_dir, "documents")).select(
        "doc_id", "n_shingles", "component_id", "kept")


def encoded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Length and digests of every document's SentencePiece ids and of the text decoded from them."""
    coded = sentencepieces.encode_texts(read_table(spark, tables_dir, "documents"), piece_model())
    return coded.select(
        "doc_id", F.size("ids").cast("bigint").alias("n_tokens"), F.sha2("id_bytes", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))


def toxic_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document; a third of the ids is held out from training."""
    docs = read_table(spark, tables_dir, "documents")
    learnt = read_table(spark, tables_dir, "labels").where(id_remainder(3) != 1)
    scored = toxicity.score_texts(docs, toxicity.train(docs, learnt))
    return scored.select("doc_id", (id_remainder(3) == 1).alias("held_out"), "score",
                         (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"))


def sharded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's shard and place there; shards hold nearly the same number of bytes."""
    placed = sharding.shard_documents(read_table(spark, tables_dir, "documents"), SHARDS,
                                      new_run_dir(spark, "slot-map"))
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard",
                         F.col("slot").cast("bigint").alias("slot"), F.lit(None).cast("int").alias("grown_shard"),
                         "virtual_slot")


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without the 35-word passages that occur more than once."""
    return passages.remove_repeated_passages(read_table(spark, tables_dir, "documents"), window=35).select(
        "doc_id", "n_words", "n_removed", F.sha2(F.col("kept_text").cast("binary"), 256).alias("kept_sha256"))


def document_likelihoods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """log10 probability of every document; a seventh of the ids is held out from training."""
    scored = class_model.score_texts(read_table(spark, tables_dir, "documents"), id_remainder(7) != 2)
    return scored.select("doc_id", (~F.col("learnt")).alias("held_out"), "n_tokens", "n_known", "train_tokens",
                         "base_score", "score")


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document a mix of the sources by weight takes."""
    return mixing.choose_copies(read_table(spark, tables_dir, "documents")).select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def page_articles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every web page."""
    return page_text.extract_text(read_table(spark, tables_dir, "pages"))


def duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents and the one that stays of those with the same text, white space aside."""
    return exact_dedup.find_copies(read_table(spark, tables_dir, "documents")).select(
        "doc_id", "keep_id", "group_size", "kept", "text_sha256")


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth one."""
    vectors = read_table(spark, tables_dir, "embeddings")
    return nearest.nearest(vectors, vectors.where("vec_id % 50 = 0"), k=5)


def collocated_phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2,000 strongest phrases of two or three words in each language."""
    return phrases.collocations(read_table(spark, tables_dir, "documents"), longest=3, least=10, keep=2000)


def alike_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents, their SimHash fingerprints and the family of similar ones each belongs to."""
    found = simhash.near_duplicates(read_table(spark, tables_dir, "documents"), radius=2)
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
