"""Corpus jobs over a folder of stored tables, each ``(spark, tables_dir) -> DataFrame``."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from signalyard.llm import (collocations, decontaminate, jaccard, license_scan, line_templates, packing, secret_scan,
                            simhash, suffix_dedup, token_counts, top_k, toxicity, whitening)
from signalyard.sources.tables import read_table

TOKEN_LIMIT = 4096
TOXIC_FROM = 0.3


def tokenizer_file(name: str) -> str:
    """The path of a tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document is kept apart to measure the toxicity model."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2


def similar_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five vectors most like each of one in fifty embeddings."""
    vectors = read_table(spark, tables_dir, "embeddings").select("vec_id", top_k.quantized("embedding").alias("terms"))
    return top_k.top_k(vectors.where(F.col("vec_id") % 50 == 0), vectors, 5)


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens of each document, and whether they exceed a training sequence."""
    with open(tokenizer_file("piece_bpe_32k.model"), "rb") as file:
        counts = token_counts.count_tokens(read_table(spark, tables_dir, "documents"), file.read())
    return counts.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Credentials in each document; a document's source is their owner, and each
    document counts as a repository of its own."""
    return secret_scan.scan_secrets(read_table(spark, tables_dir, "documents"))


def recurring_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents without the lines that recur across them."""
    return line_templates.drop_recurring_lines(read_table(spark, tables_dir, "documents")).select("doc_id", "text", "n_dropped")


def toxicity_scores(docs: DataFrame, labels: DataFrame, *, key: str = "doc_id") -> DataFrame:
    """``doc_id, score`` of ``docs`` by a model that saw no held-out label; ``doc_id`` holds
    the column ``key``."""
    seen = labels.where(~held_out()).select("doc_id", F.col("toxic").alias("label"))
    return toxicity.score(docs, toxicity.train(docs, seen), doc_id=key)


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's toxicity, learned from the labels that are not held out."""
    scores = toxicity_scores(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"))
    return scores.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"))


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licences that documents are or name."""
    return license_scan.scan_licenses(read_table(spark, tables_dir, "documents"), license_scan.known_licenses(spark))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents whose fingerprints differ in at most three bits."""
    return simhash.near_duplicates(read_table(spark, tables_dir, "documents"))


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents packed into training sequences of 4096 tokens."""
    with open(tokenizer_file("word_bpe_49k.json"), encoding="utf-8") as file:
        return packing.pack(read_table(spark, tables_dir, "documents"), file.read(), end_id=2, size=TOKEN_LIMIT)


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What stays of each document without passages that occur more than once."""
    return suffix_dedup.remove_repeats(read_table(spark, tables_dir, "documents"))


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of each document that belong to passages of the benchmark."""
    hits = decontaminate.benchmark_hits(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
    return hits.select("doc_id", "n_words", "n_hit", F.array_size("item_ids").cast("long").alias("n_items"),
                       F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"), decontaminate.contaminated().alias("contaminated"))


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each embedding's whitened shares in the eight components with the most variance."""
    rows = whitening.whiten(read_table(spark, tables_dir, "embeddings"), components=8)
    return rows.withColumn("deviation", F.col("deviation").cast("long"))


def strongest_phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2000 phrases of each language whose words belong together most."""
    return collocations.collocations(read_table(spark, tables_dir, "documents"), least=30, most=2000)


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share four fifths of their five-word shingles."""
    return jaccard.similar_documents(read_table(spark, tables_dir, "documents"), width=5)
