"""A training corpus from raw documents: toxic documents go, recurring lines are taken
out, one document of each group of near duplicates stays, documents with benchmark
passages go, and the rest is packed into training sequences."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signalyard.llm import decontaminate, jobs, line_templates, packing, simhash
from signalyard.llm.common import document_key, staged
from signalyard.sources.tables import read_table


KEY = "__document_key"


def _keyed(docs: DataFrame) -> DataFrame:
    """``docs`` with a key by which verdicts find their rows, also where ids are null or
    repeated."""
    return docs.withColumn(KEY, document_key())


def _kept(keyed: DataFrame, verdicts: DataFrame) -> DataFrame:
    """The rows of ``keyed`` whose key is a ``doc_id`` of ``verdicts``."""
    return keyed.join(verdicts.select(F.col("doc_id").alias(KEY)).distinct(), KEY, "left_semi")


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the toxicity model does not reject; all of them if none is labelled, so
    that there is nothing to learn from."""
    keyed, labels = _keyed(docs), read_table(spark, tables_dir, "labels")
    if docs.join(labels, "doc_id", "left_semi").isEmpty():
        return docs
    scores = jobs.toxicity_scores(keyed, labels, key=KEY)
    return _kept(keyed, scores.where(F.col("score") < jobs.TOXIC_FROM)).select(*docs.columns)


def drop_recurring_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents without the lines that recur across them, but for those of which
    nothing else is left."""
    kept = line_templates.drop_recurring_lines(docs).where((F.col("n_dropped") == 0) | F.col("text").rlike(r"\S"))
    if "n_chars" in docs.columns:
        kept = kept.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return kept.select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One row of each group of near duplicates: that with the smallest id, a null id last."""
    keyed = _keyed(docs)
    order = F.struct(F.col("doc_id").isNull().alias("unnamed"), F.col("doc_id").alias("id"), F.col(KEY).alias("key"))
    groups = simhash.near_duplicates(keyed.withColumn("doc_id", order))
    first = groups.where("doc_id.key = component_id.key").select("doc_id.key").toDF("doc_id")
    return _kept(keyed, first).dropDuplicates([KEY]).select(*docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without much benchmark text."""
    keyed = _keyed(docs)
    hits = decontaminate.benchmark_hits(keyed, read_table(spark, tables_dir, "benchmark"), doc_id=KEY)
    return _kept(keyed, hits.where(~decontaminate.contaminated())).select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents' pieces with their place in training sequences and their token ids."""
    with open(jobs.tokenizer_file("word_bpe_49k.json"), encoding="utf-8") as file:
        return packing.pack(docs, file.read(), end_id=2, size=jobs.TOKEN_LIMIT, with_ids=True)


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_recurring_lines),
    ("near-duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the documents; each stage's result is written before the next."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
