"""Prepare a document table for training, from raw texts to packed batches.

``run(spark, data_dir)`` applies the stages to ``<data_dir>/documents.parquet``. Every stage is
stored in the shared checkpoint folder before the next one reads it, so a lost machine never costs
more than one stage. All stages but the last return the columns of the documents table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caremart.llm import jaccard_join, language_id, length_buckets, secret_scan, source_mix
from caremart.llm.scratch import stored


def known_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents whose text is in no language: empty ones and those without a letter.

    Without any labelled text no language can be learned, and every text with a letter is kept.
    """
    trees = language_id.train(docs)
    if trees is None:
        return language_id.with_letters(docs)
    rows = language_id.identify(docs.select(F.struct("*").alias("doc")), trees, F.col("doc.text"))
    return rows.where(F.col("lang_pred") != language_id.UNKNOWN).select("doc.*")


def one_of_each(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of every group of near duplicates, and of repeated rows."""
    name = F.xxhash64("doc_id", "text")
    groups = jaccard_join.similar_documents(docs.select(name.alias("doc_id"), "text"))
    kept = groups.where("doc_id = component_id").select(F.col("doc_id").alias("kept")).distinct()
    rows = docs.select(F.struct("*").alias("doc"), name.alias("name"))
    return rows.join(kept, F.col("name") == F.col("kept"), "left_semi").dropDuplicates(["name"]).select("doc.*")


def without_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace every secret by a placeholder; ``n_chars`` follows the new text."""
    found = secret_scan.scan(docs).where(F.size("spans") > 0)
    spans = found.select(F.col("doc_id").alias("id"), "text_hash", "spans").dropDuplicates(["id", "text_hash"])
    rows = docs.select(F.struct("*").alias("doc"))
    joined = rows.join(spans, F.col("doc.doc_id").eqNullSafe(F.col("id"))
                       & (F.xxhash64("doc.text") == F.col("text_hash")), "left")
    text = F.when(F.col("spans").isNull(), F.col("doc.text")).otherwise(secret_scan.mask(F.col("doc.text"), F.col("spans")))
    changed = {"text": text, "n_chars": F.when(F.col("spans").isNull(), F.col("doc.n_chars")).otherwise(F.length(text))}
    return joined.select(*[changed.get(c, F.col(f"doc.`{c}`")).cast(docs.schema[c].dataType).alias(c) for c in docs.columns])


def mixed_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or leave out documents so that every source meets its target weight."""
    return source_mix.mix_documents(docs)


def packed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Assign every training sequence to a length bucket, a batch and a row in it."""
    return length_buckets.pack(docs)


STAGES = [
    ("language", known_language),
    ("near_duplicates", one_of_each),
    ("secrets", without_secrets),
    ("source_mix", mixed_sources),
    ("packing", packed),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Packed batches of the prepared corpus."""
    docs = spark.read.parquet(f"{data_dir.rstrip('/')}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name)
    return docs
