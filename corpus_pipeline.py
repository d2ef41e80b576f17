"""Cleans and tokenizes a document table for language-model training.

``STAGES`` lists the steps in order. Each takes (spark, docs, data_dir) and
returns the documents it keeps; the last returns their tokens."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskprep.llm import decontamination, lines, near_duplicates, quality, tokens
from riskprep.sources.tables import read_table, saved


def _recounted(docs: DataFrame) -> DataFrame:
    """``n_chars`` follows the text after it was cut."""
    return docs.withColumn("n_chars", F.length("text").cast("long"))


def drop_low_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that pass the quality rules of their language and source."""
    return quality.keep_good_documents(docs)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, each line only in the first document that holds it."""
    return _recounted(lines.drop_repeated_lines(docs))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The document of smallest id of each group whose five-word shingles
    overlap by 80 percent or more. Different texts that share an id are
    different documents; of rows that repeat both, one stays. Rows without an
    id all stay."""
    named = docs.where("doc_id IS NOT NULL").withColumn("text_key", F.xxhash64("doc_id", "text"))
    groups = near_duplicates.near_duplicates(named.select(F.col("text_key").alias("doc_id"), "text"), percent=80, size=5)
    groups = groups.select(F.col("doc_id").alias("text_key"), "component_id").distinct()
    first = named.select("doc_id", "text_key").distinct().join(groups, "text_key").groupBy("component_id").agg(
        F.min(F.struct("doc_id", "text_key")).alias("first"))
    kept = named.dropDuplicates(["text_key"]).join(first.select("first.text_key"), "text_key", "left_semi")
    return kept.select(*docs.columns).union(docs.where("doc_id IS NULL"))


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without the passages they share with benchmark items."""
    return _recounted(decontamination.remove_contaminated(docs, read_table(spark, data_dir, "benchmark")))


def tokenize(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Piece ids of each document."""
    return tokens.encode(docs, tokens.read_model())


STAGES = [
    ("quality_rules", drop_low_quality),
    ("line_dedup", drop_repeated_lines),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_text),
    ("tokens", tokenize),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each result but the last is written
    as Parquet to the shared folder and read back."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = saved(stage(spark, docs, data_dir), f"corpus-{name}")
    return STAGES[-1][1](spark, docs, data_dir)
