"""Cleaning a document corpus for training: the stages in order, each over all that the one before kept."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millwright.llm.byte_bpe import encode, read_rank_file
from millwright.llm.contamination import drop_contaminated
from millwright.llm.corpus import read_table, staged
from millwright.llm.line_templates import drop_recurring_lines
from millwright.llm.ngram_join import one_per_class
from millwright.llm.toxicity import drop_toxic


def without_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the toxicity model does not reject."""
    return drop_toxic(docs, read_table(spark, data_dir, "labels"))


def without_recurring_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents; of lines that recur across them, one document keeps each."""
    cut = drop_recurring_lines(docs, keep_first=True).select(docs.columns)
    return cut.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else cut


def without_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of similar ones."""
    return one_per_class(docs)


def without_benchmark(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that benchmark items don't contaminate."""
    return drop_contaminated(docs, read_table(spark, data_dir, "benchmark"))


def as_tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every document, as little-endian unsigned 32-bit integers."""
    return encode(docs, read_rank_file()).select("doc_id", F.expr("cast(octet_length(ids) div 4 as long)").alias("n_tokens"), "ids")


STAGES = [
    ("toxicity", without_toxic),
    ("line_dedup", without_recurring_lines),
    ("near_copies", without_near_copies),
    ("decontamination", without_benchmark),
    ("tokens", as_tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents; each result is written before the next stage reads it."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, data_dir), name)
    return docs
