"""Corpus pipeline: cleans, deduplicates, mixes and encodes a table of documents.

Each stage takes (spark, docs, tables_dir), works on all documents that the stage before it
kept, and returns a DataFrame. All but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.bpe import encode_documents
from ledgerline.llm.jobs import fitted_toxicity, vocabulary_path
from ledgerline.llm.mixing import mix_sources
from ledgerline.llm.near_duplicates import near_duplicates
from ledgerline.llm.repeated_runs import remove_repeated_runs
from ledgerline.llm.storage import new_folder, stored, unused_name
from ledgerline.llm.toxicity import REJECTED_FROM, with_toxicity
from ledgerline.sources.tables import read_table


def without_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents whose probability of being toxic is below the limit."""
    probability = unused_name(docs, "toxic_probability")
    scored = with_toxicity(docs, fitted_toxicity(spark, tables_dir), probability)
    return scored.where(F.col(probability) < REJECTED_FROM).select(*docs.columns)


def without_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without the passages that earlier ones have; those left without words go."""
    cleaned = remove_repeated_runs(docs)
    cleaned = cleaned.where((F.col("removed_words") == 0) | F.col("text").rlike(r"[^\x20\x09-\x0D]"))
    size = F.when(F.col("removed_words") > 0, F.length("text")).otherwise(F.col("n_chars"))
    return cleaned.withColumn("n_chars", size.cast("long")).select(*docs.columns)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near-duplicates; documents without id stay."""
    dropped = near_duplicates(docs).where("not kept").select("doc_id").distinct()
    return docs.join(dropped, "doc_id", "left_anti").select(*docs.columns)


def mixed(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents in mixed order, those of small sources up to three times."""
    return mix_sources(docs).repartitionByRange("place").sortWithinPartitions("place").select(*docs.columns)


def encoded(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of every document, four little-endian bytes each."""
    return encode_documents(docs, vocabulary_path()).select("doc_id", "n_tokens", "token_ids")


STAGES = [
    ("toxicity", without_toxic),
    ("repeated passages", without_repeated_passages),
    ("near-duplicates", without_near_duplicates),
    ("source mix", mixed),
    ("encoding", encoded),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is written and read again."""
    folder = new_folder(spark, "pipeline")
    docs = read_table(spark, tables_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        docs = stored(stage(spark, docs, tables_dir), f"{folder}/{number}")
    return docs
