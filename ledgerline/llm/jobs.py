"""Jobs over the tables of one folder, each callable as job(spark, tables_dir)."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.bpe import encode_documents
from ledgerline.llm.captures import archive_and_read
from ledgerline.llm.collocations import collocations
from ledgerline.llm.exact_duplicates import exact_duplicates
from ledgerline.llm.lattice import score_documents
from ledgerline.llm.main_text import main_text
from ledgerline.llm.mixing import mix_sources
from ledgerline.llm.near_duplicates import near_duplicates
from ledgerline.llm.neighbours import nearest_neighbours
from ledgerline.llm.periodic_runs import periodic_runs
from ledgerline.llm.repeated_runs import remove_repeated_runs
from ledgerline.llm.role_repair import repair_roles
from ledgerline.llm.toxicity import REJECTED_FROM, Toxicity, fit_toxicity, score_toxicity
from ledgerline.sources.tables import read_table

VOCABULARY_FILE = "byte_bpe_50k.json"
PIECES_FILE = "byte_bpe_50k.tiktoken"


def vocabulary_path(name: str = VOCABULARY_FILE) -> str:
    """File in the folder of tokenizer vocabularies, which TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def in_fold(modulus: int) -> Column:
    """Whether a document is held out from training: a checksum of its id decides."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(modulus)) == 2


def fitted_toxicity(spark: SparkSession, tables_dir: str) -> Toxicity:
    """Toxicity model of the labelled documents, without the held-out quarter."""
    labels = read_table(spark, tables_dir, "labels").select("doc_id", "toxic").where(~in_fold(4))
    return fit_toxicity(read_table(spark, tables_dir, "documents"), labels)


def toxicity_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Probability of being toxic and toxic passages of every document."""
    scored = score_toxicity(read_table(spark, tables_dir, "documents"), fitted_toxicity(spark, tables_dir))
    predicted = (F.col("score") >= REJECTED_FROM).cast("int").alias("predicted")
    return scored.select("doc_id", in_fold(4).alias("held_out"), "score", predicted, "passages")


def likelihood_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log probability of every document, learnt without a held-out seventh."""
    documents = read_table(spark, tables_dir, "documents").withColumn("held_out", in_fold(7))
    return score_documents(documents, "held_out", vocabulary_path(PIECES_FILE))


def repeated_runs_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents without the passages that earlier ones have."""
    return remove_repeated_runs(read_table(spark, tables_dir, "documents"))


def source_mix_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents to read in which pass, so that small sources weigh more."""
    mixed = mix_sources(read_table(spark, tables_dir, "documents"))
    return mixed.select("doc_id", "source", "lang", "n_chars", "pass", "place")


def exact_duplicates_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group of identical texts that each document belongs to, and which one stays."""
    return exact_duplicates(read_table(spark, tables_dir, "documents"))


def near_duplicates_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate group of every document."""
    return near_duplicates(read_table(spark, tables_dir, "documents"))


def token_digests_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of tokens of every document, with digests of its ids and of the decoded text."""
    encoded = encode_documents(read_table(spark, tables_dir, "documents"), vocabulary_path())
    return encoded.select(
        "doc_id",
        "n_tokens",
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def nearest_vectors_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten nearest vectors of every hundredth one."""
    return nearest_neighbours(read_table(spark, tables_dir, "embeddings"), "vec_id % 100 = 0")


def captures_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page as it is read back from WARC files through their index."""
    found = archive_and_read(read_table(spark, tables_dir, "pages"), with_payload=False)
    return found.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url")


def role_repair_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every conversation with legal roles, in rendered pieces."""
    return repair_roles(read_table(spark, tables_dir, "conversations"))


def collocations_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2,000 strongest collocations of each language."""
    return collocations(read_table(spark, tables_dir, "documents"))


def main_text_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Article of every web page, and its number of characters."""
    found = main_text(read_table(spark, tables_dir, "pages"))
    return found.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def run_digests(documents: DataFrame) -> DataFrame:
    """Number of periodic runs in every document, the longest one, and digests of all runs
    and of the text without the repeats."""
    found = periodic_runs(documents)
    # The longest run; of equally long ones the first, which also has the smallest period.
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r["length"], -r["start"], -r["period"], r.alias("run"))))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    found = found.withColumn("longest", longest["run"])
    return found.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        "longest.start",
        "longest.length",
        "longest.period",
        F.expr("1000 * longest.length div longest.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
