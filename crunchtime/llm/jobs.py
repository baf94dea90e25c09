"""The corpus operators applied to the tables of a folder.

Every function takes a session and a folder of Parquet tables and returns its
whole result. Tokenizer files are looked up in the folder that the environment
variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crunchtime.llm import byte_bpe, near_duplicates, personal_data, phrase_index, quality, secret_scan, token_counts, token_files, toxicity, vector_search
from crunchtime.llm.samples import labelled_sample
from crunchtime.llm.spans import report
from crunchtime.sources.tables import read_table
from crunchtime.sources.workspace import fresh_folder


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def held_out() -> Column:
    """One document in five, by a checksum of its id, is kept from training."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0


def _training(spark: SparkSession, tables: str, documents: DataFrame, label: str) -> list[tuple[bytes, int]]:
    labels = read_table(spark, tables, "labels").where(~held_out())
    return labelled_sample(documents, labels, "doc_id", label)


def _judged(scores: DataFrame, threshold: float) -> DataFrame:
    return scores.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted"))


def near_duplicate_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Near-duplicate group of every document: 3-word shingles, similarity 0.85."""
    found = near_duplicates.near_duplicates(read_table(spark, tables, "documents"), width=3, percent=85)
    return found.select(F.col("id").alias("doc_id"), "n_shingles", F.col("component").alias("component_id"), (F.col("id") == F.col("component")).alias("kept"))


def quality_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Quality score of every document and whether it passes."""
    documents = read_table(spark, tables, "documents")
    model = quality.fit_labelled(documents, read_table(spark, tables, "labels").where(~held_out()), "quality")
    return _judged(quality.score_quality(documents, model), quality.THRESHOLD)


def toxicity_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Toxicity score of every document and whether it counts as toxic."""
    documents = read_table(spark, tables, "documents")
    model = toxicity.fit(_training(spark, tables, documents, "toxic"))
    return _judged(toxicity.score_toxicity(documents, model), toxicity.THRESHOLD)


def secret_findings(spark: SparkSession, tables: str) -> DataFrame:
    """Secrets in every document, by a scan into a ledger begun for this run."""
    found = secret_scan.scan_versions(read_table(spark, tables, "documents"), fresh_folder(spark, "secret-ledger"))
    return report(found, secret_scan.KINDS[:3])


def personal_data_findings(spark: SparkSession, tables: str) -> DataFrame:
    """Personal data in every document; a bounded sample of texts fits the model.

    The counts and the digest cover the usual forms, the spans looser ones too."""
    documents = read_table(spark, tables, "documents")
    sample = labelled_sample(documents, documents.select("doc_id", F.lit(0).alias("use")), "doc_id", "use", rows=3_000)
    weights = personal_data.fit([str(text, "utf-8", "replace") for text, _ in sample])
    return report(personal_data.scan_documents(documents, weights), personal_data.KINDS, base="patterns")


def token_totals(spark: SparkSession, tables: str) -> DataFrame:
    """Tokens of every document under the lower-case word vocabulary."""
    return token_counts.count_tokens(read_table(spark, tables, "documents"), tokenizer_file("word_bpe_49k.json"))


def byte_codec_digests(spark: SparkSession, tables: str) -> DataFrame:
    """Digests of every document's byte-level token ids and of what they decode to."""
    ranks = tokenizer_file("byte_bpe_50k.tiktoken")
    return byte_bpe.decode_ids(byte_bpe.encode_documents(read_table(spark, tables, "documents").select("doc_id", "text"), ranks), ranks)


def benchmark_contamination(spark: SparkSession, tables: str) -> DataFrame:
    """How much of every document repeats benchmark items."""
    return phrase_index.contamination(read_table(spark, tables, "documents"), read_table(spark, tables, "benchmark"))


def nearest_vectors(spark: SparkSession, tables: str) -> DataFrame:
    """The 20 vectors closest to every 20th one by exact inner product."""
    vectors = read_table(spark, tables, "embeddings").select(F.col("vec_id").alias("id"), vector_search.whole_components("embedding").alias("vector"))
    return vector_search.top_k(vectors.where("id % 20 = 0"), vectors, 20)


def token_file_digests(spark: SparkSession, tables: str) -> DataFrame:
    """Place, length and checksum of every document's token ids, as read back from
    the compressed files that this run writes."""
    folder = fresh_folder(spark, "token-files")
    token_files.write_tokens(read_table(spark, tables, "documents"), folder, tokenizer_file("byte_bpe_50k.json"))
    n_tokens = (F.length("ids") / 4).cast("long").alias("n_tokens")
    return token_files.read_tokens(spark, folder).select("doc_id", "start", n_tokens, F.crc32("ids").alias("ids_crc32"))
