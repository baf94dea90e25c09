"""A training-corpus pipeline over the documents of a folder of tables.

Stages run in order; each works on all that the one before kept, is written as
Parquet and read again. The last returns the token ids of what remains.

    python -m corpus_pipeline TABLES
"""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crunchtime.llm import byte_bpe, near_duplicates, phrase_index, quality, secret_scan
from crunchtime.llm.jobs import held_out, tokenizer_file
from crunchtime.llm.storage import stored
from crunchtime.sources.tables import read_table
from crunchtime.sources.workspace import fresh_folder


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops the documents whose quality score lies below the threshold.

    Each text is scored where it is read, so no text moves. The model learns
    from all labelled documents that are not held out."""
    model = quality.fit_labelled(docs, read_table(spark, sf_dir, "labels").where(~held_out()), "quality")
    return quality.filter_quality(docs, model)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each near-duplicate group (5-word shingles,
    similarity 0.8): the one with the smallest id."""
    return near_duplicates.drop_duplicates(docs)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops the documents that repeat ten consecutive words of a benchmark item."""
    terms = phrase_index.item_terms(read_table(spark, sf_dir, "benchmark"))
    spans = phrase_index.find_phrases(phrase_index.build_index(docs, terms), terms)
    contaminated = stored(spans.select("doc").distinct(), "contaminated")
    return docs.join(contaminated, phrase_index.document_key() == contaminated["doc"], "left_anti")


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replaces every secret in a text by its kind; keeps all documents."""
    return secret_scan.redact(docs, secret_scan.scan_versions(docs, fresh_folder(spark, "secret-ledger")))


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Adds the byte-level token ids of every text."""
    return byte_bpe.encode_documents(docs, tokenizer_file("byte_bpe_50k.tiktoken"))


STAGES = [
    ("quality classifier", keep_good_quality),
    ("near-duplicates", keep_one_of_each_group),
    ("benchmark decontamination", drop_benchmark_passages),
    ("secret scan", mask_secrets),
    ("byte-level encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the documents table."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs


if __name__ == "__main__":
    session = SparkSession.builder.appName("corpus-pipeline").getOrCreate()
    run(session, sys.argv[1]).agg(F.count("*").alias("documents"), F.sum(F.size("token_ids")).alias("tokens")).show()
