"""Prepare a corpus for training: five stages from raw documents to tokens.

Each stage takes ``(spark, docs, source_dir)`` and works on all that the one before it kept. Its
result is written as Parquet and read again, so a lost executor never costs more than one stage.

    from corpus_pipeline import run
    tokens = run(spark, "/data/corpus")   # reads documents.parquet and benchmark.parquet there
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from quarterdeck.llm import bpe, language, secrets, simhash, tiling
from quarterdeck.llm.storage import prepare_texts, read_table, written


def keep_known_languages(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop documents without text in a language that the corpus names.

    If it names none, only documents without any letter go.
    """
    prepare_texts(spark)
    model = language.fit_languages(docs)
    return language.with_language(docs, model, language.rejection_limit(docs, model))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate group: 4-word shingles, up to 4 differing bits."""
    prepare_texts(spark)
    return simhash.without_near_duplicates(docs, words_per_shingle=4, max_bits=4)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop documents that contain an item of the benchmark."""
    prepare_texts(spark)
    return tiling.without_leaks(docs, read_table(spark, source_dir, "benchmark"))


def mask_secrets(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Replace credentials and keys in the texts; every document stays."""
    prepare_texts(spark)
    return secrets.without_secrets(docs)


def encode_texts(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Encode the texts, and decode them again as proof: ``doc_id, token_ids, n_tokens, exact``."""
    prepare_texts(spark)
    vocabulary = bpe.read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return bpe.encode_with_proof(docs, vocabulary)


STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("secret_scan", mask_secrets),
    ("bpe_tokens", encode_texts),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` and return the tokens.

    The table of each stage goes once the next one is complete.
    """
    docs = read_table(spark, source_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, source_dir), name, instead_of=docs)
    return docs
