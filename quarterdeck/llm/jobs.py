"""The corpus operators applied to whole tables with production parameters.

Each job takes the session and the folder that holds the tables and returns a DataFrame.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarterdeck.llm import bpe, frames, language, near_vectors, quality, quantizer, search, secrets, sharding, simhash, suffixes, tiling, toxicity
from quarterdeck.llm.storage import read_table, written
from quarterdeck.session import checkpoint_root


def repeated_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """What is left of each document once passages of 100 bytes and more seen earlier are gone."""
    return suffixes.remove_repeats(read_table(spark, source_dir, "documents")).drop("removed")


def near_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """The near-duplicate group of each document."""
    return simhash.near_duplicate_groups(read_table(spark, source_dir, "documents"))


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """The quality of each document, learned from the labelled ones."""
    return quality.quality_scores(read_table(spark, source_dir, "documents"), read_table(spark, source_dir, "labels"))


def benchmark_leaks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Documents that contain benchmark items, with the share of the item they cover."""
    return tiling.find_leaks(read_table(spark, source_dir, "documents"), read_table(spark, source_dir, "benchmark"))


def nearest_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten best inner products of every hundredth vector with all others."""
    return search.top_products(read_table(spark, source_dir, "embeddings"), F.col("vec_id") % 100 == 0)


def document_shards(spark: SparkSession, source_dir: str) -> DataFrame:
    """The training shard of each document; no shard exceeds 64 MiB of text."""
    return sharding.assign_shards(read_table(spark, source_dir, "documents")).drop("hash")


def document_tokens(spark: SparkSession, source_dir: str) -> DataFrame:
    """Token counts and checksums of each document, encoded and decoded.

    The vocabulary is ``byte_bpe_50k.json`` in the folder that TOKENIZER_DIR names.
    """
    vocabulary = bpe.read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return bpe.token_digests(read_table(spark, source_dir, "documents"), vocabulary)


def document_toxicity(spark: SparkSession, source_dir: str) -> DataFrame:
    """The toxicity of each document, learned from the labelled ones."""
    return toxicity.toxicity_scores(read_table(spark, source_dir, "documents"), read_table(spark, source_dir, "labels"))


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """The language of each document, learned from those that state it."""
    return language.languages_of(read_table(spark, source_dir, "documents"))


def document_secrets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Secrets in each document: counts per kind and where they are.

    The ledger of scanned texts stays in the shared folder, so a later run scans only new ones.
    """
    return secrets.secret_report(read_table(spark, source_dir, "documents"), f"{checkpoint_root(spark)}/secret-ledger")


def fill_in_middle(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each document cut and rearranged for fill-in-the-middle training, as checksums."""
    stored = written(frames.store_frames(read_table(spark, source_dir, "documents")), "frames")
    return frames.frame_digests(frames.fill_in_middle(stored))


def vector_codes(spark: SparkSession, source_dir: str) -> DataFrame:
    """A code of four bytes for each vector, with its error."""
    return quantizer.vector_codes(read_table(spark, source_dir, "embeddings"))


def near_duplicate_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    """Vectors of one label with a cosine of 0.98 or more, in groups."""
    return near_vectors.near_vectors(read_table(spark, source_dir, "embeddings"))
