"""Bounded, repeatable samples of labelled rows, and fixed folds, for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold(parts: int) -> Column:
    """The fold of a document: CRC-32 of its id as text, modulo ``parts``."""
    return F.crc32(F.col("doc_id").cast("string")) % parts


def first_by_hash(rows: DataFrame, key: str, size: int) -> DataFrame:
    """The ``size`` rows whose ``key`` has the smallest hashes, so a rerun takes the same ones.

    The number of rows tells how small these hashes are, so each task sends only its share of them.
    """
    hashed, share = F.xxhash64(key), (2 * size + 100) / max(1, rows.count())
    near = rows if share >= 1 else rows.where(hashed < int(share * 2**64) - 2**63)
    return near.orderBy(hashed, key).limit(size)


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, size: int, positive: float = 0.5) -> DataFrame:
    """``label int, text`` of at most ``size`` rows, up to the share ``positive`` with label 1.

    Rows are taken in the order of a hash of their ids, so a rerun takes the same ones. At most
    ``size`` ids are broadcast, and no text is shuffled to find theirs.
    """
    of = lambda value, rows: first_by_hash(labels.where((F.col(label) == value) & F.col("doc_id").isNotNull()), "doc_id", rows)
    chosen = of(1, int(size * positive)).union(of(0, size - int(size * positive))).select("doc_id", F.col(label).cast("int").alias("label")).dropDuplicates(["doc_id"])
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("label", "text")


def hashed_sample(rows: DataFrame, key: str, size: int) -> DataFrame:
    """About ``size`` rows of ``rows``, at most twice as many, chosen by a hash of ``key``.

    The share of hashes to take follows from the number of rows, so each task sends only its part.
    """
    count = rows.count()
    return rows if count <= size else rows.where(F.pmod(F.xxhash64(key, F.lit(size)), F.lit(count)) < size).limit(2 * size)
