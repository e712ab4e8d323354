"""Text quality by nearest-neighbour voting among labelled documents in a latent space.

A document's terms are its words and how it is written: runs of letters, capitals, digits and signs
in sequence, and words that repeat. A singular value decomposition of the labelled sample's weighted
term counts gives the latent space. Every document is compared with every labelled vector by
exact cosine products, in blocks, and the nearest vote with the weight of their similarity.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarterdeck.llm.sampling import fold, labelled_sample

TERMS = 2048
WORDS = 1024
# Words weigh less than style, of which each document has fewer kinds.
WORD_WEIGHT = 0.5
COLUMNS = TERMS + 2 + WORDS
SAMPLE = 3000
DIMENSIONS = 32
NEIGHBOURS = 5
SHARPNESS = 8
# Bytes by kind: letters that follow each other count as one run of small letters.
SMALL, CAPITAL, DIGIT = 1, 2, 3
KINDS = np.arange(256, dtype=np.uint64)
KINDS[ord("a") : ord("z") + 1] = SMALL
KINDS[ord("A") : ord("Z") + 1] = CAPITAL
KINDS[ord("0") : ord("9") + 1] = DIGIT
KINDS[128:192] = 0
KINDS[192:] = SMALL


def term_counts(text: str) -> np.ndarray:
    """Logarithmic counts of hashed style terms, two of repeated words, and of hashed words."""
    counts = np.zeros(COLUMNS)
    kinds = KINDS[np.frombuffer(text.encode("utf-8", "replace"), np.uint8)]
    kinds = kinds[kinds > 0]
    if not len(kinds):
        return counts
    runs = kinds[np.concatenate([[True], (kinds[1:] != kinds[:-1]) | (kinds[1:] != SMALL)])]
    gram = np.zeros(len(runs), dtype=np.uint64)
    for size in range(1, 5):
        if len(runs) < size:
            break
        gram = gram[: len(runs) - size + 1] * np.uint64(1000003) + runs[size - 1 :]
        hashed = ((gram + np.uint64(size)) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(53)
        counts[:TERMS] += np.bincount(hashed.astype(np.int64), minlength=TERMS)
    words = text.split()
    counts[TERMS] = 4 * sum(map(str.__eq__, words, words[1:]))
    for word, times in Counter(words).items():
        counts[TERMS + 1] += times if times > 3 else 0
        counts[TERMS + 2 + zlib.crc32(word.lower().encode("utf-8", "replace")) % WORDS] += times
    counts = np.log1p(counts)
    counts[TERMS + 2 :] *= WORD_WEIGHT
    return counts


def unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-12)


class NeighbourVote:
    """Labelled vectors in the latent space, with the map that leads there."""

    def __init__(self, counts: np.ndarray, labels: np.ndarray, dimensions: int = DIMENSIONS):
        self.labels = labels.astype(np.float64)
        self.prior = float(self.labels.mean()) if len(labels) else 0.5
        self.weights = 0.3 + np.log((1 + len(counts)) / (1 + np.count_nonzero(counts, axis=0)))
        rows = unit(counts * self.weights)
        # The right singular vectors, from the smaller of the two Gram matrices.
        values, left = np.linalg.eigh(rows @ rows.T)
        kept = np.argsort(-values)[:dimensions]
        kept = kept[values[kept] > 1e-9]
        self.space = rows.T @ (left[:, kept] / np.sqrt(values[kept]))
        self.vectors = unit(rows @ self.space).astype(np.float32)

    def scores(self, counts: np.ndarray) -> np.ndarray:
        """The share of label 1 among the nearest; documents without terms get the sample's."""
        if not len(self.labels) or not len(counts):
            return np.full(len(counts), self.prior)
        rows = unit(unit(counts * self.weights) @ self.space).astype(np.float32)
        similarity = np.maximum(rows @ self.vectors.T, 0)
        nearest = np.argpartition(-similarity, min(NEIGHBOURS, len(self.labels)) - 1, axis=1)[:, :NEIGHBOURS]
        weight = np.take_along_axis(similarity, nearest, 1).astype(np.float64) ** SHARPNESS
        total = weight.sum(axis=1)
        return np.where(total > 0, (weight * self.labels[nearest]).sum(axis=1) / np.where(total > 0, total, 1), self.prior)


def fit_quality(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> NeighbourVote:
    """Fit on at most ``sample`` rows of ``labels(doc_id, quality)``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [term_counts(text.as_py() or "").astype(np.float32).tobytes() for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(rows, pa.binary())], ["label", "counts"])

    rows = labelled_sample(docs, labels, "quality", sample).mapInArrow(count, "label int, counts binary").toArrow()
    counts = np.frombuffer(b"".join(x.as_py() for x in rows["counts"]), np.float32).reshape(-1, COLUMNS)
    order = np.lexsort([*counts[:, :8].T, rows["label"].to_numpy()])  # whatever order the rows came in
    return NeighbourVote(counts[order].astype(np.float64), rows["label"].to_numpy()[order])


def score_quality(docs: DataFrame, model: NeighbourVote) -> DataFrame:
    """``doc_id, score`` for every row of ``docs(doc_id, text)``, from 0 (poor) to 1 (good)."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 512):
                part = batch.slice(at, 512)
                counts = np.array([term_counts(text.as_py() or "") for text in part.column(1)])
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(shared.value.scores(counts))], ["doc_id", "score"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(score, f"doc_id {kind}, score double")


def quality_scores(docs: DataFrame, labels: DataFrame, folds: int = 3, held_out: int = 1) -> DataFrame:
    """Scores of all documents by a model that never saw the labels of fold ``held_out``."""
    model = fit_quality(docs, labels.where(fold(folds) != held_out))
    scored = score_quality(docs, model)
    return scored.select("doc_id", F.coalesce(fold(folds) == held_out, F.lit(False)).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
