"""Language identification in two steps: the family first, then the language within it.

Closely related languages share most of their letter sequences, so telling them apart needs
features that mean nothing across families. One linear support vector machine per pair of
families picks the family; inside it, one per pair of languages picks the language. All of them
read the same hashed letter sequences, so a text is cut up once.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarterdeck.llm.sampling import first_by_hash, fold

FEATURES = 4096
# Long texts are cut up in pieces of this many bytes.
PIECE = 1 << 16
SAMPLE = 2000
# A rare language is learned from about this many documents, or all that it has.
SAMPLE_PER_LANGUAGE = 100
ROUNDS = 150
# Languages by family; a language that is missing here is a family of its own.
FAMILIES = {
    "germanic": ["en", "de", "nl", "sv", "da", "no", "is", "af"],
    "romance": ["fr", "es", "it", "pt", "ro", "ca", "gl"],
    "slavic": ["pl", "cs", "sk", "ru", "uk", "bg", "hr", "sr", "sl"],
    "uralic": ["fi", "et", "hu"],
}
FAMILY = {language: family for family, languages in FAMILIES.items() for language in languages}
# Letters in lower case; all else separates words.
LETTERS = np.full(256, ord(" "), dtype=np.uint64)
LETTERS[ord("a") : ord("z") + 1] = np.arange(ord("a"), ord("z") + 1)
LETTERS[ord("A") : ord("Z") + 1] = np.arange(ord("a"), ord("z") + 1)
LETTERS[128:] = np.arange(128, 256)


def features(text: str) -> np.ndarray:
    """How often a whole text has each hashed sequence of one to three bytes."""
    data = np.frombuffer(f" {text} ".encode("utf-8", "replace"), np.uint8)
    counts = np.zeros(FEATURES, dtype=np.float32)
    for at in range(0, len(data), PIECE):
        # Sequences that start in this piece may end in the next.
        part = LETTERS[data[at : at + PIECE + 2]]
        pairs = part[:-1] | part[1:] << np.uint64(8)
        triples = pairs[:-1] | part[2:] << np.uint64(16)
        grams = np.concatenate([part[:PIECE], pairs[:PIECE] | np.uint64(1 << 24), triples[:PIECE] | np.uint64(2 << 24)])
        hashed = (grams * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(52)
        counts += np.bincount(hashed.astype(np.int64), minlength=FEATURES)
    return counts


def linear_svm(rows: np.ndarray, sides: np.ndarray, penalty: float = 1e-4) -> np.ndarray:
    """The weights that minimise the squared hinge loss, by accelerated descent.

    Both sides weigh the same, however many rows they have.
    """
    share = np.where(sides > 0, 0.5 / max(1, (sides > 0).sum()), 0.5 / max(1, (sides < 0).sum())).astype(rows.dtype)
    step = 1 / (penalty + 2 * float(share @ np.einsum("ij,ij->i", rows, rows)))
    weights = ahead = np.zeros(rows.shape[1], dtype=rows.dtype)
    for i in range(ROUNDS):
        missing = np.maximum(0, 1 - sides * (rows @ ahead))
        after = ahead - step * (penalty * ahead - 2 * rows.T @ (share * sides * missing))
        ahead, weights = after + i / (i + 3) * (after - weights), after
    return weights


class LanguageModel:
    """One row of ``pairs`` and column of ``weights`` for each machine."""

    def __init__(self, counts: np.ndarray, languages: list[str]):
        self.languages = sorted(set(languages))
        self.family = {x: FAMILY.get(x, x) for x in self.languages}
        # The last column is constant, for the bias.
        rows = np.ones((len(counts), FEATURES + 1), dtype=np.float32)
        np.divide(counts, np.maximum(counts.sum(axis=1, keepdims=True), 1), out=rows[:, :-1])
        # Common sequences would drown rare ones; the scale goes into the weights afterwards.
        self.scale = 1 / np.sqrt(rows[:, :-1].mean(axis=0) + 1e-5)
        rows[:, :-1] *= self.scale
        own, family = np.array(languages), np.array([self.family[x] for x in languages])
        levels = [(family, sorted(set(self.family.values())))]
        levels += [(own, [x for x in self.languages if self.family[x] == f]) for f in levels[0][1]]
        self.pairs, weights = [], []
        for names, classes in levels:
            for a, b in combinations(classes, 2):
                used = (names == a) | (names == b)
                self.pairs.append((a, b))
                weights.append(linear_svm(rows[used], np.where(names[used] == a, 1, -1).astype(np.float32)))
        table = np.array(weights).reshape(len(weights), FEATURES + 1).T
        self.weights, self.bias = (table[:-1] * self.scale[:, None]).astype(np.float32), table[-1]

    def choose(self, classes: list[str], votes: dict[tuple[str, str], float]) -> tuple[str, float]:
        """The class with the most support in its pairs, and its mean support."""
        if len(classes) == 1:
            return classes[0], 1.0
        support = {c: np.mean([votes[p] if p[0] == c else 1 - votes[p] for p in votes if c in p and set(p) <= set(classes)]) for c in classes}
        best = max(classes, key=support.get)
        return best, float(support[best])

    def predict(self, text: str) -> tuple[str, float]:
        counts = features(text)
        margins = (counts / counts.sum()) @ self.weights + self.bias
        votes = dict(zip(self.pairs, 1 / (1 + np.exp(-4 * np.clip(margins, -9, 9)))))
        family, sure = self.choose(sorted(set(self.family.values())), votes)
        language, surer = self.choose([x for x in self.languages if self.family[x] == family], votes)
        return language, sure * surer


def fit_languages(docs: DataFrame, sample: int = SAMPLE) -> LanguageModel | None:
    """Fit on rows of ``docs(doc_id, text, lang)`` with a language and text; None if there are none.

    At most ``sample`` rows are taken over all languages, and about ``SAMPLE_PER_LANGUAGE`` of each,
    so that a language is learned however rare it is. Both follow a hash of the ids.
    """
    labelled = docs.where("lang is not null and doc_id is not null").select("doc_id", "lang")
    sizes = labelled.groupBy("lang").agg(F.approx_count_distinct("doc_id").alias("size"))
    # Few ids pass the limit in each language, so no language has to meet in one task.
    of_each = labelled.join(F.broadcast(sizes), "lang").where(F.pmod(F.xxhash64("doc_id"), F.col("size")) < SAMPLE_PER_LANGUAGE)
    chosen = first_by_hash(labelled, "doc_id", sample).union(of_each.select("doc_id", "lang"))
    texts = docs.where("text rlike '\\\\p{L}'").select("doc_id", "text").join(F.broadcast(chosen.dropDuplicates(["doc_id"])), "doc_id").select("lang", "text")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [features(text.as_py()).tobytes() for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(rows, pa.binary())], ["lang", "counts"])

    rows = sorted(texts.mapInArrow(count, "lang string, counts binary").toArrow().to_pylist(), key=lambda r: (r["lang"], r["counts"]))
    if not rows:
        return None
    counts = np.frombuffer(b"".join(r["counts"] for r in rows), np.float32).reshape(-1, FEATURES)
    return LanguageModel(counts, [r["lang"] for r in rows])


def identify(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """``doc_id, lang_pred, score`` for every row of ``docs(doc_id, text)``.

    A text that is null or has no letter, or any text without a model, is ``und`` with score 0.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = shared.value
            found = [own.predict(text.as_py()) if own and text.is_valid else ("und", 0.0) for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([x for x, _ in found], pa.string()), pa.array([x for _, x in found], pa.float64())], ["doc_id", "lang_pred", "score"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    lettered = F.when(F.col("text").rlike("\\p{L}"), F.col("text")).alias("text")
    return docs.select("doc_id", lettered).mapInArrow(predict, f"doc_id {kind}, lang_pred string, score double")


def languages_of(docs: DataFrame, folds: int = 5, held_out: int = 0) -> DataFrame:
    """Languages of all documents by a model that never saw those of fold ``held_out``."""
    found = identify(docs, fit_languages(docs.where(fold(folds) != held_out)))
    return found.select("doc_id", F.coalesce(fold(folds) == held_out, F.lit(False)).alias("held_out"), "lang_pred", "score")


def rejection_limit(docs: DataFrame, model: LanguageModel | None, lost: float = 0.005) -> float:
    """The score below which a text is in none of the languages that ``model`` knows.

    It lies a tenth below what all but ``lost`` of the documents with a stated language reach, so
    hardly any of those fall below it. Measured on all of them; 0 without any.
    """
    labelled = docs.where("lang is not null").where(F.col("text").rlike("\\p{L}"))
    # Rounded scores have few values, so an exact percentile of any number of rows stays small.
    return 0.9 * (identify(labelled, model).agg(F.percentile(F.round("score", 4), lost)).first()[0] or 0.0)


def with_language(docs: DataFrame, model: LanguageModel | None, least: float = 0.0) -> DataFrame:
    """The rows of ``docs`` in a known language, with all their columns, filtered in place.

    Rejects texts that are null or have no letter and those scored below ``least``. Without a model,
    no language is known to be wrong, and every text with a letter stays.
    """
    lettered = docs.where(F.col("text").rlike("\\p{L}"))
    if model is None:
        return lettered
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            known = [shared.value.predict(text.as_py())[1] >= least for text in batch.column("text")]
            yield batch.filter(pa.array(known, pa.bool_()))

    return lettered.mapInArrow(keep, docs.schema)
