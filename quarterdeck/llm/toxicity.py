"""Toxic text by compression distance.

One zstandard dictionary is trained on toxic passages and one on ordinary text. A window of text
that the toxic dictionary reduces to almost nothing, while the ordinary one cannot, is toxic.
Both limits, the toxic length and the gap between the two, are calibrated on labelled documents
that neither dictionary was trained on.

Windows are single words with their borders. Before compression each pair of neighbouring letters
is written as eight bytes, since a match in plain letters saves too few bytes to be measured.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarterdeck.llm.sampling import fold, labelled_sample

SAMPLE = 10_000
WORD = re.compile(r"[^\W\d_]+")
TOXIC_SHARE = 0.33
# A passage counts as toxic text if hardly any of its documents are ordinary, and if that would
# happen by chance to fewer than one passage in this many.
LEAST_SHARE, CHANCE = 0.9, 20_000
TOXIC_BYTES, ORDINARY_BYTES = 1 << 18, 1 << 18
CACHED_WINDOWS = 500_000
LEVEL = 3


def windows(text: str) -> set[str]:
    return set(WORD.findall(text.lower()))


def widened(window: str) -> bytes:
    """Eight bytes for each pair of neighbours, the borders included."""
    bordered = f"\n{window}\n"
    return b"".join([xxhash.xxh64_digest(bordered[i : i + 2].encode("utf-8", "replace")) for i in range(len(bordered) - 1)])


def without_near_copies(docs: list[set[str]]) -> list[set[str]]:
    """Keep one of each group of documents with nearly the same words, by paired minimum hashes.

    Copies would pass off every word of one document as common to many.
    """
    seen: set[tuple[int, int, int]] = set()
    kept = []
    for doc in docs:
        hashes = np.array([xxhash.xxh3_64_intdigest(w.encode("utf-8", "replace")) for w in doc], dtype=np.uint64)
        least = [int((hashes * np.uint64(2 * i + 0x9E3779B97F4A7C15)).min()) if len(hashes) else 0 for i in range(0, 64, 8)]
        keys = {(i, least[i], least[i + 1]) for i in range(0, 8, 2)}
        if not keys & seen:
            kept.append(doc)
        seen |= keys
    return kept


def train_dictionary(samples: list[bytes], size: int) -> bytes:
    """A dictionary trained on all samples, or the samples themselves where they are too few.

    The trainer stops once several stretches in a row bring nothing new, so samples come in the
    order of a hash: sorted ones would hide what only the last of them hold.
    """
    samples = sorted(samples, key=xxhash.xxh64_digest)
    try:
        return zstandard.train_dictionary(size, samples, d=8, steps=4, split_point=1.0).as_bytes()
    except zstandard.ZstdError:
        return b"".join(dict.fromkeys(samples)) or b"\n" * 8


class CompressionDistance:
    """Two dictionaries and the limits that tell a toxic window."""

    def __init__(self, toxic: list[set[str]], ordinary: list[set[str]]):
        # Every fourth document is kept for the calibration.
        self.learn(*([doc for i, doc in enumerate(docs) if i % 4] for docs in (toxic, ordinary)))
        self.longest, self.gap = self.calibrated(toxic[::4], ordinary[::4])

    def learn(self, toxic: list[set[str]], ordinary: list[set[str]]) -> None:
        inside, outside = Counter(w for doc in toxic for w in doc), Counter(w for doc in ordinary for w in doc)
        # Ordinary documents may be far more or fewer than toxic ones, so shares are compared.
        scale = len(toxic) / max(1, len(ordinary))
        least = np.log(CHANCE) / np.log1p(1 / scale) if scale else 1
        passages = {w for w, n in inside.items() if n >= least and n >= LEAST_SHARE * (n + scale * outside[w])}
        coded = lambda words: b"".join(map(widened, sorted(words)))
        self.toxic = train_dictionary([x for x in (coded(doc & passages) for doc in toxic) if x], TOXIC_BYTES)
        self.ordinary = train_dictionary([x for x in (coded(doc) for doc in ordinary) if x], ORDINARY_BYTES)

    @cached_property
    def compressors(self) -> list[zstandard.ZstdCompressor]:
        plain = dict(format=zstandard.FORMAT_ZSTD1_MAGICLESS, write_content_size=0, write_checksum=0, write_dict_id=0)
        of = lambda content: zstandard.ZstdCompressor(
            dict_data=zstandard.ZstdCompressionDict(content),
            compression_params=zstandard.ZstdCompressionParameters.from_level(LEVEL, source_size=64, dict_size=len(content), **plain),
        )
        return [of(self.toxic), of(self.ordinary)]

    @cached_property
    def known(self) -> dict[str, bool]:
        return {}

    def __getstate__(self) -> dict:
        return {k: v for k, v in self.__dict__.items() if k not in ("compressors", "known")}

    def lengths(self, window: str) -> tuple[int, int]:
        data = widened(window)
        return tuple(len(c.compress(data)) for c in self.compressors)

    def calibrated(self, toxic: list[set[str]], ordinary: list[set[str]]) -> tuple[int, int]:
        """The limits that find most toxic documents, each ordinary one flagged counting three."""
        shortest = len(self.compressors[0].compress(b""))
        limits = [(longest, gap) for longest in range(shortest + 6, shortest + 24) for gap in range(4, 28)]
        memo: dict[str, tuple[int, int]] = {}

        def flagged(docs: list[set[str]]) -> np.ndarray:
            out = np.zeros((len(docs), len(limits)), dtype=bool)
            for row, doc in zip(out, docs):
                for w in doc:
                    if w not in memo:
                        memo[w] = self.lengths(w)
                    a, b = memo[w]
                    if a < b and a <= limits[-1][0]:
                        row |= np.array([a <= longest and b - a >= gap for longest, gap in limits])
            return out

        if not toxic or not ordinary:
            return limits[0]
        return limits[int(np.argmax(flagged(toxic).mean(axis=0) - 3 * flagged(ordinary).mean(axis=0)))]

    def is_toxic(self, window: str) -> bool:
        found = self.known.get(window)
        if found is None:
            data = widened(window)
            length = len(self.compressors[0].compress(data))
            found = length <= self.longest and len(self.compressors[1].compress(data)) - length >= self.gap
            if len(self.known) >= CACHED_WINDOWS:
                self.known.clear()
            self.known[window] = found
        return found

    def score(self, text: str) -> float:
        """0.25 without toxic windows, 0.75 and more with them."""
        found = sum(map(self.is_toxic, windows(text)))
        return 1 - 0.5 * 0.5**found if found else 0.25


def fit_toxicity(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> CompressionDistance | None:
    """Fit on at most ``sample`` labelled texts of any length; None if no document is labelled toxic.

    Tasks reduce each text to its distinct words, so a long one sends no more than its vocabulary.
    """
    def words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [" ".join(sorted(windows(text.as_py()))) for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(rows, pa.string())], ["label", "words"])

    texts = labelled_sample(docs, labels, "toxic", sample, TOXIC_SHARE)
    rows = sorted(texts.mapInArrow(words, "label int, words string").toArrow().to_pylist(), key=lambda r: (r["label"], r["words"]))
    toxic, ordinary = (without_near_copies([set(r["words"].split()) for r in rows if r["label"] == value]) for value in (1, 0))
    return CompressionDistance(toxic, ordinary) if toxic else None


def score_toxicity(docs: DataFrame, model: CompressionDistance | None) -> DataFrame:
    """``doc_id, score`` for every row of ``docs(doc_id, text)``; null and empty texts are not
    toxic, and neither is anything without a model."""
    if model is None:
        return docs.select("doc_id", F.lit(0.0).alias("score"))
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [shared.value.score(text.as_py() or "") for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores, pa.float64())], ["doc_id", "score"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(score, f"doc_id {kind}, score double")


def toxicity_scores(docs: DataFrame, labels: DataFrame, folds: int = 5, held_out: int = 0) -> DataFrame:
    """Scores of all documents by a model that never saw the labels of fold ``held_out``."""
    scored = score_toxicity(docs, fit_toxicity(docs, labels.where(fold(folds) != held_out)))
    return scored.select("doc_id", F.coalesce(fold(folds) == held_out, F.lit(False)).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
