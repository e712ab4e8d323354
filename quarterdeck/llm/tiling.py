"""Benchmark decontamination by greedy string tiling.

Documents and benchmark items meet on shared seeds, runs of a few equal words. Each pair that
meets is tiled: running Karp-Rabin hashes find all matches of unmarked words, the longest is
marked, and so on until none is left. The tiles may lie in any order, so a passage with its
sentences rearranged is caught as well. An item is leaked by a document whose tiles cover enough
of it. An item shorter than the least match may occur in any text by chance, so it is leaked only
if its occurrences make up as large a share of the document, too.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WORDS = re.compile(r"\w+")
LEAST_MATCH = 5
COVERAGE = 0.5
BLOCK_CHARACTERS = 32 << 20
BASE = np.uint64(0x9E3779B97F4A7C15)


def running_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Karp-Rabin hashes of every run of ``size`` word numbers, modulo 2**64."""
    count = max(0, len(words) - size + 1)
    out = np.zeros(count, dtype=np.uint64)
    for i in range(size):
        out = out * BASE + words[i : i + count].astype(np.uint64)
    return out


def tiles(item: np.ndarray, hits_item: np.ndarray, hits_doc: np.ndarray, size: int) -> list[tuple[int, int, int]]:
    """Greedy tiles (start in the item, start in the document, length).

    ``hits_*`` are the starts of all equal runs of ``size`` words. Neighbouring hits on one
    diagonal are one longer match.
    """
    found = []
    order = np.lexsort((hits_item, hits_doc - hits_item))
    a, b = hits_item[order], hits_doc[order]
    while len(a):
        breaks = np.flatnonzero((np.diff(b - a) != 0) | (np.diff(a) != 1)) + 1
        starts = np.concatenate([[0], breaks])
        lengths = np.diff(np.append(starts, len(a))) + size - 1
        best = int(np.argmax(lengths))
        i, j, length = int(a[starts[best]]), int(b[starts[best]]), int(lengths[best])
        found.append((i, j, length))
        free = ((a + size <= i) | (a >= i + length)) & ((b + size <= j) | (b >= j + length))
        a, b = a[free], b[free]
    return found


class Benchmark:
    """Word numbers of a block of benchmark items and the seeds that lead to them."""

    def __init__(self, items: list[tuple[object, str]], least_match: int = LEAST_MATCH):
        self.least_match = least_match
        self.numbers: dict[str, int] = {}
        self.items = []
        seeds: dict[int, list[tuple[np.ndarray, np.ndarray, np.ndarray]]] = {}
        for item_id, text in items:
            words = np.array([self.numbers.setdefault(w, len(self.numbers) + 1) for w in WORDS.findall((text or "").lower())], dtype=np.int64)
            if len(words):
                size = min(least_match, len(words))
                hashes = running_hashes(words, size)
                seeds.setdefault(size, []).append((hashes, np.full(len(hashes), len(self.items)), np.arange(len(hashes))))
                self.items.append((item_id, words))
        self.seeds = {}
        for size, parts in seeds.items():
            hashes, owners, places = (np.concatenate(p) for p in zip(*parts))
            order = np.argsort(hashes, kind="stable")
            self.seeds[size] = hashes[order], owners[order], places[order]

    def leaks(self, text: str, coverage: float) -> list[tuple[object, float, int]]:
        """Item, share of its words covered, and number of tiles, for each leaked item."""
        words = WORDS.findall(text.lower())
        numbers = np.fromiter(map(self.numbers.get, words, iter(lambda: 0, 1)), np.int64, len(words))
        out = []
        known = np.concatenate([[0], np.cumsum(numbers > 0)])
        for size, (hashes, owners, places) in self.seeds.items():
            at = np.flatnonzero(known[size:] - known[:-size] == size)
            if not len(at):
                continue
            own = running_hashes(numbers, size)[at]
            low, high = np.searchsorted(hashes, own), np.searchsorted(hashes, own, "right")
            count = high - low
            if not count.any():
                continue
            seed = np.repeat(low - (np.cumsum(count) - count), count) + np.arange(count.sum())
            doc_at, owner, item_at = np.repeat(at, count), owners[seed], places[seed]
            for i in np.unique(owner).tolist():
                item_id, item = self.items[i]
                a, b = item_at[owner == i], doc_at[owner == i]
                same = np.all([item[a + k] == numbers[b + k] for k in range(size)], axis=0)
                if size < self.least_match and len(np.unique(b[same, None] + np.arange(size))) < coverage * len(words):
                    continue
                found = tiles(item, a[same], b[same], size)
                share = sum(length for *_, length in found) / len(item)
                if share >= coverage:
                    out.append((item_id, share, len(found)))
        return out


def benchmark_blocks(benchmark: DataFrame, least_match: int = LEAST_MATCH) -> Iterator[Benchmark]:
    """The benchmark in blocks of about ``BLOCK_CHARACTERS``, each small enough to broadcast."""
    rows = benchmark.where("text is not null").select("item_id", "text")
    total = rows.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = 1 + total // BLOCK_CHARACTERS
    for block in range(blocks):
        part = rows.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block)
        yield Benchmark(sorted(((r.item_id, r.text) for r in part.collect()), key=str), least_match)


def find_leaks(docs: DataFrame, benchmark: DataFrame, coverage: float = COVERAGE) -> DataFrame:
    """``doc_id, item_id, coverage, n_tiles`` for each document that leaks an item of
    ``benchmark(item_id, text)``.

    An item of fewer than ``LEAST_MATCH`` words must also make up the share ``coverage`` of the
    document. Documents stay where they are; each block of the benchmark goes to all of them. Null
    and empty texts leak nothing and are never leaked. Repeated documents are reported each.
    """
    doc_kind, item_kind = docs.schema["doc_id"].dataType.simpleString(), benchmark.schema["item_id"].dataType
    found = None
    for block in benchmark_blocks(benchmark):
        shared = docs.sparkSession.sparkContext.broadcast(block)

        def tile(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                rows = [(i, *leak) for i, text in enumerate(batch.column(1)) for leak in shared.value.leaks(text.as_py() or "", coverage)]
                at, items, shares, counts = zip(*rows) if rows else [[]] * 4
                names = [None if item is None else str(item) for item in items]
                columns = [pa.array(names, pa.string()), pa.array(shares, pa.float64()), pa.array(counts, pa.int32())]
                yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(at, pa.int64())), *columns], ["doc_id", "item_id", "coverage", "n_tiles"])

        part = docs.select("doc_id", "text").mapInArrow(tile, f"doc_id {doc_kind}, item_id string, coverage double, n_tiles int")
        found = part if found is None else found.union(part)
    return found.withColumn("item_id", F.col("item_id").cast(item_kind))


def without_leaks(docs: DataFrame, benchmark: DataFrame, coverage: float = COVERAGE) -> DataFrame:
    """The rows of ``docs`` that leak no item, with all their columns, filtered in place."""
    for block in benchmark_blocks(benchmark):
        shared = docs.sparkSession.sparkContext.broadcast(block)

        def keep(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                clean = [not shared.value.leaks(text.as_py() or "", coverage) for text in batch.column("text")]
                yield batch.filter(pa.array(clean, pa.bool_()))

        docs = docs.mapInArrow(keep, docs.schema)
    return docs
