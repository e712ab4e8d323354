"""Near-duplicate groups by SimHash, found through an inverted index of byte positions.

A fingerprint has eight bytes. Two fingerprints that differ in at most four bits differ in at
most four bytes, so they share at least four bytes in place, and at least three of the first
seven. The index therefore holds each fingerprint under every choice of three of those seven
positions with their bytes: any pair to be found meets in some posting list, and the lists stay
short because a key has 24 bits instead of the eight of a single byte. Inside a list the shared
positional bytes of each pair are tallied, pairs below the guaranteed minimum are dropped, and
the rest are verified bit by bit.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarterdeck.llm.graph import connected_components
from quarterdeck.llm.storage import written

SEED = 42
BYTES = 8
BLOCK = 2048
MAP_WORDS = 1 << 18  # 64 bits each
BIT_COUNT = np.array([bin(i).count("1") for i in range(256)], dtype=np.uint8)


def fingerprint(text: str, words_per_shingle: int = 4) -> int:
    """A bit is 1 if it is set in over half of the shingles' hashes; no words give 0."""
    words = text.encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    size = min(words_per_shingle, len(words))
    stops = ends[size - 1 :].tolist()
    starts = [0, *(ends[: len(words) - size] + 1).tolist()]
    digest = xxhash.xxh64_digest
    hashes = b"".join([digest(joined[a:b], SEED) for a, b in zip(starts, stops)])
    count = len(stops)
    votes = np.zeros(64, dtype=np.int64)
    for at in range(0, count, 65536):  # bounded memory for very long texts
        rows = np.frombuffer(hashes[8 * at : 8 * (at + 65536)], dtype=np.uint8).reshape(-1, 8)
        votes += np.unpackbits(rows, axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(votes * 2 > count).tobytes(), "big")


def fingerprints(docs: DataFrame, words_per_shingle: int = 4) -> DataFrame:
    """``doc_id, fingerprint long`` (the bits as a signed number); a null text counts as empty."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = np.array([fingerprint(text.as_py() or "", words_per_shingle) for text in batch.column(1)], dtype=np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(bits.view(np.int64))], ["doc_id", "fingerprint"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(hashed, f"doc_id {kind}, fingerprint long")


def spanning_links(left: np.ndarray, right: np.ndarray, max_bits: int) -> Iterator[tuple[int, int]]:
    """Links that connect whatever pairs of ``left`` x ``right`` within ``max_bits`` connect.

    Both hold fingerprints as unsigned numbers; at most one link per member comes out.
    """
    members = np.unique(np.concatenate([left, right]))
    parent = list(range(len(members)))

    def root(i: int) -> int:
        while parent[i] != i:
            parent[i] = parent[parent[i]]
            i = parent[i]
        return i

    places = np.searchsorted(members, right)
    right_bytes = right.view(np.uint8).reshape(-1, BYTES)
    for value in left:
        differing = right_bytes ^ value.reshape(1).view(np.uint8)
        shared = (differing == 0).sum(axis=1)
        candidates = np.flatnonzero(shared >= BYTES - max_bits)
        close = candidates[BIT_COUNT[differing[candidates]].sum(axis=1) <= max_bits]
        own = root(int(np.searchsorted(members, value)))
        for other in places[close].tolist():
            other = root(other)
            if other != own:
                parent[max(own, other)] = min(own, other)
                yield int(members[own]), int(members[other])
                own = min(own, other)


def near_links(distinct: DataFrame, max_bits: int = 4) -> DataFrame:
    """``a, b`` links between fingerprints of ``distinct(fingerprint)`` that connect every pair
    within ``max_bits`` (at most 4) bits.

    A posting list longer than ``BLOCK`` is cut into blocks, and each pair of blocks is a task
    group of its own: no task ever holds a whole long list, and no pair is left out.
    """
    if not 0 <= max_bits <= 4:
        raise ValueError("the index guarantees a common key for up to 4 differing bits")
    choices = [sum(0xFF << 8 * (BYTES - 1 - i) for i in chosen) for chosen in combinations(range(BYTES - 1), 3)]
    signed = [m - (1 << 64) if m >> 63 else m for m in choices]
    postings = distinct.select(
        "fingerprint", F.posexplode(F.array(*(F.col("fingerprint").bitwiseAND(F.lit(m)) for m in signed))).alias("choice", "bytes")
    )
    lists = postings.groupBy("choice", "bytes").count().where("count > 1")
    blocks = F.ceil(F.col("count") / BLOCK).cast("int")
    block = F.pmod(F.xxhash64("fingerprint"), blocks).cast("int")
    # Block i meets every block j: the pair (smaller, larger) names their common group.
    # Either side is many times the fingerprints behind it, by which Spark would judge it small.
    met = postings.join(lists.hint("merge"), ["choice", "bytes"]).select("choice", "bytes", "fingerprint", block.alias("own"), F.explode(F.sequence(F.lit(0), blocks - 1)).alias("other"))
    groups = met.select(F.xxhash64("choice", "bytes", F.least("own", "other"), F.greatest("own", "other")).alias("group"), (F.col("own") <= F.col("other")).alias("first"), (F.col("own") >= F.col("other")).alias("second"), "fingerprint")

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept: list[np.ndarray] = []

        def links_of(columns) -> pa.RecordBatch:
            found: set[tuple[int, int]] = set()
            group, first, second, bits = columns
            cuts = np.flatnonzero(np.diff(group)) + 1
            for a, b in zip([0, *cuts.tolist()], [*cuts.tolist(), len(group)]):
                if b - a > 1:
                    own = bits[a:b]
                    found.update(spanning_links(own[first[a:b]], own[second[a:b]], max_bits))
            pairs = np.array(sorted(found), dtype=np.uint64).reshape(-1, 2).view(np.int64)
            return pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], ["a", "b"])

        for batch in batches:
            columns = [batch.column(i).to_numpy(zero_copy_only=False) for i in range(4)]
            columns[3] = columns[3].view(np.uint64)
            if kept:
                columns = [np.concatenate(pair) for pair in zip(kept, columns)]
            if not len(columns[0]):
                continue
            # The last group may go on in the next batch.
            start = int(np.searchsorted(columns[0], columns[0][-1]))
            yield links_of([c[:start] for c in columns])
            kept = [c[start:] for c in columns]
        if kept:
            yield links_of(kept)

    return groups.repartition("group").sortWithinPartitions("group").mapInArrow(link, "a long, b long").distinct()


def near_duplicate_groups(docs: DataFrame, words_per_shingle: int = 4, max_bits: int = 4) -> DataFrame:
    """``doc_id, fingerprint, component_id`` for every row of ``docs(doc_id, text)``.

    Fingerprints within ``max_bits`` bits link; a component is the smallest id reachable. Equal
    fingerprints are joined first, so exact copies never meet in the index. Texts without words
    have fingerprint 0 and link like any other. A row without an id keeps a null component if no
    other row links to it.
    """
    marked = written(fingerprints(docs, words_per_shingle), "fingerprints")
    distinct = marked.groupBy("fingerprint").agg(F.min("doc_id").alias("smallest"))
    near = connected_components(near_links(distinct.select("fingerprint"), max_bits))
    # Files of numbers take several times their size in memory, so Spark would judge each side small.
    component = distinct.join(near.withColumnRenamed("node", "fingerprint").hint("merge"), "fingerprint", "left").select("fingerprint", "smallest", F.coalesce("component", "fingerprint").alias("component"))
    smallest = component.groupBy("component").agg(F.min("smallest").alias("component_id"))
    ids = component.join(smallest.hint("merge"), "component").select("fingerprint", "component_id")
    return marked.join(ids.hint("merge"), "fingerprint").select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def parted(docs: DataFrame, ids: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The rows of ``docs`` whose ``doc_id`` may be among ``ids(doc_id)``, and those where it is not.

    The ids mark one bit each of a map of fixed size, which is broadcast, so no row moves. Ids share
    bits by chance, the more of them the oftener. Rows without an id belong to the second part.
    """
    slot = f"pmod(xxhash64(doc_id), {64 * MAP_WORDS}L)"
    word, bit = F.expr(f"{slot} div 64"), F.expr(f"shiftleft(1L, cast({slot} % 64 as int))")
    bits = ids.groupBy(word.alias("word")).agg(F.bit_or(bit).alias("bits"))
    marked = docs.select(F.struct("*").alias("row"), word.alias("word"), bit.alias("bit")).join(F.broadcast(bits), "word", "left")
    held = F.coalesce(F.col("bits").bitwiseAND(F.col("bit")) != 0, F.lit(False)) & F.col("row.doc_id").isNotNull()
    return marked.where(held).select("row.*"), marked.where(~held).select("row.*")


def without_near_duplicates(docs: DataFrame, words_per_shingle: int = 4, max_bits: int = 4) -> DataFrame:
    """The rows of ``docs`` that stand for their group: those with its smallest id.

    Of rows that repeat an id one stays. Rows without an id cannot be told apart and all stay. Only
    texts whose id may be one to drop or a repeated one are moved to find out.
    """
    groups = near_duplicate_groups(docs.where("doc_id is not null"), words_per_shingle, max_bits)
    of_id = groups.groupBy("doc_id").agg(F.max(F.col("doc_id") == F.col("component_id")).alias("stays"), F.count("*").alias("rows"))
    doubtful = written(of_id.where("not stays or rows > 1"), "doubtful")
    moved, clear = parted(docs, doubtful)
    out = clear.union(moved.join(doubtful.hint("merge"), "doc_id", "left_anti").select(*docs.columns))
    repeated = doubtful.where("stays").select("doc_id")
    return out if repeated.isEmpty() else out.union(moved.join(repeated.hint("merge"), "doc_id", "left_semi").select(*docs.columns).dropDuplicates(["doc_id"]))
