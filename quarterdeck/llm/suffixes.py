"""Removal of repeated passages with a distributed, sparse suffix array.

A byte goes if it lies in a string of ``LENGTH`` bytes that also starts earlier in the corpus.
Sorting the suffixes of every byte would move the corpus a hundred times over. Instead the
windows of ``LENGTH`` bytes are bundled: neighbouring windows whose smallest hashed ``SEED``-byte
token is the same one form a block, and only the suffix at that token is sorted. Equal windows
always have equal leading tokens, so wherever a passage repeats, its blocks repeat with it.

1. Sampled splitters range-partition the suffixes by their leading token and the text around it.
   Each bucket is sorted by multikey quicksort; equal neighbours are repeats. What touches a
   bucket's edge is compared with the next bucket, so a token that floods the corpus may be cut
   across many buckets.
2. Blocks that share the token but not the text around it may still share some windows. Only
   their single windows are sorted in the same way.
3. Each document drops the bytes its repeats cover.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarterdeck.llm.storage import written

LENGTH = 100
SEED = 36
SPREAD = LENGTH - SEED + 1  # tokens that start in one window
SMALL_SEGMENT = 2048
SAMPLED_DOCUMENTS = 64  # one document in so many gives the splitters
SAMPLES_PER_BUCKET = 100
# ``place`` is the first window's start times PLACE plus the number of windows.
PLACE = 128
SUFFIX = "bucket int, key long, content long, doc_id long, place long"
SORTED_NAMES = ["state", "bucket", "lead", "several", "key", "content", "doc_id", "start", "windows"]
SORTED = "state string, bucket int, lead boolean, several boolean, key long, content long, doc_id long, start long, windows int"


def joined(left: np.ndarray, right: np.ndarray, salt: int) -> np.ndarray:
    """Hashes of two strings of hashes, position by position."""
    mixed = left * np.uint64(0x9E3779B97F4A7C15 + 2 * salt) + right * np.uint64(0xC2B2AE3D27D4EB4F - 4 * salt) + np.uint64(salt)
    mixed ^= mixed >> np.uint64(29)
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> np.uint64(32)
    return mixed


class Windows:
    """Hashes at every position of one text of at least ``LENGTH`` bytes."""

    def __init__(self, data: np.ndarray):
        self.count = len(data) - LENGTH + 1
        spans = {1: data.astype(np.uint64)}
        for size in (1, 2, 4, 8, 16, 32):
            spans[2 * size] = joined(spans[size][:-size], spans[size][size:], size)
        self.tokens = joined(spans[32][: len(data) - SEED + 1], spans[32][SEED - 32 :], 3)
        self.hashes = joined(spans[64][: self.count], spans[64][LENGTH - 64 :], 5)
        self.half = spans[32]

    def second_hashes(self, at: np.ndarray) -> np.ndarray:
        """Hashes of the same windows that do not depend on the first ones."""
        return joined(joined(self.half[at], self.half[at + 32], 7), joined(self.half[at + 64], self.half[at + LENGTH - 32], 9), 11)

    def blocks(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Key, content, first window and number of windows of each block."""
        least = self.tokens
        reach = 1
        while 2 * reach <= SPREAD:
            least = np.minimum(least[:-reach], least[reach:])
            reach *= 2
        least = np.minimum(least[: self.count], least[SPREAD - reach : SPREAD - reach + self.count])
        # The leftmost smallest token changes when it leaves the window or a smaller one enters.
        changes = (self.tokens[: self.count - 1] == least[:-1]) | (self.tokens[SPREAD:] < least[:-1])
        starts = np.concatenate([[0], np.flatnonzero(changes) + 1])
        counts = np.diff(np.append(starts, self.count))
        # Two windows cover a block's text, for it holds no more windows than bytes in a window.
        content = joined(joined(self.hashes[starts], self.hashes[starts + counts - 1], 13), counts.astype(np.uint64), 15)
        return least[starts], content, starts, counts


def multikey_quicksort(symbols: list[np.ndarray]) -> np.ndarray:
    """The order that sorts rows by their first symbol, then the second, and so on.

    Splits a segment in three by one symbol; only the middle part moves on to the next symbol.
    Short segments are sorted at once.
    """
    order = np.arange(len(symbols[0]))
    todo = [(0, len(order), 0)]
    while todo:
        low, high, depth = todo.pop()
        rows = order[low:high]
        if high - low <= SMALL_SEGMENT or depth == len(symbols) - 1:
            order[low:high] = rows[np.lexsort([s[rows] for s in reversed(symbols[depth:])])]
            continue
        values = symbols[depth][rows]
        sample = np.sort(values[:: max(1, len(values) // 255)])
        pivot = sample[len(sample) // 2]
        below, above = values < pivot, values > pivot
        order[low:high] = np.concatenate([rows[below], rows[~(below | above)], rows[above]])
        first, last = low + np.count_nonzero(below), high - np.count_nonzero(above)
        todo += [part for part in ((low, first, depth), (first, last, depth + 1), (last, high, depth)) if part[1] - part[0] > 1]
    return order


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The numbers from each start on, as many as its length says."""
    before = np.cumsum(lengths) - lengths
    return np.repeat(starts - before, lengths) + np.arange(lengths.sum())


def bytes_of(text: pa.StringScalar) -> np.ndarray:
    return np.frombuffer(text.as_buffer(), np.uint8) if text.is_valid and text.as_buffer().size else np.empty(0, np.uint8)


class Splitters:
    """Sorted suffixes that divide all others into buckets; none for a single bucket."""

    def __init__(self, rows: list[tuple[int, int, int, int]] = ()):
        self.rows = np.array(sorted(rows), dtype=[(name, np.int64) for name in ("key", "content", "doc_id", "place")])

    def buckets(self, columns: list[np.ndarray]) -> np.ndarray:
        """How many splitters are at or before each suffix."""
        keys = np.ascontiguousarray(self.rows["key"])
        low, high = np.searchsorted(keys, columns[0]), np.searchsorted(keys, columns[0], "right")
        tied = np.flatnonzero(low < high)
        if len(tied):
            rows = np.empty(len(tied), dtype=self.rows.dtype)
            for name, column in zip(self.rows.dtype.names, columns):
                rows[name] = column[tied]
            low[tied] = np.searchsorted(self.rows, rows, "right")
        return low


def suffix_batch(columns: list[tuple], splitters: Splitters) -> pa.RecordBatch:
    """A batch of ``SUFFIX`` rows from arrays of keys, contents, ids, starts and counts."""
    key, content, doc_id, start, windows = (np.concatenate(parts) for parts in zip(*columns)) if columns else [np.empty(0, np.int64)] * 5
    suffixes = [key.view(np.int64), content.view(np.int64), doc_id.astype(np.int64), start.astype(np.int64) * PLACE + windows.astype(np.int64)]
    return pa.RecordBatch.from_arrays([pa.array(splitters.buckets(suffixes).astype(np.int32)), *map(pa.array, suffixes)], ["bucket", "key", "content", "doc_id", "place"])


def block_suffixes(docs: DataFrame, splitters: Splitters) -> DataFrame:
    """The suffix of every block."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for doc_id, text in zip(batch.column(0).to_numpy(), batch.column(1)):
                data = bytes_of(text)
                if len(data) >= LENGTH:
                    keys, contents, starts, counts = Windows(data).blocks()
                    found.append((keys, contents, np.full(len(keys), doc_id), starts, counts))
            yield suffix_batch(found, splitters)

    return docs.where("doc_id is not null").select(F.col("doc_id").cast("long"), "text").mapInArrow(cut, SUFFIX)


def window_suffixes(docs: DataFrame, splitters: Splitters, spans: DataFrame) -> DataFrame:
    """One suffix for each single window of the blocks in ``spans(doc_id, spans)``."""
    texts = docs.select(F.col("doc_id").cast("long"), "text").join(spans.hint("shuffle_hash"), "doc_id")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc_id, text, spans in zip(batch.column(0).to_numpy(), batch.column(1), batch.column(2)):
                first, count = (x.to_numpy().astype(np.int64) for x in spans.values.flatten())
                # Only the text of these blocks is hashed, one block after the other.
                reach = count + LENGTH - 1
                own = Windows(bytes_of(text)[ranges(first, reach)])
                starts, at = ranges(first, count), ranges(np.cumsum(reach) - reach, count)
                yield suffix_batch([(own.hashes[at], own.second_hashes(at), np.full(len(at), doc_id), starts, np.ones(len(at)))], splitters)

    return texts.select("doc_id", "text", "spans").mapInArrow(cut, SUFFIX)


def spans_by_document(blocks: DataFrame) -> DataFrame:
    return blocks.groupBy("doc_id").agg(F.collect_set(F.struct("start", "windows")).alias("spans"))


def sampled_splitters(suffixes: DataFrame, buckets: int) -> Splitters:
    """Splitters at equal steps through a bounded sample of ``suffixes``."""
    names = ["key", "content", "doc_id", "place"]
    rows = sorted(tuple(r) for r in suffixes.select(*names).orderBy(F.xxhash64(*names)).limit(SAMPLES_PER_BUCKET * buckets).collect())
    return Splitters({rows[i * len(rows) // buckets] for i in range(1, buckets)} if rows else ())


def sort_suffixes(docs: DataFrame, suffixes: Callable[[DataFrame, Splitters], DataFrame]) -> DataFrame:
    """``state, doc_id, start, windows``: the ``repeat`` suffixes, and the ``partial`` ones that
    are first with their content but share their key with another content.

    There are ``spark.sql.shuffle.partitions`` buckets, each sorted in the memory of one task.
    """

    def bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        full = [b for b in batches if b.num_rows]
        if not full:
            return
        columns = [c.to_numpy() for c in pa.Table.from_batches(full).columns[1:]]
        del full
        order = multikey_quicksort(columns)
        key, content, doc_id, place = (c[order] for c in columns)
        start = place // PLACE
        columns = [key, content, doc_id, start, (place % PLACE).astype(np.int32)]
        new_key = np.concatenate([[True], key[1:] != key[:-1]])
        first = new_key | np.concatenate([[True], content[1:] != content[:-1]])
        # A repeated row of the input repeats its suffixes in place; that is no earlier start.
        twin = np.concatenate([[False], ~first[1:] & (doc_id[1:] == doc_id[:-1]) & (start[1:] == start[:-1])])
        group = np.cumsum(new_key) - 1
        several = (np.bincount(group, weights=first) > 1)[group]
        state = np.where(~first & ~twin, "repeat", np.where(first & several, "partial", ""))
        # The first suffix, and a lone content at the end, depend on the neighbouring buckets.
        last = int(np.flatnonzero(new_key)[-1])
        state[0] = "edge"
        if not several[last]:
            state[last] = "edge"
        kept = np.flatnonzero(state != "")
        number = TaskContext.get().partitionId()
        end = np.array([len(key) - 1])
        for chosen, states in ((kept, state[kept]), (end, np.array(["end"]))):
            for at in range(0, len(chosen), 65536):
                part = chosen[at : at + 65536]
                head = [pa.array(states[at : at + 65536].astype(object), pa.string()), pa.array(np.full(len(part), number, np.int32)), pa.array(part == 0), pa.array(several[part])]
                yield pa.RecordBatch.from_arrays([*head, *(pa.array(c[part]) for c in columns)], SORTED_NAMES)

    count = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sample = docs.where(F.pmod(F.xxhash64("doc_id"), F.lit(SAMPLED_DOCUMENTS)) == 0)
    splitters = sampled_splitters(suffixes(sample, Splitters()), count)
    buckets = suffixes(docs, splitters).repartitionById(count, "bucket")
    found = written(buckets.mapInArrow(bucket, SORTED), "suffixes")
    edges = across_boundaries(found.where("state in ('edge', 'end')").orderBy("bucket").toArrow().to_pylist())
    inner = found.where("state in ('repeat', 'partial')").select("state", "doc_id", "start", "windows")
    if not edges:
        return inner
    return inner.union(found.sparkSession.createDataFrame(edges, "state string, doc_id long, start long, windows int"))


def across_boundaries(rows: list[dict]) -> list[tuple]:
    """Decide the suffixes at the edges of the buckets; at most three rows come from each."""
    buckets: dict[int, list[dict]] = {}
    for row in rows:
        buckets.setdefault(row["bucket"], []).append(row)
    numbers = sorted(buckets)
    end = {n: next(r for r in buckets[n] if r["state"] == "end") for n in numbers}
    lead = {n: next(r for r in buckets[n] if r["state"] == "edge" and r["lead"]) for n in numbers}
    decided = []
    for i, n in enumerate(numbers):
        before = end[numbers[i - 1]] if i else None
        after = lead[numbers[i + 1]] if i + 1 < len(numbers) else None
        for row in (r for r in buckets[n] if r["state"] == "edge"):
            shared = row["lead"] and before is not None and before["key"] == row["key"]
            goes_on = after is not None and after["key"] == row["key"]
            place = row["doc_id"], row["start"], row["windows"]
            if shared and before["content"] == row["content"]:
                if (before["doc_id"], before["start"]) != (row["doc_id"], row["start"]):
                    decided.append(("repeat", *place))
            elif shared or goes_on or row["several"]:
                decided.append(("partial", *place))
    return decided


def covered(size: int, starts: np.ndarray, windows: np.ndarray) -> np.ndarray:
    """Which of ``size`` bytes lie in the given runs of windows."""
    change = np.zeros(size + 1, dtype=np.int64)
    np.add.at(change, starts, 1)
    np.add.at(change, starts + windows + LENGTH - 1, -1)
    return np.cumsum(change[:-1]) > 0


def remove_repeats(docs: DataFrame) -> DataFrame:
    """``doc_id, n_bytes, n_removed, n_spans, kept_sha256, removed`` for every row of
    ``docs(doc_id, text)``; ``removed`` lists the start and end of each run of bytes to drop.

    Earlier means a smaller id, or the same text and an earlier start. A null text is empty. A row
    without an id has no place in that order and stays whole. Rows that repeat an id must repeat its text; they
    count as one document.
    """
    blocks = sort_suffixes(docs, block_suffixes)
    shared = spans_by_document(blocks.where("state = 'partial'"))
    windows = sort_suffixes(docs, lambda part, splitters: window_suffixes(part, splitters, shared))
    spans = spans_by_document(blocks.where("state = 'repeat'").union(windows.where("state = 'repeat'")))

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, spans in zip(batch.column(1), batch.column(2)):
                data = bytes_of(text)
                own = spans.values.flatten() if spans.is_valid else [pa.array([], pa.int64())] * 2
                gone = covered(len(data), own[0].to_numpy().astype(np.int64), own[1].to_numpy().astype(np.int64))
                edges = np.flatnonzero(np.diff(np.concatenate([[False], gone, [False]]).astype(np.int8)))
                runs = [{"start": a, "end": b} for a, b in edges.reshape(-1, 2).tolist()]
                rows.append((len(data), int(gone.sum()), len(runs), hashlib.sha256(data[~gone].tobytes()).hexdigest(), runs))
            columns = list(zip(*rows)) or [[]] * 5
            kinds = [pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))]
            yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, columns, kinds)], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "removed"])

    texts = docs.select(F.col("doc_id").cast("long"), "text").join(spans.hint("shuffle_hash"), "doc_id", "left")
    return texts.select("doc_id", "text", "spans").mapInArrow(clean, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, removed array<struct<start:long,end:long>>")
