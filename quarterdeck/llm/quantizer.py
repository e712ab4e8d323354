"""Short codes for vectors: product quantisation with codebooks from exact integer k-means.

Each vector is cut into equal parts, and each part position has a codebook of its own. Moving all
parts to their nearest entries again and again would compare every part with every entry in every
round. Instead, each part keeps its ``b`` closest entries with ordered lower bounds on their
distances, and one outer bound for all other entries. When entries move, the bounds shrink by how far
they moved; only entries whose bound no longer exceeds the distance to the part's own entry are
measured again, in whole numbers. After each round ``b`` falls to what the parts still needed.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarterdeck.llm.storage import written

SCALE = 1024
# Whole components stay below this, so that squared distances fit into 64 bits.
LARGEST = 1 << 28
CLOSEST = 16
# The share of parts whose needs decide how many closest entries are kept.
SERVED = 0.99


def measured(parts: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Exact squared distances between rows of equal shape."""
    return ((parts - entries) ** 2).sum(axis=-1)


def rounded_down(bounds: np.ndarray) -> np.ndarray:
    """Bounds in half the space, never above the given ones."""
    return np.nextafter(bounds.astype(np.float32), np.float32(-np.inf))


def scan(parts: np.ndarray, book: np.ndarray, closest: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ``closest`` entries of each part in order of distance (ties: lower index), their
    distances, and the distance of the next one."""
    squares = (parts**2).sum(axis=1)[:, None] - 2 * parts @ book.T + (book**2).sum(axis=1)
    order = np.argsort(squares, axis=1, kind="stable")[:, : closest + 1]
    distances = np.sqrt(np.take_along_axis(squares, order, axis=1))
    outer = distances[:, closest] if order.shape[1] > closest else np.full(len(parts), np.inf)
    return order[:, :closest], distances[:, :closest], outer


def reassign(
    parts: np.ndarray, book: np.ndarray, moved: np.ndarray, entries: np.ndarray, lower: np.ndarray, outer: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Bring the closest entries of each part up to date after the entries moved by ``moved``.

    The first entry is the part's own. Returns entries, bounds, outer bounds, and how many bounds had
    to be checked for each part (the number of entries where all had to be measured).
    """
    rows = np.arange(len(parts))
    # Rounding of the distances stays far below this slack.
    lower = lower - moved[entries] * (1 + 1e-9) - 1e-6
    outer = outer - moved.max() * (1 + 1e-9) - 1e-6
    lower[:, 0] = -np.inf
    order = np.argsort(lower, axis=1, kind="stable")
    entries, lower = (np.take_along_axis(x, order, axis=1) for x in (entries, lower))
    best = measured(parts, book[entries[:, 0]])
    lower[:, 0] = np.sqrt(best)
    checked = np.zeros(len(parts), np.int64)
    for j in range(1, entries.shape[1]):
        unsure = rows[lower[:, j] <= np.sqrt(best)]
        if not len(unsure):
            break
        checked[unsure] = j
        squares = measured(parts[unsure], book[entries[unsure, j]])
        lower[unsure, j] = np.sqrt(squares)
        closer = (squares < best[unsure]) | ((squares == best[unsure]) & (entries[unsure, j] < entries[unsure, 0]))
        swapped = unsure[closer]
        best[swapped] = squares[closer]
        for x in (entries, lower):
            x[swapped, 0], x[swapped, j] = x[swapped, j], x[swapped, 0]
    lost = rows[outer <= np.sqrt(best)]
    if len(lost):
        entries[lost], lower[lost], outer[lost] = scan(parts[lost], book, entries.shape[1])
        checked[lost] = len(book)
    return entries, lower, outer, checked


def whole_parts(rows: DataFrame, parts: int) -> DataFrame:
    """``vec_id, label, vector array<int>`` with each component x as floor(1024 * x).

    Left out are vectors that are null, empty or hold null or non-finite components, and those whose
    length differs from that of the vector with the smallest id.
    """
    sound = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = rows.where((F.size("embedding") > 0) & sound)
    first = rows.select(F.min_by(F.size("embedding"), F.struct(F.col("vec_id").isNull(), "vec_id", F.size("embedding")))).first()[0]
    if first is not None and first % parts:
        raise ValueError(f"vectors of {first} components cannot be cut into {parts} equal parts")
    whole = lambda x: F.floor(x.cast("double") * SCALE)
    fitting = lambda x: F.when(F.abs(whole(x)) < LARGEST, whole(x)).otherwise(F.raise_error(F.lit(f"a component exceeds {LARGEST // SCALE}"))).cast("int")
    return rows.where(F.size("embedding") == F.lit(first)).select("vec_id", "label", F.transform("embedding", fitting).alias("vector"))


def vector_codes(rows: DataFrame, parts: int = 4, size: int = 256, rounds: int = 4, closest: int = CLOSEST) -> DataFrame:
    """``vec_id, code, error, label_error, codebooks_sha256`` for the usable rows of
    ``rows(vec_id, embedding, label)``; ``whole_parts`` says which those are.

    A codebook starts as the parts of the ``size`` (at most 256) smallest ids. In each round every part
    goes to its nearest entry, ties to the lower index, and each entry then becomes the mean of its
    parts, rounded down; entries without parts stay. ``code`` holds the final entries in hexadecimal,
    ``error`` the squared distances to them and ``label_error`` their sum over equal labels (nulls
    together). Each round is a written table. Only codebooks and sums per entry reach the driver.
    """
    if not 0 < size <= 256:
        raise ValueError("a code of two digits tells at most 256 entries apart")
    vectors = whole_parts(rows, parts)
    starts = vectors.orderBy(F.col("vec_id").asc_nulls_last(), "vector").select("vector").limit(size).collect()
    columns = f"vec_id {vectors.schema['vec_id'].dataType.simpleString()}, label {vectors.schema['label'].dataType.simpleString()}"
    if not starts:
        return vectors.select("vec_id", F.lit("").alias("code"), F.lit(0).cast("long").alias("error"), F.lit(0).cast("long").alias("label_error"), F.lit("").alias("codebooks_sha256"))
    books = np.array([r.vector for r in starts], np.int64).reshape(len(starts), parts, -1).swapaxes(0, 1)
    _, size, width = books.shape
    closest = min(closest, size)
    state = f"{columns}, vector binary, entries binary, lower binary, outer binary, checked array<int>, error long"
    names = ["vec_id", "label", "vector", "entries", "lower", "outer", "checked", "error"]

    def packed(batch: pa.RecordBatch, vector: np.ndarray, found: list[tuple], books: np.ndarray, keep: int) -> pa.RecordBatch:
        """State rows that keep the ``keep`` closest entries of each part."""
        entries, lower, outer, checked = (np.stack(x, axis=1) for x in zip(*found))
        order = np.argsort(lower[:, :, 1:], axis=2, kind="stable") + 1
        order = np.concatenate([np.zeros((*order.shape[:2], 1), np.int64), order], axis=2)
        entries, lower = (np.take_along_axis(x, order, axis=2) for x in (entries, lower))
        if keep < lower.shape[2]:
            outer = np.minimum(outer, lower[:, :, keep])
        own = np.stack([books[i][entries[:, i, 0]] for i in range(parts)], axis=1)
        binary = lambda x: pa.array([row.tobytes() for row in x], pa.binary())
        return pa.RecordBatch.from_arrays(
            [batch.column(0), batch.column(1), binary(vector.astype(np.int32)), binary(entries[:, :, :keep].astype(np.uint8)), binary(rounded_down(lower[:, :, :keep])),
             binary(rounded_down(outer)), pa.array(checked.tolist(), pa.list_(pa.int32())), pa.array(measured(vector, own).sum(axis=1), pa.int64())], names)

    def unpacked(column: pa.Array, kind: type, *shape: int) -> np.ndarray:
        return np.frombuffer(b"".join(column.to_pylist()), kind).reshape(len(column), *shape)

    def first_round(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                vector = batch.column(2).flatten().to_numpy().astype(np.int64).reshape(-1, parts, width)
                found = [(*scan(vector[:, i], books[i], closest), np.zeros(len(vector), np.int64)) for i in range(parts)]
                yield packed(batch, vector, found, books, closest)

    def next_round(books: np.ndarray, moved: np.ndarray, keep: int):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                if batch.num_rows:
                    vector = unpacked(batch.column(2), np.int32, parts, width).astype(np.int64)
                    entries = unpacked(batch.column(3), np.uint8, parts, -1).astype(np.int64)
                    lower = unpacked(batch.column(4), np.float32, parts, -1).astype(np.float64)
                    outer = unpacked(batch.column(5), np.float32, parts).astype(np.float64)
                    found = [reassign(vector[:, i], books[i], moved[i], entries[:, i], lower[:, i], outer[:, i]) for i in range(parts)]
                    yield packed(batch, vector, found, books, keep)

        return run

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Sum and number of the parts of each entry, once per task."""
        total = np.zeros((parts, size, width + 1), np.int64)
        for batch in batches:
            if batch.num_rows:
                vector = unpacked(batch.column(0), np.int32, parts, width)
                own = unpacked(batch.column(1), np.uint8, parts, -1)[:, :, 0]
                for i in range(parts):
                    np.add.at(total[i, :, :width], own[:, i], vector[:, i])
                    total[i, :, width] += np.bincount(own[:, i], minlength=size)
        slots = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(slots), pa.array(total.ravel()[slots])], ["slot", "total"])

    current = written(vectors.mapInArrow(first_round, state), "codes")
    keep = closest
    for done in range(rounds):
        # At most parts * size * (width + 1) sums, whatever the number of vectors.
        total = np.zeros(parts * size * (width + 1), np.int64)
        for r in current.select("vector", "entries").mapInArrow(sums, "slot long, total long").groupBy("slot").agg(F.sum("total").alias("total")).collect():
            total[r.slot] = r.total
        total, count = np.split(total.reshape(parts, size, width + 1), [width], axis=2)
        before, books = books, np.where(count > 0, total // np.maximum(count, 1), books)
        if done:  # the first assignment measured everything and tells nothing about needs
            needed = current.select(F.explode("checked").alias("n")).where(F.col("n") < keep).agg(F.percentile_approx("n", SERVED)).first()[0]
            keep = min(keep, max(2, (needed or 0) + 2))
        moved = np.sqrt(measured(books, before))
        current = written(current.mapInArrow(next_round(books, moved, keep), state), "codes", instead_of=current)
    checksum = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    # Two digits for each of the entries kept; a part's own entry comes first.
    code = F.concat(*(F.substring(F.hex("entries"), 1 + 2 * keep * i, 2) for i in range(parts)))
    of_label = current.groupBy(F.col("label").alias("same_label")).agg(F.sum("error").alias("label_error"))
    return current.join(of_label, F.col("label").eqNullSafe(F.col("same_label"))).select(
        "vec_id", F.lower(code).alias("code"), "error", "label_error", F.lit(checksum).alias("codebooks_sha256")
    )
