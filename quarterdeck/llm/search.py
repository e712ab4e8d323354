"""Exact top-k search by inner product with a pivot table.

The distances of every vector to a set of pivots are computed once. By the triangle inequality
the distance of a query and a candidate is at least the largest difference between their
distances to one pivot, and a distance bounds the inner product of two vectors of known length.
Candidates with the same nearest pivot share one bound. They are evaluated together, in the order of
these bounds, until no bound left can reach the result, so the rest is eliminated without a look at
the vectors.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarterdeck.llm.storage import written

PIVOTS = 24
BLOCK = 8192
QUERY_BLOCK = 1024
QUERIES_AT_ONCE = 128
SCALE = 1024
# The score of a place in the result that no candidate has taken.
FREE = np.iinfo(np.int64).min
BLOCKED = "size int, ids binary, vectors binary, distances binary"


def whole_vectors(rows: DataFrame) -> DataFrame:
    """``vec_id, size, vector array<long>`` with each component x as floor(1024 * x).

    Vectors that are null or hold null or non-finite components are left out, and rows without
    an id. Products of the results must fit into 64 bits.
    """
    sound = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    vector = F.transform("embedding", lambda x: F.floor(x.cast("double") * SCALE))
    return rows.where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & sound).select(F.col("vec_id").cast("long"), F.size("embedding").alias("size"), vector.alias("vector"))


def blocked(vectors: DataFrame, pivots: dict[int, np.ndarray], rows_per_block: int) -> DataFrame:
    """Vectors of one size packed into blocks, with their distances to the pivots."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, list[tuple[np.ndarray, np.ndarray]]] = {}

        def block(size: int) -> pa.RecordBatch:
            ids, vectors = (np.concatenate(x) for x in zip(*held.pop(size)))
            distances = [np.sqrt(((vectors - p).astype(np.float64) ** 2).sum(axis=1)) for p in pivots[size]]
            return pa.RecordBatch.from_arrays([pa.array([size], pa.int32()), *(pa.array([x.tobytes()], pa.binary()) for x in (ids, vectors, np.array(distances)))], ["size", "ids", "vectors", "distances"])

        for batch in batches:
            sizes = batch.column(1).to_numpy()
            for size in np.unique(sizes).tolist():
                part = batch.filter(pa.array(sizes == size))
                ids, vectors = part.column(0).to_numpy(), part.column(2).flatten().to_numpy().reshape(-1, size)
                for at in range(0, len(ids), rows_per_block):
                    held.setdefault(size, []).append((ids[at : at + rows_per_block], vectors[at : at + rows_per_block]))
                    if sum(len(x) for x, _ in held[size]) >= rows_per_block:
                        yield block(size)
        for size in list(held):
            yield block(size)

    return vectors.mapInArrow(pack, BLOCKED)


def products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The inner product of each row of ``left`` with each of ``right``, all of them integers."""
    a, b = left.astype(np.float64), right.astype(np.float64)
    longest = np.sqrt((a**2).sum(axis=1).max() * (b**2).sum(axis=1).max())
    # Floating point is much faster, and exact as long as no partial sum can exceed 53 bits.
    return (a @ b.T).astype(np.int64) if longest < 2**52 else left @ right.T


def best_of_block(queries: tuple, candidates: tuple, k: int) -> np.ndarray:
    """Rows ``query_id, vec_id, score`` of the ``k`` best candidates of one block for each query."""
    query_ids, query_vectors, query_distances = queries
    ids, vectors, distances = candidates
    nearest = distances.argmin(axis=0) if len(distances) else np.zeros(len(ids), np.int64)
    groups = [np.flatnonzero(nearest == pivot) for pivot in np.unique(nearest)]
    query_squares, squares = ((x.astype(np.float64) ** 2).sum(axis=1) for x in (query_vectors, vectors))
    most = np.empty((len(query_ids), len(groups)))
    for g, members in enumerate(groups):
        low, high = distances[:, members].min(axis=1), distances[:, members].max(axis=1)
        least = np.maximum(low[:, None] - query_distances, query_distances - high[:, None]).max(axis=0, initial=0)
        # |q - x|² = |q|² + |x|² - 2 qx; the slack is far above any rounding of the bound.
        both = query_squares + squares[members].max()
        most[:, g] = (both - least**2) / 2 + 1 + 1e-9 * both
    order = np.argsort(-most, axis=1, kind="stable")
    top_ids, top_scores = np.zeros((len(query_ids), k), np.int64), np.full((len(query_ids), k), FREE)

    def evaluate(rows: np.ndarray, members: np.ndarray) -> None:
        scores = products(query_vectors[rows], vectors[members])
        scores[query_ids[rows, None] == ids[members]] = FREE
        least = top_scores[rows, -1]
        if len(members) > k:
            least = np.maximum(least, np.partition(scores, -k, axis=1)[:, -k])
        row, column = np.nonzero((scores >= least[:, None]) & (scores > FREE))
        own = np.append(np.repeat(np.arange(len(rows)), k), row)
        found, score = np.append(top_ids[rows], ids[members[column]]), np.append(top_scores[rows], scores[row, column])
        best = np.lexsort((found, ~score, own))
        best = best[np.searchsorted(own[best], np.arange(len(rows)))[:, None] + np.arange(k)]
        top_ids[rows], top_scores[rows] = found[best], score[best]

    for chosen in order.T:  # the next group of each query
        still = most[np.arange(len(chosen)), chosen] >= top_scores[:, -1]
        for g in np.unique(chosen[still]):
            rows = np.flatnonzero(still & (chosen == g))
            for at in range(0, len(rows), QUERIES_AT_ONCE):
                evaluate(rows[at : at + QUERIES_AT_ONCE], groups[g])
    row, place = np.nonzero(top_scores > FREE)
    return np.stack([query_ids[row], top_ids[row, place], top_scores[row, place]], axis=1)


def top_products(rows: DataFrame, is_query: Column, k: int = 10, pivots: int = PIVOTS) -> DataFrame:
    """``query_id, rank, vec_id, score`` for the rows of ``rows(vec_id, embedding)`` that
    ``is_query`` picks, against all other rows of the same vector size.

    Ties go to the smaller id; a query with fewer than ``k`` candidates gets all. Queries are sent
    in blocks to every part of the candidates, and each part returns its ``k`` best.
    """
    vectors = written(whole_vectors(rows), "vectors")
    sizes = [r["size"] for r in vectors.select("size").distinct().collect()]
    chosen = {s: [np.array(r.vector, dtype=np.int64) for r in vectors.where(F.col("size") == s).orderBy(F.xxhash64("vec_id"), "vec_id").limit(pivots).collect()] for s in sizes}
    count = vectors.where(is_query).count()
    queries = blocked(vectors.where(is_query).repartition(max(1, count // QUERY_BLOCK)), chosen, QUERY_BLOCK)
    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    candidates = blocked(vectors, chosen, BLOCK).withColumn("part", F.pmod(F.xxhash64("ids"), F.lit(parts)))
    names = ["ids", "vectors", "distances"]
    sent = queries.select("size", *(F.col(n).alias(f"query_{n}") for n in names), F.explode(F.expr(f"sequence(0L, {parts - 1}L)")).alias("part"))
    # Copies for all parts are many times the queries, by which Spark would judge them small.
    met = candidates.join(sent.hint("merge"), ["part", "size"]).select("size", *(f"query_{n}" for n in names), *names)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def unpacked(size: int, ids: bytes, vectors: bytes, distances: bytes) -> tuple:
            own = np.frombuffer(ids, np.int64)
            return own, np.frombuffer(vectors, np.int64).reshape(len(own), size), np.frombuffer(distances, np.float64).reshape(-1, len(own))

        for batch in batches:
            for row in range(batch.num_rows):
                size, *packed = (column[row].as_py() for column in batch.columns)
                found = best_of_block(unpacked(size, *packed[:3]), unpacked(size, *packed[3:]), k)
                yield pa.RecordBatch.from_arrays([pa.array(np.ascontiguousarray(c)) for c in found.T], ["query_id", "vec_id", "score"])

    best = met.mapInArrow(search, "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return best.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
