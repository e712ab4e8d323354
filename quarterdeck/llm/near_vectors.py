"""Near-duplicate vectors by cosine, through inverted lists of product-quantised residuals.

A coarse codebook deals the vectors into lists, and each list holds short codes of what its entry
leaves over. A vector is compared with the codes of its own list and of every list that could hold
a partner. Those probes suffice: if two vectors within the greatest allowed distance ``d`` lie in
different lists, a plane between the two entries separates them, and one of them is at most ``d / 2``
away from it. So each vector visits the lists whose plane is that close, and of each linked pair at
least one meets the other. Table lookups then give the distance between the vector and each code;
what exceeds ``d`` by more than the code's own known error is no partner, and the rest are compared
by their exact cosine.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarterdeck.llm.graph import connected_components
from quarterdeck.llm.sampling import hashed_sample
from quarterdeck.llm.storage import written

# The codebooks are fitted on about so many vectors; every vector is indexed.
SAMPLE = 32_768
ROWS_PER_LIST = 1024
MOST_LISTS = 2048
SUBSPACES = 8
CODES = 256
# Longer lists are met in blocks of this many vectors.
BLOCK = 8192
QUERIES_AT_ONCE = 256
SLACK = 1e-4  # far above the rounding of single-precision tables


def squares(rows: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Squared distances between all rows and all entries."""
    return np.maximum((rows**2).sum(axis=1)[:, None] - 2 * rows @ entries.T + (entries**2).sum(axis=1), 0)


def nearest(rows: np.ndarray, entries: np.ndarray) -> np.ndarray:
    return np.concatenate([squares(rows[at : at + 4096], entries).argmin(axis=1) for at in range(0, len(rows), 4096)])


def means(rows: np.ndarray, size: int, rounds: int = 8) -> np.ndarray:
    """A codebook of at most ``size`` entries by k-means, starting from the first rows."""
    entries = rows[:size].copy()
    for _ in range(rounds):
        own = nearest(rows, entries)
        order = np.argsort(own, kind="stable")
        used, first = np.unique(own[order], return_index=True)
        entries[used] = np.add.reduceat(rows[order], first) / np.diff([*first, len(rows)])[:, None]
    return entries


def unit(vectors: np.ndarray) -> np.ndarray:
    # Scaling by the largest component first keeps squares of extreme values finite.
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.sqrt((vectors**2).sum(axis=1, keepdims=True))


@dataclass
class VectorIndex:
    """Coarse entries, and one codebook of residuals per subspace."""

    entries: np.ndarray
    subspaces: list[slice]
    books: list[np.ndarray]

    @classmethod
    def fit(cls, vectors: np.ndarray, lists: int) -> VectorIndex:
        entries = means(vectors, lists)
        left = vectors - entries[nearest(vectors, entries)]
        cuts = np.linspace(0, vectors.shape[1], min(SUBSPACES, vectors.shape[1]) + 1).astype(int).tolist()
        subspaces = [slice(a, b) for a, b in zip(cuts, cuts[1:])]
        return cls(entries, subspaces, [means(left[:, s], CODES) for s in subspaces])

    @cached_property
    def between(self) -> np.ndarray:
        return np.sqrt(squares(self.entries, self.entries))

    def place(self, vectors: np.ndarray, farthest: float) -> tuple[np.ndarray, list[np.ndarray], np.ndarray, np.ndarray]:
        """List of each vector, other lists it must visit, its code, and the error of the code."""
        away = squares(vectors, self.entries)
        own = away.argmin(axis=1)
        # Twice the distance to the separating plane, times the distance between the entries.
        visits = away - away[np.arange(len(own)), own][:, None] <= (farthest + SLACK) * self.between[own] + SLACK
        visits[np.arange(len(own)), own] = False
        left = vectors - self.entries[own]
        codes = np.stack([nearest(left[:, s], book) for s, book in zip(self.subspaces, self.books)], axis=1)
        error = sum(((left[:, s] - book[codes[:, i]]) ** 2).sum(axis=1) for i, (s, book) in enumerate(zip(self.subspaces, self.books)))
        return own, [np.flatnonzero(row) for row in visits], codes.astype(np.uint8), np.sqrt(error)

    def distances(self, queries: np.ndarray, entry: int, codes: np.ndarray) -> np.ndarray:
        """Distances of whole queries to the codes of one list, by table lookup."""
        left = queries - self.entries[entry]
        total = np.zeros((len(queries), len(codes)), np.float32)
        for i, (s, book) in enumerate(zip(self.subspaces, self.books)):
            total += squares(left[:, s], book).astype(np.float32)[:, codes[:, i]]
        return np.sqrt(total)


@dataclass
class Listed:
    """The vectors of one block of a list, joined up as links between them are found."""

    ids: np.ndarray
    copies: np.ndarray
    vectors: np.ndarray
    codes: np.ndarray
    errors: np.ndarray
    visits: np.ndarray

    def __post_init__(self):
        self.component = np.arange(len(self.ids))

    def meet(self, index: VectorIndex, entry: int, ids: np.ndarray, copies: np.ndarray, lists: np.ndarray, vectors: np.ndarray, cosine: float, farthest: float):
        """``id, links, other`` for queries and listed vectors that link.

        ``links`` counts the partners and their copies; some rows name another vector of the same
        component, and together they connect whatever is linked here.
        """
        near = index.distances(vectors, entry, self.codes) <= farthest + self.errors + SLACK
        # Of a pair in two lists that visit each other, only the meeting in the lower list counts.
        same = lists == entry
        near &= np.where(same[:, None], ids[:, None] < self.ids, ~self.visits[:, lists].T | (entry < lists)[:, None])
        some = np.flatnonzero(near.any(axis=0))
        linked = near[:, some] & (vectors @ self.vectors[some].T >= cosine)
        rows = np.flatnonzero(linked.any(axis=1))
        for row in rows:
            joined = np.unique(self.component[some[linked[row]]])
            for other in joined:
                yield int(ids[row]), 0, int(self.ids[other])
            if len(joined) > 1:
                self.component[np.isin(self.component, joined)] = joined[0]
        for i, links in zip(ids[rows], linked[rows] @ self.copies[some]):
            yield int(i), int(links), None
        for i, links in zip(self.ids[some], copies @ linked):
            if links:
                yield int(i), int(links), None


def comparable(rows: DataFrame) -> DataFrame:
    """``vec_id, label, size, vector``: rows with an id, a label and a vector of finite components
    that are not all zero. Shorter vectors are filled up with zeros to the longest."""
    sound = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("embedding", lambda x: x != 0)
    rows = rows.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & sound).select("vec_id", "label", F.size("embedding").alias("size"), F.transform("embedding", lambda x: x.cast("double")).alias("vector"))
    widest = rows.agg(F.max("size")).first()[0] or 0
    return rows.withColumn("vector", F.concat("vector", F.array_repeat(F.lit(0.0), F.lit(widest) - F.col("size"))))


def meetings(rows: DataFrame, index: VectorIndex, cosine: float) -> DataFrame:
    """``id, links, other`` as in ``Listed.meet``, for ``rows(id, copies, label, size, vector)``."""
    farthest = float(np.sqrt(max(0.0, 2 - 2 * cosine)))
    shared = rows.sparkSession.sparkContext.broadcast(index)  # of bounded size

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 1024):
                part = batch.slice(at, 1024)
                vectors = unit(part.column(4).flatten().to_numpy().reshape(part.num_rows, -1))
                own, visits, codes, errors = shared.value.place(vectors, farthest)
                binary = lambda x: pa.array([row.tobytes() for row in x], pa.binary())
                yield pa.RecordBatch.from_arrays(
                    [*part.columns[:4], pa.array(own, pa.int32()), pa.array(visits, pa.list_(pa.int32())), binary(codes), pa.array(errors, pa.float64()), binary(vectors)],
                    ["id", "copies", "label", "size", "list", "visits", "code", "error", "vector"],
                )

    kind = rows.schema["label"].dataType.simpleString()
    placed = written(
        rows.select("id", "copies", "label", "size", "vector").mapInArrow(place, f"id long, copies long, label {kind}, size int, list int, visits array<int>, code binary, error double, vector binary"), "index"
    )
    key = ["label", "size", "list"]
    lists = written(placed.groupBy(*key).count().select(*key, F.monotonically_increasing_id().alias("group"), F.ceil(F.col("count") / BLOCK).cast("int").alias("blocks")), "lists")
    stored = placed.join(lists, key).select("group", F.pmod(F.xxhash64("id"), "blocks").cast("int").alias("block"), F.lit(False).alias("asks"), F.col("list").alias("entry"), *placed.drop("label", "size").columns)
    asking = placed.withColumns({"own": F.col("list"), "list": F.explode(F.concat(F.array("list"), "visits"))}).join(lists, key)
    asking = asking.select(
        "group", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"), F.lit(True).alias("asks"), F.col("list").alias("entry"), "id", "copies", F.col("own").alias("list"),
        F.lit(None).cast("array<int>").alias("visits"), F.lit(None).cast("binary").alias("code"), F.lit(None).cast("double").alias("error"), "vector",
    )

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, here, waiting, listed = shared.value, None, [], None

        def vectors_of(part: pa.RecordBatch) -> np.ndarray:
            return np.frombuffer(b"".join(part.column("vector").to_pylist()), np.float64).reshape(part.num_rows, -1)

        def gathered() -> Listed:
            ids, copies, errors = (np.concatenate([p.column(c).to_numpy() for p in waiting]) for c in ("id", "copies", "error"))
            visits = np.zeros((len(ids), len(own.entries)), bool)
            for row, lists in enumerate(x for p in waiting for x in p.column("visits").to_pylist()):
                visits[row, lists] = True
            codes = np.frombuffer(b"".join(x for p in waiting for x in p.column("code").to_pylist()), np.uint8).reshape(len(ids), -1)
            return Listed(ids, copies, np.concatenate([vectors_of(p) for p in waiting]), codes, errors, visits)

        for batch in batches:
            places = np.stack([batch.column(i).to_numpy(zero_copy_only=False).astype(np.int64) for i in range(3)], axis=1)
            cuts = np.flatnonzero((places[1:] != places[:-1]).any(axis=1)) + 1
            for a, b in zip([0, *cuts.tolist()], [*cuts.tolist(), len(places)] if len(places) else []):
                part, (group, block, asks) = batch.slice(a, b - a), places[a].tolist()
                if (group, block) != here:
                    here, waiting, listed = (group, block), [], None
                if not asks:  # a list comes before those who ask it
                    waiting.append(part)
                    continue
                if waiting:
                    listed, waiting = gathered(), []
                if listed is None:
                    continue
                for at in range(0, part.num_rows, QUERIES_AT_ONCE):
                    some = part.slice(at, QUERIES_AT_ONCE)
                    ids, copies, lists = (some.column(c).to_numpy() for c in ("id", "copies", "list"))
                    found = list(listed.meet(own, some.column("entry")[0].as_py(), ids, copies, lists, vectors_of(some), cosine, farthest))
                    if found:
                        yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in zip(*found)], ["id", "links", "other"])

    met = stored.unionByName(asking).repartition("group", "block").sortWithinPartitions("group", "block", "asks")
    return met.mapInArrow(meet, "id long, links long, other long")


def near_vectors(rows: DataFrame, cosine: float = 0.98, sample: int = SAMPLE) -> DataFrame:
    """``vec_id, n_links, component_id, kept`` for every row of ``rows(vec_id, embedding, label)``.

    Two vectors link if their labels and lengths are equal and their cosine is at least ``cosine``.
    ``n_links`` counts the other vectors linked directly, ``component_id`` is the smallest id reachable
    by links, and that vector is ``kept``. Equal vectors are compared once, whatever their number.
    Vectors that are null, empty or zero or hold null or non-finite components, and those without an id
    or label, link with nothing. Rows that share an id count as one node of the graph.
    """
    usable = comparable(rows)
    key = ["label", "size", "vector"]
    distinct = written(usable.groupBy(*key).agg(F.min("vec_id").alias("id"), F.count("*").alias("copies")), "distinct")
    known = hashed_sample(distinct.select("id", "vector"), "id", sample).orderBy(F.xxhash64("id"), "vector").select("vector").toArrow()["vector"].combine_chunks()
    alone = rows.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    if not len(known):
        return alone
    index = VectorIndex.fit(unit(known.flatten().to_numpy().reshape(len(known), -1)), max(1, min(MOST_LISTS, distinct.count() // ROWS_PER_LIST)))
    met = written(meetings(distinct, index, cosine), "meetings")
    component = connected_components(met.where("other is not null").select(F.col("id").alias("a"), F.col("other").alias("b")))
    links = met.where("links > 0").groupBy("id").agg(F.sum("links").alias("links"))
    of_distinct = distinct.join(links, "id", "left").join(component.withColumnRenamed("node", "id"), "id", "left").where("copies > 1 or links > 0 or component is not null")
    of_distinct = written(of_distinct.select(*key, (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("links"), F.coalesce("component", "id").alias("component")), "linked")
    found = usable.join(of_distinct, key).groupBy("vec_id").agg(F.max("links").alias("links"), F.min("component").alias("component"))
    return alone.select("vec_id").join(found, "vec_id", "left").select(
        "vec_id", F.coalesce("links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component", "vec_id").alias("component_id"),
        F.coalesce(F.col("vec_id") == F.coalesce("component", "vec_id"), F.lit(True)).alias("kept"),
    )
