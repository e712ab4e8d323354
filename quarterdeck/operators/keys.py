"""Gap-free surrogate keys and primary-key checks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarterdeck.session import checkpoint_root, sized_partitions

_PID = "_part"
_POS = "_pos"


def surrogate_key(
    df: DataFrame,
    name: str,
    order: Sequence[Column],
    num_partitions: int | None = None,
) -> DataFrame:
    """Number all rows 1..n without gaps in ``order`` and put the key first.

    Works like a distributed ``zipWithIndex``: the rows are range-partitioned and sorted on the
    order (one shuffle whose boundaries come from a sample, so a hot leading key is spread over
    many partitions), then checkpointed so every later read sees the same partitions. Each row's
    key is its position inside its partition plus the number of rows in all earlier partitions;
    only one count per partition is ever combined, never the rows themselves.

    ``order`` should be total up to identical rows; then the keys are the same on every run and
    under every partitioning.
    """
    n = num_partitions or sized_partitions(df)
    checkpoint_root(df.sparkSession)
    ranged = df.repartitionByRange(n, *order).sortWithinPartitions(*order)
    # Reliable checkpoint: the numbering below reads the partitions twice, so they must not be
    # recomputed with different boundaries, and a lost executor must not lose them.
    stable = ranged.checkpoint(eager=True)
    tagged = stable.select(
        "*",
        F.spark_partition_id().alias(_PID),
        F.monotonically_increasing_id().alias(_POS),
    )
    # monotonically_increasing_id puts the partition index in the upper 31 bits and the row's
    # position within the partition in the lower 33.
    local = F.col(_POS) - F.shiftleft(F.col(_PID).cast("long"), 33)
    sizes = stable.groupBy(F.spark_partition_id().alias(_PID)).agg(F.count(F.lit(1)).alias("_rows"))
    offsets = sizes.select(
        _PID,
        (F.sum("_rows").over(_offset_window()) - F.col("_rows")).alias("_offset"),
    )
    # One row per partition: a size bound that does not grow with the data.
    numbered = tagged.join(F.broadcast(offsets), _PID, "left")
    key = (F.coalesce(F.col("_offset"), F.lit(0)) + local + 1).cast("long").alias(name)
    return numbered.select(key, *[F.col(c) for c in df.columns])


def _offset_window():
    from pyspark.sql import Window

    return Window.orderBy(_PID).rowsBetween(Window.unboundedPreceding, Window.currentRow)


def key_violations(df: DataFrame, key: str = "company_id", not_null: Sequence[str] = ("ticker",)) -> DataFrame:
    """Rows that break a primary key or a NOT NULL rule, one per violation and key value.

    ``null_key``: one row (key NULL) when any key is NULL. ``repeated_key``: one row per
    non-NULL key seen more than once. ``null_<column>``: one row per key value, NULL included,
    having rows with that column NULL. ``n_rows`` counts the rows involved.
    """
    grouped = df.groupBy(key).agg(
        F.count(F.lit(1)).alias("n"),
        *[F.count_if(F.col(c).isNull()).alias(f"null_{c}") for c in not_null],
    )
    parts = [
        grouped.where(F.col(key).isNull()).select(F.lit("null_key").alias("violation"), key, F.col("n").alias("n_rows")),
        grouped.where(F.col(key).isNotNull() & (F.col("n") > 1)).select(
            F.lit("repeated_key").alias("violation"), key, F.col("n").alias("n_rows")
        ),
    ]
    for c in not_null:
        parts.append(
            grouped.where(F.col(f"null_{c}") > 0).select(
                F.lit(f"null_{c}").alias("violation"), key, F.col(f"null_{c}").alias("n_rows")
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("violation", F.col(key).cast("long").alias(key), F.col("n_rows").cast("long"))


class KeyViolation(ValueError):
    """Raised when a load would write a table that breaks its key rules."""


def enforce_keys(df: DataFrame, key: str = "company_id", not_null: Sequence[str] = ("ticker",)) -> None:
    """Refuse a write: raise :class:`KeyViolation` when ``df`` breaks its key rules."""
    violations = key_violations(df, key, not_null)
    total = violations.count()
    if total:
        examples = "; ".join(str(r.asDict()) for r in violations.limit(5).collect())
        raise KeyViolation(f"{total} violations of the key rules on {key}, among them {examples}")
