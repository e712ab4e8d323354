"""Percent ranks over large groups without moving a group into one task.

``percent_rank()`` over a window sorts each window partition inside one task; over a whole table
(no partition) that is a single task. A percent rank depends only on how many of the group's rows
hold each value, so the rows are first counted per value, which also folds ties before anything is
shuffled. The distinct values are then range-partitioned (the boundaries come from a sample, so a
large group is spread over many tasks) and summed within each range; the ranges' own totals, one
row per range and group, complete the sums.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarterdeck.session import checkpoint_root

VALUES_PER_PARTITION = 4_000_000


def percent_ranks(
    df: DataFrame,
    specs: Sequence[tuple[str, str, bool]],
    partition_cols: Sequence[str] = (),
    num_partitions: int | None = None,
) -> DataFrame:
    """Add one percent rank per ``(order_col, out, ascending)`` in ``specs``: the share of the
    group's other rows that come strictly before the row.

    Equals ``percent_rank()`` over ``Window.partitionBy(partition_cols).orderBy(order_col)``
    (NULLs first ascending, last descending); 0 for a group of one. The order columns must share
    one type. All of them are counted and ranged together.
    """
    checkpoint_root(df.sparkSession)
    stable = df.checkpoint(eager=True)
    groups = [f"_group{i}" for i in range(len(partition_cols))]
    values = F.explode(F.array(*(F.struct(F.lit(i).alias("_spec"), F.col(c).alias("_value")) for i, (c, _, _) in enumerate(specs))))
    counted = (
        stable.select(*[F.col(c).alias(g) for c, g in zip(partition_cols, groups)], values.alias("_pair"))
        .groupBy("_pair._spec", *groups, "_pair._value")
        .agg(F.count(F.lit(1)).alias("_rows"))
    )
    keys = ["_spec", *groups]
    if num_partitions is None:
        floor = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        num_partitions = max(floor, stable.count() * len(specs) // VALUES_PER_PARTITION)
    # Checkpointed because the ranges are read twice and must not move in between.
    ranged = (
        counted.repartitionByRange(num_partitions, *keys, "_value")
        .select("*", F.spark_partition_id().alias("_part"))
        .checkpoint(eager=True)
    )
    earlier = Window.rowsBetween(Window.unboundedPreceding, -1)
    ranges = ranged.groupBy(*keys, "_part").agg(F.sum("_rows").alias("_size")).select(
        *[F.col(k).alias(f"{k}_of") for k in keys],
        F.col("_part").alias("_part_of"),
        F.coalesce(F.sum("_size").over(_frame(earlier, keys, "_part")), F.lit(0)).alias("_before_range"),
        F.sum("_size").over(Window.partitionBy(*keys)).alias("_total"),
    )
    within = F.coalesce(F.sum("_rows").over(_frame(earlier, [*keys, "_part"], "_value")), F.lit(0))
    same_range = [F.col(k).eqNullSafe(F.col(f"{k}_of")) for k in [*keys, "_part"]]
    placed = ranged.withColumn("_within", within).join(ranges, same_range).withColumn(
        "_lower", F.col("_before_range") + F.col("_within")
    )
    out = stable
    for i, (order_col, name, ascending) in enumerate(specs):
        before = F.col("_lower") if ascending else F.col("_total") - F.col("_lower") - F.col("_rows")
        rank = F.when(F.col("_total") > 1, before / (F.col("_total") - 1)).otherwise(F.lit(0.0)).cast("double")
        ranks = placed.where(F.col("_spec") == i).select(*groups, "_value", rank.alias(name))
        same = [F.col(c).eqNullSafe(F.col(g)) for c, g in zip([*partition_cols, order_col], [*groups, "_value"])]
        out = out.join(ranks, same).drop(*groups, "_value")
    return out


def _frame(rows, keys: Sequence[str], order: str):
    return rows.partitionBy(*keys).orderBy(F.col(order).asc_nulls_first())


def running_totals(df: DataFrame, groups: Sequence[str], order: Sequence[str], value: str, out: str) -> DataFrame:
    """Add the sum of ``value`` over all earlier rows of the group in ascending ``order``.

    Rows are dealt by ranges of the order, so a large group is spread over many tasks; the sums of
    whole ranges, one row per range and group, complete those within a range.
    """
    checkpoint_root(df.sparkSession)
    # Checkpointed because the ranges are read twice and must not move in between.
    ranged = df.repartitionByRange(*groups, *order).select("*", F.spark_partition_id().alias("_part")).checkpoint(eager=True)
    earlier = Window.rowsBetween(Window.unboundedPreceding, -1)
    ranges = ranged.groupBy(*groups, "_part").agg(F.sum(value).alias("_sum")).withColumn(
        "_before", F.sum("_sum").over(earlier.partitionBy(*groups).orderBy("_part"))
    ).drop("_sum")
    within = F.sum(value).over(earlier.partitionBy(*groups, "_part").orderBy(*order))
    placed = ranged.withColumn("_within", within).join(ranges, [*groups, "_part"])
    return placed.withColumn(out, F.coalesce("_within", F.lit(0)) + F.coalesce("_before", F.lit(0))).drop("_within", "_before", "_part")
