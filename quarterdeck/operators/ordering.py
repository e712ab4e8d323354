"""Keeping the first row per key under an explicit, total tie-break order."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def asc(name: str) -> Column:
    return F.col(name).asc_nulls_last()


def desc(name: str) -> Column:
    return F.col(name).desc_nulls_last()


def keep_first(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """One row per ``keys`` group: the first under ``order``; NULL keys form one group.

    ``row_number() == 1`` lets Spark plan a group limit on each side of the shuffle
    (``WindowGroupLimit``), so a key with many rows is cut down to one row per map task before
    any data moves, and a hot key cannot flood one reducer.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1).drop("_rank")
