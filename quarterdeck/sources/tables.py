"""Reading the raw tables with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quarterdeck.schemas import RAW_TABLES


def read_raw(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read raw table ``name`` (one Parquet file or folder per table) under ``source_dir``.

    The declared schema is passed to the reader, so nothing is inferred and only the columns a
    plan uses are read from the files.
    """
    schema = RAW_TABLES[name]
    return spark.read.schema(schema).parquet(f"{source_dir.rstrip('/')}/{name}.parquet")
