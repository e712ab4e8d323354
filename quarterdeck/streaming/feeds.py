"""Stream sources and the per-batch storage helpers the streaming jobs share."""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from quarterdeck.sources.storage import FileSystem


# A backlog is read in batches of about this many bytes of files.
BYTES_PER_BATCH = 64 << 30


def stream_path(spark: SparkSession, source_dir: str, name: str) -> str:
    """Path to read table ``name`` as a file stream: its folder, or a glob naming its one file."""
    path = f"{source_dir.rstrip('/')}/{name}.parquet"
    fs = FileSystem(spark, path)
    if fs.is_dir(path):
        return path
    return f"{source_dir.rstrip('/')}/{{{name}.parquet}}"


def read_feed(spark: SparkSession, path: str, schema: T.StructType, files_per_batch: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    limit = ("maxFilesPerTrigger", files_per_batch) if files_per_batch else ("maxBytesPerTrigger", BYTES_PER_BATCH)
    return reader.option(*limit).parquet(path)


def _attempts(fs: FileSystem, base: str) -> dict[int, str]:
    """Committed output folder per batch id: ``bid=<id>-a<attempt>`` holding ``_SUCCESS``."""
    found: dict[int, str] = {}
    for name in sorted(fs.children(base)):
        m = re.match(r"^bid=(\d+)-a[0-9a-f]+$", name)
        if m and fs.exists(f"{base}/{name}/_SUCCESS"):
            found.setdefault(int(m.group(1)), f"{base}/{name}")
    return found


def batch_output(spark: SparkSession, base: str, batch_id: int) -> str | None:
    """The committed output of ``batch_id`` under ``base``, if any."""
    return _attempts(FileSystem(spark, base), base).get(batch_id)


def write_batch(df: DataFrame, base: str, batch_id: int, partition_by: list[str] | None = None) -> str:
    """Write one batch's output once.

    A batch that Spark replays after a failure finds its committed output and keeps it (its
    content depends only on the batch and earlier batches). An attempt that did not commit is
    ignored and a new attempt folder is written, so nothing written before is deleted.
    """
    done = batch_output(df.sparkSession, base, batch_id)
    if done is not None:
        return done
    target = f"{base}/bid={batch_id:012d}-a{uuid.uuid4().hex[:12]}"
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(target)
    return target


def committed_batches(spark: SparkSession, base: str, before: int | None = None) -> list[str]:
    """Committed output folders under ``base``, one per batch id, optionally only earlier ones."""
    found = _attempts(FileSystem(spark, base), base)
    return [found[b] for b in sorted(found) if before is None or b < before]


def read_batches(spark: SparkSession, base: str, schema: T.StructType, before: int | None = None) -> DataFrame:
    """All rows written under ``base`` by committed batches (optionally only earlier ones)."""
    dirs = committed_batches(spark, base, before)
    if not dirs:
        return spark.createDataFrame([], schema)
    # The folder level is a string partition column ``bid``; it is dropped again.
    return spark.read.schema(schema).option("basePath", base).parquet(*dirs).select(*schema.fieldNames())


def run_to_end(query) -> None:
    """Wait for an available-now query and surface its failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
