"""Comma-separated files: a positional bulk loader with a reject limit, and a plain writer."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarterdeck.sources.storage import Table

REPORT_SCHEMA = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("rows_read", T.LongType()),
    T.StructField("rows_rejected", T.LongType()),
    T.StructField("max_errors", T.LongType()),
])
_CORRUPT = "_corrupt_record"
log = logging.getLogger(__name__)


@dataclass
class CsvLoad:
    """Outcome of a bulk load: the accepted rows and the line counts."""

    rows: DataFrame
    rows_read: int
    rows_rejected: int


class TooManyRejects(ValueError):
    """Raised when a file holds more rejected lines than the load allows."""


def _parse(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read every data line as text fields bound by position, then convert each field.

    Fields are read as strings and converted with ``try_cast``, so a value that does not fit its
    column is detected per field rather than silently nulled. A line with a field count other
    than the schema's is marked by the reader in the corrupt-record column.
    """
    text_schema = T.StructType(
        [T.StructField(f.name, T.StringType()) for f in schema.fields] + [T.StructField(_CORRUPT, T.StringType())]
    )
    raw = (
        spark.read.schema(text_schema)
        .option("header", True)
        .option("mode", "PERMISSIVE")
        .option("columnNameOfCorruptRecord", _CORRUPT)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("enforceSchema", True)
        .csv(path)
    )
    converted = [F.col(f.name).try_cast(f.dataType).alias(f.name) for f in schema.fields]
    bad_value = F.lit(False)
    for f in schema.fields:
        bad_value = bad_value | (F.col(f.name).isNotNull() & F.col(f.name).try_cast(f.dataType).isNull())
    return raw.select(*converted, (F.col(_CORRUPT).isNotNull() | bad_value).alias("_rejected"))


def csv_bulk_load(
    spark: SparkSession, path: str, schema: T.StructType, max_errors: int = 10, report: str | None = None
) -> CsvLoad:
    """Load comma-separated ``path`` by position into ``schema``, skipping the header line.

    A reject is a line whose field count differs from the schema or whose non-empty field does
    not convert. Empty fields are NULL, spaces inside fields are kept and repeated lines stay.
    Raises :class:`TooManyRejects` when more than ``max_errors`` lines are rejected; nothing is
    returned or written then. The line counts of every load, refused ones too, are appended to
    the table at ``report``.
    """
    parsed = _parse(spark, path, schema)
    counts = parsed.agg(F.count(F.lit(1)).alias("n"), F.count_if("_rejected").alias("bad")).first()
    read, rejected = int(counts["n"]), int(counts["bad"])
    log.info("%s: %d data lines read, %d rejected (limit %d)", path, read, rejected, max_errors)
    if report is not None:
        counts_row = spark.createDataFrame([(path, read, rejected, max_errors)], REPORT_SCHEMA)
        Table(spark, report, REPORT_SCHEMA).append(counts_row.coalesce(1), compact_at=64)
    if rejected > max_errors:
        raise TooManyRejects(f"{path}: {rejected} rejected lines exceed the limit of {max_errors}")
    rows = parsed.where(~F.col("_rejected")).drop("_rejected")
    return CsvLoad(rows=rows, rows_read=read, rows_rejected=rejected)


def parse_delimited(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Every data line of ``path`` converted to ``schema``, with a ``_rejected`` flag."""
    return _parse(spark, path, schema)


def write_delimited(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write ``df`` as comma-separated text: one header line, CRLF line ends, NULL as an empty
    field, ISO timestamps, and field values exactly as they are (no trimming)."""
    (
        df.write.mode(mode)
        .option("header", True)
        .option("lineSep", "\r\n")
        .option("nullValue", "")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")
        .csv(path)
    )
