"""Merging report filings and daily price deliveries into persistent keyed tables.

A batch is every source file that was not merged before. The merge keeps the latest row per key,
whatever order the files come in. Each batch leaves a list of its files with their sizes and times, so
a later run merges new and rewritten files whole, however old their rows are.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarterdeck import schemas as S
from quarterdeck.functions.dates import quarter_end_from_label
from quarterdeck.operators import model
from quarterdeck.operators.ordering import asc, desc
from quarterdeck.plans.raw import raw_tables
from quarterdeck.session import warehouse_root
from quarterdeck.sources.upserts import UpsertedTable

SOURCE_FILES = T.StructType([T.StructField("path", T.StringType()), T.StructField("size", T.LongType()), T.StructField("modified", T.TimestampType())])


def report_order() -> list[Column]:
    """Which filing a key keeps: the latest, then the greatest amounts, then the smallest label,
    currency and unit."""
    return [desc("filed_at"), *[desc(m) for m in S.MEASURES], asc("fiscal_period"), asc("currency"), asc("unit")]


def quote_order() -> list[Column]:
    """Which delivery a key keeps: the latest, then the greatest close, open, min and max, then
    the smallest feed."""
    return [
        desc("delivered_at"), desc("stock_price_close"), desc("stock_price_open"), desc("stock_price_min"),
        desc("stock_price_max"), asc("feed"),
    ]


def report_table(spark: SparkSession, path: str) -> UpsertedTable:
    return UpsertedTable(spark, path, ["company_id", "fiscal_eoq"], report_order(), S.REPORT_FILINGS, "fiscal_eoq")


def quote_table(spark: SparkSession, path: str) -> UpsertedTable:
    return UpsertedTable(spark, path, ["company_id", "session_date"], quote_order(), S.DAILY_QUOTES, "session_date")


def keyed_reports(filings: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split filings into rows with a key (company and quarter end) and rows without one."""
    dated = filings.withColumn("fiscal_eoq", quarter_end_from_label("fiscal_period"))
    ok = F.col("company_id").isNotNull() & F.col("fiscal_eoq").isNotNull()
    return dated.where(ok).select(*S.REPORT_FILINGS.fieldNames()), dated.where(~ok)


def keyed_quotes(deliveries: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split deliveries into rows with a valid session date and rows without one."""
    dated = model.with_session_date(deliveries)
    ok = F.col("company_id").isNotNull() & F.col("session_date").isNotNull()
    return dated.where(ok).select(*S.DAILY_QUOTES.fieldNames()), dated.where(~ok).drop("session_date")


def merge_new_files(table: UpsertedTable, raw: DataFrame, split: Callable[[DataFrame], tuple[DataFrame, DataFrame]]) -> DataFrame:
    """Merge the files behind ``raw`` that no earlier batch had, and return the table.

    ``split`` gives the rows with a key and those without, which are kept under ``refused``. A stopped
    run leaves no trace of its batch, so the next one merges the same files again.
    """
    file = F.col("_metadata")
    files = raw.select(file["file_path"].alias("path"), file["file_size"].alias("size"), file["file_modification_time"].alias("modified")).distinct()
    new = files.join(table.read_parts("files", SOURCE_FILES), SOURCE_FILES.fieldNames(), "left_anti").collect()
    if new:
        keyed, refused = split(raw.where(file["file_path"].isin([f.path for f in new])))
        merged = table.spark.createDataFrame(new, SOURCE_FILES)
        table.merge(keyed, uuid.uuid4().hex, {"refused": refused, "files": merged})
    return table.read()


def upsert_report_restatements(spark: SparkSession, source_dir: str) -> DataFrame:
    """Merge all report filings into the keyed report table; a restatement replaces the earlier
    filing of its company and quarter."""
    table = report_table(spark, f"{warehouse_root(spark, source_dir)}/keyed/fin_reports")
    return merge_new_files(table, raw_tables(spark, source_dir).fin_reports, keyed_reports)


def upsert_daily_quotes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Merge all price deliveries into the keyed daily quote table; a later delivery for the
    same company and date replaces the earlier one."""
    table = quote_table(spark, f"{warehouse_root(spark, source_dir)}/keyed/key_metrics")
    return merge_new_files(table, raw_tables(spark, source_dir).key_metrics, keyed_quotes)


def ohlc_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quarterly bars from the daily quote table."""
    return model.ohlc_rollup(model.latest_quotes(raw_tables(spark, source_dir).key_metrics))
