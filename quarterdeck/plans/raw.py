"""The raw inputs of one warehouse, read lazily."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from quarterdeck.sources.tables import read_raw


@dataclass
class RawTables:
    company_info: DataFrame
    fin_reports: DataFrame
    key_metrics: DataFrame
    quote_ticks: DataFrame
    shares_history: DataFrame
    fx_rates: DataFrame
    dividends: DataFrame


def raw_tables(spark: SparkSession, source_dir: str) -> RawTables:
    names = ["company_info", "fin_reports", "key_metrics", "quote_ticks", "shares_history", "fx_rates", "dividends"]
    return RawTables(**{n: read_raw(spark, source_dir, n) for n in names})
