"""Named jobs over the intraday trade table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarterdeck.operators import ticks
from quarterdeck.plans.raw import raw_tables
from quarterdeck.session import warehouse_root
from quarterdeck.sources.storage import Table


def daily_bars_from_ticks(spark: SparkSession, source_dir: str) -> DataFrame:
    return ticks.daily_bars(raw_tables(spark, source_dir).quote_ticks)


def approx_intraday_price_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    return ticks.intraday_price_quantiles(raw_tables(spark, source_dir).quote_ticks)


def price_quantiles_by_period(spark: SparkSession, source_dir: str) -> DataFrame:
    """Price quantiles per company and calendar month, from stored summaries of each day.

    The summaries are kept in ``reports/price_summaries``; ``ticks.quantiles_of_periods`` answers any
    other span of days from them.
    """
    summaries = Table(spark, f"{warehouse_root(spark, source_dir)}/reports/price_summaries")
    summaries.overwrite(ticks.price_summaries(raw_tables(spark, source_dir).quote_ticks))
    return ticks.quantiles_of_periods(summaries.read(), F.trunc("session_date", "month"))
