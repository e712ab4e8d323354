"""All analytics of one state of the raw tables, published as tables that switch together."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, fields

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarterdeck.operators import analytics as A
from quarterdeck.operators.dividends import dividend_analysis
from quarterdeck.plans.raw import raw_tables
from quarterdeck.plans.silver import silver_frames
from quarterdeck.session import warehouse_root
from quarterdeck.sources.releases import Releases


@dataclass
class Inputs:
    """What the analytics read."""

    companies: DataFrame
    clean: DataFrame
    prices: DataFrame
    shares: DataFrame
    dividends: DataFrame
    rates: DataFrame


# Each table in the order of writing; the second argument reads a table written before.
ANALYTICS: dict[str, Callable[[Inputs, Callable[[str], DataFrame]], DataFrame]] = {
    "profit_margins": lambda i, _: A.profit_margins(i.clean),
    "margin_trend": lambda i, _: A.margin_trend(i.clean),
    "growth_qoq": lambda i, _: A.growth_qoq(i.clean),
    "growth_yoy": lambda i, _: A.growth_yoy(i.clean),
    "valuation_score": lambda i, _: A.valuation_score(i.clean, i.prices, i.shares),
    "undervalued_companies": lambda i, done: A.undervalued_companies(done("valuation_score"), i.companies),
    "eps_trend": lambda i, _: A.eps_trend(i.clean, i.shares),
    "sector_eps_trend": lambda i, _: A.sector_eps_trend(i.clean, i.companies, i.shares),
    "sector_efficiency": lambda i, _: A.sector_efficiency(i.clean, i.companies, i.shares),
    "dividend_analysis": lambda i, _: dividend_analysis(i.clean, i.companies, i.prices, i.shares, i.dividends, i.rates),
    "change_score": lambda i, _: A.change_score(i.clean),
    "top_indicator_changes": lambda i, _: A.top_indicator_changes(i.clean),
    "market_movers": lambda i, _: A.market_movers(i.clean, i.companies),
}


def analytics_releases(spark: SparkSession, source_dir: str) -> Releases:
    return Releases(spark, f"{warehouse_root(spark, source_dir)}/analytics")


def publish_analytics(releases: Releases, inputs: Inputs) -> DataFrame:
    """Write all tables of ``ANALYTICS``, then switch readers to them; one row count per table.

    The inputs are written first, so every table sees the same rows however the sources change
    meanwhile, and none of them is computed twice. An error leaves the previous tables published.
    """
    spark = releases.spark
    pinned = {f.name: spark.read.parquet(releases.table(f"inputs/{f.name}").stage(getattr(inputs, f.name))) for f in fields(inputs)}
    staged: dict[str, str] = {}
    for name, build in ANALYTICS.items():
        staged[name] = releases.table(name).stage(build(Inputs(**pinned), lambda written: spark.read.parquet(staged[written])))
    counts = [(name, spark.read.parquet(folder).count()) for name, folder in staged.items()]
    releases.publish(staged)
    return spark.createDataFrame(counts, "relation string, row_count bigint")


def refresh_analytics(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build and publish margins, growth, earnings, valuation, dividends and rankings in one run."""
    raw = raw_tables(spark, source_dir)
    s = silver_frames(raw.company_info, raw.fin_reports, raw.key_metrics)
    clean = A.clean_results(raw.fin_reports, s.companies, raw.fx_rates)
    return publish_analytics(
        analytics_releases(spark, source_dir), Inputs(s.companies, clean, s.prices, raw.shares_history, raw.dividends, raw.fx_rates)
    )


def open_analytics(spark: SparkSession, source_dir: str) -> DataFrame:
    """Offer the published tables to this session's SQL as ``analytics_<name>``, all of one release."""
    folders = analytics_releases(spark, source_dir).folders()
    for name, folder in folders.items():
        spark.read.parquet(folder).createOrReplaceTempView(f"analytics_{name}")
    return spark.createDataFrame(sorted(folders), "string").select(F.concat(F.lit("analytics_"), "value").alias("view"))
