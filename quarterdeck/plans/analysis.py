"""Named analytic jobs over the clean quarterly results of one source folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quarterdeck.operators import analytics as A
from quarterdeck.operators import dividends
from quarterdeck.plans.raw import RawTables, raw_tables
from quarterdeck.plans.silver import SilverFrames, silver_frames


def _inputs(spark: SparkSession, source_dir: str) -> tuple[RawTables, SilverFrames, DataFrame]:
    raw = raw_tables(spark, source_dir)
    s = silver_frames(raw.company_info, raw.fin_reports, raw.key_metrics)
    clean = A.clean_results(raw.fin_reports, s.companies, raw.fx_rates)
    return raw, s, clean


def standardize_units(spark: SparkSession, source_dir: str) -> DataFrame:
    raw = raw_tables(spark, source_dir)
    std = A.standardize_units(raw.fin_reports, raw.fx_rates)
    return std.select("company_id", "fiscal_period", "fiscal_eoq", *A.CLEAN_MEASURES, "flagged")


def clean_results(spark: SparkSession, source_dir: str) -> DataFrame:
    return _inputs(spark, source_dir)[2]


def report_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    _, s, clean = _inputs(spark, source_dir)
    return A.report_coverage(clean, s.companies)


def fill_missing_quarters(spark: SparkSession, source_dir: str) -> DataFrame:
    return A.fill_missing_quarters(_inputs(spark, source_dir)[2])


def restatement_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    return A.restatement_changes(raw_tables(spark, source_dir).fin_reports)


def profit_margins(spark: SparkSession, source_dir: str) -> DataFrame:
    return A.profit_margins(_inputs(spark, source_dir)[2])


def margin_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    return A.margin_trend(_inputs(spark, source_dir)[2])


def growth_qoq(spark: SparkSession, source_dir: str) -> DataFrame:
    return A.growth_qoq(_inputs(spark, source_dir)[2])


def growth_yoy(spark: SparkSession, source_dir: str) -> DataFrame:
    return A.growth_yoy(_inputs(spark, source_dir)[2])


def ttm_financials(spark: SparkSession, source_dir: str) -> DataFrame:
    return A.ttm_financials(_inputs(spark, source_dir)[2])


def shares_at_quarter_end(spark: SparkSession, source_dir: str) -> DataFrame:
    raw, _, clean = _inputs(spark, source_dir)
    return A.shares_at_quarter_end(clean, raw.shares_history)


def eps_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    raw, _, clean = _inputs(spark, source_dir)
    return A.eps_trend(clean, raw.shares_history)


def valuation_multiples(spark: SparkSession, source_dir: str) -> DataFrame:
    raw, s, clean = _inputs(spark, source_dir)
    return A.valuation_multiples(clean, s.prices, raw.shares_history)


def valuation_score(spark: SparkSession, source_dir: str) -> DataFrame:
    raw, s, clean = _inputs(spark, source_dir)
    return A.valuation_score(clean, s.prices, raw.shares_history)


def undervalued_companies(spark: SparkSession, source_dir: str) -> DataFrame:
    raw, s, clean = _inputs(spark, source_dir)
    return A.undervalued_companies(A.valuation_score(clean, s.prices, raw.shares_history), s.companies)


def sector_efficiency(spark: SparkSession, source_dir: str) -> DataFrame:
    raw, s, clean = _inputs(spark, source_dir)
    return A.sector_efficiency(clean, s.companies, raw.shares_history)


def change_score(spark: SparkSession, source_dir: str) -> DataFrame:
    """Indicator changes from 2024-09-30 to 2025-09-30, scored against all companies."""
    return A.change_score(_inputs(spark, source_dir)[2])


def top_indicator_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    return A.top_indicator_changes(_inputs(spark, source_dir)[2])


def market_movers(spark: SparkSession, source_dir: str) -> DataFrame:
    """The market's largest rises and falls per indicator from 2024-09-30 to 2025-09-30."""
    _, s, clean = _inputs(spark, source_dir)
    return A.market_movers(clean, s.companies)


def sector_eps_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trailing earnings per share of each sector, and their growth over the same companies."""
    raw, s, clean = _inputs(spark, source_dir)
    return A.sector_eps_trend(clean, s.companies, raw.shares_history)


def company_scorecard(spark: SparkSession, source_dir: str) -> DataFrame:
    raw, s, clean = _inputs(spark, source_dir)
    return A.company_scorecard(clean, s.companies, s.prices, raw.shares_history)


def approx_sector_margin_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    _, s, clean = _inputs(spark, source_dir)
    return A.sector_margin_quantiles(clean, s.companies)


def dividend_analysis(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trailing dividends per share, dividend yield and payout ratio per company and quarter."""
    raw, s, clean = _inputs(spark, source_dir)
    return dividends.dividend_analysis(clean, s.companies, s.prices, raw.shares_history, raw.dividends, raw.fx_rates)


def price_return_vs_earnings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quarterly price return against trailing-EPS growth per company."""
    raw, s, clean = _inputs(spark, source_dir)
    return A.price_return_vs_earnings(clean, s.prices, raw.shares_history)


def sector_valuation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cap-weighted earnings yield and P/E per sector and quarter."""
    raw, s, clean = _inputs(spark, source_dir)
    return A.sector_valuation(clean, s.companies, s.prices, raw.shares_history)


def valuation_at_filing(spark: SparkSession, source_dir: str) -> DataFrame:
    """P/E at the first daily close on or after each report's filing."""
    from quarterdeck.operators import model

    raw, _, clean = _inputs(spark, source_dir)
    return A.valuation_at_filing(clean, model.latest_quotes(raw.key_metrics), raw.shares_history)
