"""Jobs that follow companies through time: price returns after filings, quote checks and histories."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarterdeck import schemas as S
from quarterdeck.operators import cleanse, hindsight, history, indices, model, outliers, sessions, ticks
from quarterdeck.operators.analytics import CLEAN_MEASURES, clean_results
from quarterdeck.plans.raw import RawTables, raw_tables
from quarterdeck.plans.silver import silver_companies_frames, silver_frames
from quarterdeck.session import warehouse_root
from quarterdeck.sources.storage import Table


def price_return_after_score(spark: SparkSession, source_dir: str) -> DataFrame:
    """The share-price return after each report, with the valuation score known at its filing.

    Also writes the mean return of undervalued reports and of the others to ``reports/return_by_flag``.
    """
    raw = raw_tables(spark, source_dir)
    s = silver_frames(raw.company_info, raw.fin_reports, raw.key_metrics)
    accepted = raw.fin_reports.transform(cleanse.derive_quarter_end).transform(cleanse.conform_reports, fill_revenue=True).where("not rejected")
    scores = hindsight.scores_at_filing(raw.fin_reports, s.companies, raw.fx_rates, s.prices, raw.shares_history, accepted)
    root = warehouse_root(spark, source_dir)
    returns = Table(spark, f"{root}/reports/price_return_after_score")
    returns.overwrite(hindsight.price_return_after_score(scores, model.latest_quotes(raw.key_metrics)))
    Table(spark, f"{root}/reports/return_by_flag").overwrite(hindsight.returns_by_flag(returns.read()).coalesce(1))
    columns = ["company_id", "fiscal_eoq", "filed_at", "peers", "score", "undervalued", "exit_eoq", "start_close", "end_close", "price_return"]
    return returns.read().select(*columns)


def reconcile_quotes_with_trades(spark: SparkSession, source_dir: str) -> DataFrame:
    """The vendors' closing prices against the last trade of each company and session."""
    raw = raw_tables(spark, source_dir)
    return sessions.reconcile_quotes(model.latest_quotes(raw.key_metrics), ticks.daily_bars(raw.quote_ticks))


def quote_gaps(spark: SparkSession, source_dir: str) -> DataFrame:
    """Runs of trading days on which a listed company has no daily quote."""
    return sessions.quote_gaps(model.latest_quotes(raw_tables(spark, source_dir).key_metrics))


def company_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every version of each company's attributes, and how many reports were filed under it.

    Also writes each clean result with its company version to ``reports/results_by_version``.
    """
    raw = raw_tables(spark, source_dir)
    companies, _ = silver_companies_frames(raw.company_info)
    versions = history.company_versions(raw.company_info)
    reports = Table(spark, f"{warehouse_root(spark, source_dir)}/reports/results_by_version")
    reports.overwrite(history.version_of_reports(clean_results(raw.fin_reports, companies, raw.fx_rates), versions))
    return history.company_history(versions, reports.read())


def changes_between(raw: RawTables, before: dt.datetime, after: dt.datetime) -> DataFrame:
    """Inserted, deleted and changed keys of companies, clean results and daily quotes between what
    was known before each of two moments."""

    def states(moment: dt.datetime) -> list[DataFrame]:
        known = lambda table, column: table.where(F.col(column) < F.lit(moment))
        companies, _ = silver_companies_frames(known(raw.company_info, "loaded_at"))
        results = clean_results(known(raw.fin_reports, "filed_at"), companies, raw.fx_rates)
        return [companies, results, model.latest_quotes(known(raw.key_metrics, "delivered_at"))]

    compared = [("silver_companies", None, history.ATTRIBUTES), ("clean_results", "fiscal_eoq", CLEAN_MEASURES), ("upsert_daily_quotes", "session_date", S.PRICES)]
    out = None
    for old, new, (relation, period, columns) in zip(states(before), states(after), compared):
        changes = history.changed_rows(old, new, ["company_id", *([period] if period else [])], columns)
        named = changes.select(F.lit(relation).alias("relation"), "company_id", (F.col(period) if period else F.lit(None).cast("date")).alias("period"), "change", "changed_columns")
        out = named if out is None else out.unionByName(named)
    return out


def table_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """What changed in companies, results and quotes from 2025-11-05 to 2026-01-01."""
    moments = (dt.datetime(*day, tzinfo=dt.timezone.utc) for day in [(2025, 11, 5), (2026, 1, 1)])
    return changes_between(raw_tables(spark, source_dir), *moments)


def amount_outliers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every reported amount with its distance from what is usual for the company."""
    raw = raw_tables(spark, source_dir)
    companies, _ = silver_companies_frames(raw.company_info)
    return outliers.amount_outliers(clean_results(raw.fin_reports, companies, raw.fx_rates))


def similar_companies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pairs of companies whose names are nearly the same."""
    return outliers.similar_names(silver_companies_frames(raw_tables(spark, source_dir).company_info)[0])


def sector_index(spark: SparkSession, source_dir: str) -> DataFrame:
    """A daily share-price index per sector, to tell a company's own moves from those of its sector."""
    raw = raw_tables(spark, source_dir)
    companies, _ = silver_companies_frames(raw.company_info)
    return indices.sector_index(model.latest_quotes(raw.key_metrics), raw.shares_history, companies)
