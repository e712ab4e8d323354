"""Named data-quality jobs and the quality report that runs them all."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarterdeck import schemas as S
from quarterdeck.functions.dates import strict_iso_date
from quarterdeck.operators import accounting, model, quality
from quarterdeck.operators.cleanse import TEXT_COLUMNS
from quarterdeck.plans.raw import RawTables, raw_tables
from quarterdeck.plans.silver import SilverFrames, silver_frames
from quarterdeck.session import warehouse_root
from quarterdeck.sources.storage import Table

EARLIEST_QUARTER_END = dt.date(2022, 3, 31)


def _silver(spark: SparkSession, source_dir: str) -> tuple[RawTables, SilverFrames]:
    raw = raw_tables(spark, source_dir)
    return raw, silver_frames(raw.company_info, raw.fin_reports, raw.key_metrics)


def _id_bounds(companies: DataFrame):
    bounds = companies.agg(F.min("company_id").alias("lo"), F.max("company_id").alias("hi"))
    return bounds.select("lo").scalar(), bounds.select("hi").scalar()


def check_frames(raw: RawTables, s: SilverFrames, as_of: dt.date | None = None) -> list[tuple[str, str, DataFrame, DataFrame]]:
    """Every check as (checked table, rule, checked relation, violations)."""
    lo, hi = _id_bounds(s.companies)
    daily = model.latest_quotes(raw.key_metrics)
    return [
        ("company_info", "duplicate_companies", raw.company_info, quality.duplicate_companies(raw.company_info)),
        ("company_info", "untrimmed_text", raw.company_info, quality.untrimmed_text(raw.company_info)),
        ("silver_financials", "duplicate_reports", s.reports, quality.duplicate_reports(s.reports)),
        ("silver_financials", "keys_out_of_range", s.reports, quality.keys_out_of_range(s.reports, lo, hi)),
        ("silver_financials", "invalid_revenue", s.reports, quality.invalid_revenue(s.reports)),
        ("key_metrics", "negative_prices", raw.key_metrics, quality.negative_prices(raw.key_metrics)),
        ("key_metrics", "invalid_dates", raw.key_metrics, quality.invalid_dates(raw.key_metrics)),
        ("key_metrics", "duplicate_quotes", raw.key_metrics, quality.duplicate_quotes(raw.key_metrics)),
        ("silver_prices", "dates_out_of_bounds", s.prices, quality.dates_out_of_bounds(s.prices, EARLIEST_QUARTER_END, as_of)),
        ("upsert_daily_quotes", "ohlc_consistency", daily, quality.ohlc_consistency(daily)),
        ("key_metrics", "find_off_calendar", raw.key_metrics, model.find_off_calendar(raw.key_metrics, s.reports)),
    ]


def report_of(table_name: str, per_key: DataFrame, rules: dict[str, Column]) -> DataFrame:
    """One row per rule of a table: rows checked, violations and whether it passed.

    ``per_key`` counts the table's rows in ``n``, and each rule sums up its violations over it.
    """
    total = F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("rows_checked")
    results = [
        F.struct(F.lit(table_name).alias("table_name"), F.lit(rule).alias("rule"), total, F.coalesce(found, F.lit(0)).cast("long").alias("violations"))
        for rule, found in rules.items()
    ]
    return per_key.agg(F.array(*results).alias("_results")).select(F.inline("_results")).withColumn("passed", F.col("violations") == 0)


def quality_report_frame(raw: RawTables, s: SilverFrames, as_of: dt.date | None = None) -> DataFrame:
    """All checks of ``check_frames`` as counts, with one pass over each checked relation.

    Rows are first counted per key, which also finds repeated keys; the rules that look at single rows
    are counted on the way. Only the range of company ids and the distinct quarter ends, a number
    bounded by the calendar, are fetched beforehand.
    """
    rows = F.count(F.lit(1)).alias("n")
    hits = lambda name, *conditions: sum((F.count_if(c) for c in conditions[1:]), F.count_if(conditions[0])).alias(name)
    lo, hi = (F.lit(x).cast("long") for x in s.companies.agg(F.min("company_id"), F.max("company_id")).first())
    ends = [r.fiscal_eoq for r in s.reports.select("fiscal_eoq").distinct().collect()]

    companies = raw.company_info.groupBy("company_id").agg(rows, hits("untrimmed", *map(quality.has_outer_space, TEXT_COLUMNS)))
    reports = s.reports.groupBy("company_id", "fiscal_eoq").agg(rows, hits("revenue", quality.is_negative_or_missing("revenue_pln_mln")))
    reports = reports.groupBy("company_id").agg(F.sum("n").alias("n"), F.count_if(F.col("n") > 1).alias("repeated"), F.sum("revenue").alias("revenue"))
    date = strict_iso_date("fiscal_period")
    # Three-valued NOT IN: without reports every quote is off, and with a NULL quarter end none is.
    off_calendar = F.lit(not ends) if None in ends or not ends else date.isNotNull() & ~date.isin(ends)
    quotes = raw.key_metrics.groupBy("company_id", "fiscal_period").agg(
        rows, hits("negative", quality.has_negative(S.PRICES)), hits("invalid", quality.is_invalid_date("fiscal_period")), hits("off", off_calendar)
    )
    late = F.col("fiscal_period") > (F.lit(as_of) if as_of else F.current_date())
    id_ = F.col("company_id")
    parts = [
        report_of("company_info", companies, {"duplicate_companies": F.count_if(F.col("n") > 1), "untrimmed_text": F.sum("untrimmed")}),
        report_of("silver_financials", reports, {
            "duplicate_reports": F.sum("repeated"), "keys_out_of_range": F.count_if(id_.isNull() | (id_ < lo) | (id_ > hi)), "invalid_revenue": F.sum("revenue"),
        }),
        report_of("key_metrics", quotes, {
            "negative_prices": F.sum("negative"), "invalid_dates": F.sum("invalid"), "duplicate_quotes": F.count_if(F.col("n") > 1), "find_off_calendar": F.sum("off"),
        }),
        report_of("silver_prices", s.prices.groupBy("fiscal_period").agg(rows), {"dates_out_of_bounds": F.count_if((F.col("fiscal_period") < F.lit(EARLIEST_QUARTER_END)) | late)}),
        report_of("upsert_daily_quotes", model.latest_quotes(raw.key_metrics).agg(rows, hits("faults", quality.bar_faults().isNotNull())), {"ohlc_consistency": F.sum("faults")}),
    ]
    return reduce(DataFrame.unionByName, parts)


def quality_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run all checks and write the quality report table; returns it as written."""
    raw, s = _silver(spark, source_dir)
    table = Table(spark, f"{warehouse_root(spark, source_dir)}/reports/quality_report")
    table.overwrite(quality_report_frame(raw, s).coalesce(1))
    return table.read()


def duplicate_companies(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.duplicate_companies(raw_tables(spark, source_dir).company_info)


def duplicate_reports(spark: SparkSession, source_dir: str) -> DataFrame:
    _, s = _silver(spark, source_dir)
    return quality.duplicate_reports(s.reports)


def duplicate_quotes(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.duplicate_quotes(raw_tables(spark, source_dir).key_metrics)


def untrimmed_text(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.untrimmed_text(raw_tables(spark, source_dir).company_info)


def keys_out_of_range(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report company ids outside the range of known company ids (bounds included)."""
    _, s = _silver(spark, source_dir)
    lo, hi = _id_bounds(s.companies)
    return quality.keys_out_of_range(s.reports, lo, hi)


def invalid_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    _, s = _silver(spark, source_dir)
    return quality.invalid_revenue(s.reports)


def negative_prices(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.negative_prices(raw_tables(spark, source_dir).key_metrics)


def invalid_dates(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.invalid_dates(raw_tables(spark, source_dir).key_metrics)


def dates_out_of_bounds(spark: SparkSession, source_dir: str) -> DataFrame:
    """Silver price dates before 2022-03-31 or after today."""
    _, s = _silver(spark, source_dir)
    return quality.dates_out_of_bounds(s.prices, EARLIEST_QUARTER_END)


def ohlc_consistency(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.ohlc_consistency(model.latest_quotes(raw_tables(spark, source_dir).key_metrics))


def find_off_calendar(spark: SparkSession, source_dir: str) -> DataFrame:
    raw, s = _silver(spark, source_dir)
    return model.find_off_calendar(raw.key_metrics, s.reports)


def prune_off_calendar(spark: SparkSession, source_dir: str) -> DataFrame:
    raw, s = _silver(spark, source_dir)
    return model.prune_off_calendar(raw.key_metrics, s.reports)


def row_accounting(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many raw rows reached the gold layer, and at which step the others were dropped."""
    raw = raw_tables(spark, source_dir)
    return accounting.row_accounting(raw.company_info, raw.fin_reports, raw.key_metrics)


def orphan_facts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report, quote and trade rows whose company is NULL or unknown, counted per source and id.

    Each source is first reduced to one count per company id (a partial aggregation, so the
    trade table never crosses the network row by row), and only those counts are matched
    against the company table.
    """
    raw, s = _silver(spark, source_dir)
    known = s.companies.select("company_id")
    parts = []
    for name in ["fin_reports", "key_metrics", "quote_ticks"]:
        counts = getattr(raw, name).groupBy("company_id").agg(F.count(F.lit(1)).cast("long").alias("orphan_rows"))
        orphans = counts.join(known, "company_id", "left_anti")
        parts.append(orphans.select(F.lit(name).alias("source"), "company_id", "orphan_rows"))
    return parts[0].unionByName(parts[1]).unionByName(parts[2])
