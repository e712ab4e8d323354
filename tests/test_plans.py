"""Plan shape of the main jobs, and approximate quantiles against exact ranks."""

import os
import re

import pytest
from pyspark.sql import functions as F

from quarterdeck.operators import ticks
from quarterdeck.plans import analysis, checks, gold, trades, upserts
from quarterdeck.plans.raw import raw_tables
from quarterdeck.plans.silver import silver_frames

JOBS = {
    "gold_fact_results": gold.gold_fact_results,
    "valuation_score": analysis.valuation_score,
    "company_scorecard": analysis.company_scorecard,
    "sector_efficiency": analysis.sector_efficiency,
    "daily_bars_from_ticks": trades.daily_bars_from_ticks,
    "orphan_facts": checks.orphan_facts,
    "prune_off_calendar": checks.prune_off_calendar,
    "find_off_calendar": checks.find_off_calendar,
    "upsert_daily_quotes": upserts.ohlc_rollup,
}


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", sorted(JOBS))
def test_plans_have_no_row_udfs_or_pair_joins(spark, data_dir, name):
    plan = plan_text(JOBS[name](spark, os.path.join(data_dir, "sf0.001")))
    for bad in ["BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"]:
        assert bad not in plan


def test_tick_bars_aggregate_by_hash_and_prune_columns(spark, data_dir):
    df = trades.daily_bars_from_ticks(spark, os.path.join(data_dir, "sf0.001"))
    plan = plan_text(df)
    assert "SortAggregate" not in plan
    assert "venue" not in plan.split("ReadSchema")[1].split("\n")[0]


def test_filters_reach_the_scan(spark, data_dir):
    raw = raw_tables(spark, os.path.join(data_dir, "sf0.001"))
    df = raw.quote_ticks.where(F.col("company_id") == 100001).select("price")
    assert "PushedFilters: [IsNotNull(company_id), EqualTo(company_id,100001)]" in plan_text(df)


def _within(values, v, p):
    """Some position of v in the sorted values lies within 0.01 n + 1 of p n."""
    n = len(values)
    positions = [i + 1 for i, x in enumerate(values) if x == v]
    return any(abs(pos - p * n) <= 0.01 * n + 1 for pos in positions)


def test_intraday_quantiles_within_tolerance(spark, data_dir):
    source = os.path.join(data_dir, "odd")
    got = trades.approx_intraday_price_quantiles(spark, source).collect()
    t = ticks.priced(ticks.unique_trades(raw_tables(spark, source).quote_ticks))
    exact = {}
    for r in t.select("company_id", "session_date", "price").collect():
        exact.setdefault((r.company_id, r.session_date), []).append(r.price)
    assert len(got) == len(exact)
    for r in got:
        values = sorted(exact[(r.company_id, r.session_date)])
        assert r.trades == len(values)
        assert r.p05 <= r.p50 <= r.p95
        for p, v in [(0.05, r.p05), (0.5, r.p50), (0.95, r.p95)]:
            assert _within(values, v, p)


def test_sector_margin_quantiles_within_tolerance(spark, data_dir):
    source = os.path.join(data_dir, "sf0.1")
    got = analysis.approx_sector_margin_quantiles(spark, source).collect()
    margins = analysis.profit_margins(spark, source).where("net_margin IS NOT NULL")
    from quarterdeck.plans.silver import silver_companies_frames

    companies, _ = silver_companies_frames(raw_tables(spark, source).company_info)
    rows = margins.join(companies.select("company_id", "sector"), "company_id").collect()
    exact = {}
    for r in rows:
        exact.setdefault((r.sector, r.fiscal_eoq), []).append(r.net_margin)
    assert len(got) == len(exact)
    for r in got:
        values = sorted(exact[(r.sector, r.fiscal_eoq)])
        assert r.companies == len(values) and r.p25 <= r.p50 <= r.p75
        for p, v in [(0.25, r.p25), (0.5, r.p50), (0.75, r.p75)]:
            assert _within(values, v, p)


@pytest.mark.parametrize("name", sorted(JOBS))
def test_single_partition_steps_only_combine_small_summaries(spark, data_dir, name):
    """A single-partition exchange may feed only a keyless aggregate (one partial row per task)
    or the running offset over per-partition counts, never a window over the rows themselves."""
    lines = plan_text(JOBS[name](spark, os.path.join(data_dir, "sf0.001"))).splitlines()
    for i, line in enumerate(lines):
        if "Exchange SinglePartition" in line:
            parent = lines[i - 1]
            keyless_aggregate = "HashAggregate(keys=[]" in parent
            partition_offsets = "_part" in parent and ("Window [sum(_rows" in parent or "Sort [" in parent)
            assert keyless_aggregate or partition_offsets, parent


def test_command_line_lists_the_named_jobs(capsys):
    from quarterdeck.__main__ import main

    assert main(["list"]) == 0
    listed = capsys.readouterr().out.split()
    for name in ["refresh_warehouse", "valuation_score", "stream_daily_bars", "quality_report"]:
        assert name in listed


def test_quality_report_reads_each_table_once_per_relation(spark, data_dir):
    raw = raw_tables(spark, os.path.join(data_dir, "sf0.001"))
    report = checks.quality_report_frame(raw, silver_frames(raw.company_info, raw.fin_reports, raw.key_metrics))
    scans = re.findall(r"FileScan parquet .*?Location: \S+ \S*?(\w+)\.parquet", plan_text(report))
    # Quotes are checked as delivered, as daily quotes and as quarterly prices; the last read the reports as well.
    assert {name: scans.count(name) for name in scans} == {"company_info": 1, "fin_reports": 2, "key_metrics": 3}
