"""Outliers, similar names, table changes, stored price summaries and trading pauses."""

import datetime as dt
import math
import os
import re
from decimal import Decimal
from statistics import median

import pytest
from pyspark.sql import functions as F

from quarterdeck.operators import outliers, ticks
from quarterdeck.plans import analysis, market, silver, trades
from quarterdeck.plans.raw import raw_tables
from quarterdeck.streaming import pauses
from quarterdeck.streaming.pauses import TradingPausesSink
from tests.compare import spark_rows
from tests.test_plans import _within
from tests.test_streaming import feed_dir, move_in

UTC = dt.timezone.utc


def test_outliers_match_medians_by_hand(spark, data_dir):
    source = os.path.join(data_dir, "sf0.01")
    found = {(r.company_id, r.fiscal_eoq, r.measure): r for r in market.amount_outliers(spark, source).collect()}
    sizes = {}
    for r in analysis.clean_results(spark, source).collect():
        for m in ("revenue", "net_income", "ebitda", "ebit"):
            if r[m]:
                sizes.setdefault((r.company_id, m), {})[r.fiscal_eoq] = math.log(abs(r[m]))
    assert len(found) == sum(map(len, sizes.values()))
    for (company, measure), of_quarter in sizes.items():
        centre = median(of_quarter.values())
        spread = max(0.5, median(abs(x - centre) for x in of_quarter.values()))
        for quarter, size in of_quarter.items():
            r = found[(company, quarter, measure)]
            assert (r.typical, r.distance) == (pytest.approx(math.exp(centre)), pytest.approx((size - centre) / spread, abs=1e-9))
            assert r.outlier == (r.distance > 5)


def test_planted_thousandfold_amounts_are_outliers_and_growth_is_not(spark):
    quarter = lambda i: dt.date(2015 + i // 4, 3 * (i % 4) + 3, 28)
    growing = [(1, quarter(i), Decimal(round(100 * 1.05**i, 2))) for i in range(40)]
    planted = [(2, quarter(i), Decimal(-50 - i) * (1000 if i == 7 else 1)) for i in range(12)]
    rows = [(*r, None, Decimal(0), None) for r in growing + planted]
    clean = spark.createDataFrame(rows, "company_id long, fiscal_eoq date, revenue decimal(18,2), net_income decimal(18,2), ebitda decimal(18,2), ebit decimal(18,2)")
    found = outliers.amount_outliers(clean).where("outlier").collect()
    assert [(r.company_id, r.fiscal_eoq, r.amount) for r in found] == [(2, quarter(7), Decimal(-57000))]


def similar_by_hand(rows, least):
    def parts(name):
        words = re.sub(r"[\W_]+", " ", (name or "").lower()).strip()
        words = re.sub(r" (s a|sa|spółka akcyjna)$", "", words)
        return {words[i : i + 3] for i in range(max(1, len(words) - 2))} if words else None

    found, cut = {}, [(i, name, parts(name)) for i, name in sorted(rows) if parts(name)]
    for n, (i, name, own) in enumerate(cut):
        for j, other, its in cut[n + 1 :]:
            if len(own & its) >= least * len(own | its):
                found[(i, j)] = (name, other, len(own & its) / len(own | its))
    return found


@pytest.mark.parametrize("least", [0.75, 0.5, 0.3])
def test_similar_names_match_all_pairs(spark, data_dir, least):
    # Made-up names next to those of the tables.
    names = ["Alfa Beta S.A.", "ALFA-BETA", "alfa  beta sa", "Alfa Betas Spółka Akcyjna", "Żółw", "Zolw", "SA", "s.a.", "ab", "AB S.A.", "!!", "", None, "Gamma Delta Group", "Gamma Delta Groups", "abcdef", "abcdefg", "abcde"]
    companies, _ = silver.silver_companies_frames(raw_tables(spark, os.path.join(data_dir, "sf0.1")).company_info)
    rows = [(r.company_id, r.company_name) for r in companies.collect()] + list(enumerate(names))
    found = outliers.similar_names(spark.createDataFrame(rows, "company_id long, company_name string"), least).collect()
    assert {(r.company_id_a, r.company_id_b): (r.name_a, r.name_b, r.similarity) for r in found} == similar_by_hand(rows, least)
    assert len(found) == len({(r.company_id_a, r.company_id_b) for r in found})


def test_table_changes_compare_two_states(spark, data_dir):
    raw = raw_tables(spark, os.path.join(data_dir, "odd"))
    early, late = dt.datetime(2025, 11, 4, 12, tzinfo=UTC), dt.datetime(2026, 1, 1, tzinfo=UTC)
    forward = {tuple(r) for r in market.changes_between(raw, early, late).collect()}
    swapped = {"inserted": "deleted", "deleted": "inserted", "changed": "changed"}
    assert {(a, b, c, swapped[d], e) for a, b, c, d, e in forward} == {tuple(r) for r in market.changes_between(raw, late, early).collect()}
    assert market.changes_between(raw, late, late).isEmpty()

    def quotes(moment):
        from quarterdeck.operators.model import latest_quotes

        rows = latest_quotes(raw.key_metrics.where(F.col("delivered_at") < F.lit(moment))).collect()
        return {(r.company_id, r.session_date): r for r in rows}

    before, after = quotes(early), quotes(late)
    expected = {("upsert_daily_quotes", *k, "inserted", None) for k in after.keys() - before.keys()} | {("upsert_daily_quotes", *k, "deleted", None) for k in before.keys() - after.keys()}
    for k in before.keys() & after.keys():
        if columns := [c for c in before[k].asDict() if c.startswith("stock") and before[k][c] != after[k][c]]:
            expected.add(("upsert_daily_quotes", *k, "changed", ",".join(columns)))
    assert expected and {r for r in forward if r[0] == "upsert_daily_quotes"} == expected


def test_period_quantiles_come_from_stored_summaries(spark, data_dir):
    source = os.path.join(data_dir, "sf0.01")
    prices = {}
    for r in ticks.priced(ticks.unique_trades(raw_tables(spark, source).quote_ticks)).collect():
        prices.setdefault((r.company_id, r.session_date), []).append(r.price)

    def check(found, period_of):
        exact = {}
        for (company, day), values in prices.items():
            exact.setdefault((company, period_of(day)), []).extend(values)
        assert len(found) == len(exact)
        for r in found:
            values = sorted(exact[(r.company_id, r.period_start)])
            assert r.trades == len(values) and r.p05 <= r.p50 <= r.p95
            assert all(_within(values, v, p) for p, v in [(0.05, r.p05), (0.5, r.p50), (0.95, r.p95)])

    check(trades.price_quantiles_by_period(spark, source).collect(), lambda day: day.replace(day=1))
    summaries = ticks.price_summaries(raw_tables(spark, source).quote_ticks)
    check(ticks.quantiles_of_periods(summaries, F.lit(dt.date(2025, 10, 1))).collect(), lambda day: dt.date(2025, 10, 1))


def pauses_by_hand(rows, minutes=30):
    days = {}
    for r in rows:
        if r.received_at < dt.datetime.combine(r.traded_at.date(), dt.time(2), r.traded_at.tzinfo) + dt.timedelta(days=1):
            days.setdefault((r.company_id, r.traded_at.date()), set()).add(r.traded_at)
    return {(*k, a, b) for k, times in days.items() for a, b in zip(sorted(times), sorted(times)[1:]) if b - a > dt.timedelta(minutes=minutes)}


def test_pauses_do_not_depend_on_batches(spark, data_dir, tmp_path):
    source = os.path.join(data_dir, "sf0.001")
    raw = raw_tables(spark, source).quote_ticks
    found = [tuple(r) for r in pauses.stream_trading_pauses(spark, source).collect()]
    assert found and len(found) == len(set(found)) and set(found) == pauses_by_hand(raw.collect())
    folder, staged = feed_dir(spark, tmp_path, raw, "received_at", 5)
    sink = TradingPausesSink(spark, str(tmp_path / "out"))
    for start, stop in [(0, 2), (2, 5)]:  # stopped in between
        move_in(staged, folder, start, stop)
        sink.run(folder, str(tmp_path / "checkpoint"), files_per_batch=1)
    sink.flush()
    assert spark_rows(sink.results())[1] == spark_rows(pauses.stream_trading_pauses(spark, source))[1]


def test_half_an_hour_exactly_is_no_pause(spark):
    at = lambda minute, second=0: dt.datetime(2025, 10, 1, 9 + minute // 60, minute % 60, second, tzinfo=UTC)
    times = [at(0), at(0), at(30), at(60, 1), at(61), at(91), at(130)]
    found = ticks.trading_pauses(spark.createDataFrame([(1, t) for t in times], "company_id long, traded_at timestamp")).collect()
    assert sorted((r.pause_start.astimezone(UTC), r.pause_end.astimezone(UTC)) for r in found) == [(at(30), at(60, 1)), (at(91), at(130))]
