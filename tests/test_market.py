"""Jobs that follow companies through time, against plain replays over all rows."""

import datetime as dt
import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from quarterdeck import schemas as S
from quarterdeck.operators import analytics, hindsight, history, model, sessions, ticks
from quarterdeck.operators.ranking import running_totals
from quarterdeck.plans import market, silver
from quarterdeck.plans.raw import raw_tables

UTC = dt.timezone.utc


def test_running_totals_over_many_ranges(spark):
    rows = [(i % 2, (i * 37) % 50, i, i % 5 - 2) for i in range(400)]
    found = running_totals(spark.createDataFrame(rows, "g int, x int, i int, v int").repartition(6), ["g"], ["x", "i"], "v", "before").collect()
    assert {r.i: r.before for r in found} == {i: sum(v for h, y, j, v in rows if h == g and (y, j) < (x, i)) for g, x, i, _ in rows}


def replayed_scores(raw, moment):
    """The valuation scores if only the reports filed by ``moment`` existed."""
    filed = raw.fin_reports.where(F.col("filed_at") <= F.lit(moment))
    s = silver.silver_frames(raw.company_info, filed, raw.key_metrics)
    scores = analytics.valuation_score(analytics.clean_results(filed, s.companies, raw.fx_rates), s.prices, raw.shares_history)
    found = {}
    for r in scores.select("company_id", "fiscal_eoq", "score", "undervalued").collect():
        found.setdefault(r.fiscal_eoq, {})[r.company_id] = (r.score, r.undervalued)
    return found


def test_scores_are_those_known_at_filing(spark, data_dir):
    source = os.path.join(data_dir, "sf0.01")
    raw = raw_tables(spark, source)
    found = market.price_return_after_score(spark, source).collect()
    assert found and len({(r.company_id, r.fiscal_eoq) for r in found}) == len(found)
    restated = [r for r in found if r.peers > 3]
    for moment in sorted({r.filed_at for r in restated})[:: max(1, len({r.filed_at for r in restated}) // 4)]:
        replay = replayed_scores(raw, moment.astimezone(UTC))
        for r in (r for r in found if r.filed_at == moment):
            of_quarter = replay[r.fiscal_eoq]
            assert r.peers == len(of_quarter)
            assert (r.score, r.undervalued) == (pytest.approx(of_quarter[r.company_id][0]), of_quarter[r.company_id][1])


def test_later_filings_change_no_row(spark, data_dir):
    raw = raw_tables(spark, os.path.join(data_dir, "sf0.001"))
    s = silver.silver_frames(raw.company_info, raw.fin_reports, raw.key_metrics)

    def scores(reports):
        accepted = reports.transform(silver.cleanse.derive_quarter_end)
        return {tuple(r) for r in hindsight.scores_at_filing(reports, s.companies, raw.fx_rates, s.prices, raw.shares_history, accepted).collect()}

    early = scores(raw.fin_reports.where("filed_at < '2021-01-01'"))
    assert early and early <= scores(raw.fin_reports)


def test_returns_span_the_sessions_up_to_the_next_quarter_end(spark):
    filed = lambda *day: dt.datetime(*day, 23, 30, tzinfo=UTC)
    scores = spark.createDataFrame([(1, dt.date(2024, 3, 31), filed(2024, 5, 10)), (1, dt.date(2023, 12, 31), filed(2024, 6, 30)), (2, dt.date(2024, 3, 31), filed(2024, 5, 10))], "company_id long, fiscal_eoq date, filed_at timestamp")
    closes = {(2024, 5, 10): 1, (2024, 5, 13): 10, (2024, 5, 14): None, (2024, 6, 28): 12, (2024, 6, 29): -3, (2024, 7, 1): 20, (2024, 9, 30): 30}
    daily = spark.createDataFrame([(1, dt.date(*d), None if c is None else Decimal(c)) for d, c in closes.items()] + [(2, dt.date(2024, 5, 13), Decimal(7))], "company_id long, session_date date, stock_price_close decimal(18,6)")
    found = {(r.company_id, str(r.fiscal_eoq)): (str(r.exit_eoq), r.start_close, r.end_close, r.price_return) for r in hindsight.price_return_after_score(scores, daily).collect()}
    assert found == {
        (1, "2024-03-31"): ("2024-06-30", 10, 12, pytest.approx(0.2)),
        (1, "2023-12-31"): ("2024-09-30", 20, 30, pytest.approx(0.5)),
        (2, "2024-03-31"): ("2024-06-30", None, None, None),
    }


def test_quotes_are_reconciled_up_to_the_tolerance(spark):
    day = lambda n: dt.date(2025, 10, n)
    bars = spark.createDataFrame([(1, day(2), Decimal(100)), (1, day(3), Decimal(100)), (1, day(6), Decimal(100)), (2, day(6), Decimal(5))], "company_id long, session_date date, close decimal(12,4)")
    quotes = [(1, 1, 100), (1, 2, 102), (1, 3, "102.000001"), (2, 3, 5), (3, 6, None), (2, 6, None), (2, 7, 5)]
    daily = spark.createDataFrame([(c, day(d), None if p is None else Decimal(p)) for c, d, p in quotes], "company_id long, session_date date, stock_price_close decimal(18,6)")
    found = {(r.company_id, r.session_date.day): r.status for r in sessions.reconcile_quotes(daily, bars).collect()}
    assert found == {(1, 2): "agrees", (1, 3): "differs", (1, 6): "no_quote", (2, 3): "no_trades", (3, 6): "no_quote", (2, 6): "no_quote"}


def gaps_by_hand(quotes, share=0.5):
    by_company, by_day = {}, {}
    for company, day in quotes:
        by_company.setdefault(company, set()).add(day)
        by_day.setdefault(day, set()).add(company)
    listed = lambda c, d: min(by_company[c]) <= d <= max(by_company[c])
    calendar = [d for d in sorted(by_day) if len(by_day[d]) >= share * sum(listed(c, d) for c in by_company)]
    found = set()
    for company, days in by_company.items():
        run = []
        for d in [d for d in calendar if listed(company, d)] + [None]:
            if d is not None and d not in days:
                run.append(d)
            elif run:
                found.add((company, run[0], run[-1], len(run)))
                run = []
    return found


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_quote_gaps_match_a_plain_search(spark, data_dir, folder):
    daily = model.latest_quotes(raw_tables(spark, os.path.join(data_dir, folder)).key_metrics)
    quotes = [tuple(r) for r in daily.select("company_id", "session_date").collect()]
    found = [tuple(r) for r in sessions.quote_gaps(daily).collect()]
    assert found and len(found) == len(set(found)) and set(found) == gaps_by_hand(quotes)


def test_quotes_on_holidays_neither_break_nor_fill_a_gap(spark):
    day = lambda n: dt.date(2025, 1, n)
    quotes = [(c, n) for c in (1, 2, 3) for n in (2, 3, 6, 7, 8, 10)] + [(4, n) for n in (1, 3, 5, 9)] + [(5, 2), (5, 4), (5, 8)] + [(6, 4)]
    daily = spark.createDataFrame([(c, day(n)) for c, n in quotes], "company_id long, session_date date")
    found = {tuple(r) for r in sessions.quote_gaps(daily).collect()}
    assert found == gaps_by_hand([(c, day(n)) for c, n in quotes])
    assert (4, day(6), day(8), 3) in found and (4, day(2), day(2), 1) in found


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_company_history_replays_the_silver_table(spark, data_dir, folder):
    source = os.path.join(data_dir, folder)
    raw = raw_tables(spark, source)
    found = market.company_history(spark, source).collect()
    shown = lambda r: (r.company_id, r.ticker, r.company_name, r.sector, r.industry)
    moments = sorted(r.loaded_at for r in raw.company_info.select("loaded_at").distinct().collect())
    for moment in moments[:: max(1, len(moments) // 6)] + moments[-1:]:
        known = raw.company_info.where(F.col("loaded_at") <= F.lit(moment.astimezone(UTC)))
        companies, _ = silver.silver_companies_frames(known)
        assert {shown(r) for r in companies.collect()} == {shown(r) for r in found if r.valid_from <= moment and (r.valid_to is None or r.valid_to > moment)}
    companies, _ = silver.silver_companies_frames(raw.company_info)
    assert sum(r.reports for r in found) == analytics.clean_results(raw.fin_reports, companies, raw.fx_rates).count()
    by_company = {}
    for r in sorted(found, key=lambda r: (r.company_id, r.version)):
        by_company.setdefault(r.company_id, []).append(r)
    for spans in by_company.values():
        assert [r.version for r in spans] == list(range(1, len(spans) + 1))
        assert all(a.valid_to <= b.valid_from for a, b in zip(spans, spans[1:]))


def test_reports_belong_to_the_sector_known_at_filing(spark):
    at = lambda month: dt.datetime(2024, month, 1, tzinfo=UTC)
    # Made-up company rows: a change of sector, a refused row, and the same attributes sent again.
    sent = [(1, "ABC", "Abc", " tech", None, 1, at(2)), (1, "ABC", "Abc", "Fin", None, 2, at(4)), (1, None, "Abc", "Fin", None, 3, at(6)), (1, "ABC", "Abc", "fin ", None, 4, at(8)), (1, "ABC", "Abc", "FIN", None, 5, at(9))]
    versions = history.company_versions(spark.createDataFrame(sent, S.COMPANY_INFO))
    rows = [(r.version, r.sector, r.valid_from.astimezone(UTC).month, r.valid_to and r.valid_to.astimezone(UTC).month) for r in versions.orderBy("version").collect()]
    assert rows == [(1, "Technology", 2, 4), (2, "Financials", 4, 6), (3, "Financials", 8, None)]
    reports = spark.createDataFrame([(1, at(m)) for m in (1, 2, 3, 4, 7, 12)], "company_id long, filed_at timestamp")
    assert [r.version for r in history.version_of_reports(reports, versions).orderBy("filed_at").collect()] == [1, 1, 1, 2, 2, 3]
