"""What became of raw rows, and price indices, on small tables worked out by hand."""

import datetime as dt
import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from quarterdeck.operators import accounting, indices
from quarterdeck.plans.raw import raw_tables

QUOTES = "company_id long, session_date date, stock_price_close decimal(18,6)"
SHARES = "company_id long, effective_date date, shares_mln decimal(18,6)"


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_fates_add_up_to_the_raw_rows(spark, data_dir, folder):
    raw = raw_tables(spark, os.path.join(data_dir, folder))
    found = accounting.row_accounting(raw.company_info, raw.fin_reports, raw.key_metrics)
    totals = {r.table_name: r.n for r in found.groupBy("table_name").agg(F.sum("n_rows").alias("n")).collect()}
    assert totals == {name: getattr(raw, name).count() for name in ("company_info", "fin_reports", "key_metrics")}


def test_each_raw_row_meets_the_first_fate_that_applies(spark, data_dir):
    raw = raw_tables(spark, os.path.join(data_dir, "sf0.001"))
    made = lambda table, rows: spark.createDataFrame([tuple(row.get(c) for c in table.columns) for row in rows], table.schema)
    sent = dt.datetime(2024, 6, 1, tzinfo=dt.timezone.utc)
    # Made-up rows: company 1 is sent three times, company 2 has no ticker, company 9 is never sent.
    companies = [dict(company_id=c, ticker=t, load_seq=n, loaded_at=sent) for c, t, n in [(1, "A", 1), (1, "A", 2), (1, "A", 2), (2, None, 1), (None, "N", 1), (None, "N", 1)]]
    reports = [dict(company_id=c, fiscal_period=p, filed_at=sent) for c, p in [(1, "I Q 2024"), (1, "I Q 2024"), (2, "I Q 2024"), (None, "I Q 2024"), (9, "a label that is too long")]]
    days = [(1, "2024-01-05"), (1, "2024-01-05"), (1, "2024-01-08"), (1, "2024-05-05"), (9, "2024-05-05"), (9, "2024-02-05"), (9, "2024-02-30"), (1, None), (None, "2024-01-05"), (None, "2024-01-05")]
    quotes = [dict(company_id=c, fiscal_period=d, delivered_at=sent, feed="x") for c, d in days]
    found = accounting.row_accounting(made(raw.company_info, companies), made(raw.fin_reports, reports), made(raw.key_metrics, quotes))
    assert {(r.table_name, r.fate): r.n_rows for r in found.collect()} == {
        ("company_info", "published"): 1, ("company_info", "quarantined"): 2, ("company_info", "superseded"): 3,
        ("fin_reports", "published"): 2, ("fin_reports", "unknown_company"): 2, ("fin_reports", "quarantined"): 1,
        ("key_metrics", "published"): 2, ("key_metrics", "superseded"): 2, ("key_metrics", "off_calendar"): 2,
        ("key_metrics", "unknown_company"): 2, ("key_metrics", "quarantined"): 2,
    }
    assert accounting.row_accounting(*(made(t, []) for t in (raw.company_info, raw.fin_reports, raw.key_metrics))).collect() == []


def levels(spark, quotes, shares, sectors):
    day = lambda n: dt.date(2025, 1, n)
    amount = lambda v: None if v is None else Decimal(v)
    found = indices.sector_index(
        spark.createDataFrame([(c, day(d), amount(p)) for c, d, p in quotes], QUOTES),
        spark.createDataFrame([(c, day(d), amount(n)) for c, d, n in shares], SHARES),
        spark.createDataFrame(list(sectors.items()), "company_id long, sector string"),
    )
    return {(r.sector, r.session_date.day): (r.companies, r.level) for r in found.collect()}


def test_index_weighs_companies_by_their_earlier_shares(spark):
    quotes = [(1, 2, 10), (1, 3, 11), (1, 7, 22), (2, 2, 100), (2, 3, 90), (2, 6, 0), (2, 7, 90), (3, 2, 5), (3, 3, 10), (4, 2, 5), (4, 3, 6), (5, 3, 9), (8, 2, 1), (8, 3, 2)]
    shares = [(1, 1, 10), (1, 3, 20), (1, 3, 30), (1, 7, 999), (2, 1, 1), (2, 3, None), (3, 3, 50), (4, 1, 2), (8, 1, 5), (5, 1, 7)]
    found = levels(spark, quotes, shares, {1: "A", 2: "A", 3: "A", 4: None, 5: "a"})
    first = (10 * 11 + 90) / (10 * 10 + 100)
    assert found == {
        ("A", 3): (2, pytest.approx(100 * first)),
        ("A", 7): (2, pytest.approx(100 * first * (30 * 22 + 90) / (30 * 11 + 90))),
        (None, 3): (1, pytest.approx(120)),
    }


def test_new_shares_and_companies_leave_the_level_alone(spark):
    quotes = [(c, d, "3.333333") for c in (1, 2, 3) for d in range(c, 12, c)]
    shares = [(c, d, f"{c * d}.000007") for c in (1, 2, 3) for d in range(1, 12)]
    found = levels(spark, quotes, shares, {1: "A", 2: "A", 3: "A"})
    assert len(found) == 10 and {level for _, level in found.values()} == {100.0}
