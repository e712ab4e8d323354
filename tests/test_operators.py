"""Operators on small hand-written rows, including odd ones."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from quarterdeck import schemas as S
from quarterdeck.functions.dates import quarter_end_from_label, strict_iso_date
from quarterdeck.operators import analytics as A
from quarterdeck.operators import cleanse, keys, model, quality, ticks


def D(x):
    return None if x is None else Decimal(x)


def company_rows(spark, rows):
    return spark.createDataFrame(rows, S.COMPANY_INFO)


def report_rows(spark, rows):
    full = [r + (None,) * (len(S.FIN_REPORTS) - len(r)) for r in rows]
    return spark.createDataFrame(full, S.FIN_REPORTS)


T0 = dt.datetime(2025, 1, 1, 12, 0)


def test_map_codes_trims_and_standardises(spark):
    df = company_rows(spark, [(1, "A", "n", s, None, 1, T0) for s in [" TECH ", "fin", " Fintech ", None, "\ttech"]])
    got = [r.sector for r in cleanse.map_codes(df).collect()]
    assert got == ["Technology", "Financials", "Fintech", None, "\ttech"]


def test_quarter_end_from_label(spark):
    labels = ["I Q 2020", "iv q 2019", " II Q 2020 ", "V Q 2020", "Q1 2020", "I Q 20xx", "I Q 20", None, "III Q 2024 x 2021"]
    df = spark.createDataFrame([(x,) for x in labels], "l string")
    got = [r.e for r in df.select(quarter_end_from_label("l").alias("e")).collect()]
    assert got == [dt.date(2020, 3, 31), dt.date(2019, 12, 31), dt.date(2020, 6, 30), None, None, None, None, None,
                   dt.date(2021, 9, 30)]


def test_strict_iso_date(spark):
    texts = ["2020-02-30", "2020", "2020-03-31 junk", " 2020-03-31", "2020/03/31", "2020-03-31", None, "2024-02-29"]
    df = spark.createDataFrame([(x,) for x in texts], "t string")
    got = [r.d for r in df.select(strict_iso_date("t").alias("d")).collect()]
    assert got == [None, None, None, None, None, dt.date(2020, 3, 31), None, dt.date(2024, 2, 29)]


def test_untrimmed_text_flags_both_ends_not_tabs(spark):
    df = company_rows(spark, [(1, "A", v, None, None, 1, T0) for v in [" a", "a ", "a b", None, "\ta"]])
    got = sorted(r.value for r in quality.untrimmed_text(df).collect())
    assert got == [" a", "a "]


def test_keys_out_of_range(spark):
    df = spark.createDataFrame([(x,) for x in [0, 1, 10, 11, 11, None]], "company_id bigint")
    got = sorted(quality.keys_out_of_range(df, F.lit(1), F.lit(10)).collect(), key=lambda r: (r[0] is not None, r[0]))
    assert [r[0] for r in got] == [None, 0, 11]


def test_revenue_and_price_checks(spark):
    reps = spark.createDataFrame([(1, "I Q 2020", D(v)) for v in ["-1", "0", None]], "company_id bigint, fiscal_period string, revenue_pln_mln decimal(10,2)")
    assert sorted(str(r.revenue_pln_mln) for r in quality.invalid_revenue(reps).collect()) == ["-1.00", "None"]
    quotes = spark.createDataFrame([(1, "2020-01-01", D(v), D("1"), D("1"), D("1"), "vendor_a", T0) for v in ["-1", "0", None]], S.KEY_METRICS)
    assert [str(r.stock_price_open) for r in quality.negative_prices(quotes).collect()] == ["-1.000000"]


def test_ohlc_consistency_reasons(spark):
    rows = [
        (1, dt.date(2020, 1, 1), D("10"), D("12"), D("8"), D("11"), "vendor_b", T0),
        (1, dt.date(2020, 1, 2), D("10"), D("8"), D("12"), D("11"), "vendor_a", T0),
        (1, dt.date(2020, 1, 3), None, D("8"), None, D("13"), "vendor_a", T0),
    ]
    df = spark.createDataFrame(rows, S.DAILY_QUOTES)
    got = {r.session_date.day: r.reasons for r in quality.ohlc_consistency(df).collect()}
    assert got == {1: "min_above_max,open_outside,close_outside"}


def test_conform_rounds_half_away_and_flags_overflow(spark):
    df = report_rows(spark, [(1, "I Q 2020", D("1.005"), D("-2.125"), D("123456789.1"), None), (1, "I Q 2020 long", D("0"))])
    rows = cleanse.conform_reports(df).collect()
    assert rows[0].revenue_pln_mln == Decimal("1.01")
    assert rows[0].net_income_pln_mln == Decimal("-2.13")
    assert rows[0].ebitda_pln_mln is None and rows[0].reasons == "ebitda_pln_mln" and rows[0].rejected
    assert rows[1].reasons == "fiscal_period" and rows[1].rejected


def test_fill_null_measures_only_revenue(spark):
    df = report_rows(spark, [(1, "I Q 2020", None, None, None, None)])
    r = cleanse.fill_null_measures(df).first()
    assert r.revenue_pln_mln == Decimal("0") and r.net_income_pln_mln is None and r.ebit_pln_mln is None


def test_latest_company_rows_and_keys(spark):
    rows = [
        (5, "B", "old", None, None, 1, T0),
        (5, "B", "new", None, None, 2, T0),
        (None, "X", "x", None, None, 1, T0),
        (None, None, "y", None, None, 1, T0),
        (7, None, "z", None, None, 1, T0),
    ]
    df = company_rows(spark, rows).repartition(3)
    latest = cleanse.latest_company_rows(df)
    got = {r.company_id: r.company_name for r in latest.collect()}
    assert got == {5: "new", None: "x", 7: "z"}
    violations = {(r.violation, r.company_id): r.n_rows for r in keys.key_violations(company_rows(spark, rows)).collect()}
    assert violations == {("null_key", None): 2, ("repeated_key", 5): 2, ("null_ticker", None): 1, ("null_ticker", 7): 1}
    with pytest.raises(keys.KeyViolation):
        keys.enforce_keys(company_rows(spark, rows))


def test_surrogate_key_is_gap_free_and_stable(spark):
    df = spark.range(0, 500).select((F.col("id") % 7).alias("a"), (F.col("id") % 11).alias("b"), F.col("id"))
    order = [F.col("a").asc_nulls_first(), F.col("b").asc_nulls_first(), F.col("id").asc_nulls_first()]
    one = {r.id: r.k for r in keys.surrogate_key(df.repartition(5), "k", order, num_partitions=4).collect()}
    two = {r.id: r.k for r in keys.surrogate_key(df.repartition(13), "k", order, num_partitions=9).collect()}
    assert sorted(one.values()) == list(range(1, 501))
    assert one == two
    expected = {r.id: i + 1 for i, r in enumerate(sorted(df.collect(), key=lambda r: (r.a, r.b, r.id)))}
    assert one == expected


def test_null_handling_of_calendar_prune_and_find(spark):
    quotes = spark.createDataFrame(
        [(1, d, D("1"), D("1"), D("1"), D("1"), "vendor_a", T0) for d in ["2020-03-31", "2020-04-30", None, "bad"]], S.KEY_METRICS
    )

    def reports(eoqs):
        return spark.createDataFrame([(1, e) for e in eoqs], "company_id bigint, fiscal_eoq date")

    def dates(df):
        return sorted(str(r.fiscal_period) for r in df.collect())

    q_end = dt.date(2020, 3, 31)
    assert dates(model.prune_off_calendar(quotes, reports([q_end]))) == ["2020-03-31", "None", "None"]
    assert dates(model.prune_off_calendar(quotes, reports([]))) == []
    assert dates(model.find_off_calendar(quotes, reports([q_end]))) == ["2020-04-30"]
    assert dates(model.find_off_calendar(quotes, reports([q_end, None]))) == []
    assert len(dates(model.find_off_calendar(quotes, reports([])))) == 4


def clean_rows(spark, rows):
    schema = "company_id bigint, fiscal_eoq date, q int, revenue decimal(18,2), net_income decimal(18,2), ebitda decimal(18,2), ebit decimal(18,2), filed_at timestamp"
    out = []
    for cid, year, quarter, rev, ni in rows:
        eoq = dt.date(year, quarter * 3, [31, 30, 30, 31][quarter - 1])
        out.append((cid, eoq, year * 4 + quarter - 1, D(rev), D(ni), D(ni), D(ni), T0))
    return spark.createDataFrame(out, schema)


def test_margins_null_on_zero_revenue_and_growth_across_losses(spark):
    clean = clean_rows(spark, [(1, 2020, 1, "0", "5"), (1, 2020, 2, "100", "-10"), (1, 2020, 3, "110", "5"), (1, 2021, 1, "120", "7")])
    margins = {r.fiscal_eoq.month: r.net_margin for r in A.profit_margins(clean).collect() if r.fiscal_eoq.year == 2020}
    assert margins[3] is None and margins[6] == pytest.approx(-0.1)
    qoq = {(r.fiscal_eoq.year, r.fiscal_eoq.month): r.net_income_qoq for r in A.growth_qoq(clean).collect()}
    assert qoq[(2020, 9)] == pytest.approx(1.5)
    assert qoq[(2021, 3)] is None


def test_trailing_eps_needs_four_quarters_and_positive(spark):
    clean = clean_rows(spark, [(1, 2020, q, "100", "10") for q in (1, 2, 3)] + [(2, 2020, q, "100", "-10") for q in (1, 2, 3, 4)])
    shares = spark.createDataFrame([(1, dt.date(2019, 1, 1), D("10")), (2, dt.date(2019, 1, 1), D("10"))], S.SHARES_HISTORY)
    eps = {(r.company_id, r.fiscal_eoq.month): r.eps_ttm for r in A.eps_trend(clean, shares).collect()}
    assert eps[(1, 9)] is None and eps[(2, 12)] == pytest.approx(-4.0)
    prices = spark.createDataFrame(
        [(c, dt.date(2020, 12, 31), D("10"), D("9"), D("11"), D("10")) for c in (1, 2)], S.SILVER_PRICES
    )
    pe = {r.company_id: r.pe for r in A.valuation_multiples(clean, prices, shares).collect()}
    assert pe == {2: None}


def test_shares_as_of_quarter_end(spark):
    clean = clean_rows(spark, [(1, 2020, 1, "1", "1"), (1, 2020, 2, "1", "1"), (1, 2020, 3, "1", "1")])
    shares = spark.createDataFrame(
        [(1, dt.date(2020, 3, 31), D("5")), (1, dt.date(2020, 3, 31), D("6")), (1, dt.date(2020, 7, 1), None), (1, dt.date(2020, 8, 1), D("9"))],
        S.SHARES_HISTORY,
    )
    got = {r.fiscal_eoq.month: r.shares_mln for r in A.shares_at_quarter_end(clean, shares).collect()}
    assert got == {3: Decimal("6"), 6: Decimal("6"), 9: Decimal("9")}


def test_standardize_units_and_flags(spark):
    reports = report_rows(
        spark,
        [
            (1, "I Q 2020", D("1000.0005"), None, None, None, "PLN", "thousand"),
            (1, "I Q 2020", D("2"), None, None, None, " eur ", "mln"),
            (1, "I Q 2020", D("2"), None, None, None, "ZZX", "mln"),
            (1, "bad", D("2"), None, None, None, "EUR", "mln"),
            (1, "I Q 2020", D("2500000"), None, None, None, "PLN", "units"),
            (1, "I Q 2020", D("2"), None, None, None, "PLN", "kg"),
        ],
    )
    rates = spark.createDataFrame([("EUR", dt.date(2020, 3, 31), D("4.25"))], S.FX_RATES)
    rows = A.standardize_units(reports, rates).collect()
    assert [r.flagged for r in rows] == [False, False, True, True, False, True]
    assert rows[0].revenue == Decimal("1.000001")
    assert rows[1].revenue == Decimal("8.5")
    assert rows[4].revenue == Decimal("2.5")


def test_daily_bars_dedup_and_ties(spark):
    t = dt.datetime(2025, 10, 1, 9, 0)
    ticks_rows = [
        (1, 1, t, D("10"), 5, "main", t),
        (1, 1, t, D("10"), 5, "main", t + dt.timedelta(hours=3)),
        (2, 1, t, D("12"), 7, "main", t),
        (3, 1, t + dt.timedelta(hours=1), D("9"), None, "mtf", t),
        (4, 1, t + dt.timedelta(hours=1), D("-1"), 3, "otc", t),
        (5, 1, t + dt.timedelta(hours=1), None, 3, "otc", t),
    ]
    df = spark.createDataFrame(ticks_rows, S.QUOTE_TICKS)
    bar = ticks.daily_bars(df).first()
    assert (bar.open, bar.close, bar.high, bar.low) == (Decimal("10"), Decimal("9"), Decimal("12"), Decimal("9"))
    assert (bar.volume, bar.trades) == (12, 3)


def test_retype_date_converts_or_fails_whole(spark):
    good = spark.createDataFrame([("2020-03-31",), (None,)], "d string")
    assert [r.d for r in model.retype_date(good, "d").collect()] == [dt.date(2020, 3, 31), None]
    bad = spark.createDataFrame([("2020-03-31",), ("2020-02-30",)], "d string")
    for read in (lambda d: d.collect(), lambda d: d.count(), lambda d: d.take(1), lambda d: d.select("other").collect()):
        with pytest.raises(ValueError, match="d: invalid date text '2020-02-30'"):
            read(model.retype_date(bad.withColumn("other", F.lit(1)), "d"))


@pytest.mark.parametrize("ascending", [True, False])
@pytest.mark.parametrize("parts", [[], ["g"]])
def test_distributed_percent_rank_equals_window(spark, ascending, parts):
    from pyspark.sql import Window

    from quarterdeck.operators.ranking import percent_ranks

    rows = [(i, [1, 2, None][i % 3], float(i % 11) if i % 13 else None) for i in range(600)]
    df = spark.createDataFrame(rows, "id long, g int, x double")
    o = F.col("x").asc_nulls_first() if ascending else F.col("x").desc_nulls_last()
    w = Window.partitionBy(*parts).orderBy(o) if parts else Window.orderBy(o)
    expected = {r.id: r.pr for r in df.withColumn("pr", F.percent_rank().over(w)).collect()}
    specs = [("x", "pr", ascending), ("x", "reverse", not ascending)]
    sized = {r.id: r.pr for r in percent_ranks(df, specs, parts).collect()}
    several = {r.id: r.pr for r in percent_ranks(df, specs, parts, num_partitions=5).collect()}
    assert sized == pytest.approx(expected) and several == pytest.approx(expected)


def test_fill_missing_quarters_carry_forward(spark):
    clean = clean_rows(spark, [(1, 2020, 1, "10", "1"), (1, 2020, 4, "40", "4")])
    got = {r.fiscal_eoq.month: (r.revenue, r.is_filled) for r in A.fill_missing_quarters(clean, "carry_forward").collect()}
    assert got == {3: (Decimal("10"), False), 6: (Decimal("10"), True), 9: (Decimal("10"), True), 12: (Decimal("40"), False)}
    nulls = {r.fiscal_eoq.month: r.revenue for r in A.fill_missing_quarters(clean).collect()}
    assert nulls[6] is None and nulls[9] is None


def test_conform_schema_generic(spark):
    from pyspark.sql import types as T

    df = spark.createDataFrame([("abcdef", Decimal("12.345"), "x")], "name string, amount decimal(18,6), other string")
    schema = T.StructType([T.StructField("name", T.StringType()), T.StructField("amount", T.DecimalType(4, 2))])
    r = cleanse.conform_schema(df, schema, {"name": 5}).first()
    assert r.amount == Decimal("12.35") and r.reasons == "name" and r.rejected and r.other == "x"
    r = cleanse.conform_schema(df.withColumn("amount", F.lit(Decimal("123.456")).cast("decimal(18,6)")), schema).first()
    assert r.amount is None and r.reasons == "amount"


def test_sized_partitions_grows_with_the_input(spark):
    from quarterdeck.session import sized_partitions

    small = spark.range(10)
    floor = int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert sized_partitions(small) == floor
    assert sized_partitions(spark.range(10_000_000), target_bytes=1024) > floor


FACT = "company_id long, fiscal_period date, n int"
Q1, Q2 = dt.date(2024, 3, 31), dt.date(2024, 6, 30)


def test_audits_of_missing_prices_list_the_right_reports(spark):
    results = spark.createDataFrame([(1, Q1, 1), (1, Q2, 2), (2, Q1, 3), (3, None, 4), (4, Q1, 5)], FACT)
    prices = spark.createDataFrame([(1, Q1, 1), (2, None, 2), (3, Q1, 3)], FACT)
    dim = spark.createDataFrame([(i, f"T{i}") for i in range(1, 5)], "company_id long, ticker string")
    rows = lambda df: sorted(r.n for r in df.collect())
    assert rows(model.missing_market_data(results, prices)) == [3, 5]
    assert rows(model.missing_market_data(results, prices, ("company_id", "fiscal_period"))) == [2, 3, 5]
    audit = model.cross_fact_audit(results, dim, prices).collect()
    assert [(r.n, r.ticker) for r in audit] == [(5, "T4")]


def test_facts_keep_all_rows_of_a_hot_company_and_pad_the_others(spark):
    companies = spark.createDataFrame([(1,), (2,)], "company_id long")
    prices = spark.createDataFrame([(1, Q1, *[D("1.00")] * 4)] * 500 + [(9, Q1, *[D("1.00")] * 4)], S.SILVER_PRICES)
    fact = model.fact_stockprice(companies, prices).collect()
    assert sorted(r.stockprice_key for r in fact) == list(range(1, 502))
    assert [r.fiscal_period for r in fact if r.company_id == 2] == [None]
    assert {r.company_id for r in fact} == {1, 2}


def test_fact_partitions_follow_the_fact_not_the_product_of_the_join(spark):
    companies = spark.range(100_000).withColumnRenamed("id", "company_id")
    prices = spark.createDataFrame([(1, Q1, *[D("1.00")] * 4)], S.SILVER_PRICES)
    floor = int(spark.conf.get("spark.sql.shuffle.partitions"))
    # The numbered fact reads a checkpoint, whose partitions are those of the range shuffle.
    assert model.fact_stockprice(companies, prices).select("stockprice_key").rdd.getNumPartitions() <= floor


def test_change_score_ranks_companies_against_each_other(spark):
    rows = [(i, eoq, q, *[D(str(100 + (i * 10 if q else 0)))] * 4) for i in (1, 2, 3) for q, eoq in enumerate((Q1, Q2))]
    clean = spark.createDataFrame(rows, "company_id long, fiscal_eoq date, q int, " + ", ".join(f"{m} decimal(18,2)" for m in A.CLEAN_MEASURES))
    assert {r.company_id: r.score for r in A.change_score(clean, Q1, Q2).collect()} == {1: 0.0, 2: 50.0, 3: 100.0}


def test_market_movers_rank_all_companies_together(spark):
    ends = {1: "110", 2: "150", 3: "150", 4: "40", 5: "100", 6: None}
    rows = [(i, eoq, *[D("100") if eoq == Q1 else end and D(end)] * 4) for i, end in ends.items() for eoq in (Q1, Q2)]
    clean = spark.createDataFrame(rows, "company_id long, fiscal_eoq date, " + ", ".join(f"{m} decimal(18,2)" for m in A.CLEAN_MEASURES))
    companies = spark.createDataFrame([(i, "T", "n", None) for i in ends], "company_id long, ticker string, company_name string, sector string")
    top = A.market_movers(clean, companies, Q1, Q2, k=2).where("measure = 'ebit'")
    assert {(r.direction, r.position, r.company_id, r.growth) for r in top.collect()} == {("up", 1, 2, 0.5), ("up", 2, 3, 0.5), ("down", 1, 4, -0.6)}


def test_undervalued_companies_of_the_latest_quarter(spark):
    scores = spark.createDataFrame(
        [(1, Q1, True, 90.0, 5.0), (1, Q2, False, 10.0, 50.0), (2, Q2, True, 80.0, 6.0)],
        "company_id long, fiscal_eoq date, undervalued boolean, score double, pe double",
    )
    companies = spark.createDataFrame([(1, "A", "a", None), (2, "B", "b", None)], "company_id long, ticker string, company_name string, sector string")
    assert [(r.company_id, r.ticker) for r in A.undervalued_companies(scores, companies).collect()] == [(2, "B")]


def test_valuation_waits_for_a_restatement_among_the_trailing_quarters(spark):
    filed = [dt.datetime(2023, 5, 1), dt.datetime(2024, 6, 3), dt.datetime(2023, 11, 1), dt.datetime(2024, 2, 1)]
    ends = [dt.date(2023, 3, 31), dt.date(2023, 6, 30), dt.date(2023, 9, 30), dt.date(2023, 12, 31)]
    clean = spark.createDataFrame([(1, e, 8092 + i, D("10"), f) for i, (e, f) in enumerate(zip(ends, filed))],
                                  "company_id long, fiscal_eoq date, q int, net_income decimal(18,2), filed_at timestamp")
    daily = spark.createDataFrame([(1, dt.date(2024, 2, 2), D("80")), (1, dt.date(2024, 6, 4), D("120"))],
                                  "company_id long, session_date date, stock_price_close decimal(18,6)")
    shares = spark.createDataFrame([(1, dt.date(2020, 1, 1), D("10"))], "company_id long, effective_date date, shares_mln decimal(18,6)")
    last = [r for r in A.valuation_at_filing(clean, daily, shares).collect() if r.fiscal_eoq == ends[-1]][0]
    assert (last.known_at, last.close_date, last.pe) == (filed[1], dt.date(2024, 6, 4), 30.0)


def test_overflowing_amount_can_be_read_from_quarantine(spark):
    from quarterdeck.plans.silver import silver_reports_frames

    raw = report_rows(spark, [(1, "I Q 2024", D("123456789012.345678"), D("1"))])
    accepted, quarantined = silver_reports_frames(raw)
    row = quarantined.first()
    assert accepted.isEmpty() and row.revenue_pln_mln == D("123456789012.345678") and row.reasons == "revenue_pln_mln"
