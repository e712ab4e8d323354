"""Analytics over the clean quarterly results: margins, growth, trailing sums, per-share figures,
valuation and peer scores.

Every time-series step is a range frame over ``q = 4 * year + quarter - 1`` within one company,
so a missing quarter is a gap and never borrows an earlier quarter's value. Per company there is
at most one row per calendar quarter, so each window partition is bounded by the calendar, not
by the data volume.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarterdeck import schemas as S
from quarterdeck.functions.dates import quarter_end_from_index, quarter_end_from_label, quarter_index, utc_date
from quarterdeck.functions.numeric import exact_ratio, growth, round_half_up
from quarterdeck.functions.text import trim_spaces
from quarterdeck.operators.ordering import asc, desc, keep_first
from quarterdeck.operators.ranking import percent_ranks

CLEAN_MEASURES = ["revenue", "net_income", "ebitda", "ebit"]
AMOUNT2 = T.DecimalType(18, 2)
AMOUNT6 = T.DecimalType(18, 6)

# Unit names and the power of ten that brings an amount in that unit to millions.
UNIT_EXPONENTS = {"mln": 0, "thousand": 3, "units": 6}
HOME_CURRENCY = "PLN"


def _company_q() -> Window:
    return Window.partitionBy("company_id").orderBy("q")


def at_offset(col: str, k: int) -> Column:
    """Value of ``col`` at quarter ``q - k`` of the same company, NULL when that row is absent."""
    return F.max(col).over(_company_q().rangeBetween(-k, -k))


def trailing_sum(col: str, quarters: int = 4) -> Column:
    """Sum of ``col`` over the last ``quarters`` quarters, NULL unless every one has a value."""
    frame = _company_q().rangeBetween(-(quarters - 1), 0)
    return F.when(F.count(col).over(frame) == quarters, F.sum(col).over(frame))


# ---------------------------------------------------------------------------------------------
# Standardised amounts and the analytic base
# ---------------------------------------------------------------------------------------------


def standardize_units(reports: DataFrame, rates: DataFrame) -> DataFrame:
    """Report amounts in PLN millions: amount x unit factor x the quarter-end rate.

    The unit factor is looked up by the trimmed lower-case unit; the rate is 1 for PLN and
    otherwise the rate of the trimmed upper-case currency at the report's quarter end. Each
    amount is rounded once, half away from zero, to six places. A row whose unit or currency is
    missing or unknown, or has no rate, gets NULL amounts and ``flagged`` true.

    ``rates`` holds one row per currency and quarter end, a size fixed by the calendar, so it is
    broadcast. The input columns are kept; the converted amounts are ``revenue``,
    ``net_income``, ``ebitda`` and ``ebit``.
    """
    unit = F.lower(trim_spaces("unit"))
    exponent = None
    for name, e in UNIT_EXPONENTS.items():
        exponent = F.when(unit == name, F.lit(e)) if exponent is None else exponent.when(unit == name, F.lit(e))
    currency = F.upper(trim_spaces("currency"))
    fx = rates.select(
        F.col("currency").alias("_cur"), F.col("fiscal_eoq").alias("_eoq"), F.col("pln_per_unit").alias("_rate")
    )
    dated = reports.withColumn("fiscal_eoq", quarter_end_from_label("fiscal_period")).withColumns(
        {"_exp": exponent, "_cur_key": currency}
    )
    joined = dated.join(
        F.broadcast(fx),
        (dated["_cur_key"] == fx["_cur"]) & (dated["fiscal_eoq"] == fx["_eoq"]) & (dated["_cur_key"] != HOME_CURRENCY),
        "left",
    )
    rate = F.when(F.col("_cur_key") == HOME_CURRENCY, F.lit(Decimal("1.000000")).cast("decimal(12,6)")).otherwise(
        F.col("_rate")
    )
    flagged = F.col("_exp").isNull() | rate.isNull()

    def convert(amount: str) -> Column:
        x = F.col(amount) * rate
        # round(x * 10^-e, 6) == round(x, 6 - e) * 10^-e: one rounding, then an exact shift.
        by_exp = (
            F.when(F.col("_exp") == 0, round_half_up(x, 6).cast(AMOUNT6))
            .when(F.col("_exp") == 3, (round_half_up(x, 3) * F.lit(Decimal("0.001"))).cast(AMOUNT6))
            .when(F.col("_exp") == 6, (round_half_up(x, 0) * F.lit(Decimal("0.000001"))).cast(AMOUNT6))
        )
        return F.when(~flagged, by_exp)

    names = dict(zip(S.MEASURES, CLEAN_MEASURES))
    return joined.select(
        *[c for c in reports.columns if c != "fiscal_eoq"],
        "fiscal_eoq",
        *[convert(m).alias(names[m]) for m in S.MEASURES],
        flagged.alias("flagged"),
    )


def clean_results(reports: DataFrame, companies: DataFrame, rates: DataFrame) -> DataFrame:
    """One report per known company and quarter: the latest filing, in PLN millions.

    Ties on filed_at go to the greatest standardised revenue, net income, EBITDA and EBIT.
    Amounts are rounded to two places and a NULL revenue becomes 0.
    """
    std = standardize_units(reports, rates)
    known = std.join(companies.select("company_id"), "company_id", "left_semi")
    usable = known.where(F.col("fiscal_eoq").isNotNull() & ~F.col("flagged"))
    best = keep_first(
        usable, ["company_id", "fiscal_eoq"], [desc("filed_at"), *[desc(m) for m in CLEAN_MEASURES]]
    )
    amounts = {m: round_half_up(m, 2).cast(AMOUNT2) for m in CLEAN_MEASURES}
    amounts["revenue"] = F.coalesce(amounts["revenue"], F.lit(0).cast(AMOUNT2))
    return best.select(
        "company_id",
        "fiscal_eoq",
        quarter_index("fiscal_eoq").alias("q"),
        *[amounts[m].alias(m) for m in CLEAN_MEASURES],
        "filed_at",
    )


# ---------------------------------------------------------------------------------------------
# Per company and quarter
# ---------------------------------------------------------------------------------------------


def profit_margins(clean: DataFrame) -> DataFrame:
    """Net margin (net income / revenue) and operating margin (EBIT / revenue), as doubles.

    NULL unless revenue > 0, so a revenue filled in as 0 gives no margin.
    """
    positive = F.col("revenue") > 0
    return clean.select(
        "company_id",
        "fiscal_eoq",
        F.when(positive, exact_ratio("net_income", "revenue")).alias("net_margin"),
        F.when(positive, exact_ratio("ebit", "revenue")).alias("operating_margin"),
    )


def margin_trend(clean: DataFrame, quarters: int = 8, min_values: int = 6) -> DataFrame:
    """Mean and least-squares slope (per quarter) of each margin over a company's last
    ``quarters`` calendar quarters; NULL when fewer than ``min_values`` values exist.

    The latest quarter comes from a window over the company, and the aggregation groups by the
    same company key, so the rows are shuffled once.
    """
    positive = F.col("revenue") > 0
    by_company = Window.partitionBy("company_id")
    margins = clean.select(
        "company_id",
        "q",
        F.when(positive, exact_ratio("net_income", "revenue")).alias("net_margin"),
        F.when(positive, exact_ratio("ebit", "revenue")).alias("operating_margin"),
        F.max("q").over(by_company).alias("_last_q"),
        F.max("fiscal_eoq").over(by_company).alias("last_eoq"),
    )
    window = margins.where(F.col("q") > F.col("_last_q") - quarters)

    def stats(col: str, prefix: str) -> list[Column]:
        n = F.count(col)
        enough = n >= min_values
        q = F.when(F.col(col).isNotNull(), F.col("q").cast("double"))
        return [
            n.cast("int").alias(f"n_{prefix}"),
            F.when(enough, F.avg(col)).alias(f"{prefix}_margin_mean"),
            F.when(enough, F.regr_slope(F.col(col), q)).alias(f"{prefix}_margin_slope"),
        ]

    return window.groupBy("company_id", "last_eoq").agg(*stats("net_margin", "net"), *stats("operating_margin", "operating"))


def growth_over(clean: DataFrame, quarters: int, measures: Sequence[str], suffix: str) -> DataFrame:
    """Growth of each measure against the same company's value ``quarters`` quarters earlier."""
    return clean.select(
        "company_id",
        "fiscal_eoq",
        *[growth(F.col(m), at_offset(m, quarters)).alias(f"{m}_{suffix}") for m in measures],
    )


def growth_qoq(clean: DataFrame) -> DataFrame:
    """Quarter-on-quarter growth of revenue and net income."""
    return growth_over(clean, 1, ["revenue", "net_income"], "qoq")


def growth_yoy(clean: DataFrame) -> DataFrame:
    """Year-on-year growth of revenue and net income."""
    return growth_over(clean, 4, ["revenue", "net_income"], "yoy")


def ttm_financials(clean: DataFrame) -> DataFrame:
    """Trailing-twelve-month sums of the four measures, NULL unless all four quarters exist."""
    return clean.select(
        "company_id",
        "fiscal_eoq",
        *[trailing_sum(m).cast("decimal(22,2)").alias(f"{m}_ttm") for m in CLEAN_MEASURES],
    )


def shares_at_quarter_end(clean: DataFrame, shares: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Shares outstanding in force at each quarter end: an as-of lookup.

    Share changes and report rows are merged into one timeline per company and the last known
    count is carried forward, so no pairs of rows are ever formed. On one effective date the
    largest count wins; NULL counts are ignored. ``keep`` names clean columns to carry along.
    """
    keep = list(keep)
    types = dict(clean.dtypes)
    changes = (
        shares.where(F.col("shares_mln").isNotNull())
        .groupBy("company_id", "effective_date")
        .agg(F.max("shares_mln").alias("shares_mln"))
        .select(
            "company_id", F.col("effective_date").alias("_d"), F.lit(0).alias("_kind"), "shares_mln",
            *[F.lit(None).cast(types[c]).alias(c) for c in keep],
        )
    )
    rows = clean.select(
        "company_id", F.col("fiscal_eoq").alias("_d"), F.lit(1).alias("_kind"), F.lit(None).cast(AMOUNT6).alias("shares_mln"),
        *keep,
    )
    w = Window.partitionBy("company_id").orderBy("_d", "_kind").rowsBetween(Window.unboundedPreceding, 0)
    timeline = changes.unionByName(rows).withColumn("_in_force", F.last("shares_mln", ignorenulls=True).over(w))
    return timeline.where(F.col("_kind") == 1).select(
        "company_id", F.col("_d").alias("fiscal_eoq"), *keep, F.col("_in_force").cast(AMOUNT6).alias("shares_mln")
    )


def eps_trend(clean: DataFrame, shares: DataFrame) -> DataFrame:
    """EPS per quarter and trailing twelve months (PLN per share), and the yearly growth of the
    trailing figure."""
    return company_quarters(clean, shares).select("company_id", "fiscal_eoq", "eps", "eps_ttm", "eps_ttm_yoy")


def company_quarters(clean: DataFrame, shares: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Every clean row with the per-company time-series figures the valuation needs.

    Shares in force, EPS, trailing EPS and its yearly growth, trailing net income and its
    yearly growth. All windows share ``partitionBy('company_id')``, so the rows are shuffled
    once by company and every window after the first reuses that partitioning. ``keep`` names
    further clean columns to carry along.
    """
    with_shares = shares_at_quarter_end(clean, shares, keep=["q", "net_income", *keep])
    eps = with_shares.withColumn("eps", exact_ratio("net_income", "shares_mln")).withColumns(
        {"eps_ttm": trailing_sum("eps"), "net_income_ttm": trailing_sum("net_income")}
    )
    return eps.withColumns(
        {
            "eps_ttm_yoy": growth(F.col("eps_ttm"), at_offset("eps_ttm", 4)),
            "income_growth": growth(F.col("net_income_ttm"), at_offset("net_income_ttm", 4)),
        }
    )


def _multiples(quarters: DataFrame, prices: DataFrame) -> DataFrame:
    close = prices.select("company_id", F.col("fiscal_period").alias("fiscal_eoq"), F.col("stock_price_close").alias("close"))
    joined = quarters.join(close, ["company_id", "fiscal_eoq"])
    return joined.select(
        "company_id",
        "fiscal_eoq",
        "close",
        "shares_mln",
        (F.col("close") * F.col("shares_mln")).cast("double").alias("market_cap"),
        "eps_ttm",
        F.when(F.col("eps_ttm") > 0, F.col("close").cast("double") / F.col("eps_ttm")).alias("pe"),
        "income_growth",
    )


def valuation_multiples(clean: DataFrame, prices: DataFrame, shares: DataFrame) -> DataFrame:
    """Market cap (close x shares, PLN millions) and P/E (close / trailing EPS) at each quarter
    end with both a report and a quarterly close. P/E is NULL unless trailing EPS > 0."""
    return _multiples(company_quarters(clean, shares), prices).drop("income_growth")


def _score(multiples: DataFrame, pe_weight: float, growth_weight: float, threshold: float) -> DataFrame:
    rows = multiples.where(F.col("pe").isNotNull() & F.col("income_growth").isNotNull()).select(
        "company_id", "fiscal_eoq", "pe", "income_growth"
    )
    specs = [("pe", "pe_rank", False), ("income_growth", "growth_rank", True)]
    ranked = percent_ranks(rows, specs, partition_cols=["fiscal_eoq"])
    score = F.lit(pe_weight) * F.col("pe_rank") + F.lit(growth_weight) * F.col("growth_rank")
    return ranked.withColumn("score", score).withColumn("undervalued", F.col("score") >= threshold)


def valuation_score(
    clean: DataFrame, prices: DataFrame, shares: DataFrame, pe_weight: float = 50.0, growth_weight: float = 50.0,
    threshold: float = 75.0,
) -> DataFrame:
    """Score each quarter's companies from 0 to 100 on cheapness and trailing earnings growth.

    ``pe_rank`` is the share of the quarter's other companies with a higher P/E and
    ``growth_rank`` the share with lower trailing net-income growth (ties share the lower rank).
    ``undervalued`` is a score of at least ``threshold``. Ranks are computed without gathering a
    quarter's companies into one task (see :mod:`quarterdeck.operators.ranking`).
    """
    return _score(_multiples(company_quarters(clean, shares), prices), pe_weight, growth_weight, threshold)


def undervalued_companies(scores: DataFrame, companies: DataFrame) -> DataFrame:
    """Companies flagged undervalued in the latest scored quarter, with name and sector."""
    latest = scores.select(F.max("fiscal_eoq")).scalar()
    flagged = scores.where((F.col("fiscal_eoq") == latest) & F.col("undervalued"))
    return flagged.join(companies.select("company_id", "ticker", "company_name", "sector"), "company_id").select(
        "company_id", "fiscal_eoq", "ticker", "company_name", "sector", "score", "pe"
    )


def sector_efficiency(clean: DataFrame, companies: DataFrame, shares: DataFrame) -> DataFrame:
    """Per sector (NULL as its own) and quarter: company count, EBIT and EBITDA margins and EPS,
    each a ratio of sums over the rows that qualify for it."""
    # The as-of lookup carries the measures along, so the clean rows are shuffled by company once.
    with_shares = shares_at_quarter_end(clean, shares, keep=["revenue", "net_income", "ebitda", "ebit"])
    rows = with_shares.join(companies.select("company_id", "sector"), "company_id")
    pos_rev = F.col("revenue") > 0

    def ratio_of_sums(num: str, den: str, cond: Column) -> Column:
        n = F.sum(F.when(cond, F.col(num)))
        d = F.sum(F.when(cond, F.col(den)))
        return exact_ratio(n, d)

    return rows.groupBy("sector", "fiscal_eoq").agg(
        # Clean results hold one row per company and quarter, so rows are companies.
        F.count(F.lit(1)).cast("long").alias("companies"),
        ratio_of_sums("ebit", "revenue", F.col("ebit").isNotNull() & pos_rev).alias("ebit_margin"),
        ratio_of_sums("ebitda", "revenue", F.col("ebitda").isNotNull() & pos_rev).alias("ebitda_margin"),
        ratio_of_sums("net_income", "shares_mln", F.col("net_income").isNotNull() & (F.col("shares_mln") > 0)).alias("eps"),
    )


def change_score(clean: DataFrame, start: dt.date = dt.date(2024, 9, 30), end: dt.date = dt.date(2025, 9, 30)) -> DataFrame:
    """How strongly each company's four indicators changed from ``start`` to ``end``, ranked
    against the other companies: 100 x the mean of the four percent ranks."""
    at = {}
    for m in CLEAN_MEASURES:
        at[f"{m}_start"] = F.max(F.when(F.col("fiscal_eoq") == F.lit(start), F.col(m)))
        at[f"{m}_end"] = F.max(F.when(F.col("fiscal_eoq") == F.lit(end), F.col(m)))
    both = (
        clean.where(F.col("fiscal_eoq").isin(start, end))
        .groupBy("company_id")
        .agg(
            F.count_if(F.col("fiscal_eoq") == F.lit(start)).alias("_s"),
            F.count_if(F.col("fiscal_eoq") == F.lit(end)).alias("_e"),
            *[v.alias(k) for k, v in at.items()],
        )
        .where((F.col("_s") > 0) & (F.col("_e") > 0))
    )
    grown = both.select(
        "company_id", *[growth(F.col(f"{m}_end"), F.col(f"{m}_start")).alias(f"{m}_growth") for m in CLEAN_MEASURES]
    )
    complete = grown.dropna(subset=[f"{m}_growth" for m in CLEAN_MEASURES])
    ranked = percent_ranks(complete, [(f"{m}_growth", f"_{m}_rank", True) for m in CLEAN_MEASURES])
    score = sum((F.col(f"_{m}_rank") for m in CLEAN_MEASURES), F.lit(0.0)) * F.lit(25.0)
    return ranked.select("company_id", *[f"{m}_growth" for m in CLEAN_MEASURES], score.alias("score"))


def top_indicator_changes(clean: DataFrame, k: int = 3) -> DataFrame:
    """Each company's ``k`` largest absolute year-on-year growths over all measures and
    quarters; ties go to the earlier quarter, then the measure name."""
    yoy = growth_over(clean, 4, CLEAN_MEASURES, "g")
    # Exploding an array keeps the rows where the growth window put them (partitioned by
    # company), so the ranking window below needs no second shuffle; unpivot would lose that.
    items = F.array(*[F.struct(F.lit(m).alias("measure"), F.col(f"{m}_g").alias("growth")) for m in CLEAN_MEASURES])
    long = (
        yoy.select("company_id", "fiscal_eoq", F.explode(items).alias("_item"))
        .select("company_id", "fiscal_eoq", "_item.measure", "_item.growth")
        .where(F.col("growth").isNotNull())
    )
    w = Window.partitionBy("company_id").orderBy(F.abs("growth").desc(), F.col("fiscal_eoq").asc(), F.col("measure").asc())
    return (
        long.withColumn("position", F.row_number().over(w))
        .where(F.col("position") <= k)
        .select("company_id", F.col("position").cast("int"), "fiscal_eoq", "measure", "growth")
    )


def market_movers(
    clean: DataFrame, companies: DataFrame, start: dt.date = dt.date(2024, 9, 30), end: dt.date = dt.date(2025, 9, 30), k: int = 10
) -> DataFrame:
    """The ``k`` largest rises and falls of each measure from ``start`` to ``end`` over all
    companies; ties go to the smaller company id, and an unchanged measure is never listed."""

    def value(measure: str, day: dt.date) -> Column:
        return F.max(F.when(F.col("fiscal_eoq") == F.lit(day), F.col(measure)))

    items = [F.struct(F.lit(m).alias("measure"), value(m, start).alias("start_value"), value(m, end).alias("end_value")) for m in CLEAN_MEASURES]
    grown = (
        clean.where(F.col("fiscal_eoq").isin(start, end))
        .groupBy("company_id")
        .agg(F.array(*items).alias("_items"))
        .select("company_id", F.inline("_items"))
        .withColumn("growth", growth("end_value", "start_value"))
        .where("growth <> 0")
        .withColumn("direction", F.when(F.col("growth") > 0, "up").otherwise("down"))
    )
    # Spark keeps each task's best k rows before the shuffle, so a ranking over the whole market
    # never gathers the market.
    w = Window.partitionBy("measure", "direction").orderBy(F.abs("growth").desc(), "company_id")
    top = grown.withColumn("position", F.row_number().over(w)).where(F.col("position") <= k)
    return companies.join(F.broadcast(top), "company_id").select(
        "measure", "direction", F.col("position").cast("int"), "company_id", "ticker", "company_name", "sector",
        F.col("start_value").cast(AMOUNT2), F.col("end_value").cast(AMOUNT2), "growth",
    )


def sector_eps_trend(clean: DataFrame, companies: DataFrame, shares: DataFrame) -> DataFrame:
    """Trailing earnings per share of each sector (NULL as its own) and quarter, with yearly growth.

    Growth compares only companies that have trailing income and shares at both quarter ends, so
    a company that enters or leaves the sector does not pass for growth.
    """
    rows = shares_at_quarter_end(clean, shares, keep=["q", "net_income"]).withColumn("_income", trailing_sum("net_income"))
    known = F.col("_income").isNotNull() & (F.col("shares_mln") > 0)
    rows = rows.withColumns({"_income": F.when(known, F.col("_income")), "_shares": F.when(known, F.col("shares_mln"))})
    rows = rows.withColumns({"_income_before": at_offset("_income", 4), "_shares_before": at_offset("_shares", 4)})
    both = F.col("_shares_before").isNotNull()
    now = exact_ratio(F.sum(F.when(both, F.col("_income"))), F.sum(F.when(both, F.col("_shares"))))
    before = exact_ratio(F.sum("_income_before"), F.sum("_shares_before"))
    return (
        rows.where("_shares is not null")
        .join(companies.select("company_id", "sector"), "company_id")
        .groupBy("sector", "fiscal_eoq")
        .agg(
            F.count(F.lit(1)).alias("companies"),
            exact_ratio(F.sum("_income"), F.sum("_shares")).alias("eps_ttm"),
            F.count("_shares_before").alias("compared"),
            growth(now, before).alias("eps_ttm_yoy"),
        )
    )


def company_scorecard(
    clean: DataFrame, companies: DataFrame, prices: DataFrame, shares: DataFrame
) -> DataFrame:
    """One line per company at its latest reported quarter: revenue, net margin, revenue growth,
    trailing EPS, P/E and valuation score (NULL where a source has no value)."""
    quarters = company_quarters(clean, shares, keep=["revenue"])
    by_company = Window.partitionBy("company_id")
    wide = quarters.withColumns(
        {
            "net_margin": F.when(F.col("revenue") > 0, exact_ratio("net_income", "revenue")),
            "revenue_yoy": growth(F.col("revenue"), at_offset("revenue", 4)),
            "_latest": F.max("q").over(by_company),
        }
    )
    keys = ["company_id", "fiscal_eoq"]
    scores = _score(_multiples(quarters, prices), 50.0, 50.0, 75.0).select(*keys, "pe", "score")
    latest = wide.where(F.col("q") == F.col("_latest"))
    card = latest.join(companies.select("company_id", "ticker", "sector"), "company_id").join(scores, keys, "left")
    return card.select(
        "company_id", "ticker", "sector", "fiscal_eoq", "revenue", "net_margin", "revenue_yoy", "eps_ttm", "pe", "score"
    )


def report_coverage(clean: DataFrame, companies: DataFrame) -> DataFrame:
    """Per company: first and last reported quarter end, quarters reported, and quarters missing
    inside that span. Companies without reports get NULL dates and zeros."""
    span = clean.groupBy("company_id").agg(
        F.min("fiscal_eoq").alias("first_eoq"),
        F.max("fiscal_eoq").alias("last_eoq"),
        F.count(F.lit(1)).alias("_n"),
        (F.max("q") - F.min("q") + 1).alias("_span"),
    )
    joined = companies.select("company_id").join(span, "company_id", "left")
    return joined.select(
        "company_id",
        "first_eoq",
        "last_eoq",
        F.coalesce(F.col("_n"), F.lit(0)).cast("long").alias("quarters_reported"),
        F.coalesce(F.col("_span") - F.col("_n"), F.lit(0)).cast("long").alias("quarters_missing"),
    )


def fill_missing_quarters(clean: DataFrame, strategy: str = "null") -> DataFrame:
    """Every calendar quarter from each company's first to last report; missing quarters get
    ``is_filled`` true and amounts NULL (``strategy='null'``) or carried forward from the last
    reported quarter (``strategy='carry_forward'``). Quarters outside a company's span are not
    added, so each company gets at most one row per calendar quarter.

    Each report row emits itself and the missing quarters up to the company's next report
    (``lead`` over the company, then one explode), so the rows are shuffled once and never
    joined back to a generated calendar.
    """
    if strategy not in ("null", "carry_forward"):
        raise ValueError(f"unknown fill strategy {strategy!r}")
    with_next = clean.withColumn("_next", F.lead("q").over(_company_q()))
    nxt = F.col("_next")
    own = F.array(F.struct(F.col("q").alias("q"), F.lit(False).alias("filled")))
    gaps = F.when(
        nxt > F.col("q") + 1,
        F.transform(F.sequence(F.col("q") + 1, nxt - 1), lambda x: F.struct(x.alias("q"), F.lit(True).alias("filled"))),
    ).otherwise(F.array().cast("array<struct<q:int,filled:boolean>>"))
    rows = with_next.select("company_id", *CLEAN_MEASURES, F.explode(F.concat(own, gaps)).alias("_slot"))
    filled = F.col("_slot.filled")
    if strategy == "carry_forward":
        amounts = [F.col(m) for m in CLEAN_MEASURES]
    else:
        amounts = [F.when(~filled, F.col(m)) for m in CLEAN_MEASURES]
    return rows.select(
        "company_id",
        quarter_end_from_index("_slot.q").alias("fiscal_eoq"),
        *[a.alias(m) for a, m in zip(amounts, CLEAN_MEASURES)],
        filled.alias("is_filled"),
    )


def restatement_changes(reports: DataFrame) -> DataFrame:
    """Quarters filed again with different amounts, currency or unit.

    A version is a distinct combination of the four amounts, currency and unit (NULL equal to
    NULL). Rows are first reduced to versions, then versions to quarters, so both steps combine
    partially before their shuffles.
    """
    dated = reports.withColumn("fiscal_eoq", quarter_end_from_label("fiscal_period")).where(
        F.col("company_id").isNotNull() & F.col("fiscal_eoq").isNotNull()
    )
    version_cols = [*S.MEASURES, "currency", "unit"]
    versions = dated.groupBy("company_id", "fiscal_eoq", *version_cols).agg(
        F.count(F.lit(1)).alias("_n"), F.min("filed_at").alias("_first"), F.max("filed_at").alias("_last")
    )
    rev = F.col("revenue_pln_mln")
    quarter = Window.partitionBy("company_id", "fiscal_eoq")
    # Versions are few per quarter; a window gives each version its quarter's first and last
    # filing time, so the revenues filed then can be picked with plain (hash) aggregates.
    timed = versions.withColumns({"_qfirst": F.min("_first").over(quarter), "_qlast": F.max("_last").over(quarter)})
    per_quarter = timed.groupBy("company_id", "fiscal_eoq").agg(
        F.count(F.lit(1)).cast("long").alias("versions"),
        F.sum("_n").cast("long").alias("n_rows"),
        F.min("_first").alias("first_filed_at"),
        F.max("_last").alias("last_filed_at"),
        # Greatest revenue among the rows filed at that time, NULLs last.
        F.max(F.when(F.col("_first") == F.col("_qfirst"), rev)).alias("first_revenue"),
        F.max(F.when(F.col("_last") == F.col("_qlast"), rev)).alias("last_revenue"),
    )
    return per_quarter.where(F.col("versions") >= 2)


def latest_filings(reports: DataFrame) -> DataFrame:
    """Per company and quarter end, the filing that a restatement merge keeps.

    The latest filed_at wins; ties go to the greatest amounts, then the smallest label,
    currency and unit. Rows without a company or quarter end are left out.
    """
    dated = reports.withColumn("fiscal_eoq", quarter_end_from_label("fiscal_period")).where(
        F.col("company_id").isNotNull() & F.col("fiscal_eoq").isNotNull()
    )
    order = [desc("filed_at"), *[desc(m) for m in S.MEASURES], asc("fiscal_period"), asc("currency"), asc("unit")]
    best = keep_first(dated, ["company_id", "fiscal_eoq"], order)
    return best.select("company_id", "fiscal_eoq", "fiscal_period", *S.MEASURES, "currency", "unit", "filed_at")


def unkeyed_filings(reports: DataFrame) -> DataFrame:
    """Filings a keyed merge cannot place: NULL company or no quarter end."""
    dated = reports.withColumn("fiscal_eoq", quarter_end_from_label("fiscal_period"))
    return dated.where(F.col("company_id").isNull() | F.col("fiscal_eoq").isNull())


def sector_margin_quantiles(
    clean: DataFrame, companies: DataFrame, probabilities: Sequence[float] = (0.25, 0.5, 0.75), accuracy: int = 10_000
) -> DataFrame:
    """Approximate quantiles of company net margins per sector and quarter.

    ``percentile_approx`` keeps a mergeable sketch per group, so the groups combine partially
    before the shuffle; each answer is one of the group's values, within ``1/accuracy`` of the
    requested rank.
    """
    margins = profit_margins(clean).where(F.col("net_margin").isNotNull())
    rows = margins.join(companies.select("company_id", "sector"), "company_id")
    q = F.percentile_approx("net_margin", list(probabilities), accuracy)
    agg = rows.groupBy("sector", "fiscal_eoq").agg(F.count(F.lit(1)).cast("long").alias("companies"), q.alias("_q"))
    names = [f"p{int(round(p * 100)):02d}" for p in probabilities]
    return agg.select("sector", "fiscal_eoq", "companies", *[F.col("_q")[i].alias(n) for i, n in enumerate(names)])


def price_return_vs_earnings(clean: DataFrame, prices: DataFrame, shares: DataFrame) -> DataFrame:
    """Quarterly share-price return set against trailing-EPS growth, per company and quarter.

    ``price_return`` is the change of the quarter-end close against the same company's close
    one quarter earlier (NULL when that bar is missing or its close is not positive);
    ``eps_ttm_yoy`` is the yearly growth of trailing EPS. ``same_direction`` tells whether price
    and earnings moved the same way (NULL when either is unknown or flat). Rows are the quarter
    ends with both a report and a bar.
    """
    quarters = company_quarters(clean, shares)
    bars = prices.select(
        "company_id",
        F.col("fiscal_period").alias("fiscal_eoq"),
        quarter_index("fiscal_period").alias("_pq"),
        F.col("stock_price_close").alias("close"),
    )
    prev_close = F.max("close").over(Window.partitionBy("company_id").orderBy("_pq").rangeBetween(-1, -1))
    returns = bars.withColumn("price_return", F.when(prev_close > 0, growth(F.col("close"), prev_close)))
    joined = quarters.select("company_id", "fiscal_eoq", "eps_ttm_yoy").join(
        returns.select("company_id", "fiscal_eoq", "close", "price_return"), ["company_id", "fiscal_eoq"]
    )
    direction = F.signum("price_return") * F.signum("eps_ttm_yoy")
    return joined.select(
        "company_id",
        "fiscal_eoq",
        "close",
        "price_return",
        "eps_ttm_yoy",
        F.when(direction != 0, direction > 0).alias("same_direction"),
    )


def sector_valuation(clean: DataFrame, companies: DataFrame, prices: DataFrame, shares: DataFrame) -> DataFrame:
    """Per sector (NULL as its own) and quarter: companies with a market cap, their total, and the
    cap-weighted earnings yield and P/E (a ratio of sums over companies with positive shares
    and known trailing EPS)."""
    m = _multiples(company_quarters(clean, shares), prices).join(companies.select("company_id", "sector"), "company_id")
    usable = F.col("eps_ttm").isNotNull() & (F.col("shares_mln") > 0)
    # Market caps are summed exactly in decimal; only earnings (from double EPS) sum as doubles.
    cap = F.col("close") * F.col("shares_mln")
    earnings = F.col("eps_ttm") * F.col("shares_mln").cast("double")
    agg = m.groupBy("sector", "fiscal_eoq").agg(
        F.count(cap).cast("long").alias("companies"),
        F.sum(cap).cast("double").alias("market_cap"),
        F.sum(F.when(usable, earnings)).alias("_earn"),
        F.sum(F.when(usable, cap)).cast("double").alias("_cap"),
    )
    yield_ = F.when(F.col("_cap") > 0, F.col("_earn") / F.col("_cap"))
    return agg.select(
        "sector", "fiscal_eoq", "companies", "market_cap",
        yield_.alias("earnings_yield"),
        F.when(yield_ > 0, F.lit(1.0) / yield_).alias("pe"),
    )


def valuation_at_filing(clean: DataFrame, daily: DataFrame, shares: DataFrame) -> DataFrame:
    """P/E when each quarter's trailing EPS became public: the first daily close on or after
    ``known_at``, the latest filing among the four quarters it sums.

    Pairing a quarter's earnings with that quarter's own close looks ahead, since the report is
    filed weeks later; so does the report's own filing date when an earlier quarter was restated
    after it. This is a forward as-of lookup: filings and quotes form one timeline per
    company (a filing sorts before a quote of the same day) and each filing takes the next
    known close, so no pairs of rows are formed. ``pe`` is NULL unless trailing EPS > 0; the
    close and its date are NULL when no quote follows the filing.
    """
    known_at = F.max("filed_at").over(_company_q().rangeBetween(-3, 0))
    quarters = company_quarters(clean, shares, keep=["filed_at"]).withColumn("known_at", known_at)
    filings = quarters.select(
        "company_id", utc_date("known_at").alias("_d"), F.lit(0).alias("_kind"), "fiscal_eoq", "filed_at", "known_at", "eps_ttm",
        F.lit(None).cast("date").alias("_qd"), F.lit(None).cast(S.AMOUNT_RAW).alias("_close"),
    )
    quotes = daily.where(F.col("stock_price_close").isNotNull()).select(
        "company_id", F.col("session_date").alias("_d"), F.lit(1).alias("_kind"),
        F.lit(None).cast("date").alias("fiscal_eoq"), F.lit(None).cast("timestamp").alias("filed_at"),
        F.lit(None).cast("timestamp").alias("known_at"),
        F.lit(None).cast("double").alias("eps_ttm"), F.col("session_date").alias("_qd"), F.col("stock_price_close").alias("_close"),
    )
    ahead = Window.partitionBy("company_id").orderBy("_d", "_kind").rowsBetween(0, Window.unboundedFollowing)
    timeline = filings.unionByName(quotes).withColumns(
        {
            "close_date": F.first("_qd", ignorenulls=True).over(ahead),
            "close": F.first("_close", ignorenulls=True).over(ahead),
        }
    )
    rows = timeline.where(F.col("_kind") == 0)
    return rows.select(
        "company_id",
        "fiscal_eoq",
        "filed_at",
        "known_at",
        "close_date",
        "close",
        "eps_ttm",
        F.when(F.col("eps_ttm") > 0, F.col("close").cast("double") / F.col("eps_ttm")).alias("pe"),
    )
