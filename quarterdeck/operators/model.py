"""Prices and the gold dimensional model: daily quotes, quarterly bars, facts and dimension."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarterdeck import schemas as S
from quarterdeck.functions.dates import quarter_end_of_date, strict_iso_date
from quarterdeck.functions.numeric import round_half_up
from quarterdeck.operators.keys import surrogate_key
from quarterdeck.operators.ordering import asc, desc, keep_first
from quarterdeck.session import sized_partitions


def with_session_date(quotes: DataFrame, out: str = "session_date") -> DataFrame:
    """Add the quote's session date: its date text read strictly as ``yyyy-MM-dd``, else NULL."""
    return quotes.withColumn(out, strict_iso_date("fiscal_period"))


def latest_quotes(quotes: DataFrame) -> DataFrame:
    """Daily quote table: per company and session date, the latest delivery.

    Rows whose date text is not a valid date are left out (they belong to quarantine). Ties on
    delivered_at go to the greatest close, open, min and max, then the smallest feed. Prices are
    kept as delivered, never swapped.
    """
    dated = with_session_date(quotes).where(F.col("session_date").isNotNull())
    order = [
        desc("delivered_at"),
        desc("stock_price_close"),
        desc("stock_price_open"),
        desc("stock_price_min"),
        desc("stock_price_max"),
        asc("feed"),
    ]
    best = keep_first(dated, ["company_id", "session_date"], order)
    return best.select("company_id", "session_date", *S.PRICES, "feed", "delivered_at")


def retype_date(df: DataFrame, col: str, fmt_pattern: str = "yyyy-MM-dd") -> DataFrame:
    """Replace text column ``col`` by its date; any present value that is not a valid date
    fails the call (NULL stays NULL).

    The whole column is checked before any row is returned. A check inside the conversion itself
    would be skipped by a reader that counts rows, takes a few or selects other columns.
    """
    parsed = strict_iso_date(col) if fmt_pattern == "yyyy-MM-dd" else F.try_to_date(F.col(col), fmt_pattern)
    bad = df.where(F.col(col).isNotNull() & parsed.isNull()).select(col).first()
    if bad:
        raise ValueError(f"{col}: invalid date text {bad[0]!r}")
    return df.withColumn(col, parsed)


def invalid_quote_dates(quotes: DataFrame) -> DataFrame:
    """Raw quotes whose date text is NULL or not a valid ``yyyy-MM-dd`` date."""
    return with_session_date(quotes).where(F.col("session_date").isNull()).drop("session_date")


def ohlc_rollup(daily: DataFrame) -> DataFrame:
    """Quarterly bars from daily bars, dated at the calendar quarter end.

    Open is that of the earliest session with an open, close that of the latest session with a
    close, min the lowest min and max the highest max; columns are taken as delivered. All of
    these aggregates combine partially before the shuffle.
    """
    d = F.col("session_date")
    return daily.groupBy("company_id", quarter_end_of_date(d).alias("fiscal_period")).agg(
        F.min_by("stock_price_open", F.when(F.col("stock_price_open").isNotNull(), d)).alias("stock_price_open"),
        F.min("stock_price_min").alias("stock_price_min"),
        F.max("stock_price_max").alias("stock_price_max"),
        F.max_by("stock_price_close", F.when(F.col("stock_price_close").isNotNull(), d)).alias("stock_price_close"),
        F.count(F.lit(1)).alias("sessions"),
    )


def reported_quarter_ends(reports: DataFrame) -> DataFrame:
    """Distinct non-NULL quarter ends used by any report.

    They come from a four-digit year and four quarters, so there are at most 40,000 of them and
    broadcasting them is safe.
    """
    return reports.select(F.col("fiscal_eoq").alias("_eoq")).where(F.col("_eoq").isNotNull()).distinct()


def silver_price_rows(bars: DataFrame, reports: DataFrame) -> DataFrame:
    """Quarterly bars rounded to two places, kept only on a quarter end some report uses.

    The date alone decides: a date reported only by another company still keeps the bar.
    """
    ends = F.broadcast(reported_quarter_ends(reports))
    kept = bars.join(ends, bars["fiscal_period"] == ends["_eoq"], "left_semi")
    return kept.select(
        "company_id",
        "fiscal_period",
        *[round_half_up(p, 2).cast(S.AMOUNT).alias(p) for p in S.PRICES],
    )


def dated_quotes(quotes: DataFrame) -> DataFrame:
    """Raw quotes with the date text replaced by the strictly parsed date."""
    return quotes.select(
        "company_id", strict_iso_date("fiscal_period").alias("fiscal_period"), *S.PRICES
    )


def prune_off_calendar(quotes: DataFrame, reports: DataFrame) -> DataFrame:
    """Keep raw quotes dated on a reported quarter end, plus those with a NULL date.

    This is the NULL handling of ``DELETE ... WHERE date NOT IN (non-NULL quarter ends)``: a
    NULL or unreadable date survives, unless no report has a quarter end at all, in which case
    nothing is kept.
    """
    q = dated_quotes(quotes)
    ends = reported_quarter_ends(reports)
    on_calendar = q.join(F.broadcast(ends), q["fiscal_period"] == ends["_eoq"], "left_semi")
    # An EXISTS subquery: evaluated once, not joined row by row.
    undated_kept = q.where(F.col("fiscal_period").isNull() & ends.exists())
    return on_calendar.unionByName(undated_kept)


def find_off_calendar(quotes: DataFrame, reports: DataFrame) -> DataFrame:
    """Raw quotes whose date is NOT IN the reports' quarter ends, with three-valued logic.

    With no reports every quote is listed. Otherwise a quote is listed only when its date is not
    NULL, matches no quarter end, and no report has a NULL quarter end.
    """
    q = dated_quotes(quotes)
    # Scalar subqueries: each is computed once and used as a constant by the filter.
    n_reports = reports.select(F.count(F.lit(1))).scalar()
    n_null_ends = reports.select(F.count_if(F.col("fiscal_eoq").isNull())).scalar()
    ends = reported_quarter_ends(reports)
    off = q.join(F.broadcast(ends), q["fiscal_period"] == ends["_eoq"], "left_anti")
    listed = (n_reports == 0) | (F.col("fiscal_period").isNotNull() & (n_null_ends == 0))
    return off.where(listed).select(*q.columns)


def dim_company(companies: DataFrame) -> DataFrame:
    """The company dimension: the five attributes of the silver company table."""
    return companies.select("company_id", "ticker", "company_name", "sector", "industry")


def _padded_fact(companies: DataFrame, facts: DataFrame, date_col: str, columns: list[str]) -> DataFrame:
    """Every company with its fact rows; a company with none gets one NULL-padded row.

    Fact rows of unknown or NULL companies fall away. The facts are the left side of an inner
    join, which AQE can split where one company holds most of them (a left join from the
    companies could not be split there); the padding rows come from an anti join.
    """
    keys = companies.select("company_id")
    f = facts.select("company_id", F.col(date_col).alias("fiscal_period"), *columns)
    padding = keys.join(facts.select("company_id").distinct(), "company_id", "left_anti")
    return f.join(keys, "company_id").unionByName(padding, allowMissingColumns=True)


def fact_results(companies: DataFrame, reports: DataFrame) -> DataFrame:
    """Gold results fact: silver reports per company, padded, numbered by ``result_key``."""
    fact = _padded_fact(companies, reports, "fiscal_eoq", S.MEASURES)
    order = [F.col(c).asc_nulls_first() for c in ["company_id", "fiscal_period", *S.MEASURES]]
    return surrogate_key(fact, "result_key", order, sized_partitions(reports))


def fact_stockprice(companies: DataFrame, prices: DataFrame) -> DataFrame:
    """Gold share-price fact: silver bars per company, padded, numbered by ``stockprice_key``."""
    fact = _padded_fact(companies, prices, "fiscal_period", S.PRICES)
    order = [F.col(c).asc_nulls_first() for c in ["company_id", "fiscal_period", *S.PRICES]]
    return surrogate_key(fact, "stockprice_key", order, sized_partitions(prices))


def companies_of_price_fact(companies: DataFrame, prices: DataFrame) -> DataFrame:
    """The company ids in the share-price fact, whose padding counts, without numbering its rows."""
    return _padded_fact(companies, prices, "fiscal_period", []).select("company_id").distinct()


def cross_fact_audit(results: DataFrame, dim: DataFrame, prices: DataFrame) -> DataFrame:
    """Result rows, with their company attributes, whose company has no row at all in the
    price fact (padded rows count as rows)."""
    with_dim = results.join(dim, "company_id")
    absent = with_dim.join(prices.select("company_id"), "company_id", "left_anti")
    return absent.select(*results.columns, *[c for c in dim.columns if c != "company_id"])


def missing_market_data(results: DataFrame, prices: DataFrame, keys: tuple[str, ...] = ("company_id",)) -> DataFrame:
    """Real result rows with no real price row on ``keys``: by company (the default), or by
    company and period. Padded rows (NULL period) on either side never count."""
    real = results.where(F.col("fiscal_period").isNotNull())
    priced = prices.where(F.col("fiscal_period").isNotNull()).select(*keys)
    return real.join(priced, list(keys), "left_anti").select(*results.columns)
