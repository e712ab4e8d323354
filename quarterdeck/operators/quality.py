"""Data-quality checks. Each returns the violating rows; none changes any data."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarterdeck import schemas as S
from quarterdeck.functions.dates import strict_iso_date
from quarterdeck.operators.cleanse import TEXT_COLUMNS, reasons_of


def has_outer_space(col: str) -> Column:
    """True for text with a leading or trailing space character (a leading tab alone passes)."""
    v = F.col(col)
    return F.coalesce(v.startswith(" ") | v.endswith(" "), F.lit(False))


def is_negative_or_missing(col: str) -> Column:
    return F.col(col).isNull() | (F.col(col) < 0)


def has_negative(cols: Sequence[str]) -> Column:
    """True if any column is below zero; NULLs pass."""
    return F.coalesce(F.least(*cols) < 0, F.lit(False))


def is_invalid_date(col: str) -> Column:
    """True for text that is present but not a real date written exactly as ``yyyy-MM-dd``."""
    return F.col(col).isNotNull() & strict_iso_date(col).isNull()


def duplicates(df: DataFrame, keys: Sequence[str], count_name: str) -> DataFrame:
    """Key values (NULL as one value) held by more than one row, with the row count."""
    return (
        df.groupBy(*keys)
        .agg(F.count(F.lit(1)).alias(count_name))
        .where(F.col(count_name) > 1)
        .withColumn(count_name, F.col(count_name).cast("long"))
    )


def duplicate_companies(companies: DataFrame) -> DataFrame:
    """Company ids sent more than once, counted as ``nr_of_same_companies``."""
    return duplicates(companies, ["company_id"], "nr_of_same_companies")


def duplicate_reports(reports: DataFrame, keys: Sequence[str] = ("company_id", "fiscal_eoq")) -> DataFrame:
    """Report keys that occur more than once, counted as ``nr_of_same_reports``."""
    return duplicates(reports, list(keys), "nr_of_same_reports")


def duplicate_quotes(quotes: DataFrame) -> DataFrame:
    """Raw quotes repeated for a company and date text, with how many distinct deliveries."""
    return (
        quotes.groupBy("company_id", "fiscal_period")
        .agg(
            F.count(F.lit(1)).cast("long").alias("nr_of_rows"),
            F.count_distinct("delivered_at").cast("long").alias("nr_of_deliveries"),
        )
        .where(F.col("nr_of_rows") > 1)
    )


def untrimmed_text(companies: DataFrame, cols: Sequence[str] = TEXT_COLUMNS) -> DataFrame:
    """Text values with a leading or trailing space character (a leading tab alone passes)."""
    long = companies.unpivot(["company_id", "load_seq"], list(cols), "column_name", "value")
    return long.where(has_outer_space("value"))


def keys_out_of_range(df: DataFrame, lo: Column, hi: Column, col: str = "company_id") -> DataFrame:
    """Distinct key values that are NULL or outside ``[lo, hi]``."""
    c = F.col(col)
    return df.select(col).where(c.isNull() | (c < lo) | (c > hi)).distinct()


def invalid_revenue(reports: DataFrame, col: str = "revenue_pln_mln") -> DataFrame:
    """Rows whose revenue is negative or NULL; zero passes."""
    return reports.where(is_negative_or_missing(col)).select("company_id", "fiscal_period", col)


def negative_prices(quotes: DataFrame, cols: Sequence[str] = S.PRICES) -> DataFrame:
    """Rows with any price below zero; NULL prices pass."""
    return quotes.where(has_negative(cols))


def invalid_dates(quotes: DataFrame, col: str = "fiscal_period") -> DataFrame:
    """Date texts that are present but not a real date written exactly as ``yyyy-MM-dd``."""
    return quotes.where(is_invalid_date(col)).select("company_id", col, "delivered_at")


def dates_out_of_bounds(
    prices: DataFrame,
    earliest: dt.date = dt.date(2022, 3, 31),
    as_of: dt.date | None = None,
    col: str = "fiscal_period",
) -> DataFrame:
    """Distinct dates before ``earliest`` or after ``as_of`` (default: today); bounds are valid."""
    c = F.col(col)
    upper = F.lit(as_of) if as_of is not None else F.current_date()
    return prices.select(col).where(c.isNotNull() & ((c < F.lit(earliest)) | (c > upper))).distinct()


def bar_faults() -> Column:
    """What is impossible about a price bar, or NULL; comparisons with a NULL operand do not flag."""
    o, lo, hi, c = (F.col(p) for p in S.PRICES)

    def true(cond: Column) -> Column:
        return F.coalesce(cond, F.lit(False))

    checks = [
        ("min_above_max", true(lo > hi)),
        ("open_outside", true(o < lo) | true(o > hi)),
        ("close_outside", true(c < lo) | true(c > hi)),
    ]
    return reasons_of(checks)


def ohlc_consistency(daily: DataFrame) -> DataFrame:
    """Impossible bars: min above max, or open or close outside [min, max].

    Nothing is swapped or repaired.
    """
    return daily.withColumn("reasons", bar_faults()).where(F.col("reasons").isNotNull()).select(
        "company_id", "session_date", *S.PRICES, "feed", "reasons"
    )
