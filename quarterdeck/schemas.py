"""Declared schemas of the raw tables and the warehouse layers.

Schemas are never inferred: raw readers bind columns by name (Parquet) or position (CSV) to
these types, and the silver and gold writers conform to them.
"""

from pyspark.sql import types as T

AMOUNT_RAW = T.DecimalType(18, 6)
AMOUNT = T.DecimalType(10, 2)

MEASURES = ["revenue_pln_mln", "net_income_pln_mln", "ebitda_pln_mln", "ebit_pln_mln"]
PRICES = ["stock_price_open", "stock_price_min", "stock_price_max", "stock_price_close"]

COMPANY_INFO = T.StructType([
    T.StructField("company_id", T.LongType()),
    T.StructField("ticker", T.StringType()),
    T.StructField("company_name", T.StringType()),
    T.StructField("sector", T.StringType()),
    T.StructField("industry", T.StringType()),
    T.StructField("load_seq", T.IntegerType()),
    T.StructField("loaded_at", T.TimestampType()),
])

FIN_REPORTS = T.StructType(
    [T.StructField("company_id", T.LongType()), T.StructField("fiscal_period", T.StringType())]
    + [T.StructField(m, AMOUNT_RAW) for m in MEASURES]
    + [
        T.StructField("currency", T.StringType()),
        T.StructField("unit", T.StringType()),
        T.StructField("filed_at", T.TimestampType()),
    ]
)

KEY_METRICS = T.StructType(
    [T.StructField("company_id", T.LongType()), T.StructField("fiscal_period", T.StringType())]
    + [T.StructField(p, AMOUNT_RAW) for p in PRICES]
    + [T.StructField("feed", T.StringType()), T.StructField("delivered_at", T.TimestampType())]
)

QUOTE_TICKS = T.StructType([
    T.StructField("tick_id", T.LongType()),
    T.StructField("company_id", T.LongType()),
    T.StructField("traded_at", T.TimestampType()),
    T.StructField("price", T.DecimalType(12, 4)),
    T.StructField("volume", T.LongType()),
    T.StructField("venue", T.StringType()),
    T.StructField("received_at", T.TimestampType()),
])

SHARES_HISTORY = T.StructType([
    T.StructField("company_id", T.LongType()),
    T.StructField("effective_date", T.DateType()),
    T.StructField("shares_mln", AMOUNT_RAW),
])

DIVIDENDS = T.StructType([
    T.StructField("company_id", T.LongType()),
    T.StructField("ex_date", T.DateType()),
    T.StructField("amount_per_share", AMOUNT_RAW),
    T.StructField("currency", T.StringType()),
    T.StructField("announced_at", T.TimestampType()),
])

FX_RATES = T.StructType([
    T.StructField("currency", T.StringType()),
    T.StructField("fiscal_eoq", T.DateType()),
    T.StructField("pln_per_unit", T.DecimalType(12, 6)),
])

RAW_TABLES = {
    "company_info": COMPANY_INFO,
    "fin_reports": FIN_REPORTS,
    "key_metrics": KEY_METRICS,
    "quote_ticks": QUOTE_TICKS,
    "shares_history": SHARES_HISTORY,
    "fx_rates": FX_RATES,
    "dividends": DIVIDENDS,
}

# Silver and gold column limits (characters) and the largest two-decimal amount.
TICKER_MAX = 10
NAME_MAX = 100
CODE_MAX = 50
LABEL_MAX = 10
AMOUNT_INT_DIGITS = 8

SILVER_COMPANIES = T.StructType([
    T.StructField("company_id", T.LongType()),
    T.StructField("ticker", T.StringType()),
    T.StructField("company_name", T.StringType()),
    T.StructField("sector", T.StringType()),
    T.StructField("industry", T.StringType()),
])

SILVER_REPORTS = T.StructType(
    [
        T.StructField("company_id", T.LongType()),
        T.StructField("fiscal_period", T.StringType()),
        T.StructField("fiscal_eoq", T.DateType()),
    ]
    + [T.StructField(m, AMOUNT) for m in MEASURES]
)

SILVER_PRICES = T.StructType(
    [T.StructField("company_id", T.LongType()), T.StructField("fiscal_period", T.DateType())]
    + [T.StructField(p, AMOUNT) for p in PRICES]
)

# Keyed tables that filings and deliveries are merged into.
REPORT_FILINGS = T.StructType(
    [T.StructField("company_id", T.LongType()), T.StructField("fiscal_eoq", T.DateType())]
    + [FIN_REPORTS[c] for c in ["fiscal_period", *MEASURES, "currency", "unit", "filed_at"]]
)

DAILY_QUOTES = T.StructType(
    [T.StructField("company_id", T.LongType()), T.StructField("session_date", T.DateType())]
    + [T.StructField(p, AMOUNT_RAW) for p in PRICES]
    + [T.StructField("feed", T.StringType()), T.StructField("delivered_at", T.TimestampType())]
)
