"""Cleansing of raw company rows and report filings."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarterdeck import schemas as S
from quarterdeck.functions.dates import quarter_end_from_label
from quarterdeck.functions.numeric import fits_amount, round_half_up
from quarterdeck.functions.text import INDUSTRY_CODES, SECTOR_CODES, map_code, trim_spaces
from quarterdeck.operators.ordering import asc, desc, keep_first

TEXT_COLUMNS = ["company_name", "sector", "industry"]


def trim_text(df: DataFrame, cols: Sequence[str] = TEXT_COLUMNS) -> DataFrame:
    """Strip outer spaces from ``cols``; every other column (the ticker too) is untouched."""
    return df.withColumns({c: trim_spaces(c) for c in cols})


def map_codes(
    df: DataFrame,
    sector_codes: Mapping[str, str] = SECTOR_CODES,
    industry_codes: Mapping[str, str] = INDUSTRY_CODES,
    sector_col: str = "sector",
    industry_col: str = "industry",
) -> DataFrame:
    """Standardise sector and industry codes; unknown values are trimmed and keep their case."""
    return df.withColumns(
        {sector_col: map_code(sector_col, sector_codes), industry_col: map_code(industry_col, industry_codes)}
    )


def derive_quarter_end(df: DataFrame, label_col: str = "fiscal_period", out: str = "fiscal_eoq") -> DataFrame:
    """Add the calendar quarter-end date of each Roman-numeral quarter label."""
    return df.withColumn(out, quarter_end_from_label(label_col))


def fill_null_measures(df: DataFrame, defaults: Mapping[str, object] | None = None) -> DataFrame:
    """Replace NULLs by defaults, keeping each column's type; by default only revenue becomes 0."""
    defaults = {"revenue_pln_mln": 0} if defaults is None else defaults
    types = dict(df.dtypes)
    return df.withColumns(
        {c: F.coalesce(F.col(c), F.lit(v).cast(types[c])) for c, v in defaults.items()}
    )


def latest_company_rows(df: DataFrame) -> DataFrame:
    """One row per company_id (NULL ids as one group): the highest load_seq, then the latest
    loaded_at, then the smallest ticker, name, sector and industry."""
    order = [desc("load_seq"), desc("loaded_at"), asc("ticker"), asc("company_name"), asc("sector"), asc("industry")]
    return keep_first(df, ["company_id"], order)


def reasons_of(checks: Sequence[tuple[str, Column]]) -> Column:
    """Names of the true checks joined by ',' in the given order, or NULL when none holds."""
    joined = F.concat_ws(",", *[F.when(cond, F.lit(name)) for name, cond in checks])
    return F.when(joined != "", joined)


def company_rules(df: DataFrame) -> DataFrame:
    """Flag cleansed company rows that the silver table refuses: missing key or ticker, or text
    longer than its column allows (lengths count Unicode characters)."""
    checks = [
        ("null_company_id", F.col("company_id").isNull()),
        ("null_ticker", F.col("ticker").isNull()),
        ("ticker_too_long", F.length("ticker") > S.TICKER_MAX),
        ("name_too_long", F.length("company_name") > S.NAME_MAX),
        ("sector_too_long", F.length("sector") > S.CODE_MAX),
        ("industry_too_long", F.length("industry") > S.CODE_MAX),
    ]
    return df.withColumn("reasons", reasons_of(checks))


def cleanse_companies(raw: DataFrame) -> DataFrame:
    """Latest row per company, trimmed and standardised, with the rules' verdict in ``reasons``."""
    kept = latest_company_rows(raw)
    cleaned = kept.transform(trim_text, ["company_name"]).transform(map_codes)
    return company_rules(cleaned)


def conform_schema(
    df: DataFrame,
    schema: T.StructType,
    max_lengths: Mapping[str, int] | None = None,
    defaults: Mapping[str, object] | None = None,
) -> DataFrame:
    """Fit ``df``'s columns to ``schema`` and name every value that does not fit.

    Decimal columns are rounded half away from zero to the target scale; a value needing more
    digits before the point than the target allows becomes NULL. Text columns listed in
    ``max_lengths`` are kept as they are but flagged when longer (in characters). Other columns
    are cast. ``defaults`` replace NULLs before rounding. ``reasons`` joins the names of the
    failing columns in schema order (NULL when all fit) and ``rejected`` tells whether any
    failed. NULL values never fail. Columns of ``df`` outside ``schema`` are kept unchanged.
    """
    max_lengths = dict(max_lengths or {})
    defaults = dict(defaults or {})
    fitted: dict[str, Column] = {}
    checks: list[tuple[str, Column]] = []
    for field in schema.fields:
        value = F.col(field.name)
        if field.name in defaults:
            value = F.coalesce(value, F.lit(defaults[field.name]).cast(dict(df.dtypes)[field.name]))
        dtype = field.dataType
        if isinstance(dtype, T.DecimalType):
            r = round_half_up(value, dtype.scale)
            ok = fits_amount(r, dtype.precision - dtype.scale)
            checks.append((field.name, ~ok))
            fitted[field.name] = F.when(ok, r).cast(dtype)
        elif isinstance(dtype, T.StringType) and field.name in max_lengths:
            checks.append((field.name, F.length(value) > max_lengths[field.name]))
            fitted[field.name] = value.cast(dtype)
        else:
            fitted[field.name] = value.cast(dtype)
    reasons = reasons_of(checks)
    # One projection over the input columns: the checks must see the values before they are
    # replaced.
    out = [fitted[c].alias(c) if c in fitted else F.col(c) for c in df.columns]
    return df.select(*out, reasons.alias("reasons"), reasons.isNotNull().alias("rejected"))


REPORT_TYPES = T.StructType(
    [T.StructField("fiscal_period", T.StringType())] + [T.StructField(m, S.AMOUNT) for m in S.MEASURES]
)


def conform_reports(df: DataFrame, fill_revenue: bool = False) -> DataFrame:
    """Fit report rows to the silver types: amounts to two places (at most eight digits before
    the point), labels up to ten characters. With ``fill_revenue`` a NULL revenue becomes 0
    before rounding."""
    defaults = {"revenue_pln_mln": 0} if fill_revenue else None
    return conform_schema(df, REPORT_TYPES, {"fiscal_period": S.LABEL_MAX}, defaults)


def silver_report_rows(raw: DataFrame) -> DataFrame:
    """Typed report rows with their quarantine verdict in ``reasons``; nothing is filtered."""
    dated = derive_quarter_end(raw)
    return conform_reports(dated, fill_revenue=True).select(
        "company_id", "fiscal_period", "fiscal_eoq", *S.MEASURES, "reasons"
    )
