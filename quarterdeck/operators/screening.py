"""Screening report filings: which rules each row breaks, so accepted and quarantined rows can
be written to separate tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarterdeck import schemas as S
from quarterdeck.functions.numeric import fits_amount, round_half_up
from quarterdeck.operators import analytics as A
from quarterdeck.operators import cleanse


def screen_reports(reports: DataFrame, companies: DataFrame, rates: DataFrame) -> DataFrame:
    """Every filing, unchanged, with the rules it breaks and whether it is accepted.

    The rules, in the order ``reasons`` names them: a missing company id, a company unknown to
    the company table, no quarter end from the label, a label over ten characters, a NULL or
    negative revenue, an amount that overflows two-decimal storage, and a unit or currency that
    cannot be converted. Accepted plus quarantined rows are exactly the input.
    """
    known = companies.select("company_id", F.lit(True).alias("_known"))
    std = A.standardize_units(reports, rates).select(*reports.columns, "fiscal_eoq", "flagged")
    checks_src = std.join(known, "company_id", "left")
    overflow = F.lit(False)
    for m in S.MEASURES:
        overflow = overflow | ~fits_amount(round_half_up(m, 2), S.AMOUNT_INT_DIGITS)
    rev = F.col("revenue_pln_mln")
    checks = [
        ("missing_company_id", F.col("company_id").isNull()),
        ("unknown_company", F.col("company_id").isNotNull() & F.col("_known").isNull()),
        ("bad_period", F.col("fiscal_eoq").isNull()),
        ("period_too_long", F.coalesce(F.length("fiscal_period") > S.LABEL_MAX, F.lit(False))),
        ("invalid_revenue", rev.isNull() | (rev < 0)),
        ("overflow", overflow),
        ("bad_unit_or_currency", F.col("flagged")),
    ]
    reasons = cleanse.reasons_of(checks)
    return checks_src.select(*reports.columns, reasons.isNull().alias("accepted"), reasons.alias("reasons"))
