"""What became of every raw row: published in the gold layer, or dropped at a named step."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarterdeck.functions.dates import quarter_end_of_date
from quarterdeck.operators import cleanse, model


def company_fates(company_info: DataFrame, cleansed: DataFrame) -> DataFrame:
    """``fate, n`` for raw company rows; ``cleansed`` holds the row kept for each company id.

    All other rows of an id are superseded, whichever of them the kept one is.
    """
    others = company_info.groupBy("company_id").agg((F.count(F.lit(1)) - 1).alias("n"))
    kept = cleansed.select(F.when(F.col("reasons").isNull(), "published").otherwise("quarantined").alias("fate"), F.lit(1).cast("long").alias("n"))
    return kept.unionByName(others.select(F.lit("superseded").alias("fate"), "n"))


def report_fates(fin_reports: DataFrame, known: DataFrame) -> DataFrame:
    """``fate, n`` for raw filings; ``known`` has the ``company_id`` of each published company.

    Filings are counted per company before they meet the companies, so a company with many of them
    moves a row or two.
    """
    refused = F.col("reasons").isNotNull().alias("refused")
    counted = cleanse.silver_report_rows(fin_reports).groupBy("company_id", refused).agg(F.count(F.lit(1)).alias("n"))
    fate = F.when(F.col("refused"), "quarantined").otherwise(_published_if_known())
    return counted.join(_marked(known), "company_id", "left").select(fate.alias("fate"), "n")


def quote_fates(key_metrics: DataFrame, reports: DataFrame, known: DataFrame) -> DataFrame:
    """``fate, n`` for raw quotes, given the silver ``reports`` and the ``known`` companies.

    One quote of each company and session is kept, so counts per session tell how many are
    superseded, and no quote has to be ranked.
    """
    sessions = model.with_session_date(key_metrics).groupBy("company_id", "session_date").agg(F.count(F.lit(1)).alias("n"))
    quarters = sessions.groupBy("company_id", quarter_end_of_date("session_date").alias("quarter_end")).agg(
        F.count("session_date").alias("kept"), (F.sum("n") - F.count("session_date")).alias("others")
    )
    ends = F.broadcast(model.reported_quarter_ends(reports))
    placed = quarters.join(ends, F.col("quarter_end") == F.col("_eoq"), "left").join(_marked(known), "company_id", "left")
    dropped = F.when(F.col("quarter_end").isNull(), "quarantined").otherwise("superseded")
    kept = F.when(F.col("_eoq").isNull(), "off_calendar").otherwise(_published_if_known())
    entry = lambda fate, n: F.struct(fate.alias("fate"), F.col(n).alias("n"))
    return placed.select(F.inline(F.array(entry(dropped, "others"), entry(kept, "kept"))))


def _marked(known: DataFrame) -> DataFrame:
    return known.select("company_id", F.lit(True).alias("_known"))


def _published_if_known() -> Column:
    return F.when(F.col("_known"), "published").otherwise("unknown_company")


def row_accounting(company_info: DataFrame, fin_reports: DataFrame, key_metrics: DataFrame) -> DataFrame:
    """``table_name, fate, n_rows`` for every fate that rows of the three raw tables meet.

    Each raw row has one fate, the first that applies, so the counts of a table add up to its rows:

    - ``quarantined``: refused by the rules of its silver table
    - ``superseded``: another row stands for the same company, or the same company and session
    - ``off_calendar``: a quote in a quarter that no report covers
    - ``unknown_company``: its company is not in the silver company table
    - ``published``: it reached the gold layer
    """
    cleansed = cleanse.cleanse_companies(company_info)
    known = cleansed.where(F.col("reasons").isNull())
    reports = cleanse.silver_report_rows(fin_reports).where(F.col("reasons").isNull())
    fates = {
        "company_info": company_fates(company_info, cleansed),
        "fin_reports": report_fates(fin_reports, known),
        "key_metrics": quote_fates(key_metrics, reports, known),
    }
    out = None
    for name, counted in fates.items():
        total = counted.groupBy("fate").agg(F.sum("n").alias("n_rows")).where("n_rows > 0")
        named = total.select(F.lit(name).alias("table_name"), "fate", "n_rows")
        out = named if out is None else out.unionByName(named)
    return out
