"""Valuation scores as they stood when each report was filed, and what the share price did next.

A score ranks a company among its peers of the same quarter, and both change with every filing: a
late report adds a peer, a restatement moves one. Ranking all peers anew for each filing would pair
every filing with every company. Instead each company's figures become a line of versions, and each
version an arrival (+1) and a departure (-1) at its price-earnings ratio and growth. What a filing
needs is the number of arrivals less departures that came before it and lie below its own figure.

Such counts over two orders fall apart into counts over one. Arrivals, departures and filings are
numbered by time. At each binary digit of the number, a filing whose digit is 1 has before it all
those with the same higher digits and a 0 there. Over all digits this covers what came before
exactly once, and within each digit only the figures need sorting.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarterdeck.functions.dates import quarter_end_from_index, quarter_end_of_date, quarter_index, utc_date
from quarterdeck.functions.numeric import exact_ratio, growth, round_half_up
from quarterdeck.operators.analytics import AMOUNT2, CLEAN_MEASURES, shares_at_quarter_end, standardize_units
from quarterdeck.operators.ordering import desc, keep_first
from quarterdeck.operators.ranking import running_totals
from quarterdeck.session import checkpoint_root

YEAR = 4


def filing_versions(reports: DataFrame, companies: DataFrame, rates: DataFrame) -> DataFrame:
    """``company_id, fiscal_eoq, q, net_income, filed_at``: what each filing said of its quarter.

    Of filings at the same moment, the one that the clean results would take.
    """
    usable = standardize_units(reports, rates).where(F.col("fiscal_eoq").isNotNull() & ~F.col("flagged"))
    known = usable.join(companies.select("company_id"), "company_id", "left_semi")
    best = keep_first(known, ["company_id", "fiscal_eoq", "filed_at"], [desc(m) for m in CLEAN_MEASURES])
    income = round_half_up("net_income", 2).cast(AMOUNT2)
    return best.select("company_id", "fiscal_eoq", quarter_index("fiscal_eoq").alias("q"), income.alias("net_income"), "filed_at")


def figures_over_time(versions: DataFrame, prices: DataFrame, shares: DataFrame) -> DataFrame:
    """``company_id, q, filed_at, until, pe, income_growth, first_filed``: a quarter's figures from
    each filing that bears on them to the next.

    A trailing figure and the one a year before rest on eight quarters, so each filing is sent to the
    eight quarters that it can change, and each of those remembers the latest word on all eight.
    """
    with_eps = shares_at_quarter_end(versions, shares, keep=["q", "net_income", "filed_at"]).withColumn("eps", exact_ratio("net_income", "shares_mln"))
    sent = with_eps.select("company_id", F.posexplode(F.sequence("q", F.col("q") + 2 * YEAR - 1)).alias("back", "of_q"), "filed_at", "net_income", "eps")
    so_far = Window.partitionBy("company_id", "of_q").orderBy("filed_at")
    said = F.struct("net_income", "eps")
    latest = {f"_{k}": F.last(F.when(F.col("back") == k, said), ignorenulls=True).over(so_far) for k in range(2 * YEAR)}
    first = F.min(F.when(F.col("back") == 0, F.col("filed_at"))).over(Window.partitionBy("company_id", "of_q"))
    known = sent.withColumns(latest | {"first_filed": first}).dropDuplicates(["company_id", "of_q", "filed_at"])

    def trailing(field: str, back: int) -> Column:
        # Oldest quarter first, as a sum over a window adds them; NULL if any is missing.
        values = [F.col(f"_{k}.{field}") for k in reversed(range(back, back + YEAR))]
        return values[0] + values[1] + values[2] + values[3]

    close = prices.select("company_id", quarter_index("fiscal_period").alias("of_q"), F.col("stock_price_close").cast("double").alias("close"))
    eps = trailing("eps", 0)
    return (
        known.withColumn("until", F.lead("filed_at").over(so_far))
        .where(F.col("_0").isNotNull())
        .join(close, ["company_id", "of_q"])
        .select(
            "company_id", F.col("of_q").alias("q"), "filed_at", "until", "first_filed",
            F.when(eps > 0, F.col("close") / eps).alias("pe"),
            growth(trailing("net_income", 0), trailing("net_income", YEAR)).alias("income_growth"),
        )
        .where("pe is not null and income_growth is not null")
    )


def counts_at_filing(figures: DataFrame) -> DataFrame:
    """Every first filing in ``figures`` with ``peers`` known then, how many of them were dearer and
    how many grew less."""
    checkpoint_root(figures.sparkSession)
    figures = figures.checkpoint(eager=True)  # read for arrivals, departures and filings
    moves = F.explode(F.array(*(F.struct(t.alias("at"), F.lit(d).alias("change")) for t, d in [(F.col("filed_at"), 1), (F.col("until"), -1)])))
    values = {"cheap": -F.col("pe"), "grown": F.col("income_growth")}
    changes = figures.select("q", *(v.alias(k) for k, v in values.items()), moves.alias("_move")).select("*", "_move.*").drop("_move").where("at is not null")
    asked = figures.where("filed_at = first_filed").select("company_id", "q", F.col("filed_at").alias("at"), *(v.alias(k) for k, v in values.items()), F.lit(0).alias("change"))
    # At one moment, changes come before those who ask.
    events = changes.withColumn("company_id", F.lit(None).cast("long")).unionByName(asked).withColumns({"asks": F.col("company_id").isNotNull(), "one": F.lit(1)})
    timed = running_totals(events, ["q"], ["at", "asks", "company_id", "cheap", "grown", "change"], "one", "place")
    peers = running_totals(timed.select("q", "place", "change", "company_id"), ["q"], ["place"], "change", "peers").where("company_id is not null")

    most = timed.agg(F.max("place")).first()[0] or 0
    digits = F.explode(F.sequence(F.lit(0), F.lit(most.bit_length())))
    measures = F.explode(F.array(*(F.struct(F.lit(name).alias("measure"), F.col(name).alias("value")) for name in values)))
    bit = F.expr("shiftright(place, digit) & 1")
    split = (
        timed.select("company_id", "q", "place", "change", "asks", measures.alias("_m"), digits.alias("digit"))
        .where((bit == 1) == F.col("asks"))
        .select("company_id", "q", "change", "asks", "_m.*", "digit", F.expr("shiftright(place, digit + 1)").alias("prefix"))
    )
    # Of equal figures those who ask come first, so only smaller ones count.
    split = split.withColumn("after", F.when(F.col("asks"), 0).otherwise(1))
    below = running_totals(split, ["q", "measure", "digit", "prefix"], ["value", "after"], "change", "below").where("asks")
    counts = below.groupBy("company_id", "q").agg(*(F.sum(F.when(F.col("measure") == name, F.col("below")).otherwise(0)).alias(f"below_{name}") for name in values))
    return asked.join(peers.select("company_id", "q", "peers"), ["company_id", "q"]).join(counts, ["company_id", "q"], "left").select(
        "company_id", "q", F.col("at").alias("filed_at"), "peers", *(F.coalesce(f"below_{name}", F.lit(0)).alias(f"below_{name}") for name in values)
    )


def scores_at_filing(
    reports: DataFrame, companies: DataFrame, rates: DataFrame, prices: DataFrame, shares: DataFrame, silver_reports: DataFrame,
    pe_weight: float = 50.0, growth_weight: float = 50.0, threshold: float = 75.0,
) -> DataFrame:
    """``company_id, fiscal_eoq, filed_at, peers, score, undervalued``: the valuation score of each
    quarter as the market could know it when its first report was filed.

    ``reports`` are the raw filings and ``silver_reports`` the accepted ones among them with their
    ``filed_at``: quarterly prices exist from a quarter end's first accepted report on.
    """
    counts = counts_at_filing(figures_over_time(filing_versions(reports, companies, rates), prices, shares))
    # One row per quarter end, a number bounded by the calendar.
    priced = silver_reports.where("fiscal_eoq is not null").groupBy(quarter_index("fiscal_eoq").alias("q")).agg(F.min("filed_at").alias("_priced"))
    share = lambda below: F.when(F.col("peers") > 1, F.col(below) / (F.col("peers") - 1)).otherwise(F.lit(0.0))
    score = F.lit(pe_weight) * share("below_cheap") + F.lit(growth_weight) * share("below_grown")
    return counts.join(F.broadcast(priced), "q").where("_priced <= filed_at").select(
        "company_id", quarter_end_from_index("q").alias("fiscal_eoq"), "filed_at", F.col("peers").cast("long").alias("peers"), score.alias("score"), (score >= threshold).alias("undervalued")
    )


def price_return_after_score(scores: DataFrame, daily: DataFrame) -> DataFrame:
    """The change of the share price after each filing in ``scores``, up to the next quarter end.

    From the first to the last session after the day of filing with a positive close; NULL with fewer
    than two. Splits and dividends are not adjusted for.
    """
    filed = utc_date("filed_at")
    filings = scores.withColumns({"_filed": filed, "exit_eoq": quarter_end_of_date(F.date_add(filed, 1))})
    quotes = daily.where(F.col("stock_price_close") > 0).select(
        "company_id", quarter_end_of_date("session_date").alias("exit_eoq"), F.col("session_date").alias("_day"), F.col("stock_price_close").alias("_close")
    )
    later = filings.select("company_id", "fiscal_eoq", "_filed", "exit_eoq").join(quotes, ["company_id", "exit_eoq"]).where(F.col("_day") > F.col("_filed"))
    span = later.groupBy("company_id", "fiscal_eoq").agg(
        F.min_by("_close", "_day").alias("start_close"), F.max_by("_close", "_day").alias("end_close"), F.count(F.lit(1)).alias("_sessions")
    ).where("_sessions > 1")
    change = F.col("end_close").cast("double") / F.col("start_close").cast("double") - 1
    return filings.join(span, ["company_id", "fiscal_eoq"], "left").select(*scores.columns, "exit_eoq", "start_close", "end_close", change.alias("price_return"))


def returns_by_flag(returns: DataFrame) -> DataFrame:
    """Number of reports and mean price return of undervalued reports and of the others."""
    return returns.groupBy("undervalued").agg(F.count(F.lit(1)).alias("reports"), F.count("price_return").alias("priced"), F.avg("price_return").alias("mean_return"))
