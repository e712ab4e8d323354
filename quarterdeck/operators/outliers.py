"""Data that is probably wrong: amounts far from a company's usual ones, companies entered twice."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarterdeck.operators.analytics import CLEAN_MEASURES

# Legal forms that may end a normalised company name.
LEGAL_FORMS = ["s a", "sa", "spółka akcyjna"]
PART_LENGTH = 3


def amount_outliers(clean: DataFrame, limit: float = 5.0, least_spread: float = 0.5) -> DataFrame:
    """Every amount other than 0 with its ``distance`` above the company's typical size.

    Sizes are natural logarithms, so thousands filed as millions stand out by the same distance in
    every company. The distance is counted in median deviations of the company's sizes, at least
    ``least_spread``; above ``limit`` the amount is an ``outlier``. ``typical`` is the median size as
    an amount. A company has at most one amount per measure and calendar quarter.
    """
    amounts = F.explode(F.array(*(F.struct(F.lit(m).alias("measure"), F.col(m).alias("amount")) for m in CLEAN_MEASURES)))
    long = clean.select("company_id", "fiscal_eoq", amounts.alias("_a")).select("company_id", "fiscal_eoq", "_a.*").where("amount <> 0")
    same = Window.partitionBy("company_id", "measure")
    sized = long.withColumn("_size", F.ln(F.abs(F.col("amount").cast("double")))).withColumn("_centre", F.median("_size").over(same))
    spread = F.greatest(F.median(F.abs(F.col("_size") - F.col("_centre"))).over(same), F.lit(least_spread))
    away = sized.withColumn("distance", (F.col("_size") - F.col("_centre")) / spread)
    return away.select("company_id", "fiscal_eoq", "measure", "amount", F.exp("_centre").alias("typical"), "distance", (F.col("distance") > limit).alias("outlier"))


def plain_name(name: str) -> Column:
    """A name in lower case with single spaces between its words and without its legal form."""
    words = F.trim(F.regexp_replace(F.lower(name), r"[^\p{L}\p{Nd}]+", " "))
    return F.regexp_replace(words, f" ({'|'.join(LEGAL_FORMS)})$", "")


def name_parts(name: str) -> Column:
    """The distinct sequences of three characters of a name; a shorter name is its only part."""
    starts = F.sequence(F.lit(1), F.greatest(F.length(name) - PART_LENGTH + 1, F.lit(1)))
    return F.array_distinct(F.transform(starts, lambda i: F.substring(F.col(name), i, F.lit(PART_LENGTH))))


def similar_names(companies: DataFrame, least: float = 0.75) -> DataFrame:
    """Pairs of companies whose names share at least ``least`` of all their parts.

    Two names that similar must share one of their rarest parts: of ``n`` parts, all but the
    ``least * n`` most common ones suffice. Only names that do are compared, so a common sequence
    brings no names together, and equal names are compared as one.
    """
    named = companies.select("company_id", "company_name", plain_name("company_name").alias("_name")).where("_name <> ''")
    parts = named.select("_name").distinct().select("_name", name_parts("_name").alias("_parts"))
    each = parts.select("_name", F.explode("_parts").alias("_part"))
    rarity = each.groupBy("_part").agg(F.count(F.lit(1)).alias("_names"))
    ordered = each.join(rarity, "_part").groupBy("_name").agg(F.array_sort(F.collect_list(F.struct("_names", "_part")))["_part"].alias("_parts"))
    # The small subtraction keeps a product such as 0.7 * 10 from being rounded up.
    n = F.size("_parts")
    rarest = F.slice("_parts", F.lit(1), (n - F.ceil(least * n - 1e-9) + 1).cast("int"))
    keyed = ordered.select("_name", "_parts", F.explode(rarest).alias("_part"))
    a, b = (keyed.select(F.col("_name").alias(f"_{x}"), F.col("_parts").alias(f"_parts_{x}"), "_part") for x in "ab")
    near = (F.col("_a") < F.col("_b")) & (F.least(F.size("_parts_a"), F.size("_parts_b")) >= least * F.greatest(F.size("_parts_a"), F.size("_parts_b")) - 1e-9)
    shared = F.size(F.array_intersect("_parts_a", "_parts_b"))
    similarity = (shared / (F.size("_parts_a") + F.size("_parts_b") - shared)).alias("similarity")
    different = a.join(b, "_part").where(near).select("_a", "_b", similarity).where(F.col("similarity") >= least).distinct()
    equal = parts.select(F.col("_name").alias("_a"), F.col("_name").alias("_b"), F.lit(1.0).alias("similarity"))
    of = lambda x: named.select(F.col("_name").alias(f"_{x}"), F.col("company_id").alias(f"_id_{x}"), F.col("company_name").alias(f"_name_{x}"))
    pairs = different.union(equal).join(of("a"), "_a").join(of("b"), "_b").where("_a <> _b or _id_a < _id_b")
    first = F.col("_id_a") < F.col("_id_b")
    pick = lambda column, x, y: F.when(first, F.col(f"_{column}_{x}")).otherwise(F.col(f"_{column}_{y}"))
    return pairs.select(
        pick("id", "a", "b").alias("company_id_a"), pick("id", "b", "a").alias("company_id_b"), pick("name", "a", "b").alias("name_a"), pick("name", "b", "a").alias("name_b"), "similarity"
    )
