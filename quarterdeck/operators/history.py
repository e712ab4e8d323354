"""What changed and when: spans of time in which a company stays the same, and two states of a table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarterdeck import schemas as S
from quarterdeck.operators.cleanse import company_rules, map_codes, trim_text
from quarterdeck.operators.ordering import asc, desc

ATTRIBUTES = S.SILVER_COMPANIES.fieldNames()[1:]


def company_versions(company_info: DataFrame) -> DataFrame:
    """``company_id, version``, the attributes, ``valid_from`` and ``valid_to`` for every span in which
    the silver company table would have shown a company unchanged.

    At any time the row sent with the highest ``load_seq`` until then counts, with the same ties as in
    that table; while its rules refuse that row, the company has no version. ``valid_to`` is NULL for
    the version that lasts.
    """
    sent = company_info.where("company_id is not null").dropDuplicates()
    company = Window.partitionBy("company_id")
    order = [desc("load_seq"), desc("loaded_at"), asc("ticker"), asc("company_name"), asc("sector"), asc("industry")]
    ranked = sent.withColumn("_rank", F.row_number().over(company.orderBy(*order)))
    clean = ranked.transform(trim_text, ["company_name"]).transform(map_codes).transform(company_rules)
    shown = F.struct(F.when(F.col("reasons").isNull(), F.struct(*ATTRIBUTES)).alias("row"))
    in_time = company.orderBy("loaded_at")
    states = clean.select("company_id", "loaded_at", F.min_by(shown, "_rank").over(in_time).alias("_state")).dropDuplicates(["company_id", "loaded_at"])
    before = F.lag("_state.row").over(in_time)
    changes = states.withColumn("_same", before.eqNullSafe(F.col("_state.row"))).where("not _same")
    spans = changes.withColumn("valid_to", F.lead("loaded_at").over(in_time)).where("_state.row is not null")
    number = F.row_number().over(in_time).cast("int")
    return spans.select("company_id", number.alias("version"), "_state.row.*", F.col("loaded_at").alias("valid_from"), "valid_to")


def version_of_reports(clean: DataFrame, versions: DataFrame) -> DataFrame:
    """Every clean result with the ``version`` of its company known when it was filed: the last one
    that began by then, or the first if none had.

    Versions and reports form one timeline per company, so no pairs of them are made.
    """
    began = versions.select("company_id", F.col("valid_from").alias("_at"), F.lit(0).alias("_kind"), "version")
    timeline = began.unionByName(clean.withColumns({"_at": F.col("filed_at"), "_kind": F.lit(1)}), allowMissingColumns=True)
    so_far = Window.partitionBy("company_id").orderBy("_at", "_kind").rowsBetween(Window.unboundedPreceding, 0)
    known = F.coalesce(F.last("version", ignorenulls=True).over(so_far), F.lit(1))
    return timeline.withColumn("version", known).where("_kind = 1").select(*clean.columns, "version")


def company_history(versions: DataFrame, reports: DataFrame) -> DataFrame:
    """``versions`` with the number of ``reports`` (with their version) that belong to each."""
    counts = reports.groupBy("company_id", "version").agg(F.count(F.lit(1)).alias("reports"))
    joined = versions.join(counts, ["company_id", "version"], "left").withColumn("reports", F.coalesce("reports", F.lit(0)).cast("long"))
    return joined.select("company_id", "version", *ATTRIBUTES, "valid_from", "valid_to", "reports")


def changed_rows(before: DataFrame, after: DataFrame, keys: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """The ``keys`` that only one of two states of a table has, or whose ``columns`` differ.

    ``change`` is ``inserted``, ``deleted`` or ``changed``; ``changed_columns`` names the columns that
    differ, in the given order. NULL equals NULL. Keys must be unique and not NULL in each state.
    """
    row = lambda df, name: df.select(*keys, F.struct(*columns).alias(name))
    both = row(before, "_old").join(row(after, "_new"), list(keys), "full")
    differing = F.concat_ws(",", *(F.when(~F.col(f"_old.{c}").eqNullSafe(F.col(f"_new.{c}")), F.lit(c)) for c in columns))
    change = F.when(F.col("_old").isNull(), "inserted").when(F.col("_new").isNull(), "deleted").when(differing != "", "changed")
    return both.select(*keys, change.alias("change"), F.when(change == "changed", differing).alias("changed_columns")).where("change is not null")
