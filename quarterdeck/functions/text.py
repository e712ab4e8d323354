"""Text cleansing expressions."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# Sector and industry codes and the standard names they stand for. Keys are matched against the
# space-trimmed, lower-cased value.
SECTOR_CODES = {"tech": "Technology", "fin": "Financials"}
INDUSTRY_CODES = {"s&s": "Software & Services"}


def trim_spaces(col: Column | str) -> Column:
    """Strip leading and trailing space characters (U+0020) only; tabs and inner spaces stay."""
    return F.trim(F.col(col) if isinstance(col, str) else col)


def map_code(col: Column | str, mapping: Mapping[str, str]) -> Column:
    """Replace a coded value by its standard name, looked up by trimmed lower-case form.

    Unknown values come back space-trimmed with their case kept; NULL stays NULL. The mapping is
    a small fixed dictionary, so it is folded into one CASE expression rather than a join.
    """
    trimmed = trim_spaces(col)
    key = F.lower(trimmed)
    expr = None
    for code, name in mapping.items():
        cond = key == F.lit(code.lower())
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return trimmed if expr is None else expr.otherwise(trimmed)
