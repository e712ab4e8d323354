"""Column expressions shared by the operators; all are JVM-side built-ins, never Python UDFs."""

from quarterdeck.functions.dates import (
    close_time,
    quarter_end_from_label,
    quarter_end_of_date,
    quarter_index,
    strict_iso_date,
    utc_date,
)
from quarterdeck.functions.numeric import exact_ratio, fits_amount, growth, round_half_up
from quarterdeck.functions.text import map_code, trim_spaces

__all__ = [
    "close_time",
    "exact_ratio",
    "fits_amount",
    "growth",
    "map_code",
    "quarter_end_from_label",
    "quarter_end_of_date",
    "quarter_index",
    "round_half_up",
    "strict_iso_date",
    "trim_spaces",
    "utc_date",
]
