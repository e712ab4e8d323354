"""Date expressions: quarter labels, strict date text and UTC calendar days."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from quarterdeck.functions.text import trim_spaces

# Roman-numeral quarter prefixes of report labels and the month of each quarter's end.
QUARTER_PREFIXES = [("I Q", 1), ("II Q", 2), ("III Q", 3), ("IV Q", 4)]

MICROS_PER_DAY = 86_400_000_000


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def quarter_end_from_label(label: Column | str) -> Column:
    """Calendar quarter end of a label such as ``'III Q 2024'``.

    The label is space-trimmed; it must start, ignoring case, with ``I Q``, ``II Q``, ``III Q``
    or ``IV Q`` and end with four digits, which give the year. Anything else gives NULL.
    """
    t = trim_spaces(_c(label))
    upper = F.upper(t)
    year_text = F.substring(t, -4, 4)
    has_year = (F.length(t) >= 4) & year_text.rlike("^[0-9]{4}$")
    quarter = None
    for prefix, number in QUARTER_PREFIXES:
        cond = upper.startswith(prefix)
        quarter = F.when(cond, F.lit(number)) if quarter is None else quarter.when(cond, F.lit(number))
    year = F.when(has_year, year_text.cast("int"))
    return F.last_day(F.make_date(year, quarter * 3, F.lit(1)))


def strict_iso_date(text: Column | str) -> Column:
    """A date written exactly as ``yyyy-MM-dd`` naming a real calendar day, else NULL."""
    t = _c(text)
    return F.when(t.rlike("^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.try_to_date(t, "yyyy-MM-dd"))


def quarter_index(d: Column | str) -> Column:
    """``4 * year + quarter - 1``: consecutive quarters differ by one."""
    d = _c(d)
    return (F.year(d) * 4 + F.quarter(d) - 1).cast("int")


def quarter_end_of_date(d: Column | str) -> Column:
    """Last calendar day of the quarter holding ``d``."""
    d = _c(d)
    return F.last_day(F.make_date(F.year(d), F.quarter(d) * 3, F.lit(1)))


def quarter_end_from_index(q: Column | str) -> Column:
    """Inverse of :func:`quarter_index`."""
    q = _c(q)
    year = F.floor(q / 4).cast("int")
    quarter = (q - year * 4 + 1).cast("int")
    return F.last_day(F.make_date(year, quarter * 3, F.lit(1)))


def utc_date(ts: Column | str) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    micros = F.unix_micros(_c(ts))
    days = F.floor(micros / F.lit(MICROS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days)


def close_time(session_date: Column | str, hours_after_midnight: int = 2) -> Column:
    """Instant at which a trading day closes for late data: the next day at the given UTC hour."""
    days = F.unix_date(_c(session_date)).cast("long") + 1
    micros = days * F.lit(MICROS_PER_DAY) + F.lit(hours_after_midnight * 3_600_000_000)
    return F.timestamp_micros(micros)
