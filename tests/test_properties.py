"""Column expressions against plain-Python statements of the same rules, on generated input."""

import calendar
import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st

from quarterdeck.functions.dates import quarter_end_from_label, strict_iso_date

PREFIXES = ["I Q", "II Q", "III Q", "IV Q", "V Q", "i q", "iv q", "Ii q", "Q1", "IQ", ""]
YEARS = st.one_of(
    st.integers(1000, 2999).map(str),
    st.integers(0, 99).map(lambda y: f"{y:02d}"),
    st.sampled_from(["20xx", "2O24", "", "12345"]),
)
SPACES = st.sampled_from(["", " ", "  ", "\t"])


@st.composite
def labels(draw):
    if draw(st.booleans()) and draw(st.integers(0, 9)) == 0:
        return None
    return draw(SPACES) + draw(st.sampled_from(PREFIXES)) + draw(st.sampled_from([" ", "  ", ""])) + draw(YEARS) + draw(SPACES)


def expected_quarter_end(label):
    """The rule in plain Python: trim spaces, a Roman quarter prefix, four digits at the end."""
    if label is None:
        return None
    t = label.strip(" ")
    upper = t.upper()
    quarter = None
    for prefix, number in [("I Q", 1), ("II Q", 2), ("III Q", 3), ("IV Q", 4)]:
        if upper.startswith(prefix):
            quarter = number
    year = t[-4:]
    if quarter is None or len(t) < 4 or not (len(year) == 4 and year.isascii() and year.isdigit()):
        return None
    month = quarter * 3
    return dt.date(int(year), month, calendar.monthrange(int(year), month)[1])


@settings(max_examples=5, deadline=None)
@given(st.lists(labels(), min_size=50, max_size=200))
def test_quarter_end_matches_rule(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "l string")
    got = [r.e for r in df.select(quarter_end_from_label("l").alias("e")).collect()]
    assert got == [expected_quarter_end(v) for v in values]


@st.composite
def date_texts(draw):
    y = draw(st.integers(1, 9999))
    m = draw(st.integers(0, 13))
    d = draw(st.integers(0, 32))
    text = f"{y:04d}-{m:02d}-{d:02d}"
    return draw(st.sampled_from(["", " "])) + text + draw(st.sampled_from(["", " x", ""]))


def expected_date(text):
    """A real calendar date written exactly as yyyy-MM-dd, else None."""
    if len(text) != 10 or text[4] != "-" or text[7] != "-" or not text.replace("-", "").isdigit():
        return None
    try:
        return dt.date(int(text[:4]), int(text[5:7]), int(text[8:]))
    except ValueError:
        return None


@settings(max_examples=5, deadline=None)
@given(st.lists(date_texts(), min_size=50, max_size=200))
def test_strict_iso_date_matches_rule(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "t string")
    got = [r.d for r in df.select(strict_iso_date("t").alias("d")).collect()]
    assert got == [expected_date(v) for v in values]
