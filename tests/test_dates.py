"""Birth years from free-text dates, checked against a plain-Python reading."""

import calendar
import re

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tidemark.functions.dates import birth_year, birth_year_sql, parse_outcome, year_was_repaired
from tidemark.plans import awards
from tidemark.sources.tables import award_winners

MONTHS = [m.lower() for m in calendar.month_abbr[1:]]


def days_in_month(year, month):
    """Proleptic Gregorian calendar, year 0 included (it is a leap year)."""
    if month == 2:
        return 29 if year % 4 == 0 and (year % 100 != 0 or year % 400 == 0) else 28
    return 30 if month in (4, 6, 9, 11) else 31


def python_birth_year(text, century=1900):
    """Straightforward reading of the rule, used as the brute-force answer."""
    if text is None:
        return None
    t = text.strip(" ")
    for pattern, two_digit in ((r"(\d{1,2})-([A-Za-z]{3})-(\d{4})", False),
                               (r"(\d{1,2})-([A-Za-z]{3})-(\d{2})", True)):
        m = re.fullmatch(pattern, t, flags=re.ASCII)
        if not m:
            continue
        day, mon, year = int(m.group(1)), m.group(2).lower(), int(m.group(3))
        if mon not in MONTHS:
            return None
        check_year = 2000 + year if two_digit else year
        if not 1 <= day <= days_in_month(check_year, MONTHS.index(mon) + 1):
            return None
        return century + year if two_digit else year
    return None


EDGE_CASES = [
    ("17-Jun-1931", 1931), ("17-JUN-1931", 1931), ("5-Mar-1947", 1947), ("05-Mar-1947", 1947),
    ("5-Mar-47", 1947), ("17-Jun-04", 1904), ("29-Feb-00", 1900), (" 5-Mar-1947", 1947),
    ("5-Mar-1947  ", 1947), ("31-Feb-1950", None), ("17-June-1931", None),
    ("17-Jun-1931 [1]", None), ("1972", None), ("", None), ("unknown", None), ("?", None),
    ("005-Mar-1947", None), ("5-Mar-01947", None), ("5-Sept-1947", None), ("0-Mar-1947", None),
    ("29-Feb-1900", None), ("29-Feb-1904", 1904), ("5-mAR-47", 1947), (None, None),
    ("29-Feb-0000", 0), ("1-jan-0000", 0), ("29-Feb-0100", None),
]


def test_edge_cases(spark):
    df = spark.createDataFrame([(t,) for t, _ in EDGE_CASES], "t string")
    got = [r.y for r in df.select(birth_year(F.col("t")).alias("y")).collect()]
    assert got == [y for _, y in EDGE_CASES]
    assert got == [python_birth_year(t) for t, _ in EDGE_CASES]


def test_century_is_a_parameter(spark):
    df = spark.createDataFrame([("5-Mar-47",), ("5-Mar-1847",)], "t string")
    assert [r.y for r in df.select(birth_year(F.col("t"), 1800).alias("y")).collect()] == [1847, 1847]


@pytest.mark.parametrize("which", ["small", "odd", "medium"])
def test_whole_column_matches_python(spark, request, which):
    folder = request.getfixturevalue(which)
    rows = awards.birth_year_repair(spark, folder).collect()
    assert rows
    for r in rows:
        assert r.BYR == python_birth_year(r.date_of_birth), r.date_of_birth


def test_dataframe_and_sql_forms_agree(spark, odd):
    a = awards.birth_year_repair(spark, odd)
    b = awards.birth_year_repair_in_sql(spark, odd)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_outcomes_partition_the_rows(spark, odd):
    audit = awards.date_parse_audit(spark, odd).collect()
    total = award_winners(spark, odd).count()
    assert sum(r.rows for r in audit) == total
    missing = [r for r in audit if r.outcome == "missing"]
    assert all(r.distinct_texts == 0 for r in missing)


def test_repaired_flag_and_outcome(spark):
    df = spark.createDataFrame([("5-Mar-47",), ("5-Mar-1947",), ("junk",), (None,)], "t string")
    rows = df.select(parse_outcome(F.col("t")).alias("o"), year_was_repaired(F.col("t")).alias("r")).collect()
    assert [(r.o, r.r) for r in rows] == [
        ("two_digit", True), ("four_digit", False), ("unparsed", False), ("missing", False)
    ]


def test_sql_text_rule(spark):
    df = spark.createDataFrame([(t,) for t, _ in EDGE_CASES], "t string")
    df.createOrReplaceTempView("tidemark_test_dates")
    got = [r.y for r in spark.sql(f"SELECT {birth_year_sql('t')} AS y FROM tidemark_test_dates").collect()]
    assert got == [y for _, y in EDGE_CASES]


month_tokens = st.sampled_from(MONTHS + ["sept", "june", "mar.", "xyz", "ja"]).flatmap(
    lambda m: st.sampled_from([m, m.upper(), m.capitalize(), m.swapcase()])
)
date_like = st.builds(
    lambda pad, day, mon, year, lead, trail, tail: f"{lead}{day:0{pad}d}-{mon}-{year}{tail}{trail}",
    st.integers(1, 3),
    st.integers(0, 39),
    month_tokens,
    st.sampled_from(["47", "00", "04", "99", "1931", "1900", "2000", "1896", "0000", "19310", "931"]),
    st.sampled_from(["", " ", "  "]),
    st.sampled_from(["", " ", "\t"]),
    st.sampled_from(["", "", " [1]", "x"]),
)


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(texts=st.lists(date_like | st.text(max_size=12), min_size=1, max_size=40))
def test_generated_texts_match_python(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r.y for r in df.select(birth_year(F.col("t")).alias("y")).collect()]
    assert got == [python_birth_year(t) for t in texts]
