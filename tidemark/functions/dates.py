"""Birth dates written as free text, read into years.

Dates appear as ``d-MMM-yyyy`` (``7-Jun-1931``) or with a two-digit year
(``5-Mar-47``).  A text counts as a date only when, after trimming spaces,
it is exactly a one- or two-digit day, an English three-letter month in any
case and a four- or two-digit year, separated by hyphens, and names a real
calendar day.  The regular expressions pin the exact form (Spark's parser on
its own would also take a three-digit day); Spark's date parser then rejects
unknown months and impossible days such as ``31-Feb-1950``.

A two-digit year is checked as 20yy, which is how Spark reads ``yy``, and
then placed in the century given by ``century`` (1900 by default), so
``29-Feb-00`` gives 1900.

Everything here is a built-in expression and runs inside generated code.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

FOUR_DIGIT_FORM = r"^[0-9]{1,2}-[A-Za-z]{3}-[0-9]{4}$"
TWO_DIGIT_FORM = r"^[0-9]{1,2}-[A-Za-z]{3}-[0-9]{2}$"

OUTCOME_MISSING = "missing"
OUTCOME_FOUR_DIGIT = "four_digit"
OUTCOME_TWO_DIGIT = "two_digit"
OUTCOME_UNPARSED = "unparsed"


def four_digit_date(text: Column) -> Column:
    """The date of a ``d-MMM-yyyy`` text, else null."""
    t = F.trim(text)
    return F.when(t.rlike(FOUR_DIGIT_FORM), F.try_to_date(t, "d-MMM-yyyy"))


def two_digit_date(text: Column) -> Column:
    """The date of a ``d-MMM-yy`` text read as 20yy, else null."""
    t = F.trim(text)
    return F.when(t.rlike(TWO_DIGIT_FORM), F.try_to_date(t, "d-MMM-yy"))


def four_digit_year(text: Column) -> Column:
    return F.year(four_digit_date(text))


def birth_year(text: Column, century: int = 1900) -> Column:
    """Year of a four-digit date, else ``century + yy`` of a two-digit one."""
    return F.coalesce(
        four_digit_year(text),
        F.year(two_digit_date(text)) - F.lit(2000 - century),
    )


def year_was_repaired(text: Column) -> Column:
    """True where the birth year came from the two-digit form."""
    return four_digit_date(text).isNull() & two_digit_date(text).isNotNull()


def parse_outcome(text: Column) -> Column:
    """Which form, if any, reads the text: one of the ``OUTCOME_*`` labels."""
    return (
        F.when(text.isNull(), F.lit(OUTCOME_MISSING))
        .when(four_digit_date(text).isNotNull(), F.lit(OUTCOME_FOUR_DIGIT))
        .when(two_digit_date(text).isNotNull(), F.lit(OUTCOME_TWO_DIGIT))
        .otherwise(F.lit(OUTCOME_UNPARSED))
    )


def age_at(event_year: Column, born_year: Column) -> Column:
    """Whole years between birth and event; month and day are ignored."""
    return event_year - born_year


def birth_year_sql(text: str, century: int = 1900) -> str:
    """The same birth-year rule as Spark SQL text over column ``text``."""
    t = f"trim({text})"
    four = f"CASE WHEN {t} RLIKE '{FOUR_DIGIT_FORM}' THEN try_to_date({t}, 'd-MMM-yyyy') END"
    two = f"CASE WHEN {t} RLIKE '{TWO_DIGIT_FORM}' THEN try_to_date({t}, 'd-MMM-yy') END"
    return (
        f"CASE WHEN ({four}) IS NULL THEN year({two}) - {2000 - century} "
        f"ELSE year({four}) END"
    )
