"""Casts that give null instead of failing on bad input.

With ANSI mode on, a plain cast of malformed text raises and stops the job;
these use ``try_cast`` so one bad value becomes a null that profiles can count.
"""

from __future__ import annotations

from pyspark.sql import Column


def as_double(value: Column) -> Column:
    """The value as a double; null where it is not a number."""
    return value.try_cast("double")


def as_iso_date(value: Column) -> Column:
    """ISO ``yyyy-MM-dd`` text as a date; any other layout gives null."""
    return value.try_cast("date")


def as_text(value: Column) -> Column:
    """The value as text (decimal for numbers); null stays null."""
    return value.cast("string")
