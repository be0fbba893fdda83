"""Distinct counts that can be merged: small sketches are kept, the rows are not read again.

Distinct counts of groups do not add up, as a value can be in several groups.  A sketch
of each group can be merged with others, so counts of any union of groups, and of
deliveries that come later, follow from the sketches alone.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions import col_of

#: A sketch holds up to 2 to this power of hashes.  Up to so many values a count is exact;
#: beyond, its standard error is 0.8 %.
LOG_SIZE = 14


def distinct_sketches(df: DataFrame, groups: Sequence[str], key: str) -> DataFrame:
    """One row for each group: its columns, ``rows`` and a ``sketch`` of its values of ``key``.

    Missing values of ``key`` are not counted.  Sketches of several tables can be
    stored one behind the other.
    """
    return df.groupBy(*map(col_of, groups)).agg(
        F.count(F.lit(1)).alias("rows"), F.theta_sketch_agg(col_of(key), LOG_SIZE).alias("sketch")
    )


def distinct_with_subtotals(sketches: DataFrame, groups: Sequence[str]) -> DataFrame:
    """``rows`` and ``distinct_values`` for all combinations of ``groups``, from stored sketches.

    ``grouped_by`` names the columns that a row is for; the others are null there.
    """
    return sketches.cube(*map(col_of, groups)).agg(
        F.concat_ws(",", *[F.when(F.grouping(col_of(c)) == 0, F.lit(c)) for c in groups]).alias("grouped_by"),
        F.sum("rows").alias("rows"),
        F.theta_sketch_estimate(F.theta_union_agg("sketch", LOG_SIZE)).alias("distinct_values"),
    )
