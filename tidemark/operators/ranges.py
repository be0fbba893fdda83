"""Exact quartiles, outlier limits and rates outside them, for every group.

Rows are first counted per group and value; the counts are then summed in blocks of
65,536 neighbouring values, so no task needs all values of a group, however many rows
or different values it has.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions import col_of
from tidemark.session import stored

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}


def _value_at(share: float) -> Column:
    """The value at ``share`` of the way from first to last, between two neighbours if need be."""
    place = F.col("total").cast("double") - 1
    place = place * share
    low, high = (F.min(F.when(F.col("upto") > end(place), F.col("value"))) for end in (F.floor, F.ceil))
    return low + (high - low) * F.max(place - F.floor(place))


def usual_ranges(df: DataFrame, by: str, measures: Sequence[str], outcome: str, reach: float = 1.5) -> DataFrame:
    """Quartiles of whole-number ``measures`` per value of ``by``, and the rows outside their usual range.

    The range reaches ``reach`` times the distance of the quartiles beyond them.
    ``outcome`` is a 0/1 column, whose rate is given for rows outside and inside.
    Missing values are left out; a group without any value has counts of 0.
    """
    values = F.array(*[F.struct(F.lit(m).alias("measure"), col_of(m).cast("bigint").alias("value")) for m in measures])
    group = ["group", "measure"]
    counts = stored(
        df.select(col_of(by).alias("group"), (col_of(outcome) == 1).alias("hit"), F.inline(values))
        .groupBy(*group, "value")
        .agg(F.count(F.lit(1)).alias("rows"), F.count_if("hit").alias("hits"))
        .withColumn("block", F.shiftright("value", 16)),
        "value_counts",
    )
    known = counts.filter("value is not null")
    whole = Window.partitionBy(*group)
    earlier = whole.orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = (
        known.groupBy(*group, "block")
        .agg(F.sum("rows").alias("n"))
        .select(*group, "block", F.sum("n").over(earlier).alias("before"), F.sum("n").over(whole).alias("total"))
    )
    so_far = Window.partitionBy(*group, "block").orderBy("value").rowsBetween(Window.unboundedPreceding, 0)
    quartiles = (
        known.withColumn("in_block", F.sum("rows").over(so_far))
        .join(blocks, [*group, "block"])
        .withColumn("upto", F.coalesce("before", F.lit(0)) + F.col("in_block"))
        .groupBy(*group)
        .agg(*[_value_at(share).alias(name) for name, share in QUARTILES.items()])
    )
    spread = reach * (F.col("q3") - F.col("q1"))
    limits = quartiles.select("*", (F.col("q1") - spread).alias("low_limit"), (F.col("q3") + spread).alias("high_limit"))
    outside = (F.col("value") < F.col("low_limit")) | (F.col("value") > F.col("high_limit"))

    def total(column: str, where: Column) -> Column:
        return F.sum(F.when(where, F.col(column)).otherwise(0))

    return (
        counts.join(limits, group, "left")
        .groupBy(*group)
        .agg(
            total("rows", F.col("value").isNotNull()).alias("n"),
            *[F.max(c).alias(c) for c in limits.columns[2:]],  # the same on all rows of a group
            total("rows", outside).alias("outliers"),
            F.try_divide(total("hits", outside), total("rows", outside)).alias("outlier_rate"),
            F.try_divide(total("hits", ~outside), total("rows", ~outside)).alias("usual_rate"),
        )
        .withColumnRenamed("group", by)
    )
