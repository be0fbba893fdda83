"""Key audits and exact de-duplication.

Exact duplicates are rows equal in every column, a null equalling a null.
All audits start from one grouping of the table by every column, which
yields each distinct row once with its number of copies.  Partial
aggregation on every partition collapses copies before the shuffle, so a
row repeated millions of times costs one shuffled record per task, not one
per copy; counts over rows are then sums of copies.  The number of tasks grows
with the table, before and after the shuffle, so that the distinct rows of a
task fit its memory at any table size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions import col_of
from tidemark.session import in_small_tasks

COPIES = "_copies"


def distinct_rows_with_copies(df: DataFrame) -> DataFrame:
    """Each distinct row once, with column ``_copies`` holding its count."""
    return in_small_tasks(df).groupBy(*[col_of(c) for c in df.columns]).agg(F.count(F.lit(1)).alias(COPIES))


def drop_exact_duplicates(df: DataFrame) -> DataFrame:
    """Keep one copy of each distinct row; rows sharing a key but differing stay."""
    return in_small_tasks(df).dropDuplicates()


def key_audit(df: DataFrame, key: str) -> DataFrame:
    """One row describing whether ``key`` identifies the rows.

    rows, present_ids, null_ids, distinct_ids (non-null), distinct_id_values
    (null counted as one value), surplus (present minus distinct) and
    distinct_rows (distinct full rows).
    """
    k = col_of(key)
    copies = F.col(COPIES)
    distinct_ids = F.count_distinct(k)
    return (
        distinct_rows_with_copies(df)
        .agg(
            F.coalesce(F.sum(copies), F.lit(0)).alias("rows"),
            F.coalesce(F.sum(F.when(k.isNotNull(), copies)), F.lit(0)).alias("present_ids"),
            F.coalesce(F.sum(F.when(k.isNull(), copies)), F.lit(0)).alias("null_ids"),
            distinct_ids.alias("distinct_ids"),
            (distinct_ids + F.coalesce(F.max(k.isNull().cast("int")), F.lit(0))).alias(
                "distinct_id_values"
            ),
            F.count(F.lit(1)).alias("distinct_rows"),
        )
        .select(
            "rows",
            "present_ids",
            "null_ids",
            "distinct_ids",
            "distinct_id_values",
            (F.col("present_ids") - F.col("distinct_ids")).alias("surplus"),
            "distinct_rows",
        )
    )


def repeated_keys(df: DataFrame, key: str) -> DataFrame:
    """Non-null keys on two or more rows, with ``rows`` and distinct ``versions``.

    ``versions`` 1 means the rows are pure copies; more means the key was
    reused with different values.
    """
    k = col_of(key)
    return (
        distinct_rows_with_copies(df)
        .filter(k.isNotNull())
        .groupBy(k)
        .agg(F.sum(COPIES).alias("rows"), F.count(F.lit(1)).alias("versions"))
        .filter(F.col("rows") >= 2)
    )


def first_row_per_key(df: DataFrame, key: str | Sequence[str], order: Sequence[Column] = ()) -> DataFrame:
    """One whole row for each ``key`` (one or more columns): the first by ``order``, then by all columns.

    Values ascend and nulls come last.  The row is a running minimum, so a key
    with very many rows is reduced on each partition before the shuffle.
    """
    compared = [*order, *map(col_of, df.columns)]
    fields = [f for i, c in enumerate(compared) for f in (c.isNull().alias(f"n{i}"), c.alias(f"c{i}"))]
    keys = [key] if isinstance(key, str) else key
    first = df.groupBy(*map(col_of, keys)).agg(F.min(F.struct(*fields)).alias("_first"))
    return first.select(*[F.col(f"_first.c{len(order) + i}").alias(c) for i, c in enumerate(df.columns)])


def conflicting_values(df: DataFrame, key: str) -> DataFrame:
    """Where rows with the same ``key`` disagree, column by column.

    One row per key and other column: ``column_name``, ``distinct_values`` (not null),
    their ``low`` and ``high``, ``missing`` (whether a row has a null there) and
    ``versions`` (different rows of the key).  The other columns must share a type.
    Only keys on two or more rows are looked at closely; null keys are left out.
    """
    k = col_of(key)
    repeated = df.groupBy(k).agg(F.count(F.lit(1)).alias("_rows")).filter("_rows > 1")
    values = F.array(*[F.struct(F.lit(c).alias("column_name"), col_of(c).alias("_value")) for c in df.columns if c != key])
    found = F.col("_value")
    return (
        df.join(repeated, key, "left_semi")
        .dropDuplicates()
        .select(k, F.inline(values))
        .groupBy(k, "column_name", found)
        .agg(F.count(F.lit(1)).alias("_rows"))
        .groupBy(k, "column_name")
        .agg(
            F.count(found).alias("distinct_values"),
            F.min(found).alias("low"),
            F.max(found).alias("high"),
            F.max(found.isNull()).alias("missing"),
            F.sum("_rows").alias("versions"),
        )
        .filter("distinct_values > 1 or distinct_values = 1 and missing")
    )
