"""Frequency tables, top-k lists and crosstabs.

Grouped counts use partial aggregation, so a value holding a large share of
the rows is pre-counted on every partition before the shuffle.  The wide
crosstab takes its column labels as a parameter; the long one finds them itself.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions import col_of


def value_counts(df: DataFrame, column: str, count_name: str = "count") -> DataFrame:
    """Rows per distinct value (null is a value), most frequent first.

    Ties are ordered by value ascending with null first.
    """
    x = col_of(column)
    return (
        df.groupBy(x)
        .agg(F.count(F.lit(1)).alias(count_name))
        .orderBy(F.col(count_name).desc(), x.asc_nulls_first())
    )


def top_values(df: DataFrame, column: str, k: int, count_name: str = "count") -> DataFrame:
    """The ``k`` most frequent values with ``rank`` 1..k.

    Only the k selected rows reach the ranking step.
    """
    x = col_of(column)
    order = [F.col(count_name).desc(), x.asc_nulls_first()]
    top = df.groupBy(x).agg(F.count(F.lit(1)).alias(count_name)).orderBy(*order).limit(k)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)))
    return ranked.select(F.col("rank").cast("int").alias("rank"), x, count_name).orderBy("rank")


def crosstab_label(column: Column) -> Column:
    """Label text of a crosstab row or column: the value as text, null as 'null'."""
    return F.coalesce(column.cast("string"), F.lit("null"))


def _cells_by_row(df: DataFrame, row: str, column: str) -> DataFrame:
    """Per row label, a map from column label to its count."""
    return (
        df.groupBy(
            crosstab_label(col_of(row)).alias("_row"),
            crosstab_label(col_of(column)).alias("_col"),
        )
        .agg(F.count(F.lit(1)).alias("_n"))
        .groupBy("_row")
        .agg(F.map_from_entries(F.collect_list(F.struct("_col", "_n"))).alias("_cells"))
    )


def crosstab(df: DataFrame, row: str, column: str, values: Sequence[object]) -> DataFrame:
    """Two-way count table: one row per row label, one column per column label.

    The first column is ``<row>_<column>`` and holds the row label as text;
    each further column counts the rows with that pair, 0 when there are
    none.  ``values`` gives the column labels.
    Rows come ordered by the row label as text.  Each cell is a conditional
    count in one grouped aggregate, so the table costs a single shuffle of
    partial counts.
    """
    labels = [str(v) for v in values]
    name = f"{row}_{column}"
    col_label = crosstab_label(col_of(column))
    return (
        df.groupBy(crosstab_label(col_of(row)).alias(name))
        .agg(*[F.count_if(col_label == F.lit(v)).alias(v) for v in labels])
        .orderBy(name)
    )


def crosstab_cells(
    df: DataFrame, row: str, column: str, values: Sequence[object] | None = None
) -> DataFrame:
    """The crosstab in long form: every (row label, column label) pair with ``n``.

    The pairs form the full grid of row labels that occur times column labels,
    those that occur or ``values``; a pair that never occurs has ``n`` 0.  The
    column labels are found in a subquery and listed for each row label, so they
    never pass through the Spark driver and the plan does not grow with them.
    """
    if values is None:
        labels = df.select(F.array_sort(F.collect_set(crosstab_label(col_of(column))))).scalar()
    else:
        labels = F.array(*[F.lit(str(v)) for v in values])
    count = F.try_element_at(F.col("_cells"), F.col("_col"))
    return (
        _cells_by_row(df, row, column)
        .select("_row", "_cells", F.explode(labels).alias("_col"))
        .select(
            F.col("_row").alias(row),
            F.col("_col").alias(column),
            F.coalesce(count, F.lit(0).cast("bigint")).alias("n"),
        )
    )



def rates_with_subtotals(df: DataFrame, by: Sequence[str], outcome: str) -> DataFrame:
    """Rows, hits and their share for every combination of ``by``, with all subtotals.

    A hit is a row whose ``outcome`` is 1.  ``grouped_by`` names the columns that a row
    is grouped by, joined by commas; the others are null.  Rows are counted once for
    the finest groups, whose counts then make up all others.
    """
    finest = df.groupBy(*map(col_of, by)).agg(F.count(F.lit(1)).alias("_rows"), F.count_if(col_of(outcome) == 1).alias("_hits"))
    rows, hits = F.sum("_rows"), F.sum("_hits")
    return finest.cube(*map(col_of, by)).agg(
        F.concat_ws(",", *[F.when(F.grouping(c) == 0, F.lit(c)) for c in by]).alias("grouped_by"),
        rows.alias("rows"),
        hits.alias("hits"),
        (hits / rows).alias("rate"),
    )
