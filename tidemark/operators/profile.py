"""Column profiles: nulls, NaNs, typed summaries, moments and schema reports.

Every profile is one aggregate over the table, so it costs a single scan no
matter how many columns it covers; partial aggregation on each partition
keeps the shuffle at one small row per task.  Wide results (one column per
input column) are turned into long ones with ``inline`` over the single
aggregated row, never by collecting to the driver.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions import col_of
from tidemark.functions.numeric import is_finite

SUMMARY_STATS = ("count", "mean", "stddev", "min", "max")


def _columns(df: DataFrame, columns: Sequence[str] | None) -> list[str]:
    return list(df.columns if columns is None else columns)


def _is_numeric(df: DataFrame, name: str) -> bool:
    return isinstance(df.schema[name].dataType, T.NumericType)


def _is_floating(df: DataFrame, name: str) -> bool:
    return isinstance(df.schema[name].dataType, (T.FloatType, T.DoubleType))


def _rows_of(one_row: DataFrame, structs: list[Column]) -> DataFrame:
    """Explode one aggregated row into one output row per struct."""
    return one_row.select(F.inline(F.array(*structs)))


def null_counts(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """One row: per column, the number of null values (NaN is not null)."""
    cols = _columns(df, columns)
    return df.agg(*[F.count_if(col_of(c).isNull()).alias(c) for c in cols])


def null_counts_by_column(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """One row per column: ``column_name``, ``nulls``."""
    cols = _columns(df, columns)
    wide = df.agg(*[F.count_if(col_of(c).isNull()).alias(f"_n{i}") for i, c in enumerate(cols)])
    return _rows_of(
        wide,
        [
            F.struct(F.lit(c).alias("column_name"), F.col(f"_n{i}").alias("nulls"))
            for i, c in enumerate(cols)
        ],
    )


def nan_counts(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """One row: per column, the number of NaN values; nulls are not NaN."""
    cols = _columns(df, columns)
    exprs = []
    for c in cols:
        if _is_floating(df, c):
            exprs.append(F.count_if(F.isnan(col_of(c))).alias(c))
        else:
            exprs.append(F.lit(0).cast("bigint").alias(c))
    return df.agg(*exprs)


def null_fractions(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """One row: per column, ``1 - present / rows`` as a double; null on no rows."""
    cols = _columns(df, columns)
    rows = F.count(F.lit(1))
    return df.agg(
        *[(F.lit(1.0) - F.try_divide(F.count(col_of(c)), rows)).alias(c) for c in cols]
    )


def _summary_aggs(df: DataFrame, cols: list[str]) -> list[Column]:
    """count, mean, stddev, min, max per column, aliased ``<stat>_<i>``."""
    null = F.lit(None).cast("double")
    aggs = []
    for i, c in enumerate(cols):
        x = col_of(c)
        numeric = _is_numeric(df, c)
        aggs += [
            F.count(x).alias(f"count_{i}"),
            (F.avg(x) if numeric else null).alias(f"mean_{i}"),
            (F.stddev_samp(x) if numeric else null).alias(f"stddev_{i}"),
            (F.min(x).cast("double") if numeric else null).alias(f"min_{i}"),
            (F.max(x).cast("double") if numeric else null).alias(f"max_{i}"),
        ]
    return aggs


def describe(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Typed summary, one row per column: count, mean, stddev, min, max.

    ``count`` is the number of non-null values; the others are doubles over
    those values (``stddev`` with divisor n-1, null for fewer than two).
    NaN sorts above every number, as in Spark, so a column holding NaN has
    NaN mean, stddev and max while min stays the smallest number.  Columns
    that are not numeric get a count and null statistics.  By default all
    numeric columns are summarised.
    """
    if columns is None:
        columns = [f.name for f in df.schema.fields if isinstance(f.dataType, T.NumericType)]
    cols = list(columns)
    one = df.agg(*_summary_aggs(df, cols))
    return _rows_of(
        one,
        [
            F.struct(
                F.lit(c).alias("column_name"),
                *[F.col(f"{s}_{i}").alias(s) for s in SUMMARY_STATS],
            )
            for i, c in enumerate(cols)
        ],
    )


def summary_with_texts(df: DataFrame) -> DataFrame:
    """Summary of every number and text column: those of ``describe``, and for text
    columns ``min_text`` and ``max_text``, the first and last value by code point.
    """
    cols = [f.name for f in df.schema.fields if isinstance(f.dataType, (T.NumericType, T.StringType))]
    null = F.lit(None).cast("string")

    def extremes(i: int, c: str) -> list[Column]:
        text = not _is_numeric(df, c)
        return [
            (F.min(col_of(c)) if text else null).alias(f"min_text_{i}"),
            (F.max(col_of(c)) if text else null).alias(f"max_text_{i}"),
        ]

    one = df.agg(*_summary_aggs(df, cols), *[agg for i, c in enumerate(cols) for agg in extremes(i, c)])
    return _rows_of(
        one,
        [
            F.struct(
                F.lit(c).alias("column_name"),
                *[F.col(f"{s}_{i}").alias(s) for s in (*SUMMARY_STATS, "min_text", "max_text")],
            )
            for i, c in enumerate(cols)
        ],
    )


def correlations(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Pearson's correlation of every pair of columns: column_a, column_b, n, correlation.

    A row counts for a pair when both values are finite numbers.  The correlation
    is null for fewer than two rows or where a column is constant over them.

    Rows with all values share their sums among the pairs; only the others are
    summed pair by pair.  Sums are taken of differences from the columns' means.
    """
    cols = _columns(df, columns)
    finite = [F.when(is_finite(x), x) for x in (col_of(c).cast("double") for c in cols)]
    means = df.agg(*[F.avg(x) for x in finite]).first()
    values = df.select(*[(x - F.lit(m or 0.0)).alias(f"v{i}") for i, (x, m) in enumerate(zip(finite, means, strict=True))])
    own = [F.col(f"v{i}") for i in range(len(cols))]
    whole = reduce(lambda a, b: a & b, [x.isNotNull() for x in own])
    pairs = list(combinations(range(len(cols)), 2))

    def of_column(i: int, side: str) -> list[Column]:
        return [F.col(f"{name}{i}").alias(f"{name}_{side}") for name in ("sum", "squares", "low", "high")]

    shared = values.filter(whole).agg(
        F.count(F.lit(1)).alias("n"),
        *[agg.alias(f"{name}{i}") for i, x in enumerate(own) for name, agg in _spread(x).items()],
        *[F.sum(own[i] * own[j]).alias(f"products{k}") for k, (i, j) in enumerate(pairs)],
    )
    from_whole = shared.select(
        F.inline(F.array(*[
            F.struct(F.lit(k).alias("pair"), "n", F.col(f"products{k}").alias("products"), *of_column(i, "a"), *of_column(j, "b"))
            for k, (i, j) in enumerate(pairs)
        ]))
    )
    x, y = F.col("x"), F.col("y")
    from_parts = (
        values.filter(~whole)
        .select(F.inline(F.array(*[F.struct(F.lit(k).alias("pair"), own[i].alias("x"), own[j].alias("y")) for k, (i, j) in enumerate(pairs)])))
        .filter(x.isNotNull() & y.isNotNull())
        .groupBy("pair")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.sum(x * y).alias("products"),
            *[agg.alias(f"{name}_a") for name, agg in _spread(x).items()],
            *[agg.alias(f"{name}_b") for name, agg in _spread(y).items()],
        )
    )
    n = F.col("n")

    def about_mean(products: str, a: str, b: str) -> Column:
        return F.col(products) - F.try_divide(F.col(a) * F.col(b), n)

    deviations = F.sqrt(about_mean("squares_a", "sum_a", "sum_a")) * F.sqrt(about_mean("squares_b", "sum_b", "sum_b"))
    correlation = F.try_divide(about_mean("products", "sum_a", "sum_b"), deviations)
    varied = (F.col("low_a") < F.col("high_a")) & (F.col("low_b") < F.col("high_b"))
    names = F.array(*[F.struct(F.lit(cols[i]).alias("column_a"), F.lit(cols[j]).alias("column_b")) for i, j in pairs])
    extremes = {f"{name}_{side}": f for side in "ab" for name, f in (("low", F.min), ("high", F.max))}
    return (
        from_whole.unionByName(from_parts)
        .groupBy("pair")
        .agg(*[extremes.get(c, F.sum)(c).alias(c) for c in from_whole.columns[1:]])
        .select(
            names[F.col("pair")]["column_a"].alias("column_a"),
            names[F.col("pair")]["column_b"].alias("column_b"),
            "n",
            F.when(varied, F.greatest(F.lit(-1.0), F.least(F.lit(1.0), correlation))).alias("correlation"),
        )
    )


def _spread(x: Column) -> dict[str, Column]:
    """Sum, sum of squares and extremes of a column."""
    return {"sum": F.sum(x), "squares": F.sum(x * x), "low": F.min(x), "high": F.max(x)}


def summary_table(
    df: DataFrame,
    columns: Sequence[str] | None = None,
    stats: Sequence[str] = SUMMARY_STATS,
) -> DataFrame:
    """The summary in its wide shape: one row per statistic, one column per input.

    ``summary`` names the statistic; every value, count included, is a double.
    ``stats`` picks and orders the statistics and ``columns`` the columns.
    """
    if columns is None:
        columns = [f.name for f in df.schema.fields if isinstance(f.dataType, T.NumericType)]
    cols = list(columns)
    unknown = [s for s in stats if s not in SUMMARY_STATS]
    if unknown:
        raise ValueError(f"unknown statistics {unknown}; choose from {SUMMARY_STATS}")
    one = df.agg(*_summary_aggs(df, cols))
    return _rows_of(
        one,
        [
            F.struct(
                F.lit(s).alias("summary"),
                *[F.col(f"{s}_{i}").cast("double").alias(c) for i, c in enumerate(cols)],
            )
            for s in stats
        ],
    )


def schema_report(df: DataFrame) -> DataFrame:
    """One row per column: position, name, SQL type name, nullability, width.

    Built from the schema alone as literal rows on the JVM; no data is read
    and no Python worker is started.
    """
    fields = df.schema.fields
    rows = [
        F.struct(
            F.lit(i).cast("int").alias("position"),
            F.lit(f.name).alias("column_name"),
            F.lit(f.dataType.simpleString()).alias("data_type"),
            F.lit(f.nullable).alias("nullable"),
            F.lit(len(fields)).cast("int").alias("width"),
        )
        for i, f in enumerate(fields)
    ]
    return df.sparkSession.range(1).select(F.inline(F.array(*rows)))


def first_by_key(key: Column, value: Column) -> Column:
    """Aggregate: the smallest non-null ``value`` among rows with the smallest key.

    A repeatable stand-in for ``first``: it does not depend on row order.  Null
    keys are ignored; if the smallest key has only null values the result is
    null.
    """
    candidate = F.struct(key.alias("k"), value.isNull().alias("missing"), value.alias("v"))
    return F.min(F.when(key.isNotNull(), candidate)).getField("v")


def moment_panel(df: DataFrame, column: str, order_key: str) -> DataFrame:
    """Every standard aggregate of one column, in one row.

    rows, n, n_distinct, total, total_distinct, mean, min, max, var_samp,
    var_pop, stddev_samp, stddev_pop, skewness (population), kurtosis
    (population excess) and first_value (see ``first_by_key``).  Nulls are
    ignored except in ``rows``; sample statistics are null below two values
    and skewness and kurtosis are null for a constant column.
    """
    x = col_of(column)
    return df.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(x).alias("n"),
        F.count_distinct(x).alias("n_distinct"),
        F.sum(x).alias("total"),
        F.sum_distinct(x).alias("total_distinct"),
        F.avg(x).alias("mean"),
        F.min(x).alias("min"),
        F.max(x).alias("max"),
        F.var_samp(x).alias("var_samp"),
        F.var_pop(x).alias("var_pop"),
        F.stddev_samp(x).alias("stddev_samp"),
        F.stddev_pop(x).alias("stddev_pop"),
        F.skewness(x).alias("skewness"),
        F.kurtosis(x).alias("kurtosis"),
        first_by_key(col_of(order_key), x).alias("first_value"),
    )


AGGREGATES = {
    "count": F.count,
    "mean": F.avg,
    "avg": F.avg,
    "min": F.min,
    "max": F.max,
    "sum": F.sum,
    "sum_distinct": F.sum_distinct,
    "count_distinct": F.count_distinct,
    "std": F.stddev_samp,
    "stddev": F.stddev_samp,
    "stddev_samp": F.stddev_samp,
    "stddev_pop": F.stddev_pop,
    "variance": F.var_samp,
    "var_samp": F.var_samp,
    "var_pop": F.var_pop,
    "skewness": F.skewness,
    "kurtosis": F.kurtosis,
}


def aggregate_by_spec(df: DataFrame, spec: dict[str, str | Sequence[str]]) -> DataFrame:
    """Apply named aggregates per column in one pass: ``{column: name(s)}``.

    Output columns are named ``<aggregate>_<column>`` in the order given.
    """
    exprs = []
    for column, names in spec.items():
        for name in [names] if isinstance(names, str) else names:
            if name not in AGGREGATES:
                raise ValueError(f"unknown aggregate {name!r}")
            exprs.append(AGGREGATES[name](col_of(column)).alias(f"{name}_{column}"))
    return df.agg(*exprs)


def column_quality(df: DataFrame, key: str | None = None) -> DataFrame:
    """Per column, before and after exact-duplicate removal: rows_raw, rows,
    present, null_fraction, distinct_values, mean, stddev, min, max, skewness
    and, for ``key`` only, key_surplus (present minus distinct values).
    Columns that are not numeric get counts and null numeric statistics.

    Moments come from one aggregate over the distinct rows (the table grouped
    by all its columns, copies pre-counted per partition).  Distinct counts
    come from the table as it is, since removing duplicates does not change
    them.  The key is audited by itself: counting it with the other columns
    would copy each row once more for a column with about as many values as
    rows.  The small results are joined on the column name.
    """
    from tidemark.operators.keys import COPIES, distinct_rows_with_copies

    cols = df.columns
    grouped = distinct_rows_with_copies(df)
    null = F.lit(None).cast("double")

    def stats(i: int, c: str) -> list[Column]:
        x = col_of(c)
        numeric = _is_numeric(df, c)
        return [
            F.count(x).alias(f"present_{i}"),
            (F.avg(x) if numeric else null).alias(f"mean_{i}"),
            (F.stddev_samp(x) if numeric else null).alias(f"stddev_{i}"),
            (F.min(x).cast("double") if numeric else null).alias(f"min_{i}"),
            (F.max(x).cast("double") if numeric else null).alias(f"max_{i}"),
            (F.skewness(x) if numeric else null).alias(f"skewness_{i}"),
        ]

    moments = grouped.agg(
        F.coalesce(F.sum(COPIES), F.lit(0)).cast("bigint").alias("rows_raw"),
        F.count(F.lit(1)).alias("rows"),
        *[agg for i, c in enumerate(cols) for agg in stats(i, c)],
    )
    per_column = _rows_of(
        moments,
        [
            F.struct(
                F.lit(c).alias("column_name"),
                F.col("rows_raw"),
                F.col("rows"),
                F.col(f"present_{i}").alias("present"),
                (F.lit(1.0) - F.try_divide(F.col(f"present_{i}"), F.col("rows"))).alias(
                    "null_fraction"
                ),
                F.col(f"mean_{i}").alias("mean"),
                F.col(f"stddev_{i}").alias("stddev"),
                F.col(f"min_{i}").alias("min"),
                F.col(f"max_{i}").alias("max"),
                F.col(f"skewness_{i}").alias("skewness"),
            )
            for i, c in enumerate(cols)
        ],
    )

    def distinct_values(names: list[str]) -> DataFrame:
        return _rows_of(
            df.agg(*[F.count_distinct(col_of(c)).alias(f"distinct_{i}") for i, c in enumerate(names)]),
            [
                F.struct(
                    F.lit(c).alias("column_name"), F.col(f"distinct_{i}").alias("distinct_values")
                )
                for i, c in enumerate(names)
            ],
        )

    parts = [[c for c in cols if c == key], [c for c in cols if c != key]]
    distinct = reduce(DataFrame.union, [distinct_values(names) for names in parts if names])
    surplus = F.when(
        F.col("column_name") == F.lit(key), F.col("present") - F.col("distinct_values")
    ).cast("bigint")
    return per_column.join(distinct, "column_name").select(
        "column_name",
        "rows_raw",
        "rows",
        "present",
        "null_fraction",
        "distinct_values",
        "mean",
        "stddev",
        "min",
        "max",
        "skewness",
        surplus.alias("key_surplus"),
    )
