"""Which columns identify a row, and which columns settle others.

Both questions form groups of rows that agree on some columns, and ask on which other
columns the whole group agrees.  Values are compared by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterable
from itertools import combinations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions import col_of
from tidemark.operators.keys import drop_exact_duplicates
from tidemark.session import stored

#: Column sets looked at in one pass over the rows, and agreements reported for each.
SETS_AT_ONCE = 32
AGREEMENTS = 100

#: Groups of rows compared on all columns for each column set.
GROUPS = 1000

#: Rows in a task that gathers every column for each of their values.
ROWS_AT_ONCE = 20_000


def column_dependencies(df: DataFrame) -> DataFrame:
    """How far the value of one column settles that of another, for every pair of columns.

    ``repeated_values`` are the values of ``determinant`` on two or more different rows
    with a value of ``dependent``; ``exceptions`` are those that meet two or more values
    of it, and ``holds`` is the share of the others.  Missing values are left out, and
    so are pairs without repeated values, about which the rows say nothing.
    """
    names = df.columns
    numbers = range(len(names))
    hashed = df.select(*[F.when(col_of(c).isNotNull(), F.xxhash64(col_of(c))).alias(f"h{i}") for i, c in enumerate(names)])
    # the tasks grow in number, not in size, as each value meets all other columns there
    tasks = max(df.sparkSession.sparkContext.defaultParallelism, df.count() // ROWS_AT_ONCE + 1)
    hashed = hashed.repartition(tasks, *hashed.columns).dropDuplicates()
    values = F.array(*[F.struct(F.lit(i).alias("column"), F.col(f"h{i}").alias("value")) for i in numbers])
    groups = (
        hashed.select("*", F.inline(values))
        .filter("value is not null")
        .groupBy("column", "value")
        .agg(*[f(f"h{i}").alias(f"{f.__name__}{i}") for i in numbers for f in (F.count, F.min, F.max)])
    )
    counted = groups.groupBy("column").agg(
        *[F.count_if(F.col(f"count{i}") > 1).alias(f"repeated{i}") for i in numbers],
        *[F.count_if(F.col(f"min{i}") != F.col(f"max{i}")).alias(f"exceptions{i}") for i in numbers],
    )
    pairs = F.array(
        *[
            F.struct(
                F.lit(c).alias("dependent"),
                F.col(f"repeated{i}").alias("repeated_values"),
                F.col(f"exceptions{i}").alias("exceptions"),
            )
            for i, c in enumerate(names)
        ]
    )
    return (
        counted.select(F.get(F.array(*map(F.lit, names)), F.col("column")).alias("determinant"), F.inline(pairs))
        .filter("determinant != dependent and repeated_values > 0")
        .withColumn("holds", 1 - F.col("exceptions") / F.col("repeated_values"))
    )


def _agreements(rows: DataFrame, sets: list[int]) -> set[int]:
    """Column sets on which two or more rows agree, the largest for each of ``sets``.

    A column set is a number with a bit for each column; ``rows`` has a hash for each.
    Groups of equal values are counted first, and only ``GROUPS`` of them for each set,
    the smallest, are compared on all columns: few rows agree on most.
    """
    columns = rows.columns
    tried = F.array(
        *[
            F.struct(
                F.lit(k).alias("tried"),
                F.xxhash64(*[c for i, c in enumerate(columns) if own >> i & 1]).alias("value"),
            )
            for k, own in enumerate(sets)
        ]
    )
    repeated = rows.select(F.inline(tried)).groupBy("tried", "value").agg(F.count(F.lit(1)).alias("n")).filter("n > 1")
    smallest_first = Window.partitionBy("tried").orderBy("n", "value")
    looked_at = repeated.withColumn("place", F.row_number().over(smallest_first)).filter(F.col("place") <= GROUPS)
    groups = (
        rows.select("*", F.inline(tried))
        .join(F.broadcast(looked_at.select("tried", "value")), ["tried", "value"])
        .groupBy("tried", "value")
        .agg(*[f(c).alias(f"{f.__name__}_{c}") for c in columns for f in (F.min, F.max)])
    )
    bits = [F.when(F.col(f"min_{c}") == F.col(f"max_{c}"), "1").otherwise("0") for c in reversed(columns)]
    agreed = groups.select("tried", F.concat(*bits).alias("agreed")).distinct()
    largest_first = Window.partitionBy("tried").orderBy(F.desc(F.length(F.translate("agreed", "0", ""))), "agreed")
    largest = agreed.withColumn("place", F.row_number().over(largest_first)).filter(F.col("place") <= AGREEMENTS)
    return {int(r.agreed, 2) for r in largest.select("agreed").distinct().collect()}


def _not_within(sets: Iterable[int], agreed: set[int]) -> list[int]:
    return [own for own in sets if not any(own & other == own for other in agreed)]


def identifying_columns(df: DataFrame, most: int = 3, sample_rows: int = 1_000_000) -> DataFrame:
    """Every smallest set of up to ``most`` columns that tells all different rows apart.

    One row for each set: ``columns``, in table order and joined by commas, and
    ``n_columns``.  Exact duplicate rows count once, and a null equals a null.

    Two rows that agree on some columns rule out every set within these, so each pass
    over the rows rules out far more sets than it looks at.  In a larger table the first
    passes read about ``sample_rows`` rows; what two of them rule out is final, and the
    sets that are left are then tried on all rows.
    """
    spark, names = df.sparkSession, df.columns
    rows = stored(drop_exact_duplicates(df).select(*[F.xxhash64(col_of(c)).alias(f"h{i}") for i, c in enumerate(names)]), "row_hashes")
    total = rows.count()
    tables = [rows]
    if total > sample_rows:
        tables.insert(0, stored(rows.sample(sample_rows / total, seed=1), "sampled_row_hashes"))
    agreed: set[int] = set()
    found: list[int] = []
    for width in range(1, most + 1):
        sets = [sum(1 << i for i in own) for own in combinations(range(len(names)), width)]
        sets = [own for own in sets if not any(own & key == key for key in found)]
        for table in tables:
            passed: list[int] = []
            while sets := _not_within(sets, agreed):
                tried, sets = sets[:SETS_AT_ONCE], sets[SETS_AT_ONCE:]
                agreed |= _agreements(table, tried)
                passed += tried
            sets = _not_within(passed, agreed)
        found += sets
    listed = [(",".join(c for i, c in enumerate(names) if own >> i & 1), own.bit_count()) for own in found]
    return spark.createDataFrame(listed, "columns string, n_columns int")
