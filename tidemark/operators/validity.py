"""Turn dated versions of records into periods of validity."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions import col_of
from tidemark.operators.keys import first_row_per_key


def periods(df: DataFrame, key: str, time: str, answers: Sequence[str], rank: str) -> DataFrame:
    """One row for each ``key`` and period with the same ``answers``.

    Answers hold from their ``time`` until the key's next later one; successive equal
    answers, nulls equal, make one period.  Of rows with the same key and time one
    counts: that with the highest ``rank``, then the first by its answers.  Rows
    without a time are left out.  Gives the key, ``version`` (from 1), ``valid_from``,
    ``valid_to`` (null for the last period) and the answers.
    """
    dated = df.filter(col_of(time).isNotNull()).select(*map(col_of, (key, time, *answers, rank)))
    one = first_row_per_key(dated, [key, time], [-col_of(rank).cast("bigint")])
    in_time = Window.partitionBy(col_of(key)).orderBy(col_of(time))
    held = F.struct(*map(col_of, answers))
    changes = (
        one.withColumn("_before", F.lag(held).over(in_time))
        .filter(F.col("_before").isNull() | ~held.eqNullSafe(F.col("_before")))
    )
    return changes.select(
        col_of(key),
        F.row_number().over(in_time).alias("version"),
        col_of(time).alias("valid_from"),
        F.lead(col_of(time)).over(in_time).alias("valid_to"),
        *map(col_of, answers),
    )
