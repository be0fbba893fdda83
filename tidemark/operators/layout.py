"""Physical re-layout by key and a rows-per-partition report."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions import col_of


def cluster_by_key(df: DataFrame, key: str, num_partitions: int | None = None) -> DataFrame:
    """Hash-partition rows so that all rows of a key share one partition."""
    if num_partitions is None:
        return df.repartition(col_of(key))
    return df.repartition(num_partitions, col_of(key))


def partition_profile(
    df: DataFrame, key: str, num_partitions: int = 200, keys_name: str = "keys"
) -> DataFrame:
    """Rows and distinct keys per non-empty partition after ``cluster_by_key``.

    Exposes skew: the partition holding a dominant key carries at least all
    of that key's rows.
    """
    # hash partitioning puts a key into this partition, so the rows need not move to be counted
    partition = F.pmod(F.hash(col_of(key)), F.lit(num_partitions)).cast("int")
    return df.groupBy(partition.alias("partition_id")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct(col_of(key)).alias(keys_name),
    )


def repeat_rows(df: DataFrame, times: str, chunk: int = 4096) -> DataFrame:
    """Emit each row ``times`` times (a non-negative integer column).

    Copies are generated in two levels of at most ``chunk`` each, so a row
    asked to repeat millions of times never builds one huge array in memory.
    """
    n = F.col(times).cast("bigint")
    blocks = F.sequence(F.lit(0).cast("bigint"), F.greatest(F.ceil(n / chunk) - 1, F.lit(-1).cast("bigint")))
    with_block = df.withColumn("_block", F.explode(F.when(n > 0, blocks).otherwise(F.array().cast("array<bigint>"))))
    in_block = F.least(F.lit(chunk).cast("bigint"), n - F.col("_block") * chunk)
    return with_block.withColumn(
        "_copy", F.explode(F.sequence(F.lit(1).cast("bigint"), in_block))
    ).drop("_block", "_copy")
