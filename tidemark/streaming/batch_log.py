"""Idempotent micro-batch output and the latest-value view over it."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

BATCH_COLUMN = "batch_id"


def batch_log_writer(path: str) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function appending each batch to ``path/batch_id=<n>``.

    The batches carry each updated group's current value, not a change, and a
    batch replayed after a failure recomputes exactly the same values from
    the same input and state; appending them again leaves the latest value of
    every group unchanged, so nothing is ever deleted or overwritten.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("append").parquet(f"{path}/{BATCH_COLUMN}={batch_id}")

    return write


def latest_per_key(
    spark: SparkSession, path: str, schema: T.StructType, keys: Sequence[str]
) -> DataFrame:
    """For every key, the values written by the latest batch that updated it."""
    with_batch = T.StructType(schema.fields + [T.StructField(BATCH_COLUMN, T.LongType(), True)])
    log = spark.read.schema(with_batch).parquet(path)
    values = [f.name for f in schema.fields if f.name not in keys]
    latest = log.groupBy(*keys).agg(
        F.max_by(F.struct(*values), F.col(BATCH_COLUMN)).alias("_latest")
    )
    return latest.select(*keys, *[F.col(f"_latest.{v}").alias(v) for v in values])
