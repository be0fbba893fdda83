"""Bounds on the memory of Python workers."""

from __future__ import annotations

from functools import lru_cache

from pyspark.sql import DataFrame

ROWS = 500


def in_small_batches(docs: DataFrame) -> DataFrame:
    """``docs`` itself, after limiting the session's Arrow batches to ``ROWS`` rows.

    Spark sizes batches by rows, and 10,000 long texts at once do not fit a
    worker.  A smaller limit set by the caller stays.
    """
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    spark = docs.sparkSession
    if not 0 < int(spark.conf.get(setting)) <= ROWS:
        spark.conf.set(setting, str(ROWS))
    return docs


def free_name(docs: DataFrame, name: str) -> str:
    """``name``, with as many underscores before it as no column of ``docs`` has."""
    taken = {column.lower() for column in docs.columns}
    while name in taken:
        name = f"_{name}"
    return name


@lru_cache(maxsize=1)
def held(model, *args):
    """``model(*args)``, built once in each Python worker and kept until another is asked for."""
    return model(*args)
