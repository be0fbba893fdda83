"""Row samples: Spark's Bernoulli sampler, SQL TABLESAMPLE and a keyed sample."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tidemark.functions import col_of, quoted
from tidemark.functions.hashing import keyed_unit


def bernoulli_sample(df: DataFrame, fraction: float, seed: int | None = None) -> DataFrame:
    """Keep each row independently with probability ``fraction``.

    With a seed the result repeats for the same input layout; which rows are
    kept can change when the input is partitioned differently.
    """
    return df.sample(withReplacement=False, fraction=fraction, seed=seed)


def keyed_sample(df: DataFrame, key: str, fraction: float, seed: int | str) -> DataFrame:
    """Keep the rows whose key hashes below ``fraction`` of the 32-bit range.

    The hash is MD5 of ``seed:key``, so all rows of a key are kept or dropped
    together, the choice does not depend on partitioning or row order, and
    the same choice can be reproduced by any engine with MD5.  Null keys are
    dropped.
    """
    threshold = round(fraction * 4294967296)
    return df.filter(keyed_unit(col_of(key), seed) < threshold)


def table_sample_sql(
    spark: SparkSession,
    view: str,
    columns: Sequence[str],
    percent: float,
    seed: int | None = None,
) -> DataFrame:
    """``SELECT columns FROM view TABLESAMPLE (p PERCENT)``, repeatable with a seed."""
    select = ", ".join(quoted(c) for c in columns)
    repeat = f" REPEATABLE ({int(seed)})" if seed is not None else ""
    return spark.sql(
        f"SELECT {select} FROM {view} TABLESAMPLE ({float(percent)} PERCENT){repeat}"
    )
