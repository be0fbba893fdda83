"""Load the raw tables from a folder of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tidemark.sources.schemas import SCHEMAS


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(
    spark: SparkSession, folder: str, name: str, schema: T.StructType | None = None
) -> DataFrame:
    """Read ``<folder>/<name>.parquet``.

    Known tables are read with their declared schema, so column types never
    depend on what the files happen to contain; filters and projections on
    the result reach the Parquet scan.
    """
    schema = schema or SCHEMAS.get(name)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(folder, name))


def card_accounts(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "card_accounts")


def housing_blocks(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "housing_blocks")


def award_winners(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "award_winners")
