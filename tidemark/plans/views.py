"""Jobs that work through the session catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.functions.dates import birth_year_sql
from tidemark.sources.catalog import list_views, register_view
from tidemark.sources.tables import award_winners, card_accounts


def table_listing(spark: SparkSession, folder: str, prefix: str = "p") -> DataFrame:
    """Register the account and award views under ``prefix`` and list them.

    Registers ``<prefix>_fraud`` and ``<prefix>_awards`` over the tables and
    derived ``<prefix>_byr`` (unit and birth year) and ``<prefix>_movies``
    (award rows with their birth year), then lists the temporary views whose
    names start with the prefix.
    """
    register_view(card_accounts(spark, folder), f"{prefix}_fraud")
    awards = register_view(award_winners(spark, folder), f"{prefix}_awards")
    byr = birth_year_sql("date_of_birth")
    register_view(spark.sql(f"SELECT unit_id, {byr} AS BYR FROM {awards}"), f"{prefix}_byr")
    register_view(spark.sql(f"SELECT *, {byr} AS BYR FROM {awards}"), f"{prefix}_movies")
    return list_views(spark, prefix)
