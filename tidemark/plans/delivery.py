"""Checks of tables delivered as CSV files, before their types are trusted."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions import col_of
from tidemark.functions.casts import as_double, as_iso_date
from tidemark.functions.dates import four_digit_date
from tidemark.session import in_small_splits
from tidemark.sources.files import read_csv
from tidemark.sources.schemas import SCHEMAS

WHOLE = r"\A[+-]?[0-9]+\z"
NUMBER = r"\A[+-]?(?:(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?|(?i:nan|inf|infinity))\z"
DAY = r"[0-9]{4}-[0-9]{2}-[0-9]{2}"
TIME = r"[T ][0-9]{2}:[0-9]{2}(?::[0-9]{2}(?:\.[0-9]+)?)?"


def _fits(text: Column) -> dict[str, Column]:
    """For each type, whether a text without outer spaces is one of its values."""
    whole = text.rlike(WHOLE)
    return {
        "int": whole & text.try_cast("int").isNotNull(),
        "bigint": whole & text.try_cast("bigint").isNotNull(),
        "double": text.rlike(NUMBER) & as_double(text).isNotNull(),
        "boolean": F.lower(text).isin("true", "false"),
        "date": text.rlike(rf"\A{DAY}\z") & as_iso_date(text).isNotNull(),
        "timestamp_ntz": text.rlike(rf"\A{DAY}{TIME}\z") & text.try_cast("timestamp_ntz").isNotNull(),
    }


def csv_types(spark: SparkSession, csv_folder: str, declared: dict[str, T.StructType] = SCHEMAS) -> DataFrame:
    """Inferred against declared type of every column of ``<csv_folder>/<table>``.

    The inferred type is the narrowest that fits all texts.  Also counted are the
    texts that are no number and those that are no date, with the most frequent
    text that is neither.  Texts are counted first, so each is examined once.
    """
    texts = []
    for name, schema in declared.items():
        has_text = any(isinstance(f.dataType, T.StringType) for f in schema)
        table = in_small_splits(read_csv(spark, f"{csv_folder.rstrip('/')}/{name}", infer=False, multi_line=has_text))
        cells = [F.struct(F.lit(c).alias("column_name"), col_of(c).alias("text")) for c in table.columns]
        texts.append(table.select(F.lit(name).alias("table_name"), F.inline(F.array(*cells))))
    counted = (
        reduce(DataFrame.unionAll, texts)
        .filter("text is not null")
        .groupBy("table_name", "column_name", "text")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    text = F.trim("text")
    fits = _fits(text)
    day = F.regexp_extract(text, rf"\A({DAY})(?:{TIME})?\z", 1)
    number = fits["double"]
    date = as_iso_date(day).isNotNull() | four_digit_date(text).isNotNull()
    found = counted.groupBy("table_name", "column_name").agg(
        F.sum("n").alias("present"),
        F.sum(F.when(number, 0).otherwise(F.col("n"))).alias("not_number"),
        F.sum(F.when(date, 0).otherwise(F.col("n"))).alias("not_date"),
        F.min(F.when(~number & ~date, F.struct((-F.col("n")).alias("order"), "text"))).alias("misfit"),
        *[F.bool_and(fit).alias(f"all_{kind}") for kind, fit in fits.items()],
    )
    inferred = F.coalesce(*[F.when(F.col(f"all_{kind}"), F.lit(kind)) for kind in fits], F.lit("string"))
    columns = spark.createDataFrame(
        [(name, f.name, f.dataType.simpleString()) for name, schema in declared.items() for f in schema],
        "table_name string, column_name string, declared_type string",
    )
    return columns.join(found, ["table_name", "column_name"], "left").select(
        "table_name",
        "column_name",
        "declared_type",
        inferred.alias("inferred_type"),
        *[F.coalesce(c, F.lit(0)).alias(c) for c in ("present", "not_number", "not_date")],
        F.col("misfit.text").alias("top_misfit"),
    )
