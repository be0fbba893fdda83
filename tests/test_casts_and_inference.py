"""Tolerant casts and CSV reads with schema inference."""

import os

from pyspark.sql import functions as F

from tidemark.functions.casts import as_double, as_iso_date, as_text
from tidemark.sources.files import read_csv, write_csv
from tidemark.sources.tables import card_accounts


def test_tolerant_casts(spark):
    df = spark.createDataFrame([("1.5", "2024-01-08", 7), ("x", "8-Jan-2024", None), (None, None, 0)],
                               "a string, d string, n int")
    rows = df.select(as_double(F.col("a")).alias("a"), as_iso_date(F.col("d")).alias("d"),
                     as_text(F.col("n")).alias("n")).collect()
    assert [r.a for r in rows] == [1.5, None, None]
    assert [str(r.d) if r.d else None for r in rows] == ["2024-01-08", None, None]
    assert [r.n for r in rows] == ["7", None, "0"]


def test_inferred_read_matches_declared(spark, small, scratch):
    target = os.path.join(scratch, "accounts")
    accounts = card_accounts(spark, small)
    write_csv(accounts, target)
    inferred = read_csv(spark, target)
    assert inferred.columns == accounts.columns
    assert dict(inferred.dtypes)["custID"] in ("int", "bigint")
    declared = read_csv(spark, target, accounts.schema)
    assert declared.schema == accounts.schema
    assert declared.exceptAll(accounts).count() == 0 and accounts.exceptAll(declared).count() == 0
    assert inferred.count() == accounts.count()
