"""File round trips, save modes and stored tables."""

import datetime
import os
from collections import Counter

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession
from pyspark.sql import types as T

from tidemark.plans import awards, fraud, housing
from tidemark.sources.files import read_csv, read_json_lines, write_csv, write_json_lines
from tidemark.sources.schemas import AWARD_WINNERS, CARD_ACCOUNTS, HOUSING_BLOCKS
from tidemark.sources.tables import award_winners, card_accounts, housing_blocks

EDGE_SCHEMA = T.StructType([
    T.StructField("s", T.StringType()), T.StructField("t", T.TimestampNTZType()),
    T.StructField("d", T.DoubleType()), T.StructField("b", T.BooleanType()),
    T.StructField("i", T.LongType()),
])
EDGE_ROWS = [
    ("  padded", datetime.datetime(2024, 1, 8, 6, 0, 0, 123456), float("nan"), True, 7),
    ("", None, None, None, None),
    (None, datetime.datetime(2024, 1, 8, 6, 0), 1.5e-300, False, -1),
    ('a "quoted", b', None, 12345678.5, None, 0),
    ("line1\nline2\r\nline3", None, float("inf"), None, 1),
    ("back\\slash \\\"x", None, -0.0, None, 2),
    ("Zoë Ångström  ", None, 0.1 + 0.2, None, 3),
    ("\\N", None, None, None, 4),
    ("null", None, None, None, 6),
    ("007", None, None, None, 8),
]


def _bag(df):
    return Counter(repr(tuple(r)) for r in df.collect())


@pytest.mark.parametrize("header", [True, False])
def test_csv_round_trip_keeps_every_value(spark, scratch, header):
    df = spark.createDataFrame(EDGE_ROWS, EDGE_SCHEMA)
    target = os.path.join(scratch, "edge")
    write_csv(df, target, header=header)
    assert _bag(read_csv(spark, target, EDGE_SCHEMA, header=header)) == _bag(df)


def test_raw_export_refuses_existing_target(spark, odd, scratch):
    target = os.path.join(scratch, "export")
    back = awards.raw_csv_export(spark, odd, target)
    assert _bag(back) == _bag(award_winners(spark, odd))
    before = sorted(os.listdir(target))
    with pytest.raises(AnalysisException):
        awards.raw_csv_export(spark, odd, target)
    assert sorted(os.listdir(target)) == before


def test_cleaned_round_trip_reruns_replace(spark, odd, scratch):
    target = os.path.join(scratch, "cleaned")
    first = awards.cleaned_csv_roundtrip(spark, odd, target)
    n = first.count()
    with pytest.raises(AnalysisException):
        awards.cleaned_csv_roundtrip(spark, odd, target)
    second = awards.cleaned_csv_roundtrip(spark, odd, target, mode="overwrite")
    assert second.count() == n == award_winners(spark, odd).count()
    cleaned = awards.with_place(awards.with_birth_year(award_winners(spark, odd)))
    assert _bag(second) == _bag(cleaned)


def test_json_export(spark, odd, scratch):
    target = os.path.join(scratch, "bands")
    counts = housing.income_band_export(spark, odd, target)
    total = sum(r["count"] for r in counts.collect())
    assert total == housing_blocks(spark, odd).count()
    schema = T.StructType(HOUSING_BLOCKS.fields + [T.StructField("Room_cat", T.IntegerType())])
    back = read_json_lines(spark, target, schema)
    assert _bag(back) == _bag(housing._banded(housing_blocks(spark, odd)))
    with pytest.raises(AnalysisException):
        housing.income_band_export(spark, odd, target)
    housing.income_band_export(spark, odd, target, mode="overwrite")
    assert read_json_lines(spark, target, schema).count() == total


def test_write_json_lines_keeps_null_fields(spark, scratch):
    df = spark.createDataFrame([(None, 1)], "a string, b int")
    target = os.path.join(scratch, "nulls")
    write_json_lines(df, target)
    text = "".join(open(os.path.join(target, f)).read() for f in os.listdir(target) if f.endswith(".json"))
    assert '"a":null' in text


def test_state_relayout_one_file_per_state(spark, odd, scratch):
    target = os.path.join(scratch, "relayout")
    first = fraud.state_relayout(spark, odd, target, num_partitions=7)
    assert _bag(first) == _bag(card_accounts(spark, odd))
    again = fraud.state_relayout(spark, odd, target, num_partitions=7, mode="overwrite")
    assert again.count() == card_accounts(spark, odd).count()
    owner = {}
    for name in sorted(os.listdir(target)):
        if not name.endswith(".csv"):
            continue
        part = read_csv(spark, os.path.join(target, name), card_accounts(spark, odd).schema)
        for row in part.select("state").distinct().collect():
            assert row.state not in owner, "a state spans two files"
            owner[row.state] = name
    assert len(owner) == card_accounts(spark, odd).select("state").distinct().count()


def test_csv_ingest_reads_parts_with_headers(spark, odd, scratch):
    parts = os.path.join(scratch, "parts")
    card_accounts(spark, odd).repartition(3).write.option("header", "true").csv(parts)
    assert _bag(fraud.csv_ingest(spark, parts)) == _bag(card_accounts(spark, odd))


def test_modern_table_is_readable_by_name(spark, odd, scratch):
    location = os.path.join(scratch, "modern")
    stored = awards.modern_table(spark, odd, name="tidemark_test_modern", location=location)
    expected = award_winners(spark, odd).filter("year_of_award > 1900")
    assert _bag(stored) == _bag(expected)
    assert stored.schema == AWARD_WINNERS
    awards.modern_table(spark, odd, name="tidemark_test_modern", location=location + "2",
                        mode="overwrite")
    other = SparkSession.builder.getOrCreate().newSession()
    assert _bag(other.table("tidemark_test_modern")) == _bag(expected)


def test_state_partitioned_table_prunes_and_spreads(spark, odd, scratch):
    target = os.path.join(scratch, "by_state")
    everything = fraud.state_partitioned_table(spark, odd, target)
    assert _bag(everything) == _bag(card_accounts(spark, odd))
    folders = [d for d in os.listdir(target) if d.startswith("state=")]
    assert len(folders) == card_accounts(spark, odd).select("state").distinct().count()
    some = fraud.state_partitioned_table(spark, odd, target, states=[5, 40], mode="overwrite")
    plan = some._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "state" in plan
    assert _bag(some) == _bag(card_accounts(spark, odd).filter("state IN (5, 40)"))


def test_large_states_are_written_by_several_tasks(spark, scratch):
    rows = spark.range(40_000).selectExpr(
        "cast(id as int) custID", "cast(if(id < 30000, 5, id % 4) as int) state", "cast(hash(id) as int) balance", "0 fraudRisk"
    )
    columns = [f"cast({f.name if f.name in rows.columns else 'null'} as {f.dataType.simpleString()}) {f.name}" for f in CARD_ACCOUNTS]
    rows.repartition(6).selectExpr(*columns).write.parquet(f"{scratch}/card_accounts.parquet")
    size = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    before = spark.conf.get(size)
    spark.conf.set(size, "100k")
    try:
        assert fraud.state_partitioned_table(spark, scratch, f"{scratch}/by_state").count() == 40_000
    finally:
        spark.conf.set(size, before)
    files = {s: len([f for f in os.listdir(f"{scratch}/by_state/state={s}") if f.endswith(".parquet")]) for s in (0, 5)}
    assert files[0] == 1 and files[5] > 2


def test_files_are_bounded_by_rows(spark, scratch):
    write_csv(spark.range(10).coalesce(1), f"{scratch}/bounded", rows_per_file=4)
    assert len([f for f in os.listdir(f"{scratch}/bounded") if f.endswith(".csv")]) == 3
