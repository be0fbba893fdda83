"""Jobs that must not change their behaviour as tables grow."""

import re
from collections import Counter

import pytest

from tidemark.operators.frequency import crosstab_cells
from tidemark.operators.layout import cluster_by_key, partition_profile
from tidemark.plans import awards, fraud, housing
from tidemark.session import SPLIT_BYTES
from tidemark.sources.files import read_csv, write_csv
from tidemark.sources.tables import award_winners, card_accounts, housing_blocks
from tidemark.streaming import jobs

SPLITS = "spark.sql.files.maxPartitionBytes"


def test_crosstab_with_many_labels_and_with_none(spark):
    many = spark.range(12_000).selectExpr("id % 2 as a", "id as b")
    cells = crosstab_cells(many, "a", "b")
    assert cells.count() == 24_000
    assert cells.filter("n = 1").count() == 12_000
    assert crosstab_cells(many.limit(0), "a", "b").count() == 0


def test_streams_read_a_folder_of_parts(spark, small, scratch):
    card_accounts(spark, small).repartition(3).write.parquet(f"{scratch}/card_accounts.parquet")
    whole, parts = (Counter(jobs.run_state_profile(spark, f).collect()) for f in (small, scratch))
    assert whole == parts


def test_streams_read_a_single_award_file(spark, small, scratch):
    award_winners(spark, small).repartition(2).write.parquet(f"{scratch}/award_winners.parquet")
    whole, parts = (Counter(jobs.run_daily_unit_counts(spark, f).collect()) for f in (small, scratch))
    assert whole == parts and whole


def test_partition_profile_equals_a_real_layout(spark, small):
    from pyspark.sql import functions as F

    df = card_accounts(spark, small)
    laid_out = cluster_by_key(df, "state", 7).groupBy(F.spark_partition_id()).count()
    got = partition_profile(df, "state", 7)
    assert {(r.partition_id, r.rows) for r in got.collect()} == {tuple(r) for r in laid_out.collect()}


def test_carriage_return_in_the_first_record_reads_back(spark, scratch):
    df = spark.createDataFrame([("a\rb", "c"), ("d", "e\nf")], "x string, y string").coalesce(1)
    write_csv(df, f"{scratch}/out", header=False)
    assert Counter(read_csv(spark, f"{scratch}/out", df.schema, header=False).collect()) == Counter(df.collect())


def test_schema_report_shows_an_extra_column(spark, small, scratch):
    housing_blocks(spark, small).selectExpr("*", "1 as extra").write.parquet(f"{scratch}/housing_blocks.parquet")
    assert housing.schema(spark, scratch).filter("column_name = 'extra' and width = 10").count() == 1


def test_quality_reports_of_empty_tables_count_no_rows(spark, small, scratch):
    card_accounts(spark, small).limit(0).write.parquet(f"{scratch}/card_accounts.parquet")
    award_winners(spark, small).limit(0).write.parquet(f"{scratch}/award_winners.parquet")
    assert {r.rows_raw for r in fraud.quality_report(spark, scratch).collect()} == {0}
    assert awards.quality_report(spark, scratch).first().rows_raw == 0


@pytest.mark.parametrize(
    "job",
    [fraud.dedup, fraud.describe_measures, fraud.null_fractions, fraud.per_column_aggregates, fraud.risk_scoring, fraud.state_scorecard],
)
def test_tasks_that_drop_repeated_rows_read_small_splits(spark, small, job):
    spark.conf.set(SPLITS, "128MB")
    job(spark, small)
    assert spark.conf.get(SPLITS) == str(SPLIT_BYTES)
    spark.conf.set(SPLITS, "1m")
    job(spark, small)
    assert spark.conf.get(SPLITS) == "1m"
    spark.conf.unset(SPLITS)


@pytest.mark.parametrize(
    "job", [fraud.describe_measures, fraud.null_fractions, fraud.per_column_aggregates, fraud.risk_scoring, fraud.state_scorecard]
)
def test_rows_without_repeats_are_dealt_to_more_tasks_in_a_larger_table(spark, small, scratch, job):
    card_accounts(spark, small).repartition(20).write.parquet(f"{scratch}/card_accounts.parquet")
    spark.conf.set(SPLITS, "1m")  # every file is a split
    plan = job(spark, scratch)._jdf.queryExecution().executedPlan().toString()
    assert set(re.findall(r"hashpartitioning\(.*custID.*, (\d+)\)", plan)) == {"20"}
    spark.conf.unset(SPLITS)
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.initialPartitionNum")


@pytest.mark.parametrize("job", [fraud.state_scorecard, awards.similar_persons])
def test_narrow_rows_are_merged_into_small_tasks_only(spark, small, job):
    merged = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    for before, after in (("64MB", str(SPLIT_BYTES)), ("1m", "1m")):
        spark.conf.set(merged, before)
        job(spark, small)
        assert spark.conf.get(merged) == after
    spark.conf.unset(merged)
