"""Partition layout laws, the self-join's row multiplication and risk scoring."""

from collections import Counter

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from tidemark.operators.layout import repeat_rows
from tidemark.plans import awards, fraud
from tidemark.sources.tables import award_winners, card_accounts


def test_partition_profile_laws(spark, odd):
    accounts = card_accounts(spark, odd)
    profile = fraud.partition_profile(spark, odd, num_partitions=13).collect()
    assert sum(r.rows for r in profile) == accounts.count()
    assert sum(r.states for r in profile) == accounts.select("state").distinct().count()
    assert all(0 <= r.partition_id < 13 for r in profile)
    biggest_state = accounts.groupBy("state").count().orderBy(F.desc("count")).first()
    assert max(r.rows for r in profile) >= biggest_state["count"]


def test_repeat_rows(spark):
    df = spark.createDataFrame([("a", 0), ("b", 1), ("c", 5), ("d", 10)], "k string, n int")
    got = Counter(r.k for r in repeat_rows(df, "n", chunk=3).collect())
    assert got == {"b": 1, "c": 5, "d": 10}


def test_self_join_multiplies_rows(spark, odd):
    rows = award_winners(spark, odd).collect()
    by_id = Counter(r.unit_id for r in rows if r.unit_id is not None)
    buddhist = Counter(r.unit_id for r in rows if r.unit_id is not None and r.religion == "Buddhist")
    expected = sum(by_id[i] * s for i, s in buddhist.items())
    got = awards.religion_self_join(spark, odd).collect()
    assert len(got) == expected
    assert all(r.religion == "Buddhist" for r in got)


def test_risk_scoring_split_and_quality(spark, medium):
    scored = fraud.risk_scoring(spark, medium)
    rows = scored.select("custID", "fraudRisk", "score").collect()
    assert all(0.0 <= r.score <= 1.0 for r in rows)
    test_ids = {r.custID for r in rows}
    train_ids = {r.custID for r in fraud.deduplicated(spark, medium).collect()} - test_ids
    assert not test_ids & train_ids
    held_out = fraud.deduplicated(spark, medium).filter(F.col("custID").isin(list(test_ids)))
    assert len(rows) == held_out.count()
    positives = sum(r.fraudRisk for r in rows)
    if positives >= 300:
        auc = BinaryClassificationEvaluator(rawPredictionCol="score", labelCol="label").evaluate(
            scored.withColumn("label", F.col("fraudRisk").cast("double"))
        )
        assert auc >= 0.75


def test_approximate_counts_within_bounds(spark, medium):
    approx = {r.state: r for r in fraud.approx_distinct_customers(spark, medium).collect()}
    exact = card_accounts(spark, medium).groupBy("state").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("custID").alias("d")
    ).collect()
    for r in exact:
        a = approx[r.state]
        assert a.rows == r.rows
        assert abs(a.approx_customers - r.d) <= (5 if r.d < 100 else 0.15 * r.d)
    units = {r.award: r for r in awards.approx_distinct_units(spark, medium).collect()}
    exact = award_winners(spark, medium).groupBy("award").agg(
        F.count_distinct("unit_id").alias("u"), F.count_distinct("person").alias("p")
    ).collect()
    for r in exact:
        a = units[r.award]
        assert abs(a.approx_units - r.u) <= (5 if r.u < 100 else 0.15 * r.u)
        assert abs(a.approx_persons - r.p) <= (5 if r.p < 100 else 0.15 * r.p)


def test_unit_ages_keep_rows_and_agree_per_unit(spark, odd):
    rows = awards.unit_ages(spark, odd).collect()
    assert len(rows) == award_winners(spark, odd).count()
    per_unit = {}
    for r in rows:
        if r.unit_id is not None:
            per_unit.setdefault(r.unit_id, set()).add(r.unit_BYR)
    assert all(len(v) == 1 for v in per_unit.values())
    assert all(r.unit_age == (None if r.unit_BYR is None or r.year_of_award is None
                              else r.year_of_award - r.unit_BYR) for r in rows)


def test_gold_agreement_counts(spark, odd):
    rows = {r.field: r for r in awards.gold_agreement(spark, odd).collect()}
    table = award_winners(spark, odd)
    for field, r in rows.items():
        assert r.golden_rows == table.filter(F.col(f"{field}_gold").isNotNull()).count()
        assert 0 <= r.agreeing <= r.golden_rows
