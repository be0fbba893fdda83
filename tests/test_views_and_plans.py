"""Session views, sort order, and the shape of the physical plans."""

import re

import pytest

from tidemark.plans import awards, fraud, housing, views
from tidemark.sources.tables import housing_blocks

from .test_oracles import CASES


def test_table_listing(spark, small):
    listed = views.table_listing(spark, small, prefix="tmlist").collect()
    names = sorted(r.tableName.lower() for r in listed)
    assert names == ["tmlist_awards", "tmlist_byr", "tmlist_fraud", "tmlist_movies"]
    assert all(r.isTemporary for r in listed)
    again = views.table_listing(spark, small, prefix="tmlist").collect()
    assert len(again) == 4


def test_sorted_by_bedrooms_order(spark, odd):
    rows = housing.sorted_by_bedrooms(spark, odd).collect()
    assert len(rows) == housing_blocks(spark, odd).count()
    keys = [r.total_bedrooms for r in rows]
    nulls = sum(k is None for k in keys)
    assert all(k is None for k in keys[:nulls])
    numbers = [k for k in keys[nulls:]]
    assert numbers == sorted(numbers, key=lambda v: (v != v, v))


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


LAZY = [fn for fn, _ in CASES if fn not in {
    awards.cleaned_csv_roundtrip, awards.raw_csv_export, awards.modern_table,
    fraud.state_relayout, housing.income_band_export, fraud.state_partitioned_table,
}]


@pytest.mark.parametrize("fn", [f for f in LAZY if f.__module__.endswith(("awards", "fraud", "housing"))],
                         ids=lambda f: f.__name__)
def test_no_python_udfs_or_products(spark, small, fn):
    plan = _plan(fn(spark, small))
    for forbidden in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct",
                      "BroadcastNestedLoopJoin"):
        assert forbidden not in plan, forbidden


def test_null_profile_scans_once(spark, small):
    plan = _plan(housing.null_counts(spark, small))
    assert plan.count("Scan parquet") == 1
    plan = _plan(awards.null_counts(spark, small))
    assert plan.count("Scan parquet") == 1


def test_filters_reach_the_scan(spark, small):
    df = housing.small_households(spark, small)
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(households), LessThan(households,200.0)]" in text
    pruned = housing.rooms_shifted(spark, small)._jdf.queryExecution().executedPlan().toString()
    assert "median_income" not in pruned


def test_top_k_keeps_a_running_top_k(spark, small):
    plan = _plan(housing.top_rooms(spark, small))
    assert "TakeOrderedAndProject" in plan
    assert "Exchange rangepartitioning" not in plan


def test_value_count_of_values_is_a_scalar_subquery(spark, small):
    plan = _plan(awards.religion_frequency(spark, small))
    assert "Subquery" in plan and "Window" not in plan


def test_wide_crosstab_is_one_aggregate_shuffle(spark, small):
    plan = _plan(fraud.gender_risk_crosstab(spark, small))
    assert plan.count("Exchange hashpartitioning") == 1


def test_grouping_by_state_pre_aggregates(spark, small):
    plan = _plan(fraud.state_scorecard(spark, small))
    assert "partial_count" in plan and "partial_min" in plan
    per_account = re.findall(r"HashAggregate\(keys=\[\w*state#\w+, custID#\w+\], functions=\[(.*?)\]", plan)
    assert per_account and not any(per_account)


def test_sort_spreads_ties(spark, small):
    plan = _plan(housing.sorted_by_bedrooms(spark, small))
    assert "rangepartitioning(total_bedrooms" in plan and "_row" in plan


def test_similar_names_meet_in_one_shuffle_without_their_texts(spark, small):
    plan = _plan(awards.similar_persons(spark, small))
    assert plan.count("Exchange hashpartitioning(key") == 1
    sent = plan.split("Exchange hashpartitioning(key")[1].split("\n")[1]
    assert re.search(r"Project \[xxhash64\(form#\d+, 42\) AS id_a#\d+L, key#\d+L\]", sent)
