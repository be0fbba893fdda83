"""Profiles, key audits, crosstabs and bands on small tables built here."""

import math

import pytest
from hypothesis import HealthCheck, Phase, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tidemark.functions.numeric import bands, safe_ratio, threshold_flag
from tidemark.operators.frequency import crosstab, crosstab_cells, top_values, value_counts
from tidemark.operators.keys import drop_exact_duplicates, key_audit, repeated_keys
from tidemark.operators.profile import (
    aggregate_by_spec,
    column_quality,
    describe,
    moment_panel,
    nan_counts,
    null_counts,
    null_counts_by_column,
    null_fractions,
    schema_report,
    summary_table,
)

from .compare import multiset

ACCOUNTS_SCHEMA = "custID bigint, gender int, state int, balance int, fraudRisk int"
ACCOUNTS = [
    (1, 1, 5, 0, 0),
    (2, 1, 5, 3000, 0),
    (3, 2, 5, 9000, 1),
    (4, 2, 40, 5000, 0),
    (5, 2, 40, None, 1),
    (5, 2, 40, None, 1),
    (6, None, 35, 4115, 0),
]


@pytest.fixture()
def accounts(spark):
    return spark.createDataFrame(ACCOUNTS, ACCOUNTS_SCHEMA)


def test_key_audit_and_dedup(accounts):
    audit = key_audit(accounts, "custID").first()
    assert (audit.rows, audit.present_ids, audit.null_ids) == (7, 7, 0)
    assert (audit.distinct_ids, audit.distinct_id_values, audit.surplus, audit.distinct_rows) == (6, 6, 1, 6)
    assert drop_exact_duplicates(accounts).count() == 6
    rep = repeated_keys(accounts, "custID").collect()
    assert [(r.custID, r.rows, r.versions) for r in rep] == [(5, 2, 1)]


def test_mean_distinct_and_grouped_means(accounts):
    row = accounts.agg(F.avg("balance").alias("m"), F.count_distinct("gender").alias("g")).first()
    assert row.m == pytest.approx(4223) and row.g == 2
    means = {r.state: r.m for r in accounts.groupBy("state").agg(F.avg("balance").alias("m")).collect()}
    assert means == {5: 4000, 35: 4115, 40: 5000}


def test_crosstab_shapes(accounts):
    wide = crosstab(accounts, "gender", "fraudRisk", [0, 1]).collect()
    assert [tuple(r) for r in wide] == [("1", 2, 0), ("2", 1, 3), ("null", 1, 0)]
    discovered = crosstab(accounts, "gender", "fraudRisk", ["0", "1"])
    assert discovered.columns == ["gender_fraudRisk", "0", "1"]
    cells = {(r.gender, r.fraudRisk): r.n for r in crosstab_cells(accounts, "gender", "fraudRisk").collect()}
    assert cells == {("1", "0"): 2, ("1", "1"): 0, ("2", "0"): 1, ("2", "1"): 3,
                     ("null", "0"): 1, ("null", "1"): 0}


def test_moments(spark):
    df = spark.createDataFrame([(i, v) for i, v in enumerate([1, 2, 3, 4, 10])], "k int, x int")
    p = moment_panel(df, "x", "k").first()
    assert p.var_samp == pytest.approx(12.5) and p.var_pop == pytest.approx(10)
    assert p.skewness == pytest.approx(1.13842, abs=1e-5)
    assert p.kurtosis == pytest.approx(-0.212, abs=1e-3)
    assert (p.rows, p.n, p.total, p.first_value) == (5, 5, 20, 1)


def test_degenerate_moments(spark):
    one = spark.createDataFrame([(1, 7)], "k int, x int")
    p = moment_panel(one, "x", "k").first()
    assert p.skewness is None and p.kurtosis is None and p.var_samp is None
    flat = spark.createDataFrame([(i, 3) for i in range(4)], "k int, x int")
    p = moment_panel(flat, "x", "k").first()
    assert p.skewness is None and p.kurtosis is None


def test_first_value_ignores_order_and_nulls(spark):
    df = spark.createDataFrame([(2, 1), (1, None), (1, 9), (1, 4)], "k int, x int")
    assert moment_panel(df, "x", "k").first().first_value == 4
    df = spark.createDataFrame([(2, 1), (1, None)], "k int, x int")
    assert moment_panel(df, "x", "k").first().first_value is None


def test_bands_and_flags(spark):
    df = spark.createDataFrame([(None,), (3.0,), (3.01,), (5.0,), (5.01,)], "v double")
    got = [r.b for r in df.select(bands(F.col("v")).alias("b")).collect()]
    assert got == [1, 1, 2, 2, 3]
    flags = [r.f for r in df.select(threshold_flag(F.col("v"), 3).alias("f")).collect()]
    assert flags == [0, 0, 1, 1, 1]
    with pytest.raises(ValueError):
        bands(F.col("v"), (5, 3))


def test_safe_ratio(spark):
    df = spark.createDataFrame([(1.0, 0.0), (1.0, None), (float("nan"), 2.0), (1.0, float("nan")), (3.0, 2.0)],
                               "a double, b double")
    got = [r.r for r in df.select(safe_ratio(F.col("a"), F.col("b")).alias("r")).collect()]
    assert got[0] is None and got[1] is None and math.isnan(got[2]) and math.isnan(got[3])
    assert got[4] == 1.5


def test_empty_table(spark):
    empty = spark.createDataFrame([], "a int, b string")
    assert tuple(null_counts(empty).first()) == (0, 0)
    assert tuple(null_fractions(empty).first()) == (None, None)
    d = describe(empty, ["a"]).first()
    assert d["count"] == 0 and d.mean is None and d.stddev is None


def test_describe_with_nan(spark):
    df = spark.createDataFrame([(1.0,), (float("nan"),), (None,), (-2.0,)], "x double")
    d = describe(df).first()
    assert d["count"] == 3 and math.isnan(d.mean) and math.isnan(d.max) and d.min == -2.0
    assert tuple(nan_counts(df).first()) == (1,)
    assert tuple(null_counts(df).first()) == (1,)
    wide = {r.summary: r.x for r in summary_table(df).collect()}
    assert wide["count"] == 3.0 and wide["min"] == -2.0


def test_schema_report(spark, accounts):
    rows = schema_report(accounts).collect()
    assert [(r.position, r.column_name, r.data_type, r.width) for r in rows][:2] == [
        (0, "custID", "bigint", 5), (1, "gender", "int", 5)
    ]


def test_aggregate_by_spec(accounts):
    row = aggregate_by_spec(accounts, {"balance": ["mean", "max"], "state": "min"}).first()
    assert row.asDict() == pytest.approx({"mean_balance": 4223.0, "max_balance": 9000, "min_state": 5})
    with pytest.raises(ValueError):
        aggregate_by_spec(accounts, {"balance": "median_of_means"})


def test_column_quality(accounts):
    rows = {r.column_name: r for r in column_quality(accounts, key="custID").collect()}
    assert rows["custID"].rows_raw == 7 and rows["custID"].rows == 6
    assert rows["custID"].key_surplus == 0 and rows["balance"].key_surplus is None
    assert rows["balance"].present == 5 and rows["balance"].null_fraction == pytest.approx(1 / 6)
    assert rows["gender"].distinct_values == 2


def test_top_values_ties_and_nulls(spark):
    df = spark.createDataFrame([(v,) for v in ["b", "a", None, "b", "a", None, "c"]], "v string")
    rows = top_values(df, "v", 2).collect()
    assert [(r.rank, r.v, r["count"]) for r in rows] == [(1, None, 2), (2, "a", 2)]
    order = [(r.v, r["count"]) for r in value_counts(df, "v").collect()]
    assert order == [(None, 2), ("a", 2), ("b", 2), ("c", 1)]


rows_strategy = st.lists(
    st.tuples(st.integers(0, 4) | st.none(), st.sampled_from(["x", "y", "z"]) | st.none()),
    min_size=0, max_size=30,
)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=rows_strategy)
def test_properties(spark, rows):
    df = spark.createDataFrame(rows, "a int, b string")
    once = drop_exact_duplicates(df)
    assert sorted(map(tuple, once.collect()), key=repr) == sorted(set(rows), key=repr)
    assert drop_exact_duplicates(once).count() == once.count()
    if rows:
        cells = crosstab_cells(df, "a", "b").collect()
        assert sum(r.n for r in cells) == len(rows)
    nulls = {r.column_name: r.nulls for r in null_counts_by_column(df).collect()}
    present = df.agg(F.count("a").alias("a"), F.count("b").alias("b")).first()
    assert nulls["a"] + present.a == len(rows) and nulls["b"] + present.b == len(rows)
    spread = df.repartition(3)
    assert sorted(map(tuple, key_audit(spread, "a").collect())) == sorted(map(tuple, key_audit(df, "a").collect()))


layout_rows = st.lists(
    st.tuples(
        st.integers(0, 3) | st.none(),
        st.sampled_from(["p", "q", " q", "null"]) | st.none(),
        st.floats(min_value=-1e6, max_value=1e6) | st.just(float("nan")) | st.none(),
    ),
    min_size=1,
    max_size=40,
)


@settings(max_examples=8, deadline=None, phases=[Phase.explicit, Phase.reuse, Phase.generate],
          suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=layout_rows)
def test_results_do_not_depend_on_layout(spark, rows):
    df = spark.createDataFrame(rows, "k int, c string, x double")
    scattered = df.repartition(5).orderBy(F.rand(3))

    def near(v):
        # Partial sums merge in a different order per layout, so floats agree
        # only to rounding: compare them to six decimals.
        return round(v, 6) + 0.0 if isinstance(v, float) and math.isfinite(v) else v

    def bag(frame):
        return multiset(tuple(near(x) for x in r) for r in frame.collect())

    for build in (
        lambda d: value_counts(d, "c"),
        lambda d: crosstab_cells(d, "k", "c"),
        lambda d: crosstab(d, "c", "k", [0, 1, 2, 3]),
        lambda d: repeated_keys(d, "k"),
        lambda d: column_quality(d, key="k"),
        lambda d: describe(d),
    ):
        assert bag(build(df)) == bag(build(scattered))
