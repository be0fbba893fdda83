"""Summaries whose expected rows are worked out by hand, on small made-up tables."""

import datetime

import pytest

from tidemark.operators.profile import correlations
from tidemark.plans import awards, delivery, fraud, housing
from tidemark.sources.files import write_csv
from tidemark.sources.schemas import AWARD_WINNERS, CARD_ACCOUNTS, HOUSING_BLOCKS
from tidemark.sources.tables import housing_blocks


def save(spark, folder, name, schema, rows):
    """Write rows given as dictionaries; columns left out are null."""
    values = [tuple(row.get(f.name) for f in schema) for row in rows]
    df = spark.createDataFrame(values, schema)
    df.write.parquet(f"{folder}/{name}.parquet")
    return df


@pytest.fixture()
def winners(spark, scratch):
    def row(unit, day, judgments, born, race, year, **more):
        at = day and datetime.datetime(2024, 1, day)
        return {"unit_id": unit, "last_judgment_at": at, "trusted_judgments": judgments, "date_of_birth": born,
                "race_ethnicity": race, "year_of_award": year} | more

    save(spark, scratch, "award_winners", AWARD_WINNERS, [
        row(1, 3, 3, "1-Jan-1930", "White", 1960),
        row(1, 9, 3, "1-Jan-1940", "white ", 1961),
        row(1, None, 99, "1-Jan-1900", "Black", 1961),
        row(2, 5, 3, "5-Mar-47", "White", 1969, person="b"),
        row(2, 5, 4, "5-Mar-57", "White", 1969, person="z"),
        row(2, 5, 4, "5-Mar-57", "White", 1969, person="c"),
        row(3, None, None, "unknown", None, 1970),
        row(3, None, None, "unknown", None, 1970),
    ])
    return scratch


def test_current_row_of_each_unit(spark, winners):
    got = {r.unit_id: (r.date_of_birth, r.person) for r in awards.current_units(spark, winners).collect()}
    assert got == {1: ("1-Jan-1940", None), 2: ("5-Mar-57", "c"), 3: ("unknown", None)}


def test_trend_counts_each_unit_once(spark, winners):
    got = {tuple(r) for r in awards.trend_by_decade(spark, winners).collect()}
    assert got == {(1960, "white", 2, 1.0, 16.5), (1970, None, 1, 1.0, None)}


def test_age_by_race(spark, winners):
    got = {r.race: (r.n, r.n_dated, r.mean_age, r.min_age, r.max_age) for r in awards.age_by_race(spark, winners).collect()}
    assert got == {"White": (4, 4, 19.0, 12, 30), "white ": (1, 1, 21.0, 21, 21), "Black": (1, 1, 61.0, 61, 61),
                   None: (2, 0, None, None, None)}


def test_birth_year_range(spark, winners):
    assert tuple(awards.birth_year_range(spark, winners).first()) == (8, 2, 1900, 1957)


def test_column_summary_has_text_extremes(spark, winners):
    got = {r.column_name: r for r in awards.column_summary(spark, winners).collect()}
    assert len(got) == 25
    assert tuple(got["person"])[1:] == (3, None, None, None, None, "b", "z")
    assert (got["unit_id"]["count"], got["unit_id"].min, got["unit_id"].max, got["unit_id"].min_text) == (8, 1.0, 3.0, None)


def test_fraud_rate_by_decile(spark, scratch):
    balances = [None, 0, 0, 0, 0, 0, 10, 20, 30, 70_000, 140_000]
    rows = [{"custID": k, "balance": b, "fraudRisk": int(k in (0, 10))} for k, b in enumerate(balances)]
    save(spark, scratch, "card_accounts", CARD_ACCOUNTS, [*rows, rows[3]])
    got = {r.decile: r for r in fraud.rate_by_decile(spark, scratch, ["balance"]).collect()}
    assert {k: (r.low, r.high, r.accounts, r.frauds) for k, r in got.items()} == {
        0: (None, None, 1, 1), 1: (0, 0, 5, 0), 6: (10, 10, 1, 0), 7: (20, 20, 1, 0), 8: (30, 30, 1, 0),
        9: (70_000, 70_000, 1, 0), 10: (140_000, 140_000, 1, 1),
    }
    assert got[10].lift == pytest.approx(5.5)


def test_house_values_by_band_and_age(spark, scratch):
    rows = [(52.0, 6.0, 10.0), (50.0, float("nan"), float("nan")), (9.0, 4.0, 0.0), (None, None, 7.0), (float("nan"), 1.0, 9.0)]
    save(spark, scratch, "housing_blocks", HOUSING_BLOCKS,
         [{"housing_median_age": a, "median_income": i, "median_house_value": v} for a, i, v in rows])
    got = {tuple(r) for r in housing.value_by_band_and_age(spark, scratch).collect()}
    assert got == {(3, 50, 2, 10.0), (2, 0, 1, None), (1, None, 2, 8.0)}


def test_correlation_leaves_out_rows_by_pair(spark):
    inf = float("inf")
    rows = [(1.0, 2.0, 0.1), (2.0, 4.0, 0.1), (3.0, 6.0, 0.1), (4.0, inf, 0.1), (None, 1.0, 5.0), (float("nan"), 1.0, 0.1)]
    got = {r[:2]: r[2:] for r in map(tuple, correlations(spark.createDataFrame(rows, "a double, b double, c double")).collect())}
    assert got["a", "b"] == (3, pytest.approx(1.0)) and got["a", "c"] == (4, None) and got["b", "c"][0] == 5


def test_value_estimates(spark, medium, scratch):
    rows = housing.value_estimates(spark, medium).collect()
    assert len(rows) == housing_blocks(spark, medium).filter("population % 5 = 0").count()
    known = [(r.median_house_value, r.estimate) for r in rows if r.median_house_value and r.median_house_value > 0]
    mean = sum(v for v, _ in known) / len(known)
    assert sum((v - e) ** 2 for v, e in known) < 0.4 * sum((v - mean) ** 2 for v, _ in known)
    save(spark, scratch, "housing_blocks", HOUSING_BLOCKS, [{"population": 5.0}, {"population": 6.0}])
    assert [r.estimate for r in housing.value_estimates(spark, scratch).collect()] == [0.0]


def test_types_of_delivered_files(spark, scratch):
    values = {
        "whole": ["1", " -2 ", "+3", None], "big": ["1", "3000000000", "2", "2"], "number": ["1", "2.", "-.5e3", "NaN"],
        "flag": ["true", "false", None, "true"], "day": ["2024-02-29", "2024-01-01", None, None],
        "time": ["2024-02-29T10:00:00", "2024-01-01 10:00", None, None], "mixed": ["7-Jun-1931", "?", "", "?"],
        "wrong_day": ["2023-02-29", "2024-01-01", "5", "x"], "nothing": [None] * 4,
    }
    df = spark.createDataFrame(list(zip(*values.values(), strict=True)), ", ".join(f"{c} string" for c in values))
    write_csv(df, f"{scratch}/t")
    got = {r.column_name: tuple(r)[3:] for r in delivery.csv_types(spark, scratch, {"t": df.schema}).collect()}
    assert got == {
        "whole": ("int", 3, 0, 3, None), "big": ("bigint", 4, 0, 4, None), "number": ("double", 4, 0, 4, None),
        "flag": ("boolean", 3, 3, 3, "true"), "day": ("date", 2, 2, 0, None), "time": ("timestamp_ntz", 2, 2, 0, None),
        "mixed": ("string", 4, 4, 3, "?"), "wrong_day": ("string", 4, 3, 3, "2023-02-29"), "nothing": ("string", 0, 0, 0, None),
    }


@pytest.fixture()
def accounts(spark, scratch):
    rows = [
        (1, 1, 5, 100, 0), (1, 1, 5, 100, 0), (1, 1, 5, 300, 1), (2, 2, 5, None, 0),
        (3, 2, 34, 9000, 1), (4, None, 36, 50, 0), (5, 2, 36, 4180, 0),
    ]
    names = ("custID", "gender", "state", "balance", "fraudRisk")
    save(spark, scratch, "card_accounts", CARD_ACCOUNTS, [dict(zip(names, row, strict=True)) for row in rows])
    return scratch


def test_state_scorecard_with_missing_values(spark, scratch):
    rows = [(None, 1, 10, 1), (None, 1, 10, 1), (None, None, None, 0), (7, None, None, None), (7, None, 3, 0), (0, 1, 2, 0)]
    names = ("state", "custID", "balance", "fraudRisk")
    save(spark, scratch, "card_accounts", CARD_ACCOUNTS, [dict(zip(names, row, strict=True)) for row in rows])
    got = {tuple(r) for r in fraud.state_scorecard(spark, scratch).collect()}
    assert got == {(None, 3, 1, 10, 10, 10.0, 2 / 3, 2), (7, 2, 0, 3, 3, 3.0, 0.0, 0), (0, 1, 1, 2, 2, 2.0, 0.0, 0)}


def test_account_segments(spark, accounts):
    def got(job):
        return {tuple(r) for r in job(spark, accounts).collect()}

    assert got(fraud.state_scorecard) == {
        (5, 4, 2, 100, 300, 500 / 3, 0.25, 1), (34, 1, 1, 9000, 9000, 9000.0, 1.0, 1), (36, 2, 2, 50, 4180, 2115.0, 0.0, 0),
    }
    assert got(fraud.high_balance_states) == {(34, 9000.0)}
    assert got(fraud.min_balance_upper_states) == {(36, 50)}
    assert got(fraud.gender_risk_crosstab) == {("1", 2, 1), ("2", 2, 1), ("null", 1, 0)}
    assert got(fraud.gender_risk_crosstab_subset) == {("2", 1, 1)}
    assert got(fraud.gender_counts) == {(1, 2), (2, 3), (None, 1)}
    assert got(fraud.first_account_per_state) == {(5, 1, 100), (34, 3, 9000), (36, 4, 50)}
    assert got(fraud.key_audit) == {(7, 7, 0, 5, 5, 2, 6)}
    assert got(fraud.risk_frequency_sql) == {(0, 5), (1, 2)}


def test_account_quality(spark, accounts):
    got = {r.column_name: r for r in fraud.quality_report(spark, accounts).collect()}
    assert len(got) == 9
    assert tuple(got["custID"])[1:6] == (7, 6, 6, 0.0, 5) and got["custID"].key_surplus == 1
    assert tuple(got["balance"])[1:4] == (7, 6, 5) and got["balance"].null_fraction == pytest.approx(1 / 6)
    assert (got["balance"]["mean"], got["balance"].min, got["balance"].max) == (2726.0, 50.0, 9000.0)
    assert got["balance"].key_surplus is None and got["creditLine"].present == 0


def test_block_filters(spark, scratch):
    names = ("population", "households", "median_income", "total_rooms", "longitude")
    rows = [(227.0, 199.0, 2.0, 10.0, -120.0), (228.0, 200.0, 24.0, 30.0, -120.0), (1.0, 5.0, 24.1, None, -121.0),
            (2.0, 900.0, None, 20.0, -121.0)]
    save(spark, scratch, "housing_blocks", HOUSING_BLOCKS, [dict(zip(names, row, strict=True)) for row in rows])

    def populations(job):
        return [r.population for r in job(spark, scratch).collect()]

    assert sorted(populations(housing.small_households)) == [1.0, 227.0]
    assert populations(housing.population_match) == [227.0]
    assert sorted(populations(housing.income_between)) == [227.0, 228.0]
    assert populations(housing.top_rooms) == [228.0, 2.0, 227.0, 1.0]
    assert {tuple(r) for r in housing.blocks_per_longitude(spark, scratch).collect()} == {(-120.0, 2), (-121.0, 2)}
    assert {tuple(r) for r in housing.income_per_longitude(spark, scratch).collect()} == {(-120.0, 13.0), (-121.0, 24.1)}
