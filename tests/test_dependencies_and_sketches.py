"""Identifying columns, columns that settle others, and mergeable distinct counts, on small made-up tables."""

import itertools
import random
from collections import defaultdict

import pytest

from tidemark.operators import dependencies
from tidemark.operators.sketches import distinct_sketches, distinct_with_subtotals
from tidemark.plans import fraud

from .compare import assert_same


def smallest_keys(rows, most):
    """Smallest identifying sets of column numbers, by trying every set."""
    rows, found = set(rows), []
    for width in range(1, most + 1):
        for own in itertools.combinations(range(len(next(iter(rows), ()))), width):
            if not any(set(key) <= set(own) for key in found) and len({tuple(r[i] for i in own) for r in rows}) == len(rows):
                found.append(own)
    return found


@pytest.mark.parametrize("sample_rows", [1_000_000, 40])
@pytest.mark.parametrize("seed", [1, 2])
def test_identifying_columns_equal_a_trial_of_all_sets(spark, monkeypatch, sample_rows, seed):
    monkeypatch.setattr(dependencies, "SETS_AT_ONCE", 7)
    rng = random.Random(seed)
    rows = [tuple(rng.choice([None, *range(size)]) for size in (2, 9, 30, 60, 90)) for _ in range(120)]
    rows += rows[:20]
    names = ["a", "b.c", "d", "e", "f"]
    df = spark.createDataFrame(rows, "a int, `b.c` int, d int, e int, f int")
    got = {(r.columns, r.n_columns) for r in dependencies.identifying_columns(df, 4, sample_rows).collect()}
    want = {(",".join(names[i] for i in own), len(own)) for own in smallest_keys(rows, 4)}
    assert got == want and want


def test_identifying_columns_need_only_some_groups_compared(spark, monkeypatch):
    monkeypatch.setattr(dependencies, "GROUPS", 1)
    rows = [(k % 7, k % 11, k // 20, k % 2) for k in range(140)]
    got = dependencies.identifying_columns(spark.createDataFrame(rows, "a int, b int, c int, d int")).collect()
    assert {r.columns for r in got} == {",".join("abcd"[i] for i in own) for own in smallest_keys(rows, 3)}


def test_a_single_key_and_tables_without_one(spark):
    df = spark.createDataFrame([(1, 5), (2, 5), (2, 5), (None, 5)], "id int, same int")
    assert [tuple(r) for r in dependencies.identifying_columns(df).collect()] == [("id", 1)]
    crossed = spark.createDataFrame(list(itertools.product([0, 1], repeat=4)), "a int, b int, c int, d int")
    assert dependencies.identifying_columns(crossed).count() == 0
    assert [r.columns for r in dependencies.identifying_columns(crossed, 4).collect()] == ["a,b,c,d"]


def test_dependencies_equal_a_plain_count(spark):
    rng = random.Random(5)
    towns = {k: k % 4 for k in range(12)}
    rows = [(k, towns[k] if rng.random() > 0.05 else None, rng.choice("xyz")) for k in rng.choices([*towns], k=150)]
    rows += [(None, 9, "x"), (None, 9, "y"), (3, 77, "x")]
    names = ["town", "state", "mark"]
    want = {}
    for a, b in itertools.permutations(range(3), 2):
        met = defaultdict(list)
        for row in set(rows):
            if row[a] is not None and row[b] is not None:
                met[row[a]].append(row[b])
        repeated = [set(values) for values in met.values() if len(values) > 1]
        want[names[a], names[b]] = (len(repeated), sum(len(values) > 1 for values in repeated))
    got = {
        (r.determinant, r.dependent): (r.repeated_values, r.exceptions)
        for r in dependencies.column_dependencies(spark.createDataFrame(rows, "town int, state int, mark string")).collect()
    }
    assert got == want and want["town", "state"][1] == 1


def test_dependencies_are_the_same_over_more_tasks(spark, monkeypatch):
    df = spark.range(400).selectExpr("id % 40 as a", "id % 20 as b", "id as c").coalesce(1)
    want = {tuple(r) for r in dependencies.column_dependencies(df).collect()}
    monkeypatch.setattr(dependencies, "ROWS_AT_ONCE", 10)
    assert {tuple(r) for r in dependencies.column_dependencies(df).collect()} == want and want


def test_dependencies_say_nothing_without_repeated_values(spark):
    df = spark.createDataFrame([(1, 2), (1, 2), (3, 4)], "a int, b int")
    assert dependencies.column_dependencies(df).count() == 0
    assert dependencies.column_dependencies(df.limit(0)).count() == 0


def test_sketches_of_two_deliveries_give_the_counts_of_all_rows(spark):
    rng = random.Random(4)
    rows = [(rng.choice([1, 2, None]), rng.randrange(2), rng.choice([None, *range(300)])) for _ in range(2000)]
    parts = [spark.createDataFrame(own, "g int, flag int, k int") for own in (rows[:700], rows[700:])]
    sketches = parts[0].transform(distinct_sketches, ["g", "flag"], "k").unionByName(distinct_sketches(parts[1], ["g", "flag"], "k"))
    want = set()
    for kept in ((), (0,), (1,), (0, 1)):
        groups = defaultdict(list)
        for row in rows:
            groups[tuple(row[i] if i in kept else None for i in (0, 1))].append(row[2])
        named = ",".join(["g", "flag"][i] for i in kept)
        want |= {(*own, named, len(ks), len(set(ks) - {None})) for own, ks in groups.items()}
    assert {tuple(r) for r in distinct_with_subtotals(sketches, ["g", "flag"]).collect()} == want


def test_large_counts_are_close(spark):
    sketches = distinct_sketches(spark.range(200_000).selectExpr("id % 5 as g", "id div 2 as k"), ["g"], "k")
    total = distinct_with_subtotals(sketches, ["g"]).filter("grouped_by = ''").first()
    assert total.rows == 200_000 and abs(total.distinct_values - 100_000) < 4_000


def test_account_counts_are_exact_on_small_tables(spark, small):
    assert_same(fraud.distinct_accounts(spark, small), small, fraud.DISTINCT_ACCOUNTS_SQL)


def test_a_later_delivery_is_added_to_the_stored_sketches(spark, small, scratch):
    place = f"{scratch}/sketches"
    once = fraud.account_sketches(spark, small, "sketches_of_deliveries", place).count()
    twice = fraud.account_sketches(spark, small, "sketches_of_deliveries", place, mode="append")
    total = distinct_with_subtotals(twice, fraud.SKETCHED).filter("grouped_by = ''").first()
    accounts = fraud.card_accounts(spark, small)
    assert twice.count() == 2 * once and total.rows == 2 * accounts.count()
    assert total.distinct_values == accounts.select("custID").distinct().count()
