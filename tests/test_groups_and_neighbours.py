"""Conflicts, subtotals, ranges, segments, neighbours, periods and similar names, on small made-up tables."""

import datetime
import itertools
import random
from collections import Counter

import pytest

from tidemark.operators.frequency import rates_with_subtotals
from tidemark.operators.keys import conflicting_values
from tidemark.operators.nearby import sums_nearby
from tidemark.operators.ranges import usual_ranges
from tidemark.operators.segments import with_segment
from tidemark.operators.similar_texts import similar_values
from tidemark.operators.validity import periods
from tidemark.plans import awards
from tidemark.sources.schemas import AWARD_WINNERS

from .test_summaries_by_hand import save


def test_conflicts_count_versions_and_values(spark):
    rows = [(1, 5, 7), (1, 5, 7), (2, 5, 7), (2, 6, 7), (2, 6, None), (2, 6, None), (3, None, None), (3, None, None), (4, 1, 1)]
    got = {tuple(r) for r in conflicting_values(spark.createDataFrame(rows, "k long, a int, b int"), "k").collect()}
    assert got == {(2, "a", 2, 5, 6, False, 3), (2, "b", 1, 7, 7, True, 3)}


def test_subtotals_tell_missing_values_from_totals(spark):
    df = spark.createDataFrame([(1, None, 1), (1, 2, 0), (2, None, 1)], "a int, b int, hit int")
    got = {tuple(r) for r in rates_with_subtotals(df, ["a", "b"], "hit").select("grouped_by", "a", "b", "rows", "hits", "rate").collect()}
    assert got == {
        ("a,b", 1, None, 1, 1, 1.0), ("a,b", 1, 2, 1, 0, 0.0), ("a,b", 2, None, 1, 1, 1.0),
        ("a", 1, None, 2, 1, 0.5), ("a", 2, None, 1, 1, 1.0),
        ("b", None, None, 2, 2, 1.0), ("b", None, 2, 1, 0, 0.0),
        ("", None, None, 3, 2, 2 / 3),
    }


def test_ranges_over_several_blocks_of_values(spark):
    values = [0, 70_000, 140_000, 210_000, 9_000_000]
    rows = [(1, v, int(v > 10**6)) for v in values] + [(2, None, 1), (3, 4, 0)]
    got = {r.g: tuple(r)[2:] for r in usual_ranges(spark.createDataFrame(rows, "g int, v int, hit int"), "g", ["v"], "hit").collect()}
    assert got == {
        1: (5, 70_000.0, 140_000.0, 210_000.0, -140_000.0, 420_000.0, 1, 1.0, 0.0),
        2: (0, None, None, None, None, None, 0, None, None),
        3: (1, 4.0, 4.0, 4.0, 4.0, 4.0, 0, None, 0.0),
    }


def test_segments_find_separate_groups(spark):
    rng = random.Random(3)
    centres = {(0, 0): 300, (90, 0): 200, (0, 90): 100}
    rows = [(x + rng.randrange(9), y + rng.randrange(9), 5) for (x, y), n in centres.items() for _ in range(n)]
    rows += [(None, 4, 5)] * 3
    df = spark.createDataFrame(rows, "x int, y int, constant int")
    got = Counter((r.segment, (r.x or 0) > 50, r.y > 50) for r in with_segment(df, ["x", "y", "constant"], 3).collect() if r.x is not None)
    assert got == {(1, False, False): 300, (2, True, False): 200, (3, False, True): 100}
    settled = with_segment(df, ["x", "y", "constant"], 3, settling=40)  # centres from a part of the values first
    assert settled.exceptAll(with_segment(df, ["x", "y", "constant"], 3)).isEmpty()
    assert with_segment(df.limit(0), ["x", "y"], 3).count() == 0
    assert {r.segment for r in with_segment(df.filter("x is null"), ["x", "y"], 3).collect()} == {1}


def test_neighbours_over_the_date_line_and_at_the_pole(spark):
    nan = float("nan")
    rows = [(179.99, 0.0, 1.0), (-179.99, 0.0, 2.0), (0.0, 89.99, 4.0), (180.0, 89.99, 8.0), (0.0, 0.0, None), (nan, 0.0, 16.0)]
    got = {(r.x, r.y): (r.nearby_n, r.nearby_sum) for r in sums_nearby(
        spark.createDataFrame(rows, "x double, y double, v double"), "x", "y", spark_value(), 5
    ).collect()}
    assert got == {(179.99, 0.0): (2, 3.0), (-179.99, 0.0): (2, 3.0), (0.0, 89.99): (2, 12.0), (180.0, 89.99): (2, 12.0)}


def spark_value():
    from pyspark.sql import functions as F

    return F.col("v")


def test_periods_join_equal_answers(spark):
    day = [datetime.datetime(2024, 1, k) for k in range(1, 9)]
    rows = [
        (1, day[0], "a", 3), (1, day[0], "z", 4), (1, day[1], "z", 1), (1, day[1], "z", 1), (1, day[3], None, 1),
        (1, day[4], None, 1), (1, day[5], "z", 1), (2, None, "a", 1), (3, day[2], "b", 2), (3, day[2], "a", 2), (3, day[2], None, 2),
    ]
    df = spark.createDataFrame(rows, "k long, at timestamp_ntz, answer string, votes int")
    for table in (df, df.repartition(5).orderBy("answer")):
        got = {tuple(r) for r in periods(table, "k", "at", ["answer"], "votes").collect()}
        assert got == {(1, 1, day[0], day[3], "z"), (1, 2, day[3], day[5], None), (1, 3, day[5], None, "z"), (3, 1, day[2], None, "a")}


def slips(a, b):
    """0 for equal texts, 1 for one slip, else None, by trying every slip."""
    if a == b:
        return 0
    letters = set(a + b)
    changed = {a[:k] + a[k + 1 :] for k in range(len(a))}
    changed |= {a[:k] + c + a[k + d :] for k in range(len(a) + 1) for c in letters for d in (0, 1)}
    changed |= {a[:k] + a[k + 1] + a[k] + a[k + 2 :] for k in range(len(a) - 1)}
    return 1 if b in changed else None


def test_similar_names_equal_all_pairs(spark):
    rng = random.Random(8)
    names = {"".join(rng.choices("ab é", k=rng.randrange(6))) for _ in range(120)} | {"Ann  Lee", "ann lee ", "anne lee", "Ann\tLee", "nan lee", "🙂" * 2, "🙂", "x" * 500, "x" * 499 + "y"}
    rows = [(n,) for n in names for _ in range(1 + len(n) % 3)] + [(None,)]
    want = set()
    for a, b in itertools.combinations(sorted(names), 2):
        found = slips(*(" ".join(x.lower().split()) for x in (a, b)))
        if found is not None:
            want.add((a, b, found, 1 + len(a) % 3, 1 + len(b) % 3))
    got = [tuple(r) for r in similar_values(spark.createDataFrame(rows, "name string"), "name").collect()]
    assert len(got) == len(set(got)) and set(got) == want


@pytest.mark.parametrize("born", ["1-Jan-1950", "unknown"])
def test_load_with_one_kind_of_rows_only(spark, scratch, born):
    save(spark, scratch, "award_winners", AWARD_WINNERS, [{"unit_id": 1, "date_of_birth": born, "year_of_award": 1990}] * 2)
    loaded = awards.validated_load(spark, scratch)
    assert [(r.Age, r.reason) for r in loaded.collect()] == [(40, None) if born != "unknown" else (None, "no birth year")]
    assert spark.table("award_sound").count() + spark.table("award_quarantine").count() == 1
