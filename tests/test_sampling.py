"""Samples: size bounds, subsets and the keyed hash against Python's MD5."""

import hashlib
import math
from collections import Counter

from tidemark.operators.sampling import keyed_sample
from tidemark.plans import awards, fraud
from tidemark.sources.tables import award_winners, card_accounts


def _within(k, n, p):
    return abs(k - n * p) <= 4 * math.sqrt(n * p * (1 - p)) + 1


def test_keyed_sample_matches_python_md5(spark, medium):
    rows = card_accounts(spark, medium).collect()
    threshold = round(0.001 * 4294967296)

    def kept(r):
        return r.custID is not None and int(hashlib.md5(f"1999:{r.custID}".encode()).hexdigest()[:8], 16) < threshold

    expected = Counter(tuple(r) for r in rows if kept(r))
    got = Counter(tuple(r) for r in fraud.sample_keyed(spark, medium, fraction=0.001).collect())
    assert got == expected and got


def test_keyed_sample_ignores_layout(spark, odd):
    accounts = card_accounts(spark, odd)
    a = keyed_sample(accounts, "custID", 0.05, 1999).collect()
    b = keyed_sample(accounts.repartition(5).orderBy("balance"), "custID", 0.05, 1999).collect()
    assert Counter(map(tuple, a)) == Counter(map(tuple, b))
    ids = {r.custID for r in a}
    assert all((r.custID in ids) == (r in a) for r in accounts.collect() if r.custID in ids)


def test_bernoulli_sample_bounds(spark, medium):
    n = card_accounts(spark, medium).count()
    for fraction in (0.00001, 0.01):
        sample = fraud.sample_bernoulli(spark, medium, fraction=fraction).collect()
        assert _within(len(sample), n, fraction)
        population = Counter(map(tuple, card_accounts(spark, medium).collect()))
        assert not Counter(map(tuple, sample)) - population


def test_table_sample_bounds(spark, medium):
    n = award_winners(spark, medium).count()
    sample = awards.table_sample(spark, medium, percent=5, seed=7).collect()
    assert _within(len(sample), n, 0.05)
    pairs = Counter((r.unit_id, r.birthplace) for r in award_winners(spark, medium).collect())
    assert not Counter((r.unit_id, r.birthplace) for r in sample) - pairs
    again = awards.table_sample(spark, medium, percent=5, seed=7).collect()
    assert Counter(map(tuple, again)) == Counter(map(tuple, sample))


def test_religion_preview(spark, odd):
    rows = awards.religion_preview(spark, odd, n=10).collect()
    assert len(rows) == 10
    column = Counter(r.religion for r in award_winners(spark, odd).collect())
    assert not Counter(r.religion for r in rows) - column
