"""Exact copies, filter interactions and token alignment against brute-force versions.

All texts are made up for these tests.
"""

import hashlib
import itertools
import random
from collections import Counter

import numpy as np
import pytest
from tidemark.llm import alignment, exact_dedup, filter_audit, perfect_hash


def test_perfect_hash_fills_every_slot():
    for n in (1, 2, 50, 5000):
        raw = b"".join(hashlib.sha256(str(k).encode()).digest() for k in range(2 * n))
        digests = np.frombuffer(raw, "<u8").reshape(-1, 4)
        levels = perfect_hash.build(digests[:n])
        assert sorted(perfect_hash.find(levels, digests[:n])) == list(range(n))
        assert perfect_hash.find(levels, digests[n:]).max() < n


def test_copies_with_repeated_and_missing_ids(spark):
    rows = [(5, "a b"), (5, "a b"), (None, "a b"), (3, "a b"), (None, "x"), (None, "x"), (2**60 + 1, None), (2**60, "")]
    got = exact_dedup.mark_copies(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert len(got) == len(rows)
    assert Counter((r.doc_id, r.keep_id, r.group_size) for r in got if r.kept) == Counter(
        [(5, 5, 4), (None, None, 2), (2**60 + 1, 2**60 + 1, 2)]
    )


def test_large_groups_of_copies_are_whole(spark):
    rows = [(k, "same text" if k % 3 else f"text {k}") for k in range(3000)]
    got = exact_dedup.mark_copies(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert Counter((r.keep_id, r.group_size) for r in got if r.doc_id % 3) == {(2999, 2000): 2000}
    assert all(r.kept and r.group_size == 1 for r in got if r.doc_id % 3 == 0)


def plain_filters(rows):
    """The letters that each row (doc_id, source, text) fails, counted as the filters are described."""
    found = []
    for doc_id, _, text in rows:
        text = text or ""
        words = [w for w in text.replace("\t", " ").replace("\n", " ").split(" ") if w]
        fails = {
            "A": len(words) < 200,
            "B": 100 * len(set(words)) < 50 * len(words),
            "C": 100 * sum("A" <= c <= "Z" for c in text) > 2 * len(text),
            "D": any(c in "#$%&*|" for c in text),
            "E": doc_id is not None and any(i is not None and i < doc_id and (t or "") == text for i, _, t in rows),
        }
        found.append("".join(k for k, v in fails.items() if v))
    return found


def test_trie_holds_the_smallest_id_of_each_text():
    rng = random.Random(2)
    texts = [bytes(rng.choices(b"ab", k=rng.randrange(9))) for _ in range(400)]
    trie = filter_audit.Trie()
    ends = [trie.insert(text, 1000 - k) for k, text in enumerate(texts)]
    for text, end in zip(texts, ends, strict=True):
        assert end[None] == min(1000 - k for k, other in enumerate(texts) if other == text)


def test_shared_ends_of_long_and_short_documents():
    rng = np.random.default_rng(1)
    for n in (1, 10, 3000):
        ends_a = np.unique(np.append(rng.integers(1, 3 * n + 2, 2 * n), 3 * n + 2))
        ends_b = np.unique(np.append(rng.integers(1, 3 * n + 2, n), 3 * n + 2))
        a, b = alignment.common_ends(ends_a, ends_b, section=50)
        shared = np.intersect1d(ends_a, ends_b)
        assert (ends_a[a] == shared).all() and (ends_b[b] == shared).all()
