"""Show how filters interact: what each removes, in every order of applying them.

Each document gets the letters of the filters that it fails.  Four filters look at
the text alone; the fifth fails copies of a document with a smaller id.  Copies are
found in radix tries: texts are dealt out by ranges of their prefixes, longer ones
where a prefix is common, and each task inserts its texts into a compressed trie
that holds the smallest id at the end of every text.  The letters are then counted,
and the counts alone give the result of every order.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import permutations
from math import factorial

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.workers import in_small_batches
from tidemark.session import stored
from tidemark.sources.tables import read_table

#: Few words; few different words; many capital letters; symbols; copies.
FILTERS = "ABCDE"
COPY = "E"
CAPITALS = bytes(range(ord("A"), ord("Z") + 1))
SYMBOLS = b"#$%&*|"
LATER_BYTES = bytes(range(0x80, 0xC0))

Batches = Iterator[pa.RecordBatch]


def failed_by_text(raw: bytes) -> str:
    """Letters of the filters that a text in UTF-8 fails by itself."""
    words = raw.split()
    capitals = len(raw) - len(raw.translate(None, CAPITALS))
    chars = len(raw.translate(None, LATER_BYTES))
    failed = {
        "A": len(words) < 200,
        "B": 100 * len(set(words)) < 50 * len(words),
        "C": 100 * capitals > 2 * chars,
        "D": len(raw.translate(None, SYMBOLS)) < len(raw),
    }
    return "".join(letter for letter, fails in failed.items() if fails)


def prefixes(raw: bytes) -> list[int]:
    """Hashes of ever longer prefixes of a text, the whole text last."""
    from xxhash import xxh64_digest

    found, length = [], 8
    while length < len(raw):
        found.append(xxh64_digest(raw[:length]))
        length *= 4
    return [int.from_bytes(x, "big", signed=True) for x in [*found, xxh64_digest(raw)]]


def judge(batches: Batches) -> Batches:
    """For each row its failed letters, and its text where other tasks may hold copies.

    Of rows with equal texts in one task only those with the smallest id so far go
    on with their texts; the others are copies whatever other tasks hold.  A row
    without an id has none smaller than its own and is no copy.
    """
    least: dict[bytes, int] = {}
    for batch in batches:
        ids = batch.column("doc_id").to_pylist()
        texts = [raw or b"" for raw in batch.column("text").cast(pa.binary()).to_pylist()]
        digests = [hashlib.sha256(raw).digest() for raw in texts]
        for own, digest in zip(ids, digests, strict=True):
            if own is not None and own <= least.get(digest, own):
                least[digest] = own
        failed, open_texts, levels = [], [], []
        for own, raw, digest in zip(ids, texts, digests, strict=True):
            is_open = own is not None and own == least[digest]
            failed.append(failed_by_text(raw) + ("" if is_open or own is None else COPY))
            open_texts.append(raw if is_open else None)
            levels.append(prefixes(raw) if is_open else None)
        yield pa.RecordBatch.from_arrays(
            [
                batch.column("doc_id"),
                batch.column("part"),
                pa.array(failed, pa.string()),
                pa.array(open_texts, pa.binary()),
                pa.array(levels, pa.list_(pa.int64())),
            ],
            names=["doc_id", "part", "failed", "text", "prefixes"],
        )


def common_length(label: bytes, text: bytes, at: int) -> int:
    """How many bytes of ``label`` agree with ``text`` from ``at`` on."""
    if text.startswith(label, at):
        return len(label)
    low, high = 0, min(len(label), len(text) - at)
    while low < high:
        middle = (low + high + 1) // 2
        if label[low:middle] == text[at + low : at + middle]:
            low = middle
        else:
            high = middle - 1
    return low


class Trie:
    """Texts sharing their prefixes; every text's end holds the smallest id inserted with it.

    A node maps the first byte of each edge to the edge's bytes and the node below;
    the key ``None`` holds the id.
    """

    def __init__(self) -> None:
        self.root: dict = {}

    def insert(self, text: bytes, doc_id: int) -> dict:
        """The node at which ``text`` ends."""
        node, at = self.root, 0
        while at < len(text):
            label, below = node.setdefault(text[at], (text[at:], {}))
            same = common_length(label, text, at)
            if same < len(label):
                below = {label[same]: (label[same:], below)}
                node[text[at]] = (label[:same], below)
            node, at = below, at + same
        node[None] = min(node.get(None, doc_id), doc_id)
        return node


def mark_copies(batches: Batches) -> Batches:
    """Add the letter of copies to the rows whose text another row has with a smaller id."""
    trie, kept = Trie(), []
    for batch in batches:
        ids = batch.column("doc_id").to_pylist()
        ends = [trie.insert(raw, own) for raw, own in zip(batch.column("text").to_pylist(), ids, strict=True)]
        kept.append((batch.select(["doc_id", "part", "failed"]), ids, ends))
    for batch, ids, ends in kept:
        failed = [
            letters + (COPY if own > end[None] else "")
            for letters, own, end in zip(batch.column("failed").to_pylist(), ids, ends, strict=True)
        ]
        yield batch.set_column(2, "failed", pa.array(failed, pa.string()))


def with_failed_filters(docs: DataFrame) -> DataFrame:
    """For each row of ``docs`` (doc_id, source, text): doc_id, part and failed.

    ``part`` is the source, empty where it is null, and ``failed`` has the letters
    of the filters that the row fails.  A null text is empty.
    """
    spark = docs.sparkSession
    row = "doc_id long, part string, failed string"
    judged = stored(
        in_small_batches(docs)
        .select("doc_id", F.coalesce("source", F.lit("")).alias("part"), "text")
        .mapInArrow(judge, f"{row}, text binary, prefixes array<long>"),
        "judged_documents",
    )
    texts = judged.filter("text is not null")
    # a prefix counts as common above a quarter of a task's rows, so few can be on each of the lengths
    most = texts.count() / (4 * int(spark.conf.get("spark.sql.shuffle.partitions")))
    counted = texts.select(F.explode("prefixes").alias("prefix")).groupBy("prefix").count()
    common = {r.prefix for r in counted.filter(F.col("count") > max(most, 1)).collect()}

    @F.pandas_udf("long")
    def range_of(found: pd.Series) -> pd.Series:
        """The shortest prefix of each text that is not common."""
        return pd.Series([next((x for x in own if x not in common), own[-1]) for own in found], dtype="int64")

    dealt = (
        texts.select("doc_id", "part", "failed", "text", range_of("prefixes").alias("prefix"))
        .repartitionByRange(F.substring("text", 1, 16), "prefix")
        .select("doc_id", "part", "failed", "text")
    )
    return judged.filter("text is null").select("doc_id", "part", "failed").unionByName(dealt.mapInArrow(mark_copies, row))


def audit(failed: DataFrame, labels: DataFrame) -> DataFrame:
    """What each filter does at each step of every order, by part.

    ``failed`` has doc_id, part and failed; ``labels`` has doc_id, quality and toxic,
    and of repeated ids any label counts.  A document without an id has no label.
    """
    known = labels.groupBy("doc_id").agg(
        F.coalesce(F.max(F.col("quality") == 1), F.lit(False)).alias("good"),
        F.coalesce(F.max(F.col("toxic") == 1), F.lit(False)).alias("toxic"),
    )
    counted = (
        failed.join(known, "doc_id", "left")
        .groupBy("part", "failed")
        .agg(F.count(F.lit(1)).alias("n"), F.count_if("good").alias("good"), F.count_if("toxic").alias("toxic"))
    )
    orders = " ".join(map("".join, permutations(FILTERS)))
    stepped = (
        counted.select("*", F.explode(F.split(F.lit(orders), " ")).alias("filter_order"))
        .select("*", F.explode(F.sequence(F.lit(1), F.lit(len(FILTERS)))).alias("step"))
        .selectExpr("*", "substring(filter_order, step, 1) as letter", "left(filter_order, step - 1) as before")
        .selectExpr("*", "contains(failed, letter) as fails", "translate(before, failed, '') = before as reached")
    )
    # a document that fails several filters meets each of them first in equally many orders
    share = factorial(len(FILTERS))
    return stepped.groupBy("part", "filter_order", "step").agg(
        F.expr("sum(if(reached and not fails, n, 0)) as kept"),
        F.expr("sum(if(reached and fails, n, 0)) as removed"),
        F.expr("sum(if(not reached and fails, n, 0)) as redundant"),
        F.expr("sum(if(failed = letter, n, 0)) as unique_fails"),
        F.expr("sum(if(reached and fails, good, 0)) as good_lost"),
        F.expr("sum(if(reached and fails, toxic, 0)) as toxic_lost"),
        F.expr(f"sum(if(fails, n * {share} div length(failed), 0)) as shapley"),
    )


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """How the filters act on the documents of each source, in every order."""
    failed = with_failed_filters(read_table(spark, folder, "documents"))
    return audit(failed, read_table(spark, folder, "labels"))
