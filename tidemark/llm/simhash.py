"""Group near-duplicate documents by SimHash and covering locality-sensitive hashing.

Two fingerprints are linked when they differ in two bits or fewer.  Seven bit
masks are built so that any two positions are left out by at least one of them:
linked fingerprints therefore agree under some mask and meet in its bucket.
Bucket mates are compared through midpoints: each fingerprint lists itself and
every one-bit change outside the mask, and two fingerprints are linked exactly
when their lists meet.  A midpoint has at most 65 members, so the work grows
with the number of fingerprints however large a bucket is.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.components import connected_components
from tidemark.llm.workers import in_small_batches
from tidemark.session import stored
from tidemark.sources.tables import read_table

BITS = 64
SEED = 42


def covering_masks() -> list[int]:
    """Masks over 64 bits, as signed numbers, of which one misses any two given bits.

    Every bit gets a nonzero vector of three binary digits; a mask takes the bits
    whose vector has an odd overlap with its own.  For any two vectors there is a
    third with even overlaps to both.
    """
    masks = []
    for own in range(1, 8):
        mask = sum(1 << bit for bit in range(BITS) if ((1 + bit % 7) & own).bit_count() % 2)
        masks.append(mask - (1 << BITS) if mask >> (BITS - 1) else mask)
    return masks


def fingerprint(text: str | None, shingle: int) -> int:
    """SimHash of the word shingles of a text, as a signed number."""
    from xxhash import xxh64_digest

    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.append(0, ends[:-1] + 1).tolist()
    ends = ends[min(shingle, len(words)) - 1 :].tolist()
    ones, n = np.zeros(BITS, np.int64), len(ends)
    for k in range(0, n, 100_000):
        digests = b"".join([xxh64_digest(joined[a:b], SEED) for a, b in zip(starts[k : k + 100_000], ends[k:], strict=False)])
        ones += np.unpackbits(np.frombuffer(digests, np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > n).tobytes(), "big", signed=True)


def with_fingerprint(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """Add to ``docs`` (text) the 64-bit ``fingerprint`` of each row."""

    @F.pandas_udf("long")
    def hashed(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(text, shingle) for text in texts], dtype="int64")

    return in_small_batches(docs).withColumn("fingerprint", hashed("text"))


def near_links(prints: DataFrame) -> DataFrame:
    """Links a, b that connect all distinct fingerprints within two bits of each other.

    ``prints`` has each fingerprint once.  Those that share a midpoint are linked
    to the smallest of them.
    """
    tables = F.array(*[F.struct(F.lit(m).alias("mask"), F.col("fingerprint").bitwiseAND(m).alias("key")) for m in covering_masks()])
    keys = prints.select("fingerprint", F.explode(tables).alias("t")).select("fingerprint", "t.*")
    shared = keys.groupBy("mask", "key").agg(F.count(F.lit(1)).alias("n")).filter("n > 1").select("mask", "key")
    mates = keys.join(shared, ["mask", "key"]).groupBy("fingerprint").agg(F.bit_or(F.bitwise_not("mask")).alias("free"))
    midpoints = mates.selectExpr(
        "fingerprint",
        f"""explode(concat(array(fingerprint), transform(
            filter(sequence(0, {BITS - 1}), b -> getbit(free, b) = 1), b -> fingerprint ^ shiftleft(1L, b)))) as midpoint""",
    )
    met = midpoints.groupBy("midpoint").agg(F.collect_set("fingerprint").alias("members")).filter("size(members) > 1")
    return (
        met.select(F.array_min("members").alias("a"), F.explode("members").alias("b")).filter("a != b").distinct()
    )


def first_of_groups(prints: DataFrame, order: Column) -> DataFrame:
    """The smallest ``order`` that each fingerprint reaches over links: fingerprint, first."""
    distinct = prints.groupBy("fingerprint").agg(F.min(order).alias("own"))
    labels = connected_components(near_links(distinct.select("fingerprint")))
    labelled = distinct.join(labels.withColumnRenamed("node", "fingerprint"), "fingerprint")
    smallest = labelled.groupBy("component").agg(F.min("own").alias("reached"))
    reached = labelled.join(smallest, "component").select("fingerprint", "reached")
    return distinct.join(reached, "fingerprint", "left").select("fingerprint", F.coalesce("reached", "own").alias("first"))


def near_duplicates(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """For each row of ``docs`` (doc_id, text): doc_id, fingerprint, component_id.

    ``component_id`` is the smallest doc_id that can be reached over links.  Null
    and empty texts have fingerprint 0 and are linked like any other; repeated
    rows get a row each; an empty table gives no rows; other columns are ignored.
    """
    prints = stored(with_fingerprint(docs.select("doc_id", "text"), shingle).drop("text"), "simhash")
    groups = first_of_groups(prints, F.col("doc_id")).withColumnRenamed("first", "component_id")
    return prints.join(groups, "fingerprint").select("doc_id", "fingerprint", "component_id")


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    groups = near_duplicates(read_table(spark, folder, "documents"))
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One row of each near-duplicate group: that with the smallest doc_id.

    Of rows that share this doc_id one stays.  A row without a doc_id stays only
    where its whole group has none.
    """
    columns = [F.col(f"doc.`{name}`") for name in docs.columns]
    # the numbers are written down, as a second reading could deal them differently
    numbered = stored(
        with_fingerprint(
            docs.select(F.struct(*docs.columns).alias("doc"), "text", F.monotonically_increasing_id().alias("row"))
        ).drop("text"),
        "numbered_documents",
    )
    order = F.struct(F.col("doc.doc_id").isNull().alias("unnamed"), F.col("doc.doc_id").alias("doc_id"), "row")
    first = first_of_groups(numbered, order).select("first.row").distinct()
    return numbered.join(first, "row", "left_semi").select(*columns)
