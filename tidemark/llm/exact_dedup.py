"""Remove exact copies, looking new documents up among the texts of earlier ones.

The distinct texts of earlier documents are indexed by their SHA-256 digests: a
minimal perfect hash gives each digest a slot, which holds the full digest, the row
that stays and the number of copies.  The digests of new documents are looked up
and compared with the slot's digest byte by byte.  Members join the group of their
slot; the others form groups of their own.  The index is cut into shards by digest,
so that neither side of a lookup is ever whole in one place.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import perfect_hash
from tidemark.llm.hot_keys import join_groups
from tidemark.session import stored
from tidemark.sources.tables import read_table

#: What a slot says of its text: the digest, whether the row that stays has an id, this id,
#: the row's number and how many rows have the text.
SLOT = np.dtype([("digest", "<u8", 4), ("named", "?"), ("doc_id", "<i8"), ("row", "<i8"), ("n", "<i8")])
GROUPS = "digest binary, named boolean, doc_id long, row long, n long"
INDEX = "shard int, settled binary, sizes array<long>, slots binary"
SHARD_ROWS = 100_000


def digests_of(docs: DataFrame) -> DataFrame:
    """``docs`` (doc_id, text) as doc_id, digest and a number for each row; null texts are empty."""
    return docs.select(
        "doc_id",
        F.unhex(F.sha2(F.coalesce("text", F.lit("")), 256)).alias("digest"),
        F.monotonically_increasing_id().alias("row"),
    )


def distinct_texts(prints: DataFrame, shards: int) -> DataFrame:
    """One row for each digest, as in ``GROUPS``, and its shard.

    The row with the largest doc_id stands for it, any of those that share this id,
    and one without an id only where no row has one.
    """
    return (
        prints.groupBy("digest")
        .agg(
            F.max("doc_id").alias("last"),
            F.coalesce(F.max_by("row", "doc_id"), F.max("row")).alias("row"),
            F.count(F.lit(1)).alias("n"),
        )
        .select(
            "digest",
            F.col("last").isNotNull().alias("named"),
            F.coalesce("last", F.lit(0)).alias("doc_id"),
            "row",
            "n",
            F.pmod(F.xxhash64("digest"), F.lit(shards)).cast("int").alias("shard"),
        )
    )


def as_slots(groups: pd.DataFrame) -> np.ndarray:
    slots = np.zeros(len(groups), SLOT)
    slots["digest"] = np.frombuffer(b"".join(groups.digest), "<u8").reshape(-1, 4)
    for name in SLOT.names[1:]:
        slots[name] = groups[name]
    return slots


def as_groups(slots: np.ndarray) -> pd.DataFrame:
    raw = np.ascontiguousarray(slots["digest"]).tobytes()
    columns = {name: slots[name] for name in SLOT.names[1:]}
    return pd.DataFrame({"digest": [raw[k : k + 32] for k in range(0, len(raw), 32)], **columns})


def build_index(texts: DataFrame) -> DataFrame:
    """One row for each shard of ``texts`` (from ``distinct_texts``): its perfect hash and its slots."""

    def index(shard: pd.DataFrame) -> pd.DataFrame:
        slots = as_slots(shard)
        levels = perfect_hash.build(slots["digest"])
        ordered = np.empty_like(slots)
        ordered[perfect_hash.find(levels, slots["digest"])] = slots
        return pd.DataFrame({
            "shard": shard["shard"].iloc[:1],
            "settled": [np.packbits(np.concatenate(levels)).tobytes()],
            "sizes": [[len(level) for level in levels]],
            "slots": [ordered.tobytes()],
        })

    return texts.groupBy("shard").applyInPandas(index, INDEX)


def merge(new: np.ndarray, known: np.ndarray, levels: list[np.ndarray]) -> np.ndarray:
    """The slots ``known`` brought up to date with ``new``, then the texts that had none."""
    at = perfect_hash.find(levels, new["digest"])
    member = at >= 0  # so far: it may also have met the slot of another text
    member[member] = (known["digest"][at[member]] == new["digest"][member]).all(axis=1)
    known, at, found = known.copy(), at[member], new[member]
    old = known[at]
    later = found["row"] > old["row"]
    for name in ("doc_id", "named"):
        later = (found[name] > old[name]) | (found[name] == old[name]) & later
    winner = np.where(later, found, old)
    winner["n"] = found["n"] + old["n"]
    known[at] = winner
    return np.concatenate([known, new[~member]])


def all_texts(new: DataFrame, index: DataFrame) -> DataFrame:
    """Every distinct text of ``new`` (from ``distinct_texts``) and of the index, as in ``GROUPS``."""

    def look_up(new: pd.DataFrame, shard: pd.DataFrame) -> pd.DataFrame:
        if shard.empty:
            return new.drop(columns="shard")
        own = shard.iloc[0]
        if new.empty:
            return as_groups(np.frombuffer(own.slots, SLOT))
        settled = np.unpackbits(np.frombuffer(own.settled, np.uint8)).astype(bool)
        levels = np.split(settled[: sum(own.sizes)], np.cumsum(own.sizes)[:-1])
        return as_groups(merge(as_slots(new), np.frombuffer(own.slots, SLOT), levels))

    return new.groupBy("shard").cogroup(index.groupBy("shard")).applyInPandas(look_up, GROUPS)


def mark_copies(docs: DataFrame, newest_share: float = 0.5) -> DataFrame:
    """For each row of ``docs`` (doc_id, text): doc_id, keep_id, group_size, kept, text_sha256.

    The ``newest_share`` of the documents with the largest ids are looked up among
    the others; the result is the same for every share.  Of equal texts the row with
    the largest doc_id stays.  A null text equals an empty one.  Rows without an id
    stay only where their whole group has none; of rows that repeat an id with the
    same text, one stays.  An empty table gives no rows; other columns are ignored.
    """
    spark = docs.sparkSession
    prints = stored(digests_of(docs), "text_digests")
    cut, rows = prints.agg(F.percentile_approx("doc_id", 1 - newest_share, 1000), F.count(F.lit(1))).first()
    shards = max(2 * int(spark.conf.get("spark.sql.shuffle.partitions")), rows // SHARD_ROWS)
    earlier = F.coalesce(F.col("doc_id") <= F.lit(cut), F.lit(False))
    index = stored(build_index(distinct_texts(prints.filter(earlier), shards)), "digest_index")
    texts = stored(all_texts(distinct_texts(prints.filter(~earlier), shards), index), "distinct_texts")
    groups = texts.select(
        "digest",
        F.when(F.col("named"), F.col("doc_id")).alias("keep_id"),
        F.col("row").alias("keep_row"),
        F.col("n").alias("group_size"),
    )
    return join_groups(prints, groups, "digest", "group_size", rows).select(
        "doc_id",
        "keep_id",
        "group_size",
        (F.col("row") == F.col("keep_row")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def document_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Which document stays of each group of equal texts."""
    return mark_copies(read_table(spark, folder, "documents"))
