"""Fingerprint documents by the words that follow common words.

A spot signature is the chain of content words after an anchor, a very common
word such as an article.  Anchors sit in running prose, so lists, menus and other
boilerplate add little to a document's signature set.  Sets are compared by
Jaccard similarity, after their sizes have shown that they can be similar at all.
All of it runs on built-in column functions.
"""

from __future__ import annotations

import json
import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.components import connected_components
from tidemark.session import stored
from tidemark.sources.tables import read_table

#: Common words of English, German, French and Spanish.
ANCHORS = (
    "a an and are for is of that the to was with "
    "das den der des die ein eine ist mit und von zu "
    "au est et la le les un une "
    "de del el en los que se y"
).split()
CHAIN = 2


def with_signatures(
    docs: DataFrame, text: str, column: str, anchors: list[str] = ANCHORS, chain: int = CHAIN
) -> DataFrame:
    """Add the distinct signatures of ``text`` as an ordered array of 32-bit hashes.

    Each anchor gives the next ``chain`` content words, fewer at the end of the
    text.  A text without anchors has its whole word sequence as its signature.
    """
    words = F.concat(F.lit(" "), F.trim(F.regexp_replace(F.lower(F.col(text)), r"[^\p{L}\p{N}]+", " ")), F.lit(" "))
    marked = F.regexp_replace(words, rf" (?:{'|'.join(anchors)})(?= )", "\x01")
    follow = r" [^ \x01]+"
    chains = F.regexp_extract_all(
        marked, F.lit(rf"\x01(?=\x01*({follow}(?:\x01*{follow}){{0,{chain - 1}}}))"), F.lit(1)
    )
    found = F.array_distinct(F.transform(chains, lambda c: F.hash(F.translate(c, "\x01", ""))))
    # exploding an array of one value keeps the optimizer from copying its long expression into every use
    return docs.select("*", F.explode(F.array(found)).alias(column)).withColumn(
        column, F.when(F.size(column) > 0, F.array_sort(column)).otherwise(F.array(F.hash(words)))
    )


def jaccard(a: Column, b: Column, least: float = 0.0) -> Column:
    """Jaccard similarity of two signature sets, 0 where it is below ``least``.

    The smaller size over the larger one bounds it, so sets of too different
    sizes are never intersected.
    """
    shared = F.size(F.array_intersect(a, b))
    similarity = shared / (F.size(a) + F.size(b) - shared)
    bound = F.least(F.size(a), F.size(b)) / F.greatest(F.size(a), F.size(b))
    return F.when((bound >= least) & (similarity >= least), similarity).otherwise(0.0)


def equal_ranges(docs: DataFrame, column: str, rows: int, most: int = 100_000) -> list[int]:
    """First values of ranges of a whole-number column that hold about ``rows`` rows each.

    There are at most ``most`` ranges, which then hold more rows.
    """
    ranges = min(max(1, docs.count() // rows), most)
    shares = [k / ranges for k in range(1, ranges)]
    if not shares:
        return []
    found = docs.agg(F.percentile_approx(column, shares, max(10_000, 10 * ranges))).first()[0]
    return sorted(set(found or []))


def number_of_range(value: Column, firsts: list[int]) -> Column:
    """How many of the ascending ``firsts`` are not above ``value``, by binary search."""
    listed = F.from_json(F.lit(json.dumps(firsts)), "array<bigint>")
    steps = F.array(*[F.lit(1 << k) for k in reversed(range(max(1, len(firsts).bit_length())))])
    return F.aggregate(
        steps, F.lit(0), lambda low, step: low + F.when(F.get(listed, low + step - 1) <= value, step).otherwise(0)
    )


def with_next_document(docs: DataFrame, block_rows: int = 1000) -> DataFrame:
    """``docs`` (doc_id, text, signatures added) with next_text and next_signatures.

    The next document is the one with the next smaller doc_id; after the smallest
    comes the largest.  Rows are dealt into blocks of about ``block_rows`` neighbouring
    ids, and the last document of each block also goes to the block that needs it.
    """
    blocked = docs.withColumn("block", number_of_range(F.col("doc_id"), equal_ranges(docs, "doc_id", block_rows)))
    # one small row for each block; Spark broadcasts them only where their files are small
    heads = stored(
        blocked.groupBy("block")
        .agg(F.max("doc_id").alias("doc_id"))
        .select("doc_id", F.coalesce(F.lead("block").over(Window.orderBy("block")), F.lit(0)).alias("guest_of")),
        "block_heads",
    )
    places = F.array_compact(
        F.array(
            F.struct("block", F.lit(False).alias("guest")),
            F.when(F.col("guest_of").isNotNull(), F.struct(F.col("guest_of").alias("block"), F.lit(True).alias("guest"))),
        )
    )
    dealt = (
        blocked.join(heads, "doc_id", "left")
        .select("doc_id", "text", F.explode(places).alias("place"))
        .select("doc_id", "text", "place.*")
        .repartition("block")
    )
    order = Window.partitionBy("block").orderBy(F.desc("guest"), "doc_id", "text")
    return (
        with_signatures(dealt, "text", "signatures")
        .withColumn("next_text", F.lag("text").over(order))
        .withColumn("next_signatures", F.lag("signatures").over(order))
        .filter("not guest")
        .drop("block", "guest")
    )


def compare_with_edits(docs: DataFrame) -> DataFrame:
    """Fingerprint each text of ``docs`` (doc_id, text) and an edited copy of it.

    The copy has its last half replaced by the beginning of the next document.
    Null texts count as empty; repeated ids follow each other in the order of
    their texts; an empty table gives no rows; other columns are ignored.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    half = F.floor(F.col("n_chars") / 2).cast("int")
    edited = F.concat(
        F.substring("text", F.lit(1), F.col("n_chars").cast("int") - half), F.substring("next_text", F.lit(1), half)
    )
    pairs = with_next_document(texts).withColumn("n_chars", F.length("text").cast("long")).withColumn("edited", edited)
    return (
        with_signatures(pairs, "edited", "edited_signatures")
        .select(
            "doc_id",
            "n_chars",
            F.sha2("edited", 256).alias("edited_sha256"),
            F.array_join("signatures", " ").alias("fingerprint"),
            F.array_join("edited_signatures", " ").alias("edited_fingerprint"),
            jaccard(F.col("signatures"), F.col("edited_signatures")).alias("near_edited"),
            jaccard(F.col("signatures"), F.col("next_signatures")).alias("near_next"),
        )
    )


def similar_sets(sets: DataFrame, least: float = 0.8, bucket_rows: int = 1000) -> DataFrame:
    """All pairs of signature sets whose Jaccard similarity is at least ``least``: a, b, similarity.

    ``sets`` has a number ``id`` and different, ascending ``signatures``.  Similar sets
    share one of their rarest signatures, of which each set needs only a few, and lie
    in the same or in neighbouring partitions by length.  Signatures that stay frequent
    are split: each task compares ``bucket_rows`` of their sets with the others.
    """
    sized = sets.withColumn("size", F.size("signatures"))
    listed = sized.select("id", "size", F.explode("signatures").alias("signature"))
    frequency = listed.groupBy("signature").agg(F.count(F.lit(1)).alias("n"))
    rarest_first = Window.partitionBy("id").orderBy("n", "signature")
    # a partition's longest sets are 1 / least times as long as its shortest
    length = F.floor(F.log("size") / -math.log(least) + 1e-9).cast("int") if least < 1 else F.col("size")
    rare = stored(
        listed.join(frequency, "signature")
        .withColumn("place", F.row_number().over(rarest_first))
        .filter(F.col("place") <= F.col("size") - F.ceil(least * F.col("size") - 1e-9) + 1)
        .select("id", "size", "signature", length.alias("partition")),
        "rare_signatures",
    )
    buckets = rare.groupBy("signature", "partition").agg(F.ceil(F.count(F.lit(1)) / bucket_rows).cast("bigint").alias("parts"))
    keys = ["signature", "partition"]
    longer = rare.join(buckets, keys).select(*keys, F.pmod(F.xxhash64("id"), "parts").alias("part"), F.col("id").alias("b"), F.col("size").alias("size_b"))
    shorter = (
        rare.withColumn("partition", F.explode(F.array("partition", F.col("partition") + 1)))
        .join(buckets, keys)
        .select(*keys, F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("parts") - 1)).alias("part"), F.col("id").alias("a"), F.col("size").alias("size_a"))
    )
    met = (
        shorter.join(longer, [*keys, "part"])
        .filter("size_a < size_b or size_a = size_b and a < b")
        .filter(F.col("size_a") >= least * F.col("size_b") - 1e-9)
        .select("a", "b")
        .distinct()
    )
    first, second = (sets.select(F.col("id").alias(side), F.col("signatures").alias(f"signatures_{side}")) for side in "ab")
    similarity = jaccard(F.col("signatures_a"), F.col("signatures_b"), least)
    return met.join(first, "a").join(second, "b").select("a", "b", similarity.alias("similarity")).filter("similarity > 0")


def near_copies(docs: DataFrame, least: float = 0.8) -> DataFrame:
    """Group the rows of ``docs`` (doc_id, text) whose signature sets are similar.

    For each row: doc_id, group_id (the smallest doc_id that can be reached over
    similar sets) and links (other signature sets similar to its own).  Rows with equal
    sets share them and are compared once.  Null texts count as empty and group with
    each other; repeated rows get a row each; an empty table gives no rows; other
    columns are ignored.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    signed = stored(with_signatures(texts, "text", "signatures").drop("text"), "signed_documents")
    sets = stored(
        signed.groupBy("signatures").agg(F.min("doc_id").alias("first")).withColumn("id", F.monotonically_increasing_id()),
        "signature_sets",
    )
    pairs = stored(similar_sets(sets.select("id", "signatures"), least), "similar_sets")
    linked = pairs.select(F.explode(F.array("a", "b")).alias("id")).groupBy("id").agg(F.count(F.lit(1)).alias("links"))
    reached = connected_components(pairs).withColumnRenamed("node", "id")
    grouped = sets.join(reached, "id", "left").join(linked, "id", "left").withColumn("component", F.coalesce("component", "id"))
    smallest = grouped.groupBy("component").agg(F.min("first").alias("group_id"))
    of_set = grouped.join(smallest, "component").select("signatures", "group_id", F.coalesce("links", F.lit(0)).alias("links"))
    return signed.join(of_set, "signatures").select("doc_id", "group_id", "links")


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of all documents and how they stand up to edits."""
    return compare_with_edits(read_table(spark, folder, "documents"))
