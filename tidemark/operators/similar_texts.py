"""Find texts that differ by one slip of the pen.

A slip inserts, removes or replaces one character or swaps two neighbours.  Two texts
that are one slip apart become equal when the right character is left out of one or
both.  So texts meet on hashes of themselves with each character left out, and only
those that meet are compared.  A text is shuffled once for each of its characters, so
its own hash stands for it there; the texts are looked up for the pairs found.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions import col_of
from tidemark.session import in_small_merges, stored


def folded(text: Column) -> Column:
    """Lower case, without white space at the ends and with single spaces inside."""
    return F.trim(F.regexp_replace(F.lower(text), r"[ \t\r\n]+", " "))


def one_slip(a: Column, b: Column) -> Column:
    """Whether two different texts are one slip apart."""
    places = F.sequence(F.lit(1), F.length(a))
    differ = F.filter(places, lambda k: F.substring(a, k, F.lit(1)) != F.substring(b, k, F.lit(1)))
    swapped = (
        (F.length(a) == F.length(b))
        & (F.size(differ) == 2)
        & (F.substring(a, differ[0], F.lit(2)) == F.reverse(F.substring(b, differ[0], F.lit(2))))
    )
    return F.when(F.levenshtein(a, b, 1) == 1, F.lit(True)).when(F.levenshtein(a, b, 2) == 2, swapped).otherwise(F.lit(False))


def similar_values(df: DataFrame, column: str) -> DataFrame:
    """Pairs of different values of a text column that are alike: a, b, slips, rows_a, rows_b.

    Values are compared as ``folded`` makes them; ``slips`` is 0 where they are equal
    then, and 1 where they are one slip apart.  ``a`` comes before ``b`` by code point.
    Every such pair is found, each once; nulls are like nothing.
    """
    counted = df.filter(col_of(column).isNotNull()).groupBy(col_of(column).alias("value")).agg(F.count(F.lit(1)).alias("rows"))
    own_hash = F.xxhash64("form")
    values = stored(counted.withColumn("form", folded(F.col("value"))), "distinct_texts").withColumn("id", own_hash)
    shorter = F.transform(
        F.sequence(F.lit(1), F.greatest(F.length("form"), F.lit(1))),
        lambda k: F.xxhash64(F.concat(F.substring("form", F.lit(1), k - 1), F.substring("form", k + 1, F.length("form")))),
    )
    forms = values.select("form").distinct()
    keys = forms.select(own_hash.alias("id_a"), F.explode(F.array_distinct(F.array_append(shorter, own_hash))).alias("key"))
    near = (
        in_small_merges(keys)
        .withColumn("met", F.collect_list("id_a").over(Window.partitionBy("key")))
        .filter(F.size("met") > 1)
        .select("id_a", F.explode("met").alias("id_b"))
        .filter("id_a < id_b")
        .distinct()
    )
    respelled = values.groupBy("id").agg(F.count(F.lit(1)).alias("spellings")).filter("spellings > 1")
    same = respelled.select(F.col("id").alias("id_a"), F.col("id").alias("id_b"))
    first, second = (values.select(*[F.col(c).alias(f"{c}_{side}") for c in values.columns]) for side in "ab")
    form_a, form_b = F.col("form_a"), F.col("form_b")
    pairs = (
        near.unionByName(same)
        .join(first, "id_a")
        .join(second, "id_b")
        .filter("id_a < id_b or value_a < value_b")
        .withColumn("slips", F.when(form_a == form_b, F.lit(0)).when(one_slip(form_a, form_b), F.lit(1)))
        .filter("slips is not null")
    )
    in_order = F.col("value_a") < F.col("value_b")

    def ordered(name: str) -> list[Column]:
        a, b = F.col(f"{name}_a"), F.col(f"{name}_b")
        return [F.when(in_order, a).otherwise(b), F.when(in_order, b).otherwise(a)]

    (a, b), (rows_a, rows_b) = ordered("value"), ordered("rows")
    return pairs.select(a.alias("a"), b.alias("b"), "slips", rows_a.alias("rows_a"), rows_b.alias("rows_b"))
