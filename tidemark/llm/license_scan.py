"""Find license notices in documents.

Documents and license templates are sets of five-word shingles.  Each overlapping
window of a document's shingles is sampled by MinHash, one shingle for each band;
a template is retrieved when a sample is one of its shingles, and is confirmed by
the exact share of its shingles that the document contains.  With eight bands and
every shingle in two windows of four, even a template of one shingle is missed in
one of a hundred cases only.  All of it runs on built-in column functions.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.sources.tables import read_table

#: License notices; each needs at least five words.
TEMPLATES = {
    "Apache-2.0": "Licensed under the Apache License, Version 2.0.",
    "Apache-2.0 header": "you may not use this file except in compliance with the License. You may obtain a copy of the License at",
    "BSD": "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",
    "CC-BY-4.0": "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    "GPL-3.0": "This work is licensed under the GNU General Public License, version 3.",
    "MIT": "Released under the MIT License.",
    "MIT text": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files",
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
}

SHINGLE = 5
WINDOW = 4
#: One random number for each band; it orders the shingles of a window.
ORDERS = [
    0x1B873593CC9E2D51, 0x5851F42D4C957F2D, 0x2545F4914F6CDD1D, 0x369DEA0F31A53F85,
    0x6C8E9CF570932BD5, 0x4CF5AD432745937F, 0x14057B7EF767814F, 0x7FB5D329728EA185,
]
#: Their top three bits take all eight values: no hash comes late in most of the orders.
BANDS = [(k << 61 | order % (1 << 61)) - (k >> 2 << 64) for k, order in enumerate(ORDERS)]


def shingles(text: Column) -> Column:
    """Hashes of the word shingles of a text in order, none for fewer than five words."""
    words = F.split(F.trim(F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}]+", " ")), " ")

    def hashed(words: Column) -> Column:
        last = F.size(words) - (SHINGLE - 1)
        starts = F.when(last > 0, F.sequence(F.lit(1), F.greatest(last, F.lit(1)))).otherwise(F.array().cast("array<int>"))
        return F.transform(starts, lambda k: F.xxhash64(F.slice(words, k, SHINGLE)))

    # the words are bound once, as the single element of an array
    return F.flatten(F.transform(F.array(words), hashed))


def samples(hashes: Column) -> Column:
    """The MinHash shingles of every window, one for each band."""
    bands = F.array(*[F.lit(b) for b in BANDS])
    starts = F.sequence(F.lit(1), F.greatest(F.size(hashes), F.lit(1)), F.lit(WINDOW // 2))
    return F.flatten(
        F.transform(
            starts,
            lambda k: F.transform(
                bands,
                lambda b: F.array_min(F.transform(F.slice(hashes, k, WINDOW), lambda x: x.bitwiseXOR(b))).bitwiseXOR(b),
            ),
        )
    )


def find_licenses(docs: DataFrame, templates: dict[str, str] = TEMPLATES, least: float = 0.8) -> DataFrame:
    """One row for each license in each row of ``docs`` (doc_id, text): doc_id,
    license, containment (at least ``least``).

    Null and empty texts and texts of fewer than five words have none; repeated
    rows are reported each; other columns are ignored.
    """
    for name, text in templates.items():
        if len(re.findall(r"\w+", text)) < SHINGLE:
            raise ValueError(f"template {name} has fewer than {SHINGLE} words")
    spark = docs.sparkSession
    listed = spark.createDataFrame(list(templates.items()), "license string, notice string")
    # a handful of numbers for each template
    known = listed.select("license", F.array_distinct(shingles(F.col("notice"))).alias("own")).collect()
    literal = F.array(
        *[F.struct(F.lit(r.license).alias("license"), F.array(*map(F.lit, r.own)).alias("own")) for r in known]
    )
    everything = F.array(*[F.lit(x) for x in sorted({x for r in known for x in r.own})])
    # exploding an array of one value keeps the optimizer from copying its long expression into every use
    hashed = docs.select("doc_id", F.explode(F.array(shingles(F.col("text")))).alias("hashes"))
    sampled = hashed.select("*", F.explode(F.array(samples(F.col("hashes")))).alias("samples"))
    hits = sampled.select("doc_id", "hashes", F.explode(F.array(F.array_intersect(everything, "samples"))).alias("hits"))
    return (
        hits.filter("size(hits) > 0")
        .select("doc_id", "hashes", "hits", F.explode(literal).alias("t"))
        .filter(F.arrays_overlap("hits", "t.own"))
        .select(
            "doc_id",
            "t.license",
            (F.size(F.array_intersect("t.own", "hashes")) / F.size("t.own")).alias("containment"),
        )
        .filter(F.col("containment") >= least)
    )


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """The license notices in every document."""
    return find_licenses(read_table(spark, folder, "documents"))
