"""Turn raw documents into packed training sequences, stage by stage.

Each stage works on what the one before it kept and is written as Parquet, so a
failed run can be followed stage by stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.llm.language_id import documents_in_known_languages
from tidemark.llm.packing import packed_pieces
from tidemark.llm.quality import good_documents
from tidemark.llm.secret_scan import without_secrets
from tidemark.llm.simhash import one_of_each_group
from tidemark.session import stored
from tidemark.sources.tables import read_table

STAGES = [
    ("language", documents_in_known_languages),
    ("quality", good_documents),
    ("near_duplicates", one_of_each_group),
    ("secrets", without_secrets),
    ("packing", packed_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"corpus_{name}")
    return docs
