"""Count the tokens of each document in flat token files without an index.

A flat file is a run of ids, each document closed by an end-of-document id.  Files
are scanned in blocks: every block is searched for the end id at once, a prefix
scan over the blocks' summaries tells each block how many documents ended before
it and where the open one began, and the blocks then list their documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.tokenizing import PieceEncoder
from tidemark.llm.workers import held, in_small_batches
from tidemark.session import stored


def file_system(path: str) -> tuple:
    """The file system that holds ``path``, local or remote, and its path there."""
    from pyarrow.fs import FileSystem

    if path.startswith("file:/") and not path.startswith("file://"):
        path = path.replace("file:", "file://", 1)
    return FileSystem.from_uri(path)


def text_encoder(ranks: bytes) -> PieceEncoder:
    """An encoder that takes the names of special tokens in a text as ordinary text."""
    return PieceEncoder(ranks, special_tokens={})


def write_token_files(docs: DataFrame, ranks: bytes, folder: str, end: int) -> DataFrame:
    """Write the texts of ``docs`` (doc_id, text) as flat token files, one for each task.

    Ids have two bytes, and every document is closed by the id ``end``, which no text
    gives.  Null and empty texts have only that.  Returns which document went where:
    doc_id, name (of the file) and document (its number there).  A task that runs again
    writes a new file; only the files of finished tasks are named.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, task = held(text_encoder, ranks), TaskContext.get()
        close, n = np.array([end], encoder.number).tobytes(), 0
        files, base = file_system(folder)
        name = f"tokens-{task.partitionId():06d}-{task.taskAttemptId()}.bin"
        with files.open_output_stream(f"{base}/{name}") as out:
            for batch in batches:
                for text in batch.column("text"):
                    out.write(encoder.encode(text.as_py() or "") + close)
                places = pa.array(range(n, n + batch.num_rows), pa.int64())
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id"), pa.array([name] * batch.num_rows, pa.string()), places],
                    names=["doc_id", "name", "document"],
                )
                n += batch.num_rows

    texts = in_small_batches(docs).select("doc_id", "text")
    return stored(texts.mapInArrow(write, "doc_id long, name string, document long"), "token_file_list")


def end_positions(path: str, first: int, n: int, end: int, id_bytes: int) -> np.ndarray:
    """Positions in the file of the end ids among the ``n`` ids from ``first``."""
    files, name = file_system(path)
    with files.open_input_file(name) as f:
        ids = np.frombuffer(f.read_at(n * id_bytes, first * id_bytes), f"<u{id_bytes}")
    return np.flatnonzero(ids == end) + first


def count_tokens(
    spark: SparkSession, folder: str, end: int, id_bytes: int = 2, block_ids: int = 4_000_000
) -> DataFrame:
    """One row for each document in the files of ``folder``: path, document (its
    number in the file, from 0), start and n_tokens, the end id included.

    Ids after a file's last end id make one more document.  Empty files have none.
    """
    blocks = (
        spark.read.format("binaryFile")
        .load(folder)
        .select("path", (F.col("length") / id_bytes).cast("long").alias("ids"))
        .filter("ids > 0")
        .select("path", "ids", F.explode(F.expr(f"sequence(0L, ids - 1, {block_ids}L)")).alias("first"))
        .withColumn("n", F.least(F.lit(block_ids), F.col("ids") - F.col("first")))
        .repartition("path", "first")
    )

    def summarise(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for row in frame.itertuples():
                ends = end_positions(row.path, row.first, row.n, end, id_bytes)
                yield pd.DataFrame(
                    {"path": [row.path], "ids": row.ids, "first": row.first, "n": row.n,
                     "ended": len(ends), "next_start": ends[-1] + 1 if len(ends) else 0}
                )

    summaries = blocks.mapInPandas(summarise, "path string, ids long, first long, n long, ended long, next_start long")
    before = Window.partitionBy("path").orderBy("first").rowsBetween(Window.unboundedPreceding, -1)
    carried = summaries.select(
        "path",
        "ids",
        "first",
        "n",
        F.coalesce(F.sum("ended").over(before), F.lit(0)).alias("documents"),
        F.coalesce(F.max("next_start").over(before), F.lit(0)).alias("start"),
    ).repartition("path", "first")

    def list_documents(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for row in frame.itertuples():
                stops = end_positions(row.path, row.first, row.n, end, id_bytes) + 1
                if row.first + row.n == row.ids and (stops[-1] if len(stops) else row.start) < row.ids:
                    stops = np.append(stops, row.ids)
                starts = np.append(row.start, stops[:-1])[: len(stops)]
                yield pd.DataFrame(
                    {"path": row.path, "document": np.arange(len(stops)) + row.documents,
                     "start": starts, "n_tokens": stops - starts}
                )

    return carried.mapInPandas(list_documents, "path string, document long, start long, n_tokens long")


def count_tokens_by_document(spark: SparkSession, folder: str, places: DataFrame, end: int) -> DataFrame:
    """doc_id and n_tokens of the documents in ``places``, as ``write_token_files`` returns it.

    The end id counts.  Repeated rows are counted each.
    """
    counted = count_tokens(spark, folder, end).withColumn("name", F.substring_index("path", "/", -1))
    # the list is small only for its size on disk, so it is never broadcast
    return counted.join(places.hint("merge"), ["name", "document"]).select("doc_id", "n_tokens")
