"""Pack tokenised documents into fixed-length training sequences.

The method is cutting stock with column generation.  Each document is cut into
full sequences and one remainder.  A pattern is a set of remainder lengths that
fit one sequence together; a linear program over the histogram of remainders
finds how often to use each pattern, and a knapsack dynamic program prices new
patterns until none improves it.  The rounded patterns are then handed to the
documents by their rank among remainders of equal length.  What rounding leaves
over is chained and cut at sequence ends.

Only the histogram, at most one count per length, reaches the Spark driver.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.llm.tokenizing import PieceEncoder, tokenizer_file
from tidemark.llm.workers import held, in_small_batches
from tidemark.session import stored
from tidemark.sources.tables import read_table

END_OF_DOCUMENT = 1
CAPACITY = 2048


def best_pattern(lengths: np.ndarray, prices: np.ndarray, capacity: int) -> tuple[float, list[int]]:
    """The most valuable set of lengths, repeats allowed, that fits ``capacity``.

    ``lengths`` ascend.  Returns the value and the chosen indices.
    """
    value = np.zeros(capacity + 1)
    choice = np.full(capacity + 1, -1)
    fitting = np.searchsorted(lengths, np.arange(capacity + 1), side="right")
    for room in range(int(lengths[0]), capacity + 1):
        gains = prices[: fitting[room]] + value[room - lengths[: fitting[room]]]
        k = int(gains.argmax())
        value[room], choice[room] = gains[k], k
    chosen, room = [], capacity
    while choice[room] >= 0:
        chosen.append(int(choice[room]))
        room -= int(lengths[choice[room]])
    return float(value[capacity]), chosen


def pattern_counts(
    lengths: np.ndarray, counts: np.ndarray, capacity: int, pivots: int
) -> list[tuple[np.ndarray, float]]:
    """Solve the cutting-stock linear program by column generation.

    Returns patterns (how often each length occurs) with their fractional
    numbers of uses, which together cover every count exactly.  It ends when no
    pattern improves the sum, when the sum is within a thousandth of the lower
    bound, or after ``pivots`` steps; every stage is a valid cover.
    """
    m = len(lengths)
    repeats = capacity // lengths
    basis, inverse = np.diag(repeats).astype(np.float64), np.diag(1.0 / repeats)
    uses = counts / repeats
    # start from pairs that fill a sequence; the more frequent length of a pair also stands alone
    at = {n: k for k, n in enumerate(lengths.tolist())}
    for k, n in enumerate(lengths.tolist()):
        other = at.get(capacity - n)
        if other is not None and (counts[k], k) < (counts[other], other):
            basis[k, k] = basis[other, k] = inverse[k, k] = 1
            inverse[other, k] = -1 / repeats[other]
            uses[k], uses[other] = counts[k], (counts[other] - counts[k]) / repeats[other]
    bound = float((lengths * counts).sum()) / capacity
    for _ in range(pivots):
        if uses.sum() <= bound * 1.001:
            break
        value, chosen = best_pattern(lengths, inverse.sum(axis=0), capacity)
        if value <= 1 + 1e-9:
            break
        change = inverse[:, chosen].sum(axis=1)
        rising = change > 1e-9
        ratio = np.where(rising, uses / np.where(rising, change, 1), np.inf)
        out = int(ratio.argmin())
        step = ratio[out]
        uses = np.maximum(uses - step * change, 0)
        uses[out] = step
        row = inverse[out] / change[out]
        inverse -= np.outer(change, row)
        inverse[out] = row
        basis[:, out] = np.bincount(chosen, minlength=m)
    return [(basis[:, k].round().astype(np.int64), float(uses[k])) for k in range(m)]


def whole_uses(patterns: list[tuple[np.ndarray, float]], counts: np.ndarray) -> list[int]:
    """Round the uses down, then add one use where the counts still allow it."""
    whole = [int(uses + 1e-6) for _, uses in patterns]
    left = counts - sum((p * n for (p, _), n in zip(patterns, whole, strict=True)), 0 * counts)
    for k in sorted(range(len(patterns)), key=lambda k: -(patterns[k][1] % 1)):
        if np.all(patterns[k][0] <= left):
            whole[k] += 1
            left = left - patterns[k][0]
    return whole


def plan_sequences(
    histogram: dict[int, int], capacity: int = CAPACITY, width: int = 8, pivots: int = 800
) -> list[tuple[int, int, int, int, int | None]]:
    """Place every remainder: rows (length, first rank, end rank, start, offset).

    With an offset, the remainder of rank r goes to sequence ``start + r - first``
    at that offset.  Without one, it is part of the chain: it begins at token
    ``start + (r - first) * length``, counted over sequences of full length.
    Patterns combine classes of lengths, ``width`` lengths to a class, so that
    the program stays small; one that leaves ``4 * width`` tokens or more empty on
    average is not used.  Sequence numbers begin at 0.
    """
    if not histogram:
        return []
    exact = np.array(sorted(histogram))
    ends = np.cumsum([histogram[n] for n in exact.tolist()])
    starts = ends - [histogram[n] for n in exact.tolist()]
    classes, first = np.unique(-(-exact // width), return_index=True)
    taken = starts[first].copy()
    counts = np.diff([*taken, ends[-1]])
    tokens = np.add.reduceat(exact * (ends - starts), first)
    room = capacity // width
    patterns = [
        (pattern, uses)
        for pattern, uses in pattern_counts(classes, counts.astype(np.float64), room, pivots)
        if (pattern * tokens / counts).sum() > capacity - 4 * width
    ]
    rows: list[tuple[int, int, int, int, int | None]] = []
    sequence = 0
    for (pattern, _), uses in zip(patterns, whole_uses(patterns, counts), strict=True):
        if not uses:
            continue
        slots = []
        for c in np.repeat(np.arange(len(classes)), pattern):
            slots.append(int(taken[c]))
            taken[c] += uses
        # copies of the pattern between two cuts have the same exact lengths
        cuts = {0, uses}
        for slot in slots:
            cuts.update((starts[(starts > slot) & (starts < slot + uses)] - slot).tolist())
        ordered = sorted(cuts)
        for low, high in zip(ordered, ordered[1:], strict=False):
            offset = 0
            for slot in slots:
                k = int(np.searchsorted(ends, slot + low, side="right"))
                rank = slot + low - int(starts[k])
                rows.append((int(exact[k]), rank, rank + high - low, sequence + low, offset))
                offset += int(exact[k])
        sequence += uses
    start = sequence * capacity
    for low, high in zip(taken.tolist(), [*starts[first][1:].tolist(), int(ends[-1])], strict=True):
        for k in np.flatnonzero((ends > low) & (starts < high)).tolist():
            begin, end = max(low, int(starts[k])), int(ends[k])
            rows.append((int(exact[k]), begin - int(starts[k]), end - int(starts[k]), start, None))
            start += (end - begin) * int(exact[k])
    return rows


def tokenise(
    docs: DataFrame, ranks: bytes, capacity: int = CAPACITY, end: int = END_OF_DOCUMENT
) -> DataFrame:
    """Token ids of each document, closed by the end-of-document id ``end``.

    ``token_ids`` holds little-endian numbers of 2 or 4 bytes, given in
    ``id_bytes``.  ``part``, ``nth`` and ``full_before`` number a partition's rows by length of their
    remainder, and its full sequences; stored with the row, they stay fixed.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part = held(PieceEncoder, ranks), TaskContext.get().partitionId()
        close, seen, full_before = np.array([end], encoder.number).tobytes(), [0] * capacity, 0
        for batch in batches:
            ids, places = [], []
            for text in batch.column("text"):
                ids.append(encoder.encode(text.as_py() or "") + close)
                n = len(ids[-1]) // len(close)
                full, rest = divmod(n, capacity)
                places.append((n, len(close), rest, part, seen[rest], full_before))
                seen[rest] += 1
                full_before += full
            columns = zip(*places, strict=True) if places else [()] * 6
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *(pa.array(c, pa.int64()) for c in columns), pa.array(ids, pa.binary())],
                names=["doc_id", "doc_tokens", "id_bytes", "rest", "part", "nth", "full_before", "token_ids"],
            )

    key = docs.schema["doc_id"].dataType.simpleString()
    return in_small_batches(docs).select("doc_id", "text").mapInArrow(
        encode,
        f"doc_id {key}, doc_tokens long, id_bytes long, rest long, part long, nth long, full_before long, token_ids binary",
    )


@F.pandas_udf(T.BinaryType())
def widened(ids: pd.Series, size: pd.Series) -> pd.Series:
    """Ids of ``size`` bytes as unsigned little-endian 32-bit numbers."""
    return pd.Series([np.frombuffer(x, f"<u{n}").astype("<u4").tobytes() for x, n in zip(ids, size, strict=True)])


def pack(docs: DataFrame, ranks: bytes, capacity: int = CAPACITY) -> DataFrame:
    """Pack the texts of ``docs`` (doc_id, text) into sequences of ``capacity`` tokens.

    ``ranks`` is the tokenizer's rank file.  One row for each piece of a document:
    doc_id, start, length and token_ids (32-bit numbers) of the piece, doc_tokens of the whole
    document, and its sequence_id and offset there.  A null or empty text gives
    the end-of-document id alone; repeated rows are packed each; an empty table
    gives no rows; other columns are ignored.
    """
    spark = docs.sparkSession
    tokens = stored(tokenise(docs, ranks, capacity), "packing")
    full = F.floor(F.col("doc_tokens") / capacity)
    rests = tokens.groupBy("part", "rest").agg(F.count(F.lit(1)).alias("n"))
    fulls = tokens.groupBy("part").agg(F.sum(full).alias("n"))

    histogram = {r["rest"]: r["n"] for r in rests.groupBy("rest").agg(F.sum("n").alias("n")).collect()}
    histogram.pop(0, None)
    n_full = fulls.agg(F.sum("n")).first()[0] or 0
    plan = spark.createDataFrame(
        plan_sequences(histogram, capacity),
        "rest long, first_rank long, end_rank long, place long, at long",
    )

    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    ranks = rests.select(
        "part", "rest", F.coalesce(F.sum("n").over(before.partitionBy("rest")), F.lit(0)).alias("rank_base")
    ).join(fulls.select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("full_base")), "part")
    # the plan has a bounded number of rows: patterns of one sequence, at most one for each length
    placed = (
        tokens.join(ranks, ["part", "rest"])
        .withColumn("rank", F.col("rank_base") + F.col("nth"))
        .alias("t")
        .join(
            F.broadcast(plan.alias("p")),
            F.expr("t.rest = p.rest and t.rank >= p.first_rank and t.rank < p.end_rank"),
            "left",
        )
        .select("t.*", "first_rank", "place", "at")
        .withColumn("full", full)
        .withColumn("chained", F.expr("place + (rank - first_rank) * rest"))
    )
    pieces = placed.selectExpr(
        "doc_id",
        "doc_tokens",
        "token_ids",
        "id_bytes",
        f"""inline(concat(
            if(full > 0, transform(sequence(0L, full - 1), k -> named_struct(
                'start', k * {capacity}L, 'length', {capacity}L,
                'sequence_id', full_base + full_before + k, 'offset', 0L)), array()),
            case when rest = 0 then array()
                when at is not null then array(named_struct(
                    'start', full * {capacity}L, 'length', rest,
                    'sequence_id', {n_full}L + place + rank - first_rank, 'offset', at))
                else transform(sequence(chained div {capacity}, (chained + rest - 1) div {capacity}), q -> named_struct(
                    'start', full * {capacity}L + greatest(q * {capacity}L - chained, 0L),
                    'length', least((q + 1) * {capacity}L, chained + rest) - greatest(q * {capacity}L, chained),
                    'sequence_id', {n_full}L + q, 'offset', greatest(chained - q * {capacity}L, 0L))) end))""",
    )
    ids = F.expr("substring(token_ids, cast(start * id_bytes + 1 as int), cast(length * id_bytes as int))")
    return pieces.select(
        "doc_id", "start", "length", widened(ids, "id_bytes").alias("token_ids"), "doc_tokens", "sequence_id", "offset"
    )


def packed_documents(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Where each piece of each document lies in training sequences of 2,048 tokens,
    with a checksum of the piece's ids."""
    ranks = tokenizer_file("byte_bpe_50k.tiktoken", tokenizer_dir)
    pieces = pack(read_table(spark, folder, "documents"), ranks)
    return pieces.select(
        "doc_id", "start", "length", F.crc32("token_ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def packed_pieces(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The pieces of ``docs`` in training sequences, with their token ids."""
    return pack(docs, tokenizer_file("byte_bpe_50k.tiktoken"))
