"""Identify languages by prediction by partial matching.

Each language has a variable-order context tree over bytes.  A byte is coded by
the longest context seen with it; each shorter context costs an escape, whose
probability follows from how many different bytes the longer context had.  The
frozen trees give the exact code length of a text under every language, and the
shortest code names the language.  A text whose shortest code is far longer than the
language's own texts need is marked as foreign.
"""

from __future__ import annotations

import io
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.workers import free_name, held, in_small_batches
from tidemark.sources.tables import read_table

UNKNOWN = "und"
ORDER = 3
SYMBOLS = 256
#: A text is foreign to a language that needs so many times the bits a byte of its training texts,
FOREIGN = 2.0
#: and so many bits more, as a few letters prove nothing.
SLACK = 64
#: Numbers, codes and keys belong to no language.
CODES = re.compile(r"\S*\d\S*")


def held_out(doc_id: Column) -> Column:
    """True for the fifth of the documents that the model never learns from."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 5 == 0, F.lit(True))


def training_rows(docs: DataFrame, rows_per_language: int) -> DataFrame:
    """About ``rows_per_language`` labelled rows of each language, chosen by a hash of their id."""
    usable = docs.filter(~held_out(F.col("doc_id")) & F.col("lang").isNotNull() & F.col("text").isNotNull())
    sizes = usable.groupBy("lang").count().collect()  # one row for each language
    share = F.create_map(*[F.lit(x) for lang, n in sizes for x in (lang, min(1.0, rows_per_language / n))])
    if not sizes:
        return usable.select("lang", "text")
    chance = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) / 1_000_000
    return usable.filter(chance < share[F.col("lang")]).select("lang", "text")


def context_counts(rows: DataFrame) -> pd.DataFrame:
    """How often each run of ``ORDER + 1`` bytes occurs in each language: lang, run, n."""

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for lang, texts in frame.groupby("lang").text:
                raw = np.frombuffer(b"".join(b" " * ORDER + t.lower().encode() for t in texts), np.uint8)
                runs = np.zeros(len(raw) - ORDER, np.uint32)
                for k in range(ORDER + 1):
                    runs = runs << 8 | raw[k : len(raw) - ORDER + k]
                run, n = np.unique(runs, return_counts=True)
                yield pd.DataFrame({"lang": lang, "run": run.astype(np.int64), "n": n})

    counted = rows.mapInPandas(count, "lang string, run long, n long")
    return counted.groupBy("lang", "run").agg(F.sum("n").alias("n")).toPandas()


def bits_of(chance: np.ndarray) -> np.ndarray:
    return -np.log2(np.maximum(chance, 1e-9)).astype(np.float32)


def found_at(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of ``wanted`` in the sorted ``keys``, and whether each is really there."""
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return at, keys[at] == wanted


class Trees:
    """The frozen context trees of all languages.

    Only contexts and runs that occur are stored, in sorted arrays: for each
    context length the runs with their code lengths, and the contexts with the
    cost of an escape.  Escapes are weighted as in method C: as often as the
    context had different next bytes.
    """

    def __init__(self, model: bytes):
        counts = pd.read_parquet(io.BytesIO(model))
        self.langs = sorted(counts.lang.unique())
        if not self.langs:
            return
        lang = np.searchsorted(self.langs, counts.lang)
        run, n = counts.run.to_numpy(np.uint32), counts.n.to_numpy(np.float64)
        self.levels = []
        keys, chance = np.zeros(1, np.uint32), np.full((1, len(self.langs)), 1 / SYMBOLS)
        for order in range(ORDER + 1):
            shorter, below = keys, chance
            keys, place = np.unique(run & np.uint32(256 ** (order + 1) - 1), return_inverse=True)
            seen = np.zeros((len(keys), len(self.langs)))
            np.add.at(seen, (place, lang), n)
            below = below[np.searchsorted(shorter, keys & np.uint32(256**order - 1))]
            contexts, first, of = np.unique(keys >> np.uint32(8), return_index=True, return_inverse=True)
            total = np.add.reduceat(seen, first)
            kinds = np.add.reduceat((seen > 0).astype(float), first)
            kinds = np.where(kinds < SYMBOLS, kinds, 0)  # nothing is left to escape to
            # an escape leaves the bytes that this context has not had
            free = np.maximum(1 - np.add.reduceat(np.where(seen > 0, below, 0), first), 1e-6)
            weight = np.maximum(total + kinds, 1)
            escape = np.where(total > 0, kinds / weight / free, 1)
            chance = np.where(seen > 0, seen / weight[of], escape[of] * below)
            self.levels.append((keys, bits_of(chance), contexts, bits_of(escape)))
        self.usual = (seen * bits_of(chance)).sum(axis=0) / seen.sum(axis=0)  # bits a byte of the training texts

    def code_lengths(self, runs: np.ndarray) -> np.ndarray:
        """Bits for the last byte of each run of ``ORDER + 1`` bytes under each language."""
        bits = np.zeros((len(runs), len(self.langs)), np.float32)
        left = np.arange(len(runs))
        for order in range(ORDER, -1, -1):
            keys, lengths, contexts, escapes = self.levels[order]
            wanted = runs[left] & np.uint32(256 ** (order + 1) - 1)
            at, there = found_at(keys, wanted)
            bits[left[there]] += lengths[at[there]]
            left, wanted = left[~there], wanted[~there]
            at, there = found_at(contexts, wanted >> np.uint32(8))
            bits[left[there]] += escapes[at[there]]
        bits[left] += np.log2(SYMBOLS)
        return bits

    def score(self, texts: list[str]) -> np.ndarray:
        """Bits of each text under each language."""
        raws = [t.lower().encode() for t in texts]
        pad = b" " * ORDER
        symbols = np.frombuffer(pad + pad.join(raws), np.uint8)
        runs = np.zeros(len(symbols) - ORDER, np.uint32)
        for k in range(ORDER + 1):
            runs = runs << 8 | symbols[k : len(symbols) - ORDER + k]
        ends = np.cumsum([len(raw) + ORDER for raw in raws])
        bits = self.code_lengths(runs)
        return np.stack(
            [bits[end - ORDER - len(raw) : end - ORDER].sum(axis=0, dtype=np.float64) for raw, end in zip(raws, ends, strict=True)]
        )

    def foreign(self, text: str, bits: np.ndarray) -> bool:
        """Whether ``text``, of ``bits`` under each language, is in none of them."""

        def far(text: str, bits: np.ndarray) -> bool:
            best = bits.argmin()
            return bits[best] > FOREIGN * self.usual[best] * len(text.lower().encode()) + SLACK

        if not far(text, bits):
            return False
        words = CODES.sub("", text)
        return not any(map(str.isalpha, words)) or far(words, self.score([words])[0])


def with_language(docs: DataFrame, column: str, rows_per_language: int = 2000) -> DataFrame:
    """Add to ``docs`` (doc_id, text, lang) a struct ``column``: lang_pred, score, foreign.

    ``lang`` is read only from the training rows: at most about
    ``rows_per_language`` of each language, none of them held out.  ``score`` is
    the probability of the language given the code lengths, and ``foreign`` marks a
    text that is in none of the learned languages.  A null text, one without a
    letter, and every text when there is nothing to learn from get ``und``, 0 and
    ``foreign``.  Repeated rows are judged each; other columns stay as they are.
    """
    model = context_counts(training_rows(in_small_batches(docs), rows_per_language)).to_parquet()

    @F.pandas_udf("lang_pred string, score double, foreign boolean")
    def predict(texts: pd.Series) -> pd.DataFrame:
        known = held(Trees, model)
        labels, scores, foreign = [UNKNOWN] * len(texts), [0.0] * len(texts), [True] * len(texts)
        block: list[int] = []
        chars = 0
        values = texts.tolist()

        def close() -> None:
            bits = known.score([values[k] for k in block])
            odds = np.exp2(np.maximum(bits.min(axis=1, keepdims=True) - bits, -1000))
            for k, own, sure in zip(block, bits, 1 / odds.sum(axis=1), strict=True):
                labels[k], scores[k] = known.langs[own.argmin()], float(sure)
                foreign[k] = known.foreign(values[k], own)

        for k, text in enumerate(values):
            if text is None or not known.langs or not any(map(str.isalpha, text)):
                continue
            block.append(k)
            chars += len(text)
            if chars > 1_000_000:
                close()
                block, chars = [], 0
        if block:
            close()
        return pd.DataFrame({"lang_pred": labels, "score": scores, "foreign": foreign})

    return docs.withColumn(column, predict("text"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document, with the mark of those never learned from."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text", "lang")
    named = with_language(docs, "language")
    return named.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "language.*")


def documents_in_known_languages(
    spark: SparkSession, docs: DataFrame, folder: str, least_score: float = 0.5
) -> DataFrame:
    """The documents whose language is recognised; a missing ``lang`` is filled in.

    Documents in no learned language go, and so do those without a letter.
    """
    column = free_name(docs, "language")
    named = with_language(docs, column)
    recognised = ~F.col(f"{column}.foreign") & (F.col(f"{column}.score") >= least_score)
    return (
        named.filter(recognised)
        .withColumn("lang", F.coalesce("lang", f"{column}.lang_pred"))
        .drop(column)
    )
