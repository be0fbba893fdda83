"""Keep or reject documents by how their characters and words are distributed.

A document's histogram of character classes and its histogram of common words
are compared with those of its language by Jensen-Shannon distance.  The language
references are counted over all documents.  Short documents are not judged by
distributions, which need a minimum of text to mean anything.  Counts of repeated
word windows and of words add plain rules.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.workers import free_name, in_small_batches
from tidemark.sources.tables import read_table

SPACES = b" \t\n\x0b\x0c\r"
SYMBOLS = b"#*$%&|<>"
#: Classes of UTF-8 bytes: lower case, upper case, digits, spaces, punctuation,
#: symbols, other ASCII, first bytes of other characters.  -1: their later bytes.
CLASSES = 8
CLASS_OF = np.full(256, 6, np.int8)
CLASS_OF[list(b"abcdefghijklmnopqrstuvwxyz")] = 0
CLASS_OF[list(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ")] = 1
CLASS_OF[list(b"0123456789")] = 2
CLASS_OF[list(SPACES)] = 3
CLASS_OF[list(b".,;:!?'\"()-")] = 4
CLASS_OF[list(SYMBOLS)] = 5
CLASS_OF[0x80:0xC0] = -1
CLASS_OF[0xC0:] = 7

#: So many different words of a task are counted before their counts are passed on.
HELD_WORDS = 200_000

MEASURES = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"


def class_counts(raw: bytes) -> np.ndarray:
    return np.bincount(CLASS_OF[np.frombuffer(raw, np.uint8)] + 1, minlength=CLASSES + 1)[1:]


def repeated_words(words: list[bytes], size: int = 5) -> int:
    """Number of words in windows of ``size`` words that occur twice or more."""
    n = len(words) - size + 1
    if n < 2:
        return 0
    codes = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    windows = np.zeros(n, np.uint64)
    for k in range(size):  # a 64-bit polynomial; unequal windows agree with odds of about 2 ** -64
        windows = windows * np.uint64(0x9E3779B97F4A7C15) + codes[k : k + n]
    order = np.argsort(windows)
    same = windows[order][1:] == windows[order][:-1]
    starts = order[np.append(same, False) | np.append(False, same)]
    steps = np.zeros(len(words) + 1, np.int64)
    steps[starts] += 1
    steps[starts + size] -= 1
    return int((np.cumsum(steps) > 0).sum())


def measures(raw: bytes, words: list[bytes], classes: np.ndarray) -> tuple[int, int, int, int, int]:
    """n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words of a text."""
    lines = [line for line in raw.split(b"\n") if line.strip()]
    return (
        len(words),
        int(classes.sum() - classes[3]),
        int(classes[5]),
        len(lines) - len(set(lines)),
        repeated_words(words),
    )


def distance(counts: np.ndarray, reference: np.ndarray) -> np.ndarray:
    """Jensen-Shannon distance (0 to 1) of one histogram to each reference row."""
    p = counts / max(counts.sum(), 1)
    q = reference / np.maximum(reference.sum(axis=-1, keepdims=True), 1)
    middle = (p + q) / 2
    with np.errstate(divide="ignore", invalid="ignore"):
        left = np.where(p > 0, p * np.log2(p / middle), 0).sum(axis=-1)
        right = np.where(q > 0, q * np.log2(q / middle), 0).sum(axis=-1)
    return np.sqrt(np.clip((left + right) / 2, 0, 1))


def references(docs: DataFrame, common_words: int = 50) -> dict[str, tuple[np.ndarray, dict[bytes, int]]]:
    """For each language: counts of its character classes, and its most common
    words with their counts; the empty word stands for all others.

    Every word of every document with a language counts.
    """

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        words: dict[str, Counter[bytes]] = defaultdict(Counter)
        classes: dict[str, np.ndarray] = defaultdict(lambda: np.zeros(CLASSES, np.int64))

        def counted() -> pd.DataFrame:
            rows = [(lang, k, b"", n) for lang, own in classes.items() for k, n in enumerate(own.tolist())]
            rows += [(lang, -1, b"", own.total()) for lang, own in words.items()]
            rows += [(lang, -1, word, n) for lang, own in words.items() for word, n in own.items()]
            return pd.DataFrame(rows, columns=["lang", "class", "word", "n"])

        for frame in frames:
            for lang, text in zip(frame.lang, frame.text, strict=True):
                raw = text.encode()
                words[lang].update(raw.split())
                classes[lang] += class_counts(raw)
            if sum(map(len, words.values())) > HELD_WORDS:
                yield counted()
                words.clear()
                classes.clear()
        yield counted()

    most_first = Window.partitionBy("lang", "class").orderBy(F.desc("n"), "word")
    counted = (
        docs.select("lang", "text")
        .dropna()
        .mapInPandas(count, "lang string, class int, word binary, n long")
        .groupBy("lang", "class", "word")
        .agg(F.sum("n").alias("n"))
        .withColumn("place", F.row_number().over(most_first))
        .filter(F.col("place") <= common_words + 1)  # the total of all words is among them
    )
    found: dict[str, tuple[np.ndarray, dict[bytes, int]]] = {}
    for lang, kind, word, n, _ in counted.orderBy("place").collect():  # a few dozen rows for each language
        classes, words = found.setdefault(lang, (np.zeros(CLASSES), {}))
        if kind >= 0:
            classes[kind] = n
        else:
            words[bytes(word)] = n
    for _, words in found.values():
        words[b""] = words.get(b"", 0) - sum(n for w, n in words.items() if w)
    return found


def with_quality(
    docs: DataFrame,
    column: str,
    least_chars: int = 200,
    least_words: int = 60,
    class_limit: float = 0.3,
    word_limit: float = 0.45,
) -> DataFrame:
    """Add to ``docs`` (text, lang) a struct ``column`` with each text's measures,
    its distances and the verdict ``kept``.

    Rejected are texts of fewer than 10 words, texts with more than a fifth of
    their words in repeated five-word windows, and texts whose character classes
    (from ``least_chars`` characters) or common words (from ``least_words`` words)
    are farther from their language than the limits.  A text without a known
    language is compared with the nearest one.  Null and empty texts have no words
    and are rejected; distances that do not apply are null.  Repeated rows are judged
    each and count each in the references; other columns stay as they are.
    """
    known = references(in_small_batches(docs))
    langs = sorted(known)
    classes = np.array([known[lang][0] for lang in langs]).reshape(-1, CLASSES)
    words = [known[lang][1] for lang in langs]

    @F.pandas_udf(f"{MEASURES}, class_distance double, word_distance double, base_failed boolean, kept boolean")
    def judge(texts: pd.Series, of: pd.Series) -> pd.DataFrame:
        tables = []
        for listed in words:
            places = {w: k for k, w in enumerate(listed)}
            tables.append((places, np.array(list(listed.values()), np.float64)))
        rows = []
        for text, lang in zip(texts, of, strict=True):
            raw = (text or "").encode()
            split = raw.split()
            own = class_counts(raw)
            base = measures(raw, split, own)
            failed = base[0] < 10 or 100 * base[4] > 20 * base[0]
            chosen = [langs.index(lang)] if lang in known else range(len(langs))
            by_class = by_word = None
            if chosen and own.sum() >= least_chars:
                by_class = float(distance(own, classes[chosen]).min())
            if chosen and base[0] >= least_words:
                by_word = min(
                    float(
                        distance(
                            np.bincount(
                                [tables[k][0].get(w, tables[k][0][b""]) for w in split], minlength=len(tables[k][1])
                            ),
                            tables[k][1],
                        )
                    )
                    for k in chosen
                )
            far = (by_class or 0) > class_limit or (by_word or 0) > word_limit
            rows.append((*base, by_class, by_word, failed, not failed and not far))
        return pd.DataFrame(
            rows,
            columns=[*(m.split()[0] for m in MEASURES.split(", ")), "class_distance", "word_distance", "base_failed", "kept"],
        )

    return docs.withColumn(column, judge("text", "lang"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Measures, distances to the language's references and verdict of every document."""
    judged = with_quality(read_table(spark, folder, "documents").select("doc_id", "text", "lang"), "quality")
    return judged.select("doc_id", "quality.*")


def good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents that pass the quality rules, as they are."""
    column = free_name(docs, "quality")
    return with_quality(docs, column).filter(F.col(f"{column}.kept")).drop(column)
