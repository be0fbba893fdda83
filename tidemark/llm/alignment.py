"""Align the tokens of two tokenizers over the same bytes.

Two pointers run through the ends of a text's tokens, one for each tokenizer, and
the one that is behind moves on; where both ends agree, the two tokens are linked and
the text is cut into groups.  All documents of a batch move at once: one vector holds
their pointers, each step advances every document, and finished ones drop out.  Long
documents are first cut at some ends that both tokenizers share, so that no document
keeps the others waiting.
"""

from __future__ import annotations

import hashlib
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.tokenizing import PieceEncoder, tokenizer_file
from tidemark.llm.workers import held, in_small_batches
from tidemark.session import stored
from tidemark.sources.tables import read_table

SPACE = "▁"
#: Tokens of the first tokenizer between two places where a long document may be cut.
SECTION = 400

Batches = Iterator[pa.RecordBatch]


class ByteTokens:
    """A byte-level vocabulary; special tokens' names in texts are ordinary text."""

    def __init__(self, ranks: bytes):
        self.encoder = PieceEncoder(ranks, special_tokens={})
        self.bytes = [self.encoder.encoding.decode_single_token_bytes(k) for k in range(self.encoder.encoding.n_vocab)]

    def encode(self, text: str) -> np.ndarray:
        return np.frombuffer(self.encoder.encode(" " + text), self.encoder.number).astype(np.int64)


class PieceTokens:
    """A SentencePiece vocabulary, which puts a space before each text itself.

    Where no piece goes on over a space, the words of a text are encoded one by one
    and remembered; texts with spaces in a row or at an end are encoded whole.
    """

    def __init__(self, model: bytes, remembered: int = 500_000):
        from sentencepiece import SentencePieceProcessor

        self.model = SentencePieceProcessor(model_proto=model)
        pieces = [self.model.id_to_piece(k) for k in range(len(self.model))]
        self.bytes = [
            bytes([int(piece[3:5], 16)]) if self.model.is_byte(k) else piece.replace(SPACE, " ").encode()
            for k, piece in enumerate(pieces)
        ]
        self.by_word = not any(SPACE in piece.lstrip(SPACE) for piece in pieces)
        self.known: dict[str, bytes] = {}
        self.remembered = remembered

    def encode(self, text: str) -> np.ndarray:
        words = text.split(" ")
        if not self.by_word or "" in words or SPACE in text:
            return np.array(self.model.encode(text, num_threads=1), np.int64)
        known = self.known
        if len(known) > self.remembered:
            known.clear()
        new = [word for word in set(words) if word not in known]
        if new:
            for word, ids in zip(new, self.model.encode(new, num_threads=1), strict=True):
                known[word] = array("i", ids).tobytes()
        return np.frombuffer(b"".join(map(known.__getitem__, words)), np.int32).astype(np.int64)


def common_ends(ends_a: np.ndarray, ends_b: np.ndarray, section: int = SECTION) -> tuple[np.ndarray, np.ndarray]:
    """Places in two ascending arrays, which end alike, whose values agree.

    The arrays are the token ends of all documents, one behind the other.
    """
    marks = np.append(np.arange(section, len(ends_a), section), len(ends_a)) - 1
    found = np.searchsorted(ends_b, ends_a[marks])
    shared = ends_b[found] == ends_a[marks]
    stop = marks[shared] + 1
    a, b = np.append(0, stop[:-1]), np.append(0, found[shared][:-1] + 1)
    links_a, links_b = [], []
    while len(a):
        end_a, end_b = ends_a[a], ends_b[b]
        both = end_a == end_b
        links_a.append(a[both])
        links_b.append(b[both])
        a, b = a + (end_a <= end_b), b + (end_b <= end_a)
        running = a < stop
        if not running.all():
            a, b, stop = a[running], b[running], stop[running]
    return np.sort(np.concatenate(links_a)), np.sort(np.concatenate(links_b))


class Aligner:
    """Both tokenizers, and the texts of their ids with the marks that may follow them."""

    def __init__(self, ranks: bytes, model: bytes):
        self.a, self.b = ByteTokens(ranks), PieceTokens(model)
        self.size_a, self.size_b = len(self.a.bytes), len(self.b.bytes)
        self.lengths_a = np.array([len(x) for x in self.a.bytes])
        self.lengths_b = np.array([len(x) for x in self.b.bytes])
        self.texts = [f"{k}{mark}" for n, marks in ((self.size_a, ",|"), (self.size_b, ",;")) for mark in marks for k in range(n)]

    def tokens(self, text: str | None) -> tuple[np.ndarray, np.ndarray] | None:
        """Ids of both tokenizers; None where their bytes are not those of the text."""
        if not text:
            return None
        raw = b" " + text.encode()
        pair = self.a.encode(text), self.b.encode(text)
        for own, ids in zip((self.a, self.b), pair, strict=True):
            if b"".join(map(own.bytes.__getitem__, ids.tolist())) != raw:
                return None
        return pair

    def align(self, texts: list[str | None]) -> list[tuple[int, int, np.ndarray, str]]:
        """For each text: number of tokens of both kinds, links (id a * size b + id b) and groups.

        Groups are written as ``a1,a2|b1;a3|b2,b3``.
        """
        rows: list = [(0, 0, np.zeros(0, np.int64), "")] * len(texts)
        pairs = [(k, pair) for k, text in enumerate(texts) if (pair := self.tokens(text))]
        if not pairs:
            return rows
        all_a, all_b = (np.concatenate([pair[side] for _, pair in pairs]) for side in (0, 1))
        cut_a, cut_b = common_ends(np.cumsum(self.lengths_a[all_a]), np.cumsum(self.lengths_b[all_b]))
        links = all_a[cut_a] * self.size_b + all_b[cut_b]
        # a group's tokens of the second kind follow those of the first
        group_a = np.searchsorted(cut_a, np.arange(len(all_a)))
        group_b = np.searchsorted(cut_b, np.arange(len(all_b)))
        written = np.empty(len(all_a) + len(all_b), np.int64)
        marked_a, marked_b = all_a.copy(), all_b + 2 * self.size_a
        marked_a[cut_a] += self.size_a
        marked_b[cut_b] += self.size_b
        written[np.arange(len(all_a)) + np.append(0, cut_b + 1)[group_a]] = marked_a
        written[np.arange(len(all_b)) + cut_a[group_b] + 1] = marked_b
        at_a = at_b = at_link = 0
        for k, (a, b) in pairs:
            end_a, end_b = at_a + len(a), at_b + len(b)
            end_link = int(np.searchsorted(cut_a, end_a))
            groups = "".join(map(self.texts.__getitem__, written[at_a + at_b : end_a + end_b].tolist()))
            rows[k] = len(a), len(b), links[at_link:end_link], groups[:-1]
            at_a, at_b, at_link = end_a, end_b, end_link
        return rows


def align(docs: DataFrame, ranks: bytes, model: bytes) -> DataFrame:
    """For each row of ``docs`` (doc_id, text): doc_id, n_a, n_b, n_groups, n_links,
    n_best, count_sum, groups_sha256.

    A pair of ids counts as often as it is linked in all documents; ``n_best`` are
    the links whose pair counts most among those of its second id, and ``count_sum``
    adds up the counts of all links.  Null and empty texts, and those that a
    tokenizer does not give back byte for byte, have no tokens: zeros and an empty
    digest.  Repeated rows count each; an empty table gives no rows; other columns
    are ignored.
    """

    def linked(batches: Batches) -> Batches:
        aligner = held(Aligner, ranks, model)
        for batch in batches:
            rows = aligner.align(batch.column("text").to_pylist())
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    pa.array([r[0] for r in rows], pa.int64()),
                    pa.array([r[1] for r in rows], pa.int64()),
                    pa.array([r[2].astype("<u4").tobytes() for r in rows], pa.binary()),
                    pa.array([hashlib.sha256(r[3].encode()).hexdigest() if r[3] else "" for r in rows]),
                ],
                names=["doc_id", "n_a", "n_b", "links", "groups_sha256"],
            )

    def count(batches: Batches) -> Batches:
        for batch in batches:
            links, n = np.unique(np.frombuffer(b"".join(batch.column("links").to_pylist()), "<u4"), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(links, pa.int64()), pa.array(n)], names=["link", "n"])

    documents = stored(
        in_small_batches(docs)
        .select("doc_id", "text")
        .mapInArrow(linked, "doc_id long, n_a long, n_b long, links binary, groups_sha256 string"),
        "aligned_documents",
    )
    # Two tokens that end together: one's bytes end the other's.  So there are at most as many
    # different pairs as both vocabularies have bytes, however large the corpus is.
    counted = documents.select("links").mapInArrow(count, "link long, n long").groupBy("link").agg(F.sum("n").alias("n"))
    counts = counted.orderBy("link").toPandas()
    known, n = counts.link.to_numpy(np.int64), counts.n.to_numpy(np.int64)
    size_b = len(PieceTokens(model).bytes)
    most = np.zeros(size_b, np.int64)
    np.maximum.at(most, known % size_b, n)
    best = n == most[known % size_b]

    def summed(batches: Batches) -> Batches:
        for batch in batches:
            rows = [np.searchsorted(known, np.frombuffer(raw, "<u4")) for raw in batch.column("links").to_pylist()]
            lengths = pa.array([len(at) for at in rows], pa.int64())
            yield pa.RecordBatch.from_arrays(
                [
                    *(batch.column(name) for name in ("doc_id", "n_a", "n_b")),
                    lengths,
                    lengths,
                    pa.array([int(best[at].sum()) for at in rows], pa.int64()),
                    pa.array([int(n[at].sum()) for at in rows], pa.int64()),
                    batch.column("groups_sha256"),
                ],
                names=["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"],
            )

    return documents.mapInArrow(
        summed,
        "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string",
    )


def document_alignments(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How the tokens of a byte-level and a SentencePiece tokenizer line up in every document."""
    files = (tokenizer_file(name, tokenizer_dir) for name in ("byte_bpe_50k.tiktoken", "piece_bpe_32k.model"))
    return align(read_table(spark, folder, "documents"), *files)
