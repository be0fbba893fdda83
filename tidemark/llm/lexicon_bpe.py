"""BPE encoding with a compiled lexicon of frequent words.

The corpus's frequent words and their ids form a minimal acyclic transducer:
words share prefixes and suffixes, and counts along the path number each word,
which gives its place in the table of ids.  Its arrays are one file that Spark
hands to every executor and that workers map into memory.  Words outside the
lexicon are merged exactly, pair by pair, many words at a time.
"""

from __future__ import annotations

import heapq
import json
import mmap
import unicodedata
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.tokenizing import tokenizer_file
from tidemark.llm.workers import held, in_small_batches
from tidemark.session import shared_file
from tidemark.sources.tables import read_table

#: How the tokenizer splits its normalised text into words.
WORDS = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
WORD_END = "</w>"


def byte_letters() -> list[str]:
    """The letter that stands for each byte: visible Latin-1 characters for
    themselves, the other bytes in order from U+0100."""
    visible = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return [chr(b) if b in visible else chr(next(others)) for b in range(256)]


class Merger:
    """The tokenizer's vocabulary and exact merging of single words."""

    def __init__(self, content: bytes):
        import regex

        model = json.loads(content)
        self.vocabulary: dict[str, int] = model["model"]["vocab"]
        self.ranks = {tuple(pair): rank for rank, pair in enumerate(model["model"]["merges"])}
        self.special = {t["content"]: t["id"] for t in model["added_tokens"]}
        self.tokens = {i: t for t, i in (self.vocabulary | self.special).items()}
        self.letters = byte_letters()
        self.first, self.last = (
            np.array([self.vocabulary[letter + end] for letter in self.letters], np.int64) for end in ("", WORD_END)
        )
        numbered = [(self.vocabulary[a] << 32 | self.vocabulary[b], rank, self.vocabulary[a + b]) for (a, b), rank in self.ranks.items()]
        self.pairs, self.pair_ranks, joined = np.array(sorted(numbered), np.int64).reshape(-1, 3).T.copy()
        self.none = int(self.pair_ranks.max(initial=-1)) + 1
        self.joined = np.zeros(self.none, np.int64)
        self.joined[self.pair_ranks] = joined
        self.split_words = regex.compile(WORDS).findall
        self.split_special = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")").split

    def words(self, piece: str) -> list[str]:
        """The words of a piece of text; special tokens stay as they are."""
        found = []
        for k, part in enumerate(self.split_special(piece) if "<" in piece else [piece]):
            if k % 2:
                found.append(part)
            else:
                # each sigma by itself: no final form at the end of a word
                lower = unicodedata.normalize("NFC", part).replace("Σ", "σ").lower()
                found += [lower] if lower.isalpha() else self.split_words(lower)
        return found

    def _merge_short(self, symbols: list[str]) -> list[str]:
        """Merge by searching all pairs each time, which is faster for few symbols."""
        ranks, none = self.ranks, len(self.ranks)
        pairs = [ranks.get(pair, none) for pair in zip(symbols, symbols[1:], strict=False)]
        while pairs and (best := min(pairs)) < none:
            k = pairs.index(best)
            symbols[k : k + 2] = [symbols[k] + symbols[k + 1]]
            del pairs[k]
            if k < len(pairs):
                pairs[k] = ranks.get((symbols[k], symbols[k + 1]), none)
            if k:
                pairs[k - 1] = ranks.get((symbols[k - 1], symbols[k]), none)
        return symbols

    def _ranks_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of each pair of ids, ``none`` for those that never merge; -1 is no id."""
        if not len(self.pairs):
            return np.full(left.shape, self.none)
        wanted = left << 32 | right
        at = np.minimum(np.searchsorted(self.pairs, wanted), len(self.pairs) - 1)
        return np.where((self.pairs[at] == wanted) & (right >= 0), self.pair_ranks[at], self.none)

    def _merge_together(self, words: list[bytes]) -> list[list[int]]:
        """Merge words of similar length: each pass joins the best pair of every word."""
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        ends = np.cumsum(lengths)
        raw = np.frombuffer(b"".join(words), np.uint8)
        letters = self.first[raw]
        letters[ends - 1] = self.last[raw[ends - 1]]
        width = int(lengths.max())
        symbols = np.full((len(words), width), -1)
        symbols[np.arange(width) < lengths[:, None]] = letters
        merged = np.full_like(symbols, -1)
        own, ranks = np.arange(len(words)), self._ranks_of(symbols[:, :-1], symbols[:, 1:])
        while len(own):
            width = symbols.shape[1]
            if width > 1:
                best = ranks.argmin(1)
                rank = ranks[np.arange(len(own)), best]
                going = rank < self.none
            else:
                going = np.zeros(len(own), bool)
            merged[own[~going], :width] = symbols[~going]
            own = own[going]
            if not len(own):
                break
            symbols, ranks, best, rank = symbols[going], ranks[going], best[going], rank[going]
            rows, after = np.arange(len(own)), np.arange(width - 1) > best[:, None]
            symbols = np.where(after, symbols[:, 1:], symbols[:, :-1])
            symbols[rows, best] = self.joined[rank]
            ranks = np.where(np.arange(width - 2) >= best[:, None], ranks[:, 1:], ranks[:, :-1])
            for left, some in ((best, best < width - 2), (best - 1, best > 0)):
                r, k = rows[some], left[some]
                ranks[r, k] = self._ranks_of(symbols[r, k], symbols[r, k + 1])
        counts = (merged >= 0).sum(1)
        ids, stops = merged[merged >= 0].tolist(), np.cumsum(counts).tolist()
        return [ids[stop - n : stop] for stop, n in zip(stops, counts.tolist(), strict=True)]

    def merge_all(self, words: list[str]) -> dict[str, list[int]]:
        """Ids of each word, as ``merge`` gives them."""
        merged: dict[str, list[int]] = {}
        similar: dict[int, list[tuple[str, bytes]]] = {}
        for word in words:
            data = word.encode()
            if len(data) > 32 or word in self.special:
                merged[word] = self.merge(word)
            else:
                similar.setdefault(len(data) // 4, []).append((word, data))
        for group in similar.values():
            merged.update(zip([word for word, _ in group], self._merge_together([data for _, data in group]), strict=True))
        return merged

    def merge(self, word: str) -> list[int]:
        """Ids of a word: the pair of lowest rank is merged first, the leftmost of equals."""
        if word in self.special:
            return [self.special[word]]
        symbols: list[str | None] = [self.letters[b] for b in word.encode()]
        symbols[-1] += WORD_END
        n = len(symbols)
        if n <= 32:
            return [self.vocabulary[s] for s in self._merge_short(symbols)]
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        ranks = self.ranks
        heap = [(r, k) for k in range(n - 1) if (r := ranks.get((symbols[k], symbols[k + 1]))) is not None]
        heapq.heapify(heap)
        while heap:
            rank, k = heapq.heappop(heap)
            other = after[k]
            if symbols[k] is None or other >= n or ranks.get((symbols[k], symbols[other])) != rank:
                continue
            symbols[k] += symbols[other]
            symbols[other] = None
            after[k] = after[other]
            if after[k] < n:
                before[after[k]] = k
            for left in (before[k], k):
                if left >= 0 and after[left] < n:
                    pair = ranks.get((symbols[left], symbols[after[left]]))
                    if pair is not None:
                        heapq.heappush(heap, (pair, left))
        return [self.vocabulary[s] for s in symbols if s is not None]


def compile_lexicon(entries: dict[bytes, list[int]]) -> dict[str, np.ndarray]:
    """The minimal acyclic transducer of the entries, as flat arrays.

    ``edges`` holds state * 256 + byte in order, ``targets`` the next states and
    ``skipped`` how many words sort before those along the edge.  State 0 starts.
    """
    root: dict[int, object] = {}
    for word in sorted(entries):
        node = root
        for b in word:
            node = node.setdefault(b, {})
        node[-1] = True
    states: dict[tuple, int] = {}
    sizes: list[int] = []

    def state(node: dict) -> int:
        """Equal subtrees get one state, so suffixes are shared."""
        key = (-1 in node, *((b, state(child)) for b, child in node.items() if b >= 0))
        if key not in states:
            states[key] = len(states)
            sizes.append(key[0] + sum(sizes[target] for _, target in key[1:]))
        return states[key]

    last = state(root)
    edges = []
    for key, source in states.items():
        skipped = int(key[0])
        for b, target in sorted(key[1:]):
            edges.append(((last - source) * 256 + b, last - target, skipped))
            skipped += sizes[target]
    edges.sort()
    ids = [entries[word] for word in sorted(entries)]
    columns = np.array(edges, np.int64).reshape(-1, 3).T
    return {
        "edges": columns[0],
        "targets": columns[1],
        "skipped": columns[2],
        "final": np.array([int(key[0]) for key in reversed(states)], np.int64),
        "starts": np.cumsum([0, *map(len, ids)]).astype(np.int64),
        "ids": np.array([i for word in ids for i in word], np.int64),
    }


class Lexicon:
    """A compiled lexicon, mapped into memory."""

    def __init__(self, path: str):
        with open(path, "rb") as f:
            size = int.from_bytes(f.read(8), "little")
            sizes = json.loads(f.read(size))
            self.memory = mmap.mmap(f.fileno(), 0, access=mmap.ACCESS_READ)
        at = 8 + size
        for name, length in sizes.items():
            setattr(self, name, np.frombuffer(self.memory, np.int64, length, at))
            at += 8 * length

    def find(self, words: list[bytes]) -> np.ndarray:
        """The number of each word, -1 for those that are not in the lexicon."""
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        raw = np.frombuffer(b"".join(words), np.uint8)
        starts = np.cumsum(lengths) - lengths
        number, state = np.zeros(len(words), np.int64), np.zeros(len(words), np.int64)
        active = np.arange(len(words))
        for k in range(int(lengths.max(initial=0))):
            active = active[lengths[active] > k]
            if not len(active):
                break
            key = state[active] * 256 + raw[starts[active] + k]
            edge = np.minimum(np.searchsorted(self.edges, key), len(self.edges) - 1)
            known = self.edges[edge] == key
            number[active[~known]] = -1
            active, edge = active[known], edge[known]
            state[active] = self.targets[edge]
            number[active] += self.skipped[edge]
        return np.where((number >= 0) & (self.final[state] == 1), number, -1)


def lexicon_bytes(arrays: dict[str, np.ndarray]) -> bytes:
    """The lexicon as one file: length of the header, names and lengths, arrays."""
    header = json.dumps({k: len(v) for k, v in arrays.items()}).encode()
    header += b" " * (-len(header) % 8)
    return len(header).to_bytes(8, "little") + header + b"".join(v.tobytes() for v in arrays.values())


def frequent_pieces(docs: DataFrame, least_share: float = 0.0001) -> list[str]:
    """Space-separated pieces that make up at least ``least_share`` of some batch of texts.

    All documents are counted; at most 1 / least_share pieces of a batch pass.
    """

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            pieces = Counter(p for text in frame.text.dropna() for p in text.split(" "))
            least = max(2, least_share * pieces.total())
            yield pd.DataFrame([(p, n) for p, n in pieces.items() if n >= least], columns=["piece", "n"])

    counted = docs.select("text").mapInPandas(count, "piece string, n long").groupBy("piece").agg(F.sum("n").alias("n"))
    return [r.piece for r in counted.orderBy(F.desc("n"), "piece").limit(50_000).collect()]


class Encoder:
    """Encode texts; results of pieces already seen are remembered."""

    def __init__(self, content: bytes, name: str, remembered: int = 450_000):
        self.merger = Merger(content)
        self.digits = {i: str(i) for i in self.merger.tokens}
        self.lexicon = Lexicon(SparkFiles.get(name))
        self.remembered = remembered
        self.known: dict[str, tuple[str, str]] = {}

    def learn(self, pieces: list[str]) -> None:
        split = [self.merger.words(piece) for piece in pieces]
        words = list({word for found in split for word in found})
        numbers = self.lexicon.find([word.encode() for word in words]).tolist()
        starts, ids, token, digits = self.lexicon.starts, self.lexicon.ids, self.merger.tokens.__getitem__, self.digits.__getitem__
        coded = self.merger.merge_all([word for word, n in zip(words, numbers, strict=True) if n < 0])
        coded |= {word: ids[starts[n] : starts[n + 1]].tolist() for word, n in zip(words, numbers, strict=True) if n >= 0}
        for piece, found in zip(pieces, split, strict=True):
            of = coded[found[0]] if len(found) == 1 else [i for word in found for i in coded[word]]
            self.known[piece] = (" ".join(map(digits, of)), " ".join(map(token, of)))

    def encode(self, texts: list[str]) -> Iterator[tuple[str, str]]:
        """For each text its ids and its tokens, both joined by spaces."""
        if len(self.known) > self.remembered:
            self.known.clear()
        split = [text.split(" ") for text in texts]
        self.learn(list(set().union(*split).difference(self.known)))
        for pieces in split:
            found = [of for of in map(self.known.__getitem__, pieces) if of[0]]
            ids, tokens = zip(*found, strict=True) if found else ((), ())
            yield " ".join(ids), " ".join(tokens)


def with_tokens(docs: DataFrame, column: str, content: bytes) -> DataFrame:
    """Add to ``docs`` (text) a struct ``column``: the text's ids and their
    decoded text, as the tokenizer in ``content`` gives them.

    Null and empty texts have no ids and an empty decoded text.
    """
    merger = Merger(content)
    words = {w for piece in frequent_pieces(in_small_batches(docs)) for w in merger.words(piece)} - set(merger.special)
    lexicon = compile_lexicon({w.encode(): merger.merge(w) for w in words | {"a"}})
    name = shared_file(docs.sparkSession, lexicon_bytes(lexicon), "lexicon")

    def encode(texts: pd.Series) -> pd.DataFrame:
        known, rows, block, chars = held(Encoder, content, name), [], [], 0
        for text in texts:
            block.append(text or "")
            chars += len(block[-1])
            if chars > 2_000_000:
                rows += known.encode(block)
                block, chars = [], 0
        rows += known.encode(block)
        return pd.DataFrame(rows, columns=["ids", "decoded"])

    return docs.withColumn(column, F.pandas_udf(encode, "ids string, decoded string")("text"))


def document_tokens(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Number of tokens of every document, with digests of its ids and of the decoded text."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    coded = with_tokens(docs, "coded", tokenizer_file("word_bpe_49k.json", tokenizer_dir))
    ids = F.col("coded.ids")
    return coded.select(
        "doc_id",
        F.when(ids == "", 0).otherwise(F.length(ids) - F.length(F.translate(ids, " ", "")) + 1).cast("long").alias("n_tokens"),
        F.sha2(ids, 256).alias("ids_sha256"),
        F.sha2("coded.decoded", 256).alias("decoded_sha256"),
    )
