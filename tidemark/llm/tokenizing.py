"""Token ids of whole texts, reusing the ids of pieces already seen."""

from __future__ import annotations

import base64
import os
from array import array

#: How tokenizers of this family split a text before merging.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SPECIAL_TOKENS = {"<|endoftext|>": 50256}


def tokenizer_file(name: str, folder: str | None = None) -> bytes:
    """Content of a tokenizer file; ``folder`` defaults to ``$TOKENIZER_DIR``.

    The Spark driver reads it once and ships it with the tasks, so executors
    need no copy of the file.
    """
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as f:
        return f.read()


class _Whole(Exception):
    """The text must be encoded as a whole."""


class PieceEncoder(dict[str, bytes]):
    """Encode texts with a byte-level BPE vocabulary, piece by piece.

    Such a tokenizer never merges across a single space between two visible
    characters, so a text's ids are the ids of its space-separated pieces in
    order, each with its leading space.  The dictionary remembers the ids of
    pieces.  A text with other runs of white space next to a space is encoded as
    a whole.
    """

    def __init__(self, ranks: bytes, remembered: int = 500_000, special_tokens: dict[str, int] = SPECIAL_TOKENS):
        import tiktoken

        super().__init__()
        pairs = map(bytes.split, ranks.splitlines())
        self.encoding = tiktoken.Encoding(
            "pieces",
            pat_str=PATTERN,
            mergeable_ranks={base64.b64decode(token): int(rank) for token, rank in pairs},
            special_tokens=special_tokens,
        )
        self.code, self.number = ("H", "<u2") if self.encoding.n_vocab <= 1 << 16 else ("I", "<u4")
        self.remembered = remembered

    def _encode(self, text: str) -> bytes:
        if "<|" in text:
            ids = self.encoding.encode(text, allowed_special="all")
        else:
            ids = self.encoding.encode_ordinary(text)
        return array(self.code, ids).tobytes()

    def __missing__(self, piece: str) -> bytes:
        if not piece or piece[0].isspace() or piece[-1].isspace():
            raise _Whole
        ids = self[piece] = self._encode(" " + piece)
        return ids

    def encode(self, text: str) -> bytes:
        """The ids as little-endian numbers of type ``number``."""
        if len(self) > self.remembered:
            self.clear()
        first, *rest = text.split(" ")
        if rest and first[-1:].isspace():
            return self._encode(text)
        try:
            return self._encode(first) + b"".join(map(self.__getitem__, rest))
        except _Whole:
            return self._encode(text)
