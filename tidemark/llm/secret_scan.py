"""Find secrets in texts by patterns and by what literals are assigned to.

Besides fixed patterns, the text is lexed as source or configuration code, which
gives pairs of names and the literals assigned to them.  An assigned name that stands
on a right-hand side is replaced by its literal.  A literal counts as a secret when
its target's name is sensitive and the literal looks like a credential.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections import Counter

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.workers import free_name, in_small_batches
from tidemark.sources.tables import read_table

ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A
)
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
KINDS = ("assign", "access", "hex", "literal")

#: The lexer's tokens.  A quote opens a string only where a value can begin, not in ``don't``.
TOKEN = re.compile(
    r"""
    (?<![\w"])(?P<long>"{3}(?:[^"\\]|\\.|"(?!""))*+"{3}|'{3}(?:[^'\\]|\\.|'(?!''))*+'{3})
    | "(?P<double>(?:[^"\\\n]|\\.)*+)"
    | (?<![\w&)\]])'(?P<single>(?:[^'\\\n]|\\.)*+)'
    | `(?P<back>[^`\n]*+)`
    | (?P<name>[A-Za-z_$][\w$]*+(?:(?:\.|-|->|::)[A-Za-z_$][\w$]*+)*+)
    | (?P<block>:[\x20\t]*+[|>][+-]?[\x20\t]*+\n(?=[\x20\t]))
    | (?P<sign>[=!<>]=|:=|=>|[:=+,;(){}\n])
    """,
    re.X | re.S | re.A,
)
STRINGS = {"long", "double", "single", "back"}
BLOCK_LINE = re.compile(r"[\x20\t]++([^\n]*+)(?:\n|\Z)")
#: Calls that give their first argument, or the one after a name, to what they are called.
SETTER = re.compile(r"(?:.*[.>:])?(?:set|with|add|put)(?=[A-Z_]|\Z)", re.S)
#: Unquoted values: ``KEY=value``, and a line that is only ``key: value`` or ``key = value``.
ENVIRONMENT = re.compile(r"""(?<![\w.-])([A-Za-z_][\w.-]*+)=([^\s"'`,;(){}\[\]<>&|]++)(?![(\[{])""", re.A)
CONFIGURATION = re.compile(
    r"""^[\x20\t]*+(?:-\x20++)?["']?([A-Za-z_][\w.-]*+)["']?[\x20\t]*+[:=][\x20\t]*+([^\s"'`,;(){}\[\]<>]++)[\x20\t\r]*+$""", re.M | re.A
)
ELEMENT = re.compile(r"<([A-Za-z_][\w.:-]*+)[^<>]*+>([^<>]++)</")
HEADER = re.compile(r"""authorization["']?\s*+[:=,]\s*+["']?(?:bearer|basic|token)\x20++([\w.~+/=-]++)""", re.I | re.A)
#: Words of declarations, which name nothing.
DECLARING = set(
    "any bool byte bytes char const double export final float int integer let long mut number object private public "
    "readonly rune static str string String text val var".split()
)
NAME_PARTS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])|[0-9]+")
#: How strongly a part of a name points at a credential.
SENSITIVE = {
    "password": 1.0, "passwd": 1.0, "passphrase": 1.0, "pwd": 1.0, "secret": 1.0, "credential": 0.9,
    "credentials": 0.9, "apikey": 1.0, "token": 0.9, "auth": 0.6, "bearer": 0.8, "private": 0.5, "key": 0.5,
    "access": 0.3, "signing": 0.4, "encryption": 0.4, "api": 0.3,
}
PLACEHOLDER = re.compile(r"(?i)\A(?:<.*>|\$.*|%.*%|\{.*\}|x+|\*+|changeme|example.*|your[-_ ].*|none|null|true|false|todo)\Z")


STRONG = [part for part, weight in SENSITIVE.items() if weight > 0.6]
WEAK = "|".join(part for part, weight in SENSITIVE.items() if weight < 0.6)
WEAK_PAIR = re.compile(rf"(?:{WEAK})[\w.$:>-]*?(?:{WEAK}|auth)|auth[\w.$:>-]*?(?:{WEAK})", re.A)
AUTH = re.compile(r"(?i:auth)(?:(?![a-z])|(?i:orization)\W)")


def may_name_secrets(text: str) -> bool:
    """False where no name can be sensitive: that takes one strong part or two weak ones."""
    lower = text.lower()
    return (
        any(part in lower for part in STRONG)
        or "auth" in lower and AUTH.search(text) is not None
        or WEAK_PAIR.search(lower) is not None
    )


def name_score(name: str) -> float:
    """How sensitive a target's name is; parts of a name add up."""
    parts = [part.lower() for part in NAME_PARTS.findall(name)]
    return min(1.0, sum(SENSITIVE.get(part, 0) for part in parts))


def literal_score(value: str) -> float:
    """How much a literal looks like a credential: bits of entropy, up to 1 at 24.

    The lines of a longer literal count together, without the frame of a key.
    """
    if "\n" in value:
        value = "".join(line.strip() for line in value.split("\n") if not line.lstrip().startswith("-----"))
    if len(value) < 6 or PLACEHOLDER.match(value) or any(map(str.isspace, value)) or "://" in value:
        return 0.0
    n = len(value)
    return min(1.0, -sum(c * math.log2(c / n) for c in Counter(value).values()) / 24)


Spans = list[tuple[int, int]]


class Lexer:
    """Pair the literals of a text with the names that they are assigned to.

    ``literals`` are the spans of those that count as secrets.  A literal may reach its
    name through other names, in pieces joined by ``+``, as the argument of a setter or
    as an indented block.  A name or call on the right-hand side is no literal.
    """

    def __init__(self, text: str):
        self.text = text
        self.known: dict[str, Spans] = {}
        self.literals: set[tuple[int, int]] = set()
        self.tokens = [(m.lastgroup, *m.span(m.lastgroup)) for m in TOKEN.finditer(text)]
        self.tokens.append(("sign", len(text), len(text)))
        self.pair_quoted()
        for pattern in (ENVIRONMENT, CONFIGURATION):
            for m in pattern.finditer(text):
                if any(map(str.isdigit, m[2])):  # a bare word says nothing
                    self.assign([m[1]], [m.span(2)])
        for m in ELEMENT.finditer(text):
            self.assign([m[1]], [m.span(2)])
        for m in HEADER.finditer(text):
            self.assign(["bearer token"], [m.span(1)])

    def assign(self, names: list[str], value: Spans, typed: int | None = None) -> None:
        """Give ``value`` to ``names``, of which those after the first ``typed`` may be types."""
        self.known.update(dict.fromkeys(names[:typed], value))
        sensitive = max(map(name_score, names))
        if sensitive >= 0.6 and sensitive * literal_score("".join(self.text[a:b] for a, b in value)) >= 0.6:
            self.literals.update(value)

    def value_at(self, at: int) -> tuple[Spans, int]:
        """The literals that make up the value from token ``at`` on, and the token after it.

        Each literal counts once, so that values do not double with every ``s = s + s``.
        """
        found: Spans = []
        opened = joined = False
        while True:
            kind, start, end = self.tokens[at]
            sign = self.text[start:end] if kind == "sign" else ""
            if kind in STRINGS and (joined or opened or not found):
                cut = 3 if kind == "long" else 0
                found.append((start + cut, end - cut))
            elif kind == "name" and self.tokens[at + 1][0] in STRINGS and self.tokens[at + 1][1] - end <= 1:
                pass  # the mark of a raw or formatted string
            elif kind == "name" and (joined or not found) and self.text[end : end + 1] != "(":
                found += self.known.get(self.text[start:end], [])
            elif sign == "(" and not found and not opened:
                opened = True
            elif sign != "+" and not (sign == "\n" and (opened or joined)):
                return list(dict.fromkeys(found)), at
            joined = sign == "+" or joined and sign == "\n"
            at += 1

    def block_at(self, at: int) -> Spans:
        """The indented lines from position ``at`` on, as one span."""
        start = None
        while line := BLOCK_LINE.match(self.text, at):
            start, stop, at = start if start is not None else line.start(1), line.end(1), line.end()
        return [(start, stop)] if start is not None else []

    def pair_quoted(self) -> None:
        names: list[str] = []
        typed = None  # how many names came before the colon that opens a type
        at = 0
        while at < len(self.tokens) - 1:
            kind, start, end = self.tokens[at]
            at += 1
            word = self.text[start:end]
            value: Spans = []
            if kind == "name" and word in DECLARING:
                continue
            if kind == "name" or kind in STRINGS:
                names.append(word)
            elif kind == "block":
                value, targets = self.block_at(end), names[-1:]
            elif word in ("=", ":="):
                (value, after), targets = self.value_at(at), names
            elif word in (":", "=>"):
                (value, after), targets = self.value_at(at), names[-1:]
            elif word == "(" and names and SETTER.match(names[-1]):
                targets = names[-1:]
                if self.tokens[at][0] in STRINGS and self.text[slice(*self.tokens[at + 1][1:])] == ",":
                    targets = [self.text[slice(*self.tokens[at][1:])]]
                    at += 2
                value, after = self.value_at(at)
            elif word != "+":
                names, typed = [], None
            if value and targets:
                self.assign(targets, value, typed)
                names, typed, at = [], None, at if kind == "block" else after
            elif word == ":":
                typed = len(names)


def assigned_literals(text: str) -> Spans:
    """Spans of literals that reach a sensitive name, directly or through another name."""
    return sorted(Lexer(text).literals) if may_name_secrets(text) else []


def secret_spans(text: str) -> list[tuple[int, int, int]]:
    """All spans (start, kind, end) in order; kinds count as in ``KINDS``.

    A literal inside a span of another kind is not listed again.
    """
    spans = [(m.start(), 1, m.end()) for m in ACCESS.finditer(text)]
    spans += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    spans += [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    spans.sort()
    literals, base, reach = [], iter([*spans, (len(text) + 1, 0, 0)]), 0
    following = next(base)
    for start, end in assigned_literals(text):
        while following[0] <= start:
            reach, following = max(reach, following[2]), next(base)
        if end > reach:
            literals.append((start, 3, end))
    return sorted(spans + literals)


def joined(spans: list[tuple[int, int, int]]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in spans)


def redacted(text: str, spans: list[tuple[int, int, int]]) -> str:
    """The text with each run of overlapping spans replaced by a mark."""
    parts, at = [], 0
    for start, _, end in spans:
        if start >= at:
            parts += [text[at:start], "[secret]"]
        at = max(at, end)
    return "".join(parts) + text[at:]


def scanned(texts: pd.Series) -> pd.DataFrame:
    rows = []
    for text in texts:
        spans = secret_spans(text or "")
        base = [s for s in spans if s[1] < 3]
        counts = [sum(s[1] == kind for s in base) for kind in range(3)]
        clean = redacted(text, spans) if spans else None
        rows.append((*counts, hashlib.sha256(joined(base).encode()).hexdigest(), joined(spans), clean))
    return pd.DataFrame(rows, columns=["n_assign", "n_access", "n_hex", "base_sha256", "spans", "clean_text"])


def with_secrets(docs: DataFrame, column: str) -> DataFrame:
    """Add to ``docs`` (text) a struct ``column``: counts by kind, spans in code
    points and, where there are any, the text without them.

    Null and empty texts have no spans; repeated rows are scanned each; other
    columns stay as they are.
    """
    scan = F.pandas_udf(
        scanned, "n_assign long, n_access long, n_hex long, base_sha256 string, spans string, clean_text string"
    )
    return in_small_batches(docs).withColumn(column, scan("text"))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Number, place and digest of the secrets in every document."""
    found = with_secrets(read_table(spark, folder, "documents").select("doc_id", "text"), "found")
    return found.select("doc_id", "found.*").drop("clean_text")


def without_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with a mark in place of each secret and ``n_chars``, where there is one, to match."""
    column = free_name(docs, "found")
    text = F.col(f"{column}.clean_text")
    changed = {"text": F.coalesce(text, "text")}
    if "n_chars" in docs.columns:
        changed["n_chars"] = F.when(text.isNotNull(), F.length(text).cast("long")).otherwise(F.col("n_chars"))
    return with_secrets(docs, column).withColumns(changed).drop(column)
