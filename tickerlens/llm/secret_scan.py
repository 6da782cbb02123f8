"""Secrets in texts: fixed credential patterns, and literals assigned to sensitive names.

Source and configuration syntax is read as name-literal pairs.  A name may be
given a literal, several joined by ``+`` or listed in brackets, also on the next
lines, or another name, whose literals it then takes over.  A literal counts as a secret if the name that it reaches
sounds like a credential and the literal looks generated rather than typed as
a placeholder.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerlens._shipping import ship_by_value
from tickerlens.llm.common import per_text

ship_by_value(__name__)

KINDS = ("assign", "access", "hex", "literal")
ASSIGN = re.compile(r"(password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)", re.I | re.A)
ASSIGN_HINTS = ("passw", "secret", "token", "apikey", "api_key")
ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
HEX = re.compile(r"[0-9a-f]{16,}")

#: A name and what gives it a value: ``=``, ``:``, ``:=`` or ``=>``.
NAME = re.compile(r"""(?<![\w.-])["']?([A-Za-z_][\w.-]*+)["']?\]?[ \t]*(?::=|=>|=(?!=)|:(?!:))[ \t]*""", re.A)
#: What may stand before a value: opening brackets, line breaks and the marks of YAML blocks.
BEFORE = re.compile(r"(?:[|>][+-]?[ \t]*(?=\n))?[\s(\[{\\]*")
OPERAND = re.compile(r"""(?:"(?:[^"\\\n]|\\.)*"|'(?:[^'\\\n]|\\.)*'|[A-Za-z0-9_][^\s,;"'()\[\]{}<>+]*)(?!["']?\]?[ \t]*(?:[:=]))""", re.A)
JOIN, LISTED = re.compile(r"[\s\\]*\+[\s\\]*"), re.compile(r"\s*[+,]\s*")
#: Words in a name that mark its value as a credential, with their weights.
SENSITIVE = {
    "password": 1.0, "passwd": 1.0, "pwd": 0.9, "passphrase": 1.0, "secret": 1.0, "token": 0.9, "apikey": 1.0,
    "credential": 0.9, "credentials": 0.9, "privatekey": 1.0, "accesskey": 1.0, "auth": 0.6, "key": 0.6,
}
PLACEHOLDER = re.compile(r"example|changeme|placeholder|your[_-]|dummy|xxxx|\*\*\*|\$\{|\{\{|%\(|^https?:", re.I)
NAME_PARTS = re.compile(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+|[0-9]+")


def name_weight(name: str) -> float:
    """How surely a name such as ``dbPassword`` or ``API_KEY`` holds a credential."""
    parts = [p.lower() for p in NAME_PARTS.findall(name)]
    joined = parts + [a + b for a, b in zip(parts, parts[1:])]
    return max([0.0, *(SENSITIVE.get(p, 0.0) for p in joined)])


class Value:
    """What a name holds: literals of its own and the values of other names.

    Values are only summed up when they are joined, never copied, so a constant
    put together from very many pieces takes time in proportion to these.
    """

    def __init__(self):
        self.spans: list[tuple[int, int]] = []
        self.others: list[Value] = []
        self.chars: Counter[str] = Counter()
        self.plain = self.told = False

    def add_literal(self, start: int, end: int, text: str) -> None:
        self.spans.append((start, end))
        self.chars.update(text)
        self.plain = self.plain or bool(PLACEHOLDER.search(text))

    def add_value(self, other: Value) -> None:
        self.others.append(other)
        self.chars.update(other.chars)
        self.plain = self.plain or other.plain

    def strength(self) -> float:
        """0 for placeholders and short or plain words, up to 1 for random strings."""
        size = sum(self.chars.values())
        if size < 8 or self.plain or any(map(str.isspace, self.chars)):
            return 0.0
        bits = -sum(n / size * math.log2(n / size) for n in self.chars.values() if n / size)
        classes = sum(any(map(test, self.chars)) for test in (str.isdigit, str.islower, str.isupper, lambda c: not c.isalnum()))
        return min(1.0, bits / 3.5) * (0.4 if classes == 1 else 1.0)

    def tell(self) -> Iterator[tuple[int, int]]:
        """The spans of all its literals that no other value has told yet."""
        left = [self]
        while left:
            value = left.pop()
            if not value.told:
                value.told = True
                yield from value.spans
                left += value.others


def read_value(text: str, at: int, constants: dict[str, Value]) -> Value:
    """The value that begins at a place: operands joined by ``+``, or listed in brackets."""
    value = Value()
    opened = BEFORE.match(text, at)
    join = LISTED if any(c in opened[0] for c in "([{") else JOIN
    at = opened.end()
    while operand := OPERAND.match(text, at):
        word, start, end = operand[0], *operand.span()
        if word[0] in "\"'":
            value.add_literal(start + 1, end - 1, word[1:-1])
        elif word in constants:
            value.add_value(constants[word])
        elif any(map(str.isdigit, word)):
            value.add_literal(start, end, word)
        more = join.match(text, end)
        if not more:
            break
        at = more.end()
    return value


def assigned_literals(text: str, threshold: float) -> list[tuple[int, int]]:
    """Spans of the literals, without quotes, that reach a sensitive name."""
    constants: dict[str, Value] = {}
    found: set[tuple[int, int]] = set()
    for name in NAME.finditer(text):
        value = read_value(text, name.end(), constants)
        if value.chars:
            constants[name[1]] = value
            weight = name_weight(name[1])
            if weight >= threshold and weight * value.strength() >= threshold:
                found.update(value.tell())
    return sorted(found)


def outside(spans: list[tuple[int, int]], known: list[tuple[int, int]]) -> Iterator[tuple[int, int]]:
    """The spans that lie in none of the known ones; both are sorted."""
    at, reach = 0, -1
    for start, end in spans:
        while at < len(known) and known[at][0] <= start:
            reach = max(reach, known[at][1])
            at += 1
        if end > reach:
            yield start, end


def find_secrets(text: str, threshold: float = 0.5) -> list[tuple[str, int, int]]:
    """All secrets of a text as (kind, start, end), by start and then kind."""
    spans = []
    lower = text.lower()
    if any(h in lower for h in ASSIGN_HINTS):
        spans += [("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[2]) >= 12]
    if "AKIA" in text:
        spans += [("access", *m.span()) for m in ACCESS.finditer(text)]
    spans += [("hex", *m.span()) for m in HEX.finditer(text)]
    known = sorted((a, b) for _, a, b in spans)
    spans += [("literal", a, b) for a, b in outside(assigned_literals(text, threshold), known)]
    return sorted(spans, key=lambda s: (s[1], KINDS.index(s[0]), s[2]))


def redacted(text: str, spans: list[tuple[str, int, int]], mark: str) -> str:
    """The text with every run of overlapping spans replaced by the mark."""
    out, at = [], 0
    for _, start, end in spans:
        if start >= at:
            out += [text[at:start], mark]
        at = max(at, end)
    return "".join([*out, text[at:]])


def scan(docs: DataFrame, threshold: float = 0.5, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row (id, spans) per document; spans count code points, ends exclusive.

    A null text is scanned as an empty one.
    """
    def make():
        def apply(texts):
            found = [find_secrets(t or "", threshold) for t in texts]
            return [[[{"kind": k, "start": a, "end": b} for k, a, b in spans] for spans in found]]
        return apply
    return per_text(docs, make, "spans array<struct<kind: string, start: int, end: int>>", id_col, text_col)


def redact(docs: DataFrame, mark: str = "[secret]", threshold: float = 0.5, text_col: str = "text") -> DataFrame:
    """The same rows and columns with every secret in the text replaced by ``mark``."""
    others = tuple(c for c in docs.columns if c != text_col)

    def make():
        return lambda texts: [[t if t is None else redacted(t, find_secrets(t, threshold), mark) for t in texts]]
    if not others:
        docs, others = docs.withColumn("_row", F.lit(0)), ("_row",)
    made = per_text(docs, make, "_redacted string", others[0], text_col, others[1:])
    return made.withColumnRenamed("_redacted", text_col).select([c for c in docs.columns if c != "_row"])
