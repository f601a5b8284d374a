"""Secret scans with a trigram inverted index.

Every rule's regular expression is turned into a Boolean query over trigrams that
any match must contain.  A task indexes its texts by those trigrams, intersects the
postings, and runs the expression on the candidates alone.  An expression without a
mandatory trigram runs on every text.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import cache
from re import _constants as op
from re import _parser as regex_parser

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from candlewick.llm.batches import series_slices

SPANS = "array<struct<kind: string, start: int, end: int>>"
MAX_STRINGS = 64


@dataclass(frozen=True)
class Rule:
    """A kind of secret: ``group`` of a match needs ``least`` characters, or the match is dropped."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 1


RULES = (
    Rule("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 18),
    Rule("hex", r"[0-9a-f]{16,}"),
    Rule("private_key", r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----"),
    Rule("signed_token", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}"),
)


def trigram_query(pattern: str):
    """The trigrams that a match must hold: a trigram, ("and" | "or", parts), or True for no demand.

    Trigrams are in lower case, so the query also serves case-insensitive patterns.
    """
    strings, query = _read(regex_parser.parse(pattern, re.ASCII))
    return _both(query, _any_of(strings))


def _read(items) -> tuple[set[str] | None, object]:
    """All strings that the items can match, if they are few, else None; and a query for what they contain."""
    run, query = {""}, True
    for kind, arg in items:
        strings, inner = _read_one(kind, arg)
        query = _both(query, inner)
        joined = {a + b for a in run for b in strings} if run is not None and strings is not None else None
        if joined is not None and len(joined) <= MAX_STRINGS:
            run = joined
            continue
        query = _both(query, _both(_any_of(run), _any_of(strings)))
        run = None
    return run, query


def _read_one(kind, arg) -> tuple[set[str] | None, object]:
    if kind is op.LITERAL:
        return {chr(arg).lower()}, True
    if kind is op.AT:
        return {""}, True
    if kind is op.IN and all(k is op.LITERAL for k, _ in arg):
        return {chr(c).lower() for _, c in arg}, True
    if kind is op.SUBPATTERN:
        return _read(arg[3])
    if kind is op.BRANCH:
        parts = [_read(p) for p in arg[1]]
        if all(s is not None for s, _ in parts):
            return set().union(*(s for s, _ in parts)), _join("or", [q for _, q in parts])
        return None, _join("or", [_both(q, _any_of(s)) for s, q in parts])
    if kind in (op.MAX_REPEAT, op.MIN_REPEAT):
        least, most, body = arg
        strings, query = _read(body)
        if (least, most) == (0, 1) and strings is not None:
            return strings | {""}, True
        return None, _both(query, _any_of(strings)) if least else True
    return None, True


def _any_of(strings: set[str] | None):
    if strings is None:
        return True
    return _join("or", [_join("and", sorted({s[i:i + 3] for i in range(len(s) - 2)})) for s in sorted(strings)])


def _both(a, b):
    return _join("and", [a, b])


def _join(how: str, parts: list):
    if how == "or" and (not parts or True in parts):
        return True
    parts = [p for p in parts if p is not True]
    return True if not parts else parts[0] if len(parts) == 1 else (how, tuple(parts))


class TrigramIndex:
    """Postings of the wanted trigrams over a list of texts."""

    def __init__(self, trigrams: list[str]):
        self.row = {t: i for i, t in enumerate(trigrams)}
        self.slot = np.zeros(1 << 24, np.uint8 if len(trigrams) < 255 else np.uint16)
        for t, i in self.row.items():
            a, b, c = t.encode("latin-1")
            self.slot[a << 16 | b << 8 | c] = i + 1

    def fill(self, texts: list[str]) -> None:
        parts = [t.encode("utf-8", "replace").lower() for t in texts]
        starts = np.cumsum([0] + [len(p) + 1 for p in parts])
        data = np.frombuffer(b"\0".join(parts) + b"\0\0\0", np.uint8).astype(np.uint32)
        found = self.slot[data[:-2] << 16 | data[1:-1] << 8 | data[2:]]
        at = np.flatnonzero(found)
        self.postings = np.zeros((len(self.row), len(texts)), bool)
        self.postings[found[at] - 1, np.searchsorted(starts, at, side="right") - 1] = True

    def candidates(self, query) -> np.ndarray:
        if query is True:
            return np.ones(self.postings.shape[1], bool)
        if isinstance(query, str):
            return self.postings[self.row[query]]
        join = np.logical_and if query[0] == "and" else np.logical_or
        return join.reduce([self.candidates(q) for q in query[1]])


def _trigrams(query) -> set[str]:
    return set() if query is True else {query} if isinstance(query, str) else set().union(*map(_trigrams, query[1]))


class Scanner:
    """Finds the spans of all rules in lists of texts."""

    def __init__(self, rules: tuple[Rule, ...] = RULES):
        self.rules = [(r, re.compile(r.pattern, re.ASCII), trigram_query(r.pattern)) for r in rules]
        self.index = TrigramIndex(sorted(set().union(*(_trigrams(q) for _, _, q in self.rules))))

    def spans(self, texts: list[str]) -> list[list[tuple[str, int, int]]]:
        """For each text, (kind, start, end) in characters, by start, then in the order of the rules."""
        self.index.fill(texts)
        found = [[] for _ in texts]
        for order, (rule, pattern, query) in enumerate(self.rules):
            for i in np.flatnonzero(self.index.candidates(query)):
                found[i] += [(m.start(), order, rule.kind, m.end()) for m in pattern.finditer(texts[i])
                             if m.end(rule.group) - m.start(rule.group) >= rule.least]
        return [[(kind, start, end) for start, _, kind, end in sorted(f)] for f in found]


def secret_spans(text: Column, rules: tuple[Rule, ...] = RULES) -> Column:
    """Spans of secrets in a text, as an array of (kind, start, end) by start, then rule order.

    Offsets count code points; ``end`` is exclusive.  Matches of one kind never overlap,
    those of different kinds may.  Null and empty texts give an empty array.
    """

    @F.pandas_udf(SPANS)
    def scan(texts: pd.Series) -> pd.Series:
        scanner = _scanner(rules)
        return pd.Series([[{"kind": k, "start": a, "end": b} for k, a, b in spans]
                          for part in series_slices(texts, 2 << 20) for spans in scanner.spans(part)], dtype=object)

    return scan(text)


def redacted(text: Column, rules: tuple[Rule, ...] = RULES, mark: str = "[secret]") -> Column:
    """The text with every secret replaced by ``mark``; overlapping spans become one mark.  Null stays null."""

    @F.pandas_udf("string")
    def redact(texts: pd.Series) -> pd.Series:
        scanner = _scanner(rules)
        clean = [_cut_out(t, spans, mark) for part in series_slices(texts, 2 << 20)
                 for t, spans in zip(part, scanner.spans(part))]
        return pd.Series(clean, dtype=object).where(texts.notna().to_numpy(), None)

    return redact(text)


def _cut_out(text: str, spans: list[tuple[str, int, int]], mark: str) -> str:
    kept, at = [], 0
    for _, start, end in spans:
        if start >= at:
            kept += [text[at:start], mark]
        at = max(at, end)
    return "".join(kept) + text[at:]


@cache
def _scanner(rules: tuple[Rule, ...]) -> Scanner:
    """One scanner for each set of rules and worker process."""
    return Scanner(rules)
