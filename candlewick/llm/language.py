"""Language identification by unigram pieces, summed over all segmentations.

Each language has a probability for every piece of a fixed public vocabulary.  A
word's probability in a language is the sum over all ways to cut it into pieces,
which the forward algorithm adds up; a text's is the product over its words.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewick.llm.batches import series_slices

WORDS = re.compile(r"[^\W\d_]+")
IN_WORDS = re.compile(r" ?[^\W\d_]*")
FACTOR = np.uint64(0x9E3779B97F4A7C15)
BLOCK_BYTES = 1 << 18
STEPS = 512
UNKNOWN = "und"


def read_pieces(path: str) -> list[bytes]:
    """All pieces of a ``.tiktoken`` rank file, with all single bytes, so that every word can be cut into pieces."""
    with open(path, "rb") as lines:
        return sorted({base64.b64decode(line.split()[0]) for line in lines if line.strip()} | {bytes([b]) for b in range(256)})


def _running_codes(data: np.ndarray) -> np.ndarray:
    """Codes of all beginnings of ``data``; the code of any stretch follows from two of them."""
    powers = np.multiply.accumulate(np.full(len(data), FACTOR))
    return np.concatenate([np.zeros(1, np.uint64), np.cumsum((data.astype(np.uint64) + np.uint64(1)) * powers, dtype=np.uint64)])


class PieceTable:
    """Finds the number of a piece by the 64-bit code of its bytes; 0 stands for no piece."""

    def __init__(self, pieces: list[bytes]):
        self.reach = max((len(p) for p in pieces if IN_WORDS.fullmatch(p.decode("utf-8", "ignore"))), default=1)
        codes = np.array([_running_codes(np.frombuffer(p, np.uint8))[-1] for p in pieces], np.uint64)
        self.codes, self.levels = np.concatenate([[np.uint64(0)], codes]), []
        rest = np.arange(1, len(self.codes))
        while len(rest):
            factor = np.uint64(0x9E3779B97F4A7C15 + 2 * 0xD1B54A32D192ED03 * len(self.levels) & 0xFFFFFFFFFFFFFFFF | 1)
            slots = np.zeros(1 << 20, np.int32)
            at = self._slot(self.codes[rest], factor)
            slots[at] = rest
            self.levels.append((factor, slots))
            rest = rest[slots[at] != rest]

    @staticmethod
    def _slot(codes: np.ndarray, factor: np.uint64) -> np.ndarray:
        return ((codes * factor) >> np.uint64(44)).astype(np.int64)

    def find(self, codes: np.ndarray) -> np.ndarray:
        found = np.zeros(codes.shape, np.int32)
        for factor, slots in self.levels:
            number = slots[self._slot(codes, factor)]
            found = np.where(self.codes[number] == codes, number, found)
        return found


@dataclass
class LanguageModel:
    """Languages, the vocabulary's table, and probabilities by piece and language."""

    languages: list[str]
    table: PieceTable
    chances: np.ndarray
    prior: np.ndarray


class Lattice:
    """All pieces in a list of words, by the place where they end; words come longest first."""

    def __init__(self, words: list[bytes], table: PieceTable):
        self.table, self.sizes = table, np.array([len(w) for w in words], np.int64)
        self.longest = int(self.sizes.max(initial=0))
        self.begins = np.cumsum(self.sizes) - self.sizes
        data = b"".join(words)
        self.codes = _running_codes(np.frombuffer(data + data[-1:] * STEPS, np.uint8))
        inverse = np.uint64(pow(int(FACTOR), -1, 1 << 64))
        self.back = np.concatenate([np.ones(1, np.uint64), np.multiply.accumulate(np.full(len(self.codes) - 1, inverse))])

    def rows(self, end: int) -> int:
        """Number of words with at least ``end`` bytes."""
        return int(np.searchsorted(-self.sizes, -end, side="right"))

    def ending(self, first: int, last: int) -> np.ndarray:
        """Piece numbers by length (from 1), end (``first`` up to ``last``) and word with ``first`` bytes or more."""
        stop = self.begins[:self.rows(first)] + np.arange(first, last)[:, None]
        start = np.maximum(stop - np.arange(1, min(last - 1, self.table.reach) + 1)[:, None, None], 0)
        return self.table.find((self.codes[stop] - self.codes[start]) * self.back[start])


def _blocks(words: list[bytes], table: PieceTable) -> Iterator[tuple[np.ndarray, Lattice]]:
    """Positions and lattices of words, longest first, at most 256 KB or one word at a time."""
    order = np.argsort([-len(w) for w in words], kind="stable")
    number = np.cumsum([len(words[i]) for i in order], dtype=np.int64) // BLOCK_BYTES
    for block in np.split(order, np.flatnonzero(np.diff(number)) + 1):
        yield block, Lattice([words[i] for i in block], table)


def _logs(chances: np.ndarray) -> np.ndarray:
    with np.errstate(divide="ignore"):
        return np.log(chances)


def _ahead(lattice: Lattice, logs: np.ndarray) -> Iterator[np.ndarray]:
    """For each end from 1, log probabilities of all segmentations of the words' bytes up to there."""
    reach, first = lattice.table.reach, 1
    recent = np.full((reach, len(lattice.sizes), logs.shape[1]), -np.inf)
    recent[-1] = 0
    while first <= lattice.longest:
        rows = lattice.rows(first)
        last = min(first + 1 + STEPS // rows, lattice.longest + 1)
        parts = logs[lattice.ending(first, last)]
        ahead = np.concatenate([recent[:, :rows], np.empty((last - first, rows, logs.shape[1]))])
        for at in range(last - first):
            terms = parts[:, at] + ahead[at + reach - len(parts):at + reach][::-1]
            top = terms.max(0)
            ahead[at + reach] = top + np.log(np.exp(terms - top).sum(0))
            yield ahead[at + reach, :lattice.rows(first + at)]
        recent, first = ahead[-reach:], last


def word_chances(words: list[bytes], table: PieceTable, chances: np.ndarray) -> np.ndarray:
    """Log probability of each word by language: the forward algorithm over all segmentations, words in lockstep."""
    result, logs = np.zeros((len(words), chances.shape[1])), _logs(chances)
    for block, lattice in _blocks(words, table):
        for end, now in enumerate(_ahead(lattice, logs), 1):
            longer = lattice.rows(end + 1)
            result[block[longer:len(now)]] = now[longer:]
    return result


def expected_uses(words: list[bytes], counts: np.ndarray, table: PieceTable, chances: np.ndarray) -> np.ndarray:
    """Expected uses of each piece in one language's words, over all segmentations."""
    uses, logs = np.zeros(len(chances)), _logs(chances)
    for block, lattice in _blocks(words, table):
        ahead = [np.zeros(len(block)), *(now[:, 0] for now in _ahead(lattice, logs[:, None]))]
        back = [np.full(len(a), -np.inf) for a in ahead]
        for end in range(lattice.longest, 0, -1):
            longer = lattice.rows(end + 1)
            back[end][longer:] = np.log(counts[block[longer:len(back[end])]]) - ahead[end][longer:]
            pieces = lattice.ending(end, end + 1)[:, 0]
            for k in np.flatnonzero(pieces.any(1)):
                share, start = logs[pieces[k]] + back[end], end - k - 1
                rest = back[start][:len(share)]
                np.logaddexp(rest, share, out=rest)
                uses += np.bincount(pieces[k], np.exp(share + ahead[start][:len(share)]), len(chances))
    return uses


def _bytes(words: Iterable[str]) -> list[bytes]:
    """Each word's bytes after a blank, as most pieces that begin a word have one."""
    return [b" " + w.encode("utf-8", "replace") for w in words]


def fit(labelled: DataFrame, pieces: list[bytes], text_col: str = "text", lang_col: str = "lang",
        max_docs: int = 800, rounds: int = 4, seed: int = 3) -> LanguageModel:
    """Learn piece probabilities from about ``max_docs`` documents of each language at most.

    Rows beyond the bound are left out by a hash of the text; null texts and languages
    are dropped.  Expectation-maximisation runs on the drawn documents' word counts.
    """
    rows = labelled.select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang")).dropna()
    sizes = {r.lang: r.n for r in rows.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    languages, table = sorted(sizes), PieceTable(pieces)
    shares = rows.sparkSession.createDataFrame([(k, max_docs / n) for k, n in sizes.items()], "lang string, share double")
    chance = F.pmod(F.xxhash64(F.lit(seed), "text"), F.lit(1_000_000)) / 1_000_000
    drawn = rows.join(F.broadcast(shares), "lang").where(chance < F.col("share")).select("lang", "text")

    @F.pandas_udf("array<string>")
    def words_of(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: WORDS.findall(t.lower()))

    counted = drawn.select("lang", F.explode(words_of("text")).alias("word")).groupBy("lang", "word").count().toPandas()
    chances = np.zeros((len(pieces) + 1, len(languages)))
    for k, language in enumerate(languages):
        own = counted[counted.lang == language].sort_values("word")
        words, counts = _bytes(own.word), own["count"].to_numpy(float)
        p = np.r_[0.0, np.array([0.1 ** len(x) if len(x) <= table.reach else 0.0 for x in pieces])]
        for _ in range(rounds):
            p /= p.sum()
            p = np.r_[0.0, expected_uses(words, counts, table, p)[1:] + 0.01] if words else p
        chances[:, k] = p / p.sum()
    prior = np.array([sizes[x] for x in languages], float)
    return LanguageModel(languages, table, chances, np.log(prior / prior.sum()) if len(prior) else prior)


def _score(texts: list[str], model: LanguageModel) -> tuple[list[str], list[float]]:
    found = [WORDS.findall(t.lower()) for t in texts]
    lengths = [len(f) for f in found]
    total = np.tile(model.prior, (len(texts), 1))
    if sum(lengths):
        number, words = pd.factorize(np.array([w for f in found for w in f], dtype=object))
        logs = word_chances(_bytes(words), model.table, model.chances)
        doc = np.repeat(np.arange(len(texts)), lengths)
        for k in range(len(model.languages)):
            total[:, k] += np.bincount(doc, logs[number, k], len(texts))
    best = total.argmax(1)
    sure = 1 / np.exp(total - total.max(1, keepdims=True)).sum(1)
    known = [any(c.isalpha() for w in f for c in w) for f in found]
    return ([model.languages[b] if k else UNKNOWN for b, k in zip(best, known)], [float(s) if k else 0.0 for s, k in zip(sure, known)])


def language_of(text: Column, model: LanguageModel) -> Column:
    """A struct of ``lang`` and ``score``, the language's share of the text's probability.

    The whole text counts.  Null texts and texts without a letter give ``und`` and 0, as does
    a model that has seen no language; of equally likely languages, the first by name wins.
    """
    shared = SparkSession.active().sparkContext.broadcast(model)

    @F.pandas_udf("lang string, score double")
    def identify(texts: pd.Series) -> pd.DataFrame:
        known = shared.value
        if not known.languages:
            return pd.DataFrame({"lang": [UNKNOWN] * len(texts), "score": 0.0})
        parts = [_score(part, known) for part in series_slices(texts, 4 << 20)]
        return pd.DataFrame({"lang": [x for p in parts for x in p[0]], "score": [x for p in parts for x in p[1]]})

    return identify(text)
