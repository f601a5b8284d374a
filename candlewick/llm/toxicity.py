"""Toxic spans and document scores from a linear-chain conditional random field.

The field has a weight for words, for word beginnings and for each pair of neighbouring
tags.  Labels exist for documents only, so training estimates the tokens' tags from them.
Forward-backward marginals give every token's probability; their sum, calibrated on the
labelled documents, gives the score.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, field
from itertools import chain
from math import exp, log1p

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORDS = re.compile(r"[^\W_]+")
PREFIXES = (4, 5, 6)
RESULT = "score double, spans array<struct<start: int, end: int, probability: double>>"


@dataclass
class ToxicityModel:
    """Weights of features and tag pairs, and the calibration of a document's expected number of toxic tokens."""

    weights: dict[str, float] = field(default_factory=dict)
    bias: float = -6.0
    pairs: tuple[tuple[float, float], tuple[float, float]] = ((0.0, 0.0), (0.0, 0.0))
    slope: float = 1.0
    offset: float = -6.0


def features(word: str) -> list[str]:
    """The word itself (marked by a closing blank) and its beginnings."""
    return [word + " ", *(word[:k] for k in PREFIXES if len(word) >= k)]


def tokens(text: str) -> list[str]:
    """Words in lower case; each is one match in the text as written, so that offsets stay true."""
    return [w.lower() for w in WORDS.findall(text)]


def fit(labelled: DataFrame, text_col: str = "text", label_col: str = "toxic", max_toxic: int = 1000,
        max_clean: int = 4000, max_chars: int = 20_000_000, seed: int = 5) -> ToxicityModel:
    """Learn from labelled documents: about ``max_toxic`` of label 1 and ``max_clean`` of label 0 at most.

    Of each label, about ``max_chars`` characters are drawn at most.  Rows beyond the bounds
    are left out by a hash of the text; every token of the drawn ones counts.  Null texts,
    null labels and near copies are dropped.  Without toxic rows, every score is near 0.
    """
    rows = labelled.select(F.col(text_col).alias("text"), F.col(label_col).cast("int").alias("label")).where(
        "text is not null and label in (0, 1)")
    sizes = {r.label: r for r in rows.groupBy("label").agg(F.count("*").alias("n"), F.sum(F.length("text")).alias("chars")).collect()}

    def share(label: int, most: int) -> float:
        return min(most / sizes[label].n, max_chars / max(sizes[label].chars, 1)) if label in sizes else 0.0

    chance = F.pmod(F.xxhash64(F.lit(seed), "text"), F.lit(1_000_000)) / 1_000_000
    drawn = rows.where(chance < F.when(F.col("label") == 1, share(1, max_toxic)).otherwise(share(0, max_clean)))
    drawn = drawn.distinct().toPandas().sort_values(["label", "text"])
    docs, labels = _one_of_each_copy(drawn.text.tolist(), drawn.label.tolist())
    return fit_field(docs, np.array(labels, int))


def _one_of_each_copy(texts: list[str], labels: list[int]) -> tuple[list, list]:
    """Token lists without near copies, whose shared words would all look like signs of their common label."""
    seen, kept, marks, known = set(), [], [], {}
    for text, label in zip(texts, labels):
        words = [known.setdefault(w, w) for w in tokens(text)]  # one string for all places of a word
        codes = pd.util.hash_array(np.array(words or [""], dtype=object), categorize=False)
        runs = codes[2:] + codes[1:-1] * np.uint64(3) + codes[:-2] * np.uint64(5) if len(codes) > 2 else codes
        signs = {(k, int((runs * np.uint64(m)).min())) for k, m in enumerate((1, 0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F))}
        if not signs & seen:
            kept.append(words)
            marks.append(label)
        seen |= signs
    return kept, marks


class Chains:
    """Documents as chains of at most ``length`` tokens, longest first, for passes in lockstep."""

    def __init__(self, docs: list[list[str]], length: int = 64):
        sizes = np.array([len(d) for d in docs])
        number, self.vocabulary = pd.factorize(np.fromiter(chain.from_iterable(docs), object, sizes.sum()))
        begins = np.cumsum(sizes) - sizes
        cuts = [(min(length, n - k), doc, begin + k) for doc, (begin, n) in enumerate(zip(begins, sizes)) for k in range(0, n, length)]
        self.sizes, self.doc, start = np.array(sorted(cuts, key=lambda c: -c[0]), int).T
        rows = [int(np.searchsorted(-self.sizes, -t, side="right")) for t in range(1, self.sizes[0] + 1)]
        # All words in one array, last positions first; ``words`` are views of it by position.
        self.all_words, ends = np.empty(len(number), np.int64), np.cumsum(rows[::-1])[::-1]
        self.words = [self.all_words[end - n:end] for end, n in zip(ends, rows)]
        for t, words in enumerate(self.words):
            words[:] = number[start[:len(words)] + t]

    def ahead(self, emit: np.ndarray, pair: np.ndarray) -> tuple[list[np.ndarray], np.ndarray]:
        """Toxic share of the forward values by position, and the log of each chain's sum over all taggings."""
        shares, total = [], np.zeros(len(self.sizes))
        for words in self.words:
            last = shares[-1][:len(words)] if shares else None
            clean = 1.0 if last is None else (1 - last) * pair[0, 0] + last * pair[1, 0]
            toxic = emit[words] * (1.0 if last is None else (1 - last) * pair[0, 1] + last * pair[1, 1])
            total[:len(words)] += np.log(clean + toxic)
            shares.append(toxic / (clean + toxic))
        return shares, total

    def expected(self, shares: list[np.ndarray], emit: np.ndarray, pair: np.ndarray, weight: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Expected toxic tags by word, and expected tag pairs, with a weight for each chain."""
        toxic, done, pairs, back = np.empty(len(self.all_words)), 0, np.zeros((2, 2)), np.zeros(0)
        for t in range(len(self.words) - 1, -1, -1):
            words, share = self.words[t], shares[t]
            back = np.concatenate([back, np.full(len(words) - len(back), 0.5)])
            both = share * back
            toxic[done:done + len(words)] = weight[:len(words)] * both / (both + (1 - share) * (1 - back))
            done += len(words)
            if t:
                before, later = shares[t - 1][:len(words)], (1 - back, emit[words] * back)
                clean, bad = (pair[i, 0] * later[0] + pair[i, 1] * later[1] for i in (0, 1))
                scaled = weight[:len(words)] / ((1 - before) * clean + before * bad)
                pairs += pair * [[(scaled * b) @ x for x in later] for b in (1 - before, before)]
                back = bad / (clean + bad)
        return np.bincount(self.all_words, toxic, len(self.vocabulary)), pairs


def fit_field(docs: list[list[str]], labels: np.ndarray, steps: int = 60, rate: float = 0.5, penalty: float = 1.0,
              least_docs: int = 3) -> ToxicityModel:
    """Maximise the probability of the documents' labels, summed over all taggings that agree with them.

    A clean document has no toxic token and a toxic one has at least one, so each step
    estimates anew which tokens of the toxic documents are to blame.  In the second half of
    the steps, a penalty takes the weights of features to zero that explain too few labels.
    """
    docs, labels = [d for d in docs if d], labels[[bool(d) for d in docs]] if len(docs) else labels
    if not len(labels) or not 0 < labels.sum() < len(labels):
        return ToxicityModel()
    chains = Chains(docs)
    word = np.repeat(np.arange(len(chains.vocabulary)), [len(features(w)) for w in chains.vocabulary])
    feature, names = pd.factorize(np.fromiter((f for w in chains.vocabulary for f in features(w)), object, len(word)))
    toxic_docs = Counter(f for d, label in zip(docs, labels) if label for f in {f for w in set(d) for f in features(w)})
    usable = np.array([toxic_docs[f] >= least_docs for f in names])
    theta, free = np.zeros(len(names)), np.array([-5.0, 0.0, 0.0, 0.0, 0.0])
    seen, seen_free = np.full(len(names), 1e-6), np.full(5, 1e-6)
    for step in range(steps):
        pair = np.exp(free[1:].reshape(2, 2))
        scores = free[0] + np.bincount(word, theta[feature], len(chains.vocabulary))
        emit = np.exp(np.clip(scores, -30, 30))
        shares, total = chains.ahead(emit, pair)
        clean = np.minimum(np.bincount(chains.doc, (chains.sizes - 1) * free[1] - total, len(docs)), -1e-9)
        weight = np.where(labels == 1, np.exp(clean) / -np.expm1(clean), -1.0)[chains.doc]
        by_word, pairs = chains.expected(shares, emit, pair, weight)
        pairs[0, 0] -= weight @ (chains.sizes - 1)
        slope = np.bincount(feature, by_word[word], len(names)) * usable
        slope_free = np.r_[by_word.sum(), pairs.ravel()] - [0.0, *free[1:]]
        seen += slope ** 2
        seen_free += slope_free ** 2
        pace = rate / np.sqrt(seen)
        theta = np.maximum(theta + pace * (slope - (penalty if 2 * step >= steps else 0)), 0)
        free += rate * slope_free / np.sqrt(seen_free)
    weights = {names[i]: float(theta[i]) for i in np.flatnonzero(theta)}
    model = ToxicityModel(weights, float(free[0]), tuple(map(tuple, free[1:].reshape(2, 2).tolist())))
    model.slope, model.offset = _calibrate(np.array([_amount(marginals(d, model)) for d in docs]), labels)
    return model


def _amount(found: list[tuple[int, float]]) -> float:
    """Grows with the expected number of toxic tokens, without a bound."""
    return log1p(sum(p for _, p in found))


def _calibrate(amounts: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Logistic curve from expected toxic tokens to the label, with a weak pull to zero."""
    x, w = np.column_stack([amounts, np.ones(len(amounts))]), np.zeros(2)
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        hessian = (x * (p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(2)
        w += np.linalg.solve(hessian, x.T @ (labels - p) - 0.1 * w)
    return float(w[0]), float(w[1])


def marginals(words: list[str], model: ToxicityModel) -> list[tuple[int, float]]:
    """(position, probability of the toxic tag) of each token with a known feature.

    Tokens between them all have the same factor, so a run of them is one matrix power.
    """
    weights = model.weights
    known = {w: s for w in set(words) if (s := [weights[f] for f in features(w) if f in weights])}
    if not known:
        return []
    at = [i for i, w in enumerate(words) if w in known]
    pair = np.exp(np.array(model.pairs))
    plain = pair * [1.0, exp(model.bias)]
    values, vectors = np.linalg.eig(plain / np.linalg.eigvals(plain).real.max())
    inverse = np.linalg.inv(vectors)

    def over(run: int) -> np.ndarray:
        return ((vectors * values ** run) @ inverse).real

    emits = [np.array([1.0, exp(min(30.0, sum(known[words[i]]) + model.bias))]) for i in at]
    first = np.array([1.0, exp(model.bias)])
    ahead, before = [], None
    for i, emit in zip(at, emits):
        if before is None:
            state = emit if i == 0 else (first @ over(i - 1) @ pair) * emit
        else:
            state = (ahead[-1] @ over(i - before - 1) @ pair) * emit
        ahead.append(state / state.sum())
        before = i
    back = over(len(words) - 1 - at[-1]) @ np.ones(2)
    result = []
    for k in range(len(at) - 1, -1, -1):
        p = ahead[k] * back
        result.append((at[k], float(p[1] / p.sum())))
        if k:
            back = over(at[k] - at[k - 1] - 1) @ pair @ (emits[k] * back)
            back /= back.sum()
    return result[::-1]


def toxic_spans(text: Column, model: ToxicityModel, least: float = 0.5) -> Column:
    """A struct of ``score`` (0 to 1) and ``spans``: character offsets of tokens tagged toxic with their probability.

    The whole text counts.  Null and empty texts score as a text without any toxic token.
    """

    @F.pandas_udf(RESULT)
    def tag(texts: pd.Series) -> pd.DataFrame:
        starts = {f[:4] for f in model.weights}
        scores, spans = [], []
        for text in texts:
            text = text or ""
            words = tokens(text)
            found = marginals(words, model) if any((w + " ")[:4] in starts for w in set(words)) else []
            scores.append(1 / (1 + exp(min(700.0, -model.slope * _amount(found) - model.offset))))
            sure = {i: p for i, p in found if p >= least}
            spans.append([{"start": m.start(), "end": m.end(), "probability": sure[i]}
                          for i, m in enumerate(WORDS.finditer(text)) if i in sure] if sure else [])
        return pd.DataFrame({"score": scores, "spans": spans})

    return tag(text)
