"""Importance resampling, hard negatives and packing against plain versions; all rows are made up for the tests."""

import hashlib
import math
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from candlewick.llm import importance, negatives, packing
from candlewick.llm.batches import text_bytes

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
WORD = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def texts(seed, n):
    rng = random.Random(seed)
    words = ["".join(rng.choices("abcdeFGé'9", k=rng.randint(1, 7))) for _ in range(60)] + ["x" * 700]
    made = [rng.choice(" ,.\n").join(rng.choices(words, k=rng.randint(1, 60))) for _ in range(n)]
    return made + [made[0], made[0], None, "", "  ", "--", " ".join(rng.choices(words, k=9000)), "한국어 텍스트 Σας", "a\0b"]


def documents(spark, rows):
    """Documents with columns whose names operators also use inside."""
    return spark.createDataFrame([(i, t, "x", "y", 1) for i, t in enumerate(rows)], "doc_id long, text string, id string, at string, part int")


def features(text):
    words = WORD.findall(re.sub(rb"[A-Z]", lambda m: m[0].lower(), (text or "").encode()))
    return words + [b" ".join(p) for p in zip(words, words[1:])], len(words)


def test_checksums_in_columns_match_single_ones():
    rng = random.Random(3)
    strings = [rng.randbytes(rng.choice([0, 1, 2, 3, 9, 9, 9, 255, 256, 257, 2000])) for _ in range(500)]
    assert importance.checksums(pa.array(strings, pa.binary())).tolist() == [zlib.crc32(s) for s in strings]


def test_text_bytes_of_a_slice_with_nulls():
    data, bounds = text_bytes(pa.array(["skipped", "ab", None, "", "é"]).slice(1))
    assert bytes(data) == "abé".encode() and bounds.tolist() == [0, 2, 2, 2, 4]


@pytest.mark.parametrize("percent", [25, 100])
def test_importance_resampling_matches_a_plain_version(spark, percent):
    docs, target, size = texts(1, 80), texts(2, 5), 50
    s, t = (Counter(zlib.crc32(f) % size for text in side for f in features(text)[0]) for side in (docs, target))
    gain = [math.floor(1000 * math.log((t[b] + 1) * (s.total() + size) / ((s[b] + 1) * (t.total() + size)))) for b in range(size)]
    expected = {}
    for i, text in enumerate(docs):
        found, words = features(text)
        weight = sum(gain[zlib.crc32(f) % size] for f in found) // max(len(found), 1)
        h = int(hashlib.sha256(f"7:{i}".encode()).hexdigest()[:8], 16)
        expected[i] = [len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), None, words]
    eligible = sorted((i for i in expected if expected[i][4] >= 20), key=lambda i: (-expected[i][2], i))
    for rank, i in enumerate(eligible[:percent * len(eligible) // 100], 1):
        expected[i][3] = rank
    got = importance.resample(documents(spark, docs), documents(spark, target), percent=percent, buckets=size)
    assert {r[0]: list(r)[1:] for r in got.collect()} == {i: e[:4] for i, e in expected.items()}


def test_importance_resampling_of_empty_tables(spark):
    docs = documents(spark, ["one two " * 20, None])
    none = docs.where("false")
    assert importance.resample(none, docs).count() == 0
    got = {r.doc_id: (r.n_features, r["rank"]) for r in importance.resample(docs, none, percent=100).collect()}
    assert got == {0: (79, 1), 1: (0, None)}


@pytest.mark.parametrize("size", [1, 250, 10**6, 10**9])
def test_packed_products_are_exact(size):
    rng = np.random.default_rng(size)
    one, two = rng.integers(-size, size + 1, (9, 7)), rng.integers(-size, size + 1, (23, 7))
    expected = np.clip(one.astype(object) @ two.T.astype(object), -2**63, 2**63 - 1)
    assert (np.array(list(negatives.packed_products(one, two))) == expected).all()


def mined(rows, anchors, positives, most_negatives):
    rows = {i: (label, [math.floor(256 * x) for x in v]) for i, label, v in rows
            if label is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)}
    out = []
    for a in anchors & rows.keys():
        score = {i: sum(x * y for x, y in zip(rows[a][1], v)) for i, (_, v) in rows.items()}
        order = sorted(score, key=lambda i: (-score[i], i))
        for p in [i for i in order if i != a and rows[i][0] == rows[a][0]][:positives]:
            hits = [i for i in order if rows[i][0] != rows[a][0] and 30 * score[p] <= 100 * score[i] <= 90 * score[p]]
            out += [(a, p, rank, i, score[p], score[i]) for rank, i in enumerate(hits[:most_negatives], 1)]
    return sorted(out)


def test_hard_negatives_match_a_plain_version(spark, monkeypatch):
    monkeypatch.setattr(negatives, "CANDIDATE_BLOCK", 60)
    monkeypatch.setattr(negatives, "ANCHOR_BLOCK", 20)
    rng = np.random.default_rng(5)
    base = rng.normal(size=(6, 4))
    vectors = [(base[i % 6] + rng.normal(scale=0.4, size=4)).tolist() for i in range(240)]
    rows = [(i, i % 3, v) for i, v in enumerate(vectors)]
    rows += [(300 + i, i % 3, vectors[5]) for i in range(30)]
    rows += [(400, None, vectors[0]), (405, 1, None), (410, 1, [1.0, None, 0.0, 0.0]), (415, 1, [float("nan")] * 4),
             (420, 1, [float("inf")] * 4), (425, 1, []), (430, 1, [0.0] * 4), (435, 7, vectors[1])]
    df = spark.createDataFrame([(*r, "x", 1) for r in rows], "vec_id long, label int, embedding array<double>, id string, rank int")
    got = negatives.hard_negatives(df, F.col("vec_id") % 5 == 0)
    expected = mined([(i, x, v + [0.0] * (4 - len(v)) if v is not None else None) for i, x, v in rows], {r[0] for r in rows if r[0] % 5 == 0}, 5, 10)
    assert len(expected) > 500 and sorted(map(tuple, got.collect())) == expected
    assert negatives.hard_negatives(df.where("false"), F.col("vec_id") % 5 == 0).count() == 0


def test_word_tokens_join_to_the_tokens_of_whole_texts():
    # Deliberately awkward text: contractions, marks of the vocabulary, control signs and letters that change length.
    odd = ["it's, 's,'so 'S x|<|endoftext|>y<|startoftext|>", "“quote”, don't—can't ''ll 12,3a4 é,̸≠ Σας ΑΣ İI", "x1y2_z-9 the'real ,'re", "<|endoftext|"]
    rows = texts(4, 60) + odd
    tokenizer = packing.WordTokenizer(TOKENIZER)
    ids, sizes = tokenizer.encode(pa.array(rows))
    whole = Tokenizer.from_file(TOKENIZER)
    assert [part.tolist() for part in np.split(ids, np.cumsum(sizes)[:-1])] == [whole.encode(t or "", add_special_tokens=False).ids for t in rows]


@pytest.mark.parametrize("capacity", [4, 16, 4096])
def test_packing_keeps_every_token_once(spark, capacity):
    rows = texts(6, 80)
    pieces = packing.token_pieces(documents(spark, rows), TOKENIZER, capacity=capacity, keep_ids=True)
    packed = packing.pack(pieces, capacity).collect()
    whole, docs, sequences = Tokenizer.from_file(TOKENIZER), {}, {}
    for r in sorted(packed, key=lambda r: (r.doc_id, r.piece)):
        ids = docs.setdefault(r.doc_id, [])
        assert r.start == len(ids) == r.piece * capacity and r.length == len(r.ids)
        assert r.ids_crc32 == zlib.crc32(np.array(r.ids, "<u4").tobytes())
        ids += r.ids
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    assert docs == {i: whole.encode(t or "", add_special_tokens=False).ids + [1] for i, t in enumerate(rows)}
    for places in sequences.values():
        ends = [0] + [offset + length for offset, length in sorted(places)]
        assert ends[:-1] == [offset for offset, _ in sorted(places)] and ends[-1] <= capacity
    assert packing.pack(pieces.where("false"), capacity).count() == 0


def test_large_pieces_are_matched_as_well_as_possible():
    def fewest(lengths):
        if not lengths:
            return 0
        first, rest = lengths[0], lengths[1:]
        return 1 + min([fewest(rest)] + [fewest(rest[:i] + rest[i + 1:]) for i, x in enumerate(rest) if first + x <= 30])

    rng = random.Random(8)
    for _ in range(60):
        lengths = [rng.randint(11, 30) for _ in range(rng.randint(1, 9))]
        assert sum(n for _, n, _, offset in packing.plan_packing(Counter(lengths), 30) if offset == 0) == fewest(lengths)


def test_packing_is_no_worse_than_best_fit_and_its_plan_stays_short():
    rng = random.Random(9)
    for _ in range(100):
        lengths, free = [rng.randint(1, rng.choice([8, 40])) for _ in range(rng.randint(1, 80))], []
        for x in sorted(lengths, reverse=True):
            fits = [i for i, room in enumerate(free) if room >= x]
            at = min(fits, key=free.__getitem__) if fits else len(free)
            free[at:at + 1] = [(free[at] if fits else 40) - x]
        plan = packing.plan_packing(Counter(lengths), 40)
        assert max(first + n for _, n, first, _ in plan) <= len(free)
    assert len(packing.plan_packing({x: 10**9 + x for x in range(1, 4097)})) < 20_000
