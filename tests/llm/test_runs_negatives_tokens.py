"""Periodic runs, hard negatives and byte-pair tokens against plain versions, on small made-up rows."""

import os
import random

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from fairscope.llm import bpe, hard_negatives, periodic_runs


def all_runs(words):
    """Every run by trying each period at each place; of equal stretches the smallest period counts."""
    n, found = len(words), {}
    for period in range(1, n // 2 + 1):
        i = 0
        while i + period < n:
            j = i
            while j + period < n and words[j] == words[j + period]:
                j += 1
            if j - i >= max(period, 12 - period):
                found.setdefault((i, j + period), period)
            i = j + 1
    return sorted((start, end - start, period) for (start, end), period in found.items())


@pytest.fixture(scope="module")
def repetitive():
    """Texts over few words, most of them periodic from some word on, and odd rows."""
    rng = random.Random(3)
    out = [None, "", " \t\n", "one", "x " * 700, " ".join("ab"[bin(i).count("1") % 2] for i in range(3000))]
    for _ in range(60):
        n = rng.randint(2, 400)
        words = [f"w{rng.randrange(rng.choice([1, 2, 3, 40]))}" for _ in range(n)]
        a, p = rng.randrange(n), rng.randint(1, 90)
        out.append("  ".join(words[:a] + [words[a + (i - a) % p] if a + (i - a) % p < n else "z" for i in range(a, n)]))
    return out


@pytest.mark.parametrize("tile", [64, periodic_runs.TILE])
def test_runs_equal_all_periods_tried(spark, monkeypatch, repetitive, tile):
    monkeypatch.setattr(periodic_runs, "TILE", tile)
    rows = [(i, t, "spare", 1) for i, t in enumerate(repetitive)] + [(None, repetitive[4], "", 2), (7, repetitive[7], "", 3)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, words string, period int").repartition(3)
    got = periodic_runs.collapse_runs(docs).collect()
    assert len(got) == len(rows)
    for row in got:
        words = (repetitive[4 if row.doc_id is None else row.doc_id] or "").split()
        runs = all_runs(words)
        assert [tuple(r) for r in row.runs] == runs
        gone = {i for start, length, period in runs for i in range(start + period, start + length)}
        assert row.text == " ".join(w for i, w in enumerate(words) if i not in gone)


def test_run_report_names_the_longest_run(spark):
    text = " ".join("ab" * 8 + "q" + "xyz" * 6 + "r" + "c" * 18)
    rows = {r.doc_id: r for r in periodic_runs.run_report(spark.createDataFrame([(1, text), (2, None)], "doc_id long, text string")).collect()}
    assert rows[1][:6] == (1, 3, 17, 18, 3, 6000)
    assert rows[2][:6] == (2, 0, None, None, None, None) and rows[2].runs_sha256 == rows[2].collapsed_sha256
    assert periodic_runs.run_report(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_hard_negatives_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "SMALL_BLOCK", 100)
    monkeypatch.setattr(hard_negatives, "PAIRS", 2000)
    rng = np.random.default_rng(5)
    labels = rng.integers(0, 3, 500)
    vectors = np.rint(rng.standard_normal((500, 70)) * 100).astype(int) + 60 * (labels[:, None] == np.arange(70) % 3)
    vectors[40:60] = vectors[7]  # ties
    rows = [(i, int(labels[i]), v.tolist(), 0) for i, v in enumerate(vectors)]
    rows += [rows[3], (None, 1, [1] * 70, 0), (900, None, [1] * 70, 0), (901, 1, None, 0)]
    table = spark.createDataFrame(rows, "vec_id long, label int, vector array<long>, block int")
    got = sorted(map(tuple, hard_negatives.hard_negatives(table, table.where("vec_id % 25 = 0")).collect()))
    want = []
    for a in range(0, 500, 25):
        score = vectors @ vectors[a]
        order = np.lexsort((np.arange(500), -score))
        for p in [i for i in order if i != a and labels[i] == labels[a]][:5]:
            near = [i for i in order if labels[i] != labels[a] and 30 * score[p] <= 100 * score[i] <= 90 * score[p]][:10]
            want += [(a, p, k + 1, i, score[p], score[i]) for k, i in enumerate(near)]
    assert got == sorted(want) and len(want) > 300
    assert hard_negatives.hard_negatives(table.limit(0), table.limit(0)).count() == 0


def test_score_intervals_hold_every_score():
    rng = np.random.default_rng(2)
    vectors = np.rint(rng.standard_normal((300, 64)) * 1000).astype(int)
    rows = pa.table({"vec_id": np.arange(300), "label": np.zeros(300, int), "vector": pa.array(vectors.tolist())})
    low, high = hard_negatives.CodedBlock(rows).intervals(vectors[:40])
    score = vectors[:40] @ vectors.T
    assert (low <= score).all() and (score <= high).all()
    length = np.linalg.norm(vectors, axis=1)
    assert np.mean((high - low) / (2 * length[:40, None] * length)) < 0.1  # narrow enough to leave most vectors out


@pytest.fixture(scope="module")
def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_tokens_equal_the_tokenizers_library(spark, tokenizer_file):
    rng = random.Random(9)
    letters = "aabbeinrst" * 3 + "AEÉéß'.,!0129 \t\n ́漢İΣ\x01😀"
    texts = ["".join(rng.choice(letters) for _ in range(rng.randint(0, 120))) for _ in range(300)]
    texts += [None, "", " ", "aaaaaaa aaaa ababababa", "don't we'll it'S", "x<|endoftext|>y <|startoftext|>", "\x01", "word " * 20000]
    docs = spark.createDataFrame([(i, t, [1]) for i, t in enumerate(texts)], "doc_id long, text string, ids array<int>").repartition(3)
    library = Tokenizer.from_file(tokenizer_file)
    want = {i: library.encode(t or "", add_special_tokens=False).ids for i, t in enumerate(texts)}
    tokens = bpe.encode(docs.select("doc_id", "text"), tokenizer_file)
    assert {r.doc_id: r.ids for r in tokens.collect()} == want
    decoded = {r.doc_id: r.text for r in bpe.decode(tokens, tokenizer_file).collect()}
    assert decoded == {i: library.decode(ids, skip_special_tokens=False) for i, ids in want.items()}
    assert bpe.encode(docs.select("doc_id", "text").limit(0), tokenizer_file).count() == 0


def test_null_and_unknown_ids_decode_to_nothing(spark, tokenizer_file):
    tokens = spark.createDataFrame([(1, None), (2, []), (3, [-1, 10**8, 0])], "doc_id long, ids array<int>")
    assert {r.doc_id: r.text for r in bpe.decode(tokens, tokenizer_file).collect()} == {1: "", 2: "", 3: "!"}
