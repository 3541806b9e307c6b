"""Periodic runs, token files and hard negatives against plain versions.

All texts and vectors here are made up for the tests.
"""

from __future__ import annotations

import os
import random
from uuid import uuid4

import numpy as np
from tokenizers import Tokenizer

from tessera.llm import hard_negatives, periodic_runs, queries, token_files
from tessera.workspace import work_root

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def documents(spark, texts):
    """Documents with other columns whose names the operators use for their own results."""
    rows = [(None if k == 3 else k, text, "extra", 1) for k, text in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, runs string, start int")


def plain_runs(text, times, words):
    """Every run by comparing the text with itself at every distance."""
    found = {}
    for period in range(1, len(text) // times + 1):
        same = [a == b for a, b in zip(text, text[period:], strict=False)] + [False]
        start = None
        for k, equal in enumerate(same):
            if equal and start is None:
                start = k
            if not equal and start is not None:
                length = k - start + period
                if length >= max(words, times * period):
                    found.setdefault((start, length), period)
                start = None
    return sorted(((s, n, p) for (s, n), p in found.items()), key=lambda run: (run[0], run[2]))


def test_runs_equal_plain_search():
    rng = random.Random(5)
    for _ in range(300):
        texts = []
        for _ in range(3):
            text = []
            while len(text) < rng.choice([1, 40]):
                text += [rng.choice("abc").encode() for _ in range(rng.randint(1, 6))] * rng.randint(1, 6)
            texts.append(text)
        for times, words in ((4, 6), (2, 2), (3, 12)):
            assert periodic_runs.runs_of(texts, times, words) == [plain_runs(t, times, words) for t in texts]


def test_collapsing_runs(spark):
    texts = ["x a b a b  a\tb  a b a b y", "go go go go go go", None, "one two", "", "é " * 5, "a\n" * 600_000]
    rows = periodic_runs.collapse_runs(documents(spark, texts)).orderBy("n_words").collect()
    found = {r["n_words"]: (r["text"], [tuple(run) for run in r["runs"]]) for r in rows}
    assert found[0] == ("", []) and found[2] == ("one two", []) and found[5] == ("é é é é é", [])
    assert found[6] == ("go", [(0, 6, 1)])
    assert found[12] == ("x a b a b  a b a b a b y", []) or found[12][1] == plain_runs(texts[0].encode().split(), 4, 6)
    assert found[600_000] == ("a", [(0, 600_000, 1)])
    assert sum(r["n_words"] == 0 for r in rows) == 2 and [r["doc_id"] for r in rows].count(None) == 1


def test_token_files_hold_every_document_in_order(spark, monkeypatch):
    monkeypatch.setattr(token_files, "BLOCK", 50)
    monkeypatch.setattr(token_files, "CHUNK", 120)
    rng = random.Random(1)
    texts = [" ".join(rng.choice(["kan", "lo ", "é漢🙂", "#", "<|endoftext|>"]) for _ in range(rng.randint(0, 90))) for _ in range(60)]
    texts += [None, "", "a" + " " * 2_000_000 + "b"]
    folder = f"{work_root(spark)}/token-files-{uuid4().hex}"
    token_files.write(documents(spark, texts).repartition(5), VOCABULARY, folder, end_id=2)
    rows = token_files.read(spark, folder).orderBy("start").collect()
    library = Tokenizer.from_file(VOCABULARY)
    place = 0
    assert [r["doc_id"] for r in rows] == [None, *(k for k in range(len(texts)) if k != 3)]
    for row in rows:
        text = texts[3 if row["doc_id"] is None else row["doc_id"]]
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 2]
        assert row["start"] == place and np.frombuffer(row["ids"], "<u4").tolist() == ids
        place += len(ids)
    index = spark.read.parquet(f"{folder}/index").orderBy("start").collect()
    assert [r["start"] for r in index] == [0, *np.cumsum([r["n_ids"] for r in index])[:-1].tolist()]


def test_planes_round_trip():
    ids = np.random.default_rng(0).integers(0, 2**32, 200_000, dtype=np.uint64).astype("<u4").tobytes()
    assert token_files.from_planes(token_files.to_planes(ids)) == ids
    assert token_files.from_planes(token_files.to_planes(b"")) == b""


def test_recursive_product(monkeypatch):
    monkeypatch.setattr(hard_negatives, "DIRECT", 3)
    rng = np.random.default_rng(2)
    for shape in ((17, 33, 9), (8, 8, 8), (5, 1, 7), (4, 0, 3)):
        a, b = rng.integers(-(2**29), 2**29, shape[:2]), rng.integers(-(2**29), 2**29, shape[1:])
        assert (hard_negatives.product(a, b) == a @ b).all()


def test_negatives_equal_plain_search(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "SENT", 40)
    monkeypatch.setattr(hard_negatives, "TILE", (3, 16))
    rng = np.random.default_rng(3)
    vectors = (rng.integers(-3, 6, (120, 4)) / 4).tolist()
    vectors[7], vectors[14], vectors[21], vectors[28] = None, [float("nan")] * 4, [None, 1.0, 1.0, 1.0], [1e300] * 4
    vectors[35], vectors[42] = [1.0, 0.5], []
    labels = [None if k == 49 else k % 3 for k in range(120)]
    rows = [(k, v, n, "extra") for k, (v, n) in enumerate(zip(vectors, labels, strict=True))] + [(None, [1.0] * 4, 1, "extra")]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int, score string")
    got = hard_negatives.hard_negatives(table.repartition(4), lambda vec_id: vec_id % 7 == 0, positives=4, negatives=2).collect()

    left_out = {7, 14, 21, 28, 49}
    whole = {k: np.floor(256 * np.pad(v, (0, 4 - len(v)))).astype(int) for k, v in enumerate(vectors) if k not in left_out}
    expected = []
    for anchor in range(0, 120, 7):
        if anchor in left_out:
            continue
        ranked = sorted((-int(whole[anchor] @ v), k) for k, v in whole.items() if k != anchor)
        for score, positive in [r for r in ranked if labels[r[1]] == labels[anchor]][:4]:
            inside = [r for r in ranked if labels[r[1]] != labels[anchor] and 50 * -score <= 100 * -r[0] <= 95 * -score][:2]
            expected += [(anchor, positive, n + 1, k, -score, -s) for n, (s, k) in enumerate(inside)]
    assert sorted(map(tuple, got)) == sorted(expected) and expected


def test_empty_tables_give_no_rows(spark):
    docs = documents(spark, [])
    assert periodic_runs.collapse_runs(docs).count() == queries.run_digests(docs).count() == 0
    folder = f"{work_root(spark)}/token-files-{uuid4().hex}"
    token_files.write(docs, VOCABULARY, folder, end_id=2)
    assert token_files.read(spark, folder).count() == 0
    assert queries.anchor_negatives(spark.createDataFrame([], "vec_id long, embedding array<float>, label int")).count() == 0
