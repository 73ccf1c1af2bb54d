"""Word runs, hard negatives and piece ids against brute force and the library that defines them."""

import math
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from access_recon.llm import hard_negatives, word_runs
from access_recon.llm.hard_negatives import mine_hard_negatives
from access_recon.llm.piece_tokens import PieceEncoder, encode_pieces
from access_recon.llm.word_runs import find_word_runs
from rows import DOCS, odd_rows


def runs_by_comparison(words, least):
    """Every run, by comparing the words with themselves at every distance."""
    smallest = {}
    for period in range(1, len(words) // 2 + 1):
        equal = [a == b for a, b in zip(words, words[period:])] + [False]
        start = None
        for i, same in enumerate(equal):
            if same and start is None:
                start = i
            elif not same and start is not None:
                length = i - start + period
                if length >= max(least, 2 * period):
                    smallest.setdefault((start, length), period)
                start = None
    return sorted(((s, n, p) for (s, n), p in smallest.items()), key=lambda r: (r[0], r[2]))


def collapsed(words, runs):
    repeated = {i for s, n, p in runs for i in range(s + p, s + n)}
    return " ".join(w for i, w in enumerate(words) if i not in repeated)


def made_up_texts(rng):
    """Texts of few different words, many of which repeat from some word on."""
    for i in range(300):
        words = rng.choices("a b c d é f g".split()[:rng.randint(1, 7)], k=rng.choice((0, 1, 2, 13, 30, 80)))
        if i % 2:
            words = words + words * rng.randint(1, 4) + words[:rng.randint(0, 9)]
        yield i, rng.choice((" ", "\n ", "\t")) + " ".join(words)


@pytest.mark.parametrize("least", [2, 12])
def test_runs_match_comparison(spark, least):
    rows = [*made_up_texts(random.Random(3)), (None, "x " * 40), (7, None), (7, ""), (7, ""), (8, "a\x85b　c " * 9)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("runs", F.lit(1))
    got = find_word_runs(docs, least).collect()
    want = []
    for doc, text in rows:
        words = [w.decode() for w in (text or "").encode().split()]
        runs = runs_by_comparison(words, least)
        want.append((doc, len(words), runs, collapsed(words, runs)))
    key = lambda r: (str(r[0]), r[1], r[3])
    assert sorted(((r.doc_id, r.n_words, [tuple(x) for x in r.runs], r.collapsed) for r in got), key=key) \
        == sorted(want, key=key)
    assert find_word_runs(docs.limit(0)).count() == 0


def test_small_portions_find_the_same_runs(monkeypatch):
    codes = np.array(random.Random(4).choices(range(3), k=3000) * 2)
    whole = word_runs.word_runs(codes, 4)
    monkeypatch.setattr(word_runs, "PORTION", 10)
    assert len(whole) > 100 and (word_runs.word_runs(codes, 4) == whole).all()


def test_a_long_repetitive_text_is_one_run(spark):
    docs = spark.createDataFrame([(1, "one two three " * 200_000)], "doc_id long, text string")
    row = find_word_runs(docs).first()
    assert [tuple(r) for r in row.runs] == [(0, 600_000, 3)] and row.collapsed == "one two three"


def negatives_by_comparison(rows, is_anchor, n_positives, n_negatives):
    for anchor, label, vector in rows:
        if not is_anchor(anchor):
            continue
        scored = sorted(((sum(a * b for a, b in zip(vector, v)), -i, l) for i, l, v in rows if i != anchor), reverse=True)
        for score, positive, _ in [s for s in scored if s[2] == label][:n_positives]:
            near = [s for s in scored if s[2] != label and 80 * score <= 100 * s[0] <= 100 * score]
            for rank, (low, negative, _) in enumerate(near[:n_negatives], 1):
                yield anchor, -positive, rank, -negative, score, low


def made_up_vectors(rng):
    """Whole-number vectors around few centres, with copies, zeros and a label that has half of all rows."""
    centres = [[rng.randint(-20, 20) for _ in range(6)] for _ in range(5)]
    rows = [(i, rng.choice((0, 0, 0, 1, 2, 3)), [float(x + rng.randint(-2, 2)) for x in rng.choice(centres)])
            for i in range(600)]
    return rows + [(600 + i, i % 3, [1.0] * 6) for i in range(60)] + [(700, 1, [0.0] * 6), (701, 9, [5.0] * 6)]


@pytest.mark.parametrize("leaf", [4, 512])
def test_hard_negatives_match_comparison(spark, monkeypatch, leaf):
    monkeypatch.setattr(hard_negatives, "LEAF_ROWS", leaf)
    monkeypatch.setattr(hard_negatives, "BLOCK_ROWS", 160)
    rows = made_up_vectors(random.Random(8))
    unusable = [(10, None, [1.0] * 6), (20, 1, None), (30, 1, [1.0, None] * 3), (40, 1, [math.nan] * 6),
                (50, 1, [math.inf] * 6), (None, 1, [1.0] * 6), (60, 1, [])]
    lost = {r[0] for r in unusable}
    rows = [r for r in rows if r[0] not in lost]
    table = spark.createDataFrame(rows + unusable + rows[:9], "id long, label int, vector array<double>")
    got = sorted(map(tuple, mine_hard_negatives(table, F.col("id") % 10 == 0, 4, 3).collect()))
    want = sorted(negatives_by_comparison(rows, lambda i: i % 10 == 0, 4, 3))
    assert len(want) > 100 and got == want
    assert mine_hard_negatives(table.limit(0), F.col("id") % 10 == 0).count() == 0


@pytest.fixture(scope="module")
def model():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as f:
        return f.read()


def test_ids_equal_the_library(model):
    encoder, rng = PieceEncoder(model), random.Random(2)
    pieces = [p.replace("▁", " ") for p in encoder.pieces.values()]
    letters = [*" ab.,\n\t_thein0é漢x▁\x00 ", "  ", "<s>", "<0x41>"]
    for i in range(6000):
        text = "".join(rng.choices(pieces, k=rng.randint(1, 6)) if i % 2 else rng.choices(letters, k=rng.randint(0, 40)))
        assert encoder.encode(text) == encoder.library.encode(text) + [encoder.end], repr(text)
    for n in range(70):
        assert encoder.encode(" " * n)[:-1] == encoder.library.encode(" " * n)


def test_texts_survive_encoding(spark, model):
    docs = spark.createDataFrame(odd_rows(), DOCS).withColumn("ids", F.lit("mine"))
    library = PieceEncoder(model).library
    got = sorted((str(r.doc_id), r.decoded, r.ids) for r in encode_pieces(docs, model).collect())
    assert got == sorted((str(r[0]), r[1] or "", library.encode(r[1] or "") + [2]) for r in odd_rows())
    assert encode_pieces(docs.limit(0), model).count() == 0
