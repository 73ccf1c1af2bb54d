import random
import re
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

import corpus_pipeline
from access_recon.llm import jaccard_join
from access_recon.llm.components import components
from access_recon.llm.jaccard_join import near_duplicates
from rows import DOCS, odd_rows


def shingle_set(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def brute_force(rows):
    sets = [shingle_set(t) for _, t in rows]
    root = list(range(len(rows)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and 100 * len(a & sets[j]) >= 75 * len(a | sets[j]):
                root[find(i)] = find(j)
    least = {}
    for i, (doc, _) in enumerate(rows):
        if doc is not None:
            least[find(i)] = min(doc, least.get(find(i), doc))
    return Counter((doc, len(s), least.get(find(i)) if s else doc) for i, ((doc, _), s) in enumerate(zip(rows, sets)))


def made_up(seed):
    """Texts, their chains of edited copies, and passages that many texts share."""
    rng, rows = random.Random(seed), []
    word = lambda: "".join(rng.choices("abcdeé", k=4))
    shared = [[word() for _ in range(40)] for _ in range(3)]
    for _ in range(40):
        text = [word() for _ in range(rng.choice((1, 4, 5, 7, 12, 40, 150)))]
        if rng.random() < 0.6:
            text += rng.choice(shared) * rng.choice((1, 1, 2))
        for _ in range(rng.choice((1, 2, 4, 12))):
            rows.append(" ".join(text))
            for _ in range(rng.choice((0, 1, 1, 2, 3))):
                text[rng.randrange(len(text))] = word()
    rows = list(enumerate(rng.sample(rows, len(rows))))
    return rows + [(None, rows[0][1]), (3, rows[3][1].upper()), (9001, None), (9002, " \n"), (9003, "One"), (9004, "one\t")]


@pytest.mark.parametrize("frequent_from", [2, 32])
def test_groups_match_brute_force(spark, frequent_from, monkeypatch):
    monkeypatch.setattr(jaccard_join, "FREQUENT_FROM", frequent_from)
    rows = made_up(frequent_from)
    got = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string").repartition(3))
    assert Counter(map(tuple, got.collect())) == brute_force(rows)


def test_edited_copies_do_not_all_meet(spark, monkeypatch):
    rng, met = random.Random(3), []
    original = [f"w{i}" for i in range(150)]
    rows = [(0, " ".join(original))]
    for i in range(1, 300):  # the second half has too many edits to be linked to anything
        text = original.copy()
        for k in rng.sample(range(5, 145, 6), 2 if i < 150 else 7):
            text[k] = f"x{i}_{k}"
        rows.append((i, " ".join(text)))
    meetings = jaccard_join.meetings
    monkeypatch.setattr(jaccard_join, "meetings", lambda apart: met.append(meetings(apart).count()) or meetings(apart))
    got = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string").coalesce(1))
    assert Counter(map(tuple, got.collect())) == brute_force(rows)
    assert len(met) == 1 and met[0] < 10 * len(rows)


def test_copies_too_far_apart_meet_by_few_keys(spark, monkeypatch):
    rng, met, rows = random.Random(5), [], []
    for i in range(200):  # two edits in one half of the places, or four in the other
        text = [f"w{k}" for k in range(150)]
        for k in rng.sample(range(5, 75, 6), 2) if i % 2 else rng.sample(range(77, 145, 6), 4):
            text[k] = f"x{i}_{k}"
        rows.append((i, " ".join(text)))
    meetings = jaccard_join.meetings
    monkeypatch.setattr(jaccard_join, "meetings", lambda apart: met.append(meetings(apart).count()) or meetings(apart))
    got = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string").coalesce(1))
    assert Counter(map(tuple, got.collect())) == brute_force(rows)
    pairs = len(rows) * (len(rows) - 1) // 2
    assert len(met) == 1 and met[0] < 2 * pairs


def test_pair_keys_are_needed_from_the_missing_shingles_they_name():
    rng = np.random.default_rng(6)
    for _ in range(3000):
        a = np.unique(rng.integers(0, 2**63, int(rng.integers(6, 90))).astype(np.uint64))
        sets = [np.sort(rng.permutation(a)[int(rng.integers(0, len(a) // 7 + 1)):]) for _ in range(2)]
        both, sizes = len(np.intersect1d(*sets)), sum(map(len, sets))
        if 7 * both >= 3 * sizes:
            found = []
            for s in sets:
                keys, single, spare = jaccard_join.prefix_keys(s, a)
                assert single == 0 and len(spare) == len(keys)
                found.append(keys[7 * (len(s) - spare) >= 3 * sizes])
            assert np.intersect1d(*found).size


def test_partners_share_a_key():
    rng = np.random.default_rng(4)
    for _ in range(3000):
        n = int(rng.integers(3, 90))
        a = np.unique(rng.integers(0, 2**63, n).astype(np.uint64))
        frequent = np.sort(rng.permutation(a)[:rng.integers(0, len(a) + 1)])
        gone = int(rng.integers(0, len(a) // 4 + 1))
        b = np.sort(rng.permutation(a)[gone:])
        b = np.unique(np.append(b, rng.integers(0, 2**63, int(rng.integers(0, 1 + len(a) // 3))).astype(np.uint64)))
        both = len(np.intersect1d(a, b))
        if 4 * both >= 3 * (len(a) + len(b) - both):
            assert np.intersect1d(*(jaccard_join.prefix_keys(s, frequent)[0] for s in (a, b))).size


def test_hashing_texts_takes_little_memory():
    batch = pa.record_batch([[" ".join(f"w{i + j}" for j in range(300)) for i in range(0, 180_000, 300)]], ["text"])
    tracemalloc.start()
    sizes = [len(s) for s in jaccard_join.text_sets(batch)]
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert sizes == [296] * 600 and peak < 16e6


def test_components_of_chains_and_rings(spark):
    links = [(i, i + 1) for i in range(0, 60) if i % 20 != 19] + [(100, 90), (90, 95), (95, 100), (7, 7)]
    got = components(spark.createDataFrame(links, "a long, b long")).collect()
    assert {r.node: r.component for r in got} == {i: i - i % 20 for i in range(60)} | {90: 90, 95: 90, 100: 90}
    assert components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_pipeline_on_odd_and_empty_tables(spark, scratch_dir):
    item = " ".join(f"q{i}" for i in range(12))
    docs = odd_rows() + [(300, f"x {item} y", "en", "s1", 1)]
    for folder, rows in ((f"{scratch_dir}/odd", docs), (f"{scratch_dir}/empty", [])):
        spark.createDataFrame(rows, DOCS).write.parquet(f"{folder}/documents.parquet")
        spark.createDataFrame([(1, item)][:len(rows)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
        spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
        got = corpus_pipeline.run(spark, folder)
        assert set(spark.read.parquet(f"{folder}/documents.parquet").columns) < set(got.columns)
        ids = {r.doc_id for r in got.collect()}
        assert 300 not in ids and ids <= {r[0] for r in rows} and bool(ids) == bool(rows)


def test_toxicity_stage_keeps_columns_and_their_order(spark, scratch_dir):
    rows = [(0.5, "some text", 1, "x"), (None, None, None, None)]
    docs = spark.createDataFrame(rows, "score double, text string, doc_id long, row string")
    spark.createDataFrame([], "doc_id long, toxic int").write.parquet(f"{scratch_dir}/labels.parquet")
    got = corpus_pipeline.drop_toxic(spark, docs, scratch_dir)
    assert got.columns == docs.columns and set(map(tuple, got.collect())) == set(rows)


def test_mixing_leaves_the_documents_own_columns_alone(spark):
    rows = [(i, f"some words {i}", "ab"[i % 2], 1000 + i, "mine", i / 2) for i in range(40)] + [(50, None, None, 7, "x", 0.5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, size long, copy string, Target double")
    got = corpus_pipeline.mix(spark, docs, "unused")
    assert got.columns == docs.columns and set(map(tuple, got.collect())) <= set(rows)
    assert got.count() > 40


def test_one_row_of_each_group_stays_whatever_its_id(spark):
    text = " ".join(f"w{i}" for i in range(60))
    rows = [(1, text, "a"), (1, text, "a"), (1, "another text under the same id", "b"), (2, text + " end", "c"),
            (None, text, "d"), (None, "a text that has no id", "e"), (3, None, "f"), (3, None, "f"), (4, "", "g")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, key string")
    got = corpus_pipeline.drop_near_duplicates(spark, docs, "unused")
    kept = [r.key for r in got.collect()]
    assert got.columns == docs.columns
    assert len([k for k in kept if k in "acd"]) == 1 and sorted(k for k in kept if k not in "acd") == list("beffg")
