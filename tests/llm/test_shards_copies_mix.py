import hashlib
import os
import random
import zlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from access_recon.llm import jobs
from access_recon.llm.exact_dedup import DigestIndex
from access_recon.llm.mixing import block_quotas, source_targets
from access_recon.llm.sharding import assign_shards
from rows import DOCS, odd_rows

@pytest.fixture
def odd_dir(spark, scratch_dir):
    spark.createDataFrame(odd_rows(), DOCS).repartition(5).write.parquet(f"{scratch_dir}/documents.parquet")
    return scratch_dir


@pytest.fixture
def empty_dir(spark, scratch_dir):
    spark.createDataFrame([], DOCS).write.parquet(f"{scratch_dir}/documents.parquet")
    return scratch_dir


def folders(odd_dir):
    return [odd_dir, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")]


def documents(spark, folder):
    return [r.asDict() for r in jobs.read(spark, folder, "documents").collect()]


def ascii_lower(text):
    return (text or "").encode().lower()


def test_shards_are_contiguous_gapless_and_near_equal(spark, odd_dir):
    for folder in folders(odd_dir):
        got = jobs.document_shards(spark, folder).collect()
        docs = documents(spark, folder)
        assert Counter((r.doc_id, r.size, r.text_crc32) for r in got) == Counter(
            (d["doc_id"], len((d["text"] or "").encode()) + 1, zlib.crc32((d["text"] or "").encode())) for d in docs)
        shards = defaultdict(list)
        for r in got:
            shards[r.shard].append(r)
        total, largest = sum(r.size for r in got), max(r.size for r in got)
        end = -1
        for k in sorted(shards):
            rows = sorted(shards[k], key=lambda r: r.slot)
            assert [r.slot for r in rows] == list(range(len(rows)))
            ids = [-1 if r.doc_id is None else r.doc_id for r in rows]
            assert ids == sorted(ids) and ids[0] >= end
            end = ids[-1]
            assert abs(sum(r.size for r in rows) - total / 16) <= largest


def test_shards_keep_other_columns_and_replace_clashing_ones(spark):
    rows = spark.createDataFrame([(i, "x", i) for i in range(9)], "doc_id int, part string, Shard int")
    got = assign_shards(rows, ["doc_id"], F.lit(1), shards=3).orderBy("doc_id").collect()
    assert [(r.part, r.shard, r.slot) for r in got] == [("x", i // 3, i % 3) for i in range(9)]


def test_empty_tables_give_no_rows(spark, empty_dir):
    for job in (jobs.document_shards, jobs.document_copies, jobs.document_mix):
        assert job(spark, empty_dir).count() == 0


def test_copies_match_brute_force(spark, odd_dir):
    for folder in folders(odd_dir):
        groups = defaultdict(list)
        for d in documents(spark, folder):
            groups[ascii_lower(d["text"])].append(d["doc_id"])
        got = jobs.document_copies(spark, folder).collect()
        want = Counter((i, max((x for x in ids if x is not None), default=None), len(ids), hashlib.sha256(t).hexdigest())
                       for t, ids in groups.items() for i in ids)
        assert Counter((r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in got) == want
        kept = Counter(r.text_sha256 for r in got if r.kept)
        assert kept == Counter({hashlib.sha256(t).hexdigest(): 1 for t in groups})
        assert all(r.doc_id == r.keep_id for r in got if r.kept)


def test_later_batches_and_sessions_meet_the_same_index(spark, scratch_dir):
    frame = lambda *rows: spark.createDataFrame(rows, "doc_id long, text string")
    first = DigestIndex(spark, "known_texts_a", f"{scratch_dir}/index", buckets=4)
    assert {r.doc_id for r in first.deduplicate(frame((1, "a"), (2, "A"), (3, "b"))).where("kept").collect()} == {2, 3}
    second = DigestIndex(spark, "known_texts_b", f"{scratch_dir}/index", buckets=4)
    got = second.deduplicate(frame((9, "a"), (10, "c"))).collect()
    assert {(r.doc_id, r.keep_id, r.kept) for r in got} == {(9, 2, False), (10, 10, True)}
    assert spark.table("known_texts_b").count() == 3


def test_a_batch_run_again_gets_its_first_answer(spark, scratch_dir):
    index = DigestIndex(spark, "known_texts_c", f"{scratch_dir}/again", buckets=4)
    docs = spark.createDataFrame([(1, "a"), (1, "a"), (2, "b"), (None, None)], "doc_id long, text string")
    runs = [sorted(map(str, index.deduplicate(docs, batch="monday").drop("digest").collect())) for _ in range(2)]
    assert runs[0] == runs[1] and sum("kept=True" in r for r in runs[0]) == 3
    assert not index.deduplicate(docs, batch="tuesday").where("kept").count()
    index.close()
    assert DigestIndex(spark, "known_texts_d", f"{scratch_dir}/again", buckets=4).known().count() == 3


def test_the_index_is_never_shuffled(spark, scratch_dir):
    index = DigestIndex(spark, "known_texts_e", f"{scratch_dir}/still", buckets=3)
    docs = spark.createDataFrame([(1, "a")], "doc_id long, text string")
    index.deduplicate(docs).count()
    texts = docs.select(F.unhex(F.sha2("text", 256)).alias("digest"))
    for joined in (index.unknown(texts), texts.join(index.known(), "digest")):
        plan = joined._jdf.queryExecution().executedPlan().toString()
        index_side = plan[plan.rindex("Sort ", 0, plan.index("Bucketed: true")):]
        assert "SortMergeJoin" in plan and plan.count("Exchange ") == 1 and "Exchange " not in index_side


def water_fill(sizes, weights, share, most):
    """Targets by sharing again and again until no source is above its cap."""
    capped, total = {}, share * sum(sizes.values())
    while True:
        free = [s for s in sizes if s not in capped]
        unit = (total - sum(capped.values())) / (sum(weights[s] for s in free) or 1)
        over = [s for s in free if unit * weights[s] > most * sizes[s]]
        if not over:
            return capped | {s: unit * weights[s] for s in free}
        capped |= {s: most * sizes[s] for s in over}


def test_mix_comes_near_its_targets_and_repeats_itself(spark, odd_dir):
    for folder in folders(odd_dir):
        docs = documents(spark, folder)
        words = lambda t: len((t or "").encode().split())
        sizes = defaultdict(int)
        for d in docs:
            sizes[d["source"]] += words(d["text"])
        names = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
        targets = water_fill(sizes, {s: (3, 1, 2)[i % 3] for i, s in enumerate(names)}, 1.5, 2)
        got = jobs.document_mix(spark, folder).collect()
        assert Counter((r.doc_id, r.size) for r in got) == Counter((d["doc_id"], words(d["text"])) for d in docs)
        taken = defaultdict(int)
        for r in got:
            assert r.source_size == sizes[r.source] and r.target == pytest.approx(targets[r.source])
            assert 0 <= r.taken <= 2 * r.size
            taken[r.source] += r.taken
        for s in sizes:
            assert abs(taken[s] - targets[s]) <= 32, s
        again = jobs.document_mix(spark, folder).collect()
        assert Counter(map(tuple, again)) == Counter(map(tuple, got))


def test_quotas_equal_awards_made_one_by_one(spark):
    rng = random.Random(3)
    for n in (1, 2, 7, 40):
        target = {f"s{i:02}": float(rng.choice((1, 5, 90, 4000)) + rng.random()) for i in range(n)}
        house = round(sum(target.values()) / 10)
        held, want = Counter(), defaultdict(int)
        for seat in range(house):
            s = max(target, key=lambda s: (target[s] / (2 * held[s] + 1), [-ord(c) for c in s]))
            held[s] += 1
            want[s, next(k for k in range(4) if seat < house * (k + 1) // 4)] += 1
        frame = spark.createDataFrame(list(target.items()), "source string, target double")
        got = {(r.source, r.shard): r.blocks for r in block_quotas(frame, 10, 4).collect() if r.blocks}
        assert got == want


def test_targets_when_every_source_is_capped(spark):
    frame = spark.createDataFrame([("a", 3, 10), ("b", 1, 0)], "source string, weight int, source_size long")
    assert {r.source: r.target for r in source_targets(frame, 3.0, 2.0).collect()} == {"a": 20.0, "b": 0.0}
