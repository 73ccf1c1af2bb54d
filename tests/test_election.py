"""The election in parts equals a plain left fold over each group."""

from __future__ import annotations

import random

import pandas as pd
import pytest

from access_recon.operators import election

CAND_DDL = ("kind string, asset_id string, username string, id string, "
            "connections bigint, duration bigint")


def fold(rows):
    """Plain fold: take candidates in ascending id; a later one replaces the
    best when its connections or its duration is greater."""
    best = None
    for r in sorted(rows, key=lambda r: r[3]):
        if best is None or r[4] > best[4] or r[5] > best[5]:
            best = r
    return best[3]


def brute_force(rows):
    groups = {}
    for r in rows:
        groups.setdefault(r[:3], []).append(r)
    return {k: fold(v) for k, v in groups.items()}


def elect(spark, rows, partitions=4):
    df = spark.createDataFrame(rows, CAND_DDL).repartition(partitions)
    return {(r.kind, r.asset_id, r.username): r.id
            for r in election.elect_winners(df).collect()}


def fold_all_in_tree(spark, rows, partitions=4):
    """Every group through the fold in parts, settled ones too."""
    df = spark.createDataFrame(rows, CAND_DDL).repartition(partitions)
    return {(r.kind, r.asset_id, r.username): r.id
            for r in election.fold_in_tree(df).collect()}


@pytest.mark.parametrize("a, b, want", [
    ([("a", 10, 100), ("b", 5, 200)], None, "b"),
    ([("a", 5, 200), ("b", 10, 100)], None, "b"),
    ([("a", 10, 100), ("b", 1, 200), ("c", 2, 50)], None, "c"),
    ([("a", 3, 30), ("b", 3, 30)], None, "a"),
])
def test_fixture_groups(spark, a, b, want):
    rows = [("host", "h1", "root", i, c, d) for i, c, d in a]
    assert elect(spark, rows)[("host", "h1", "root")] == want


def _random_rows(seed, hot_size):
    rng = random.Random(seed)
    rows = []
    # One hot group whose ids share leading digits, so many candidates land
    # in the same chunk and many chunks exist.
    for i in range(hot_size):
        prefix = rng.choice(["aaa", "aab", "abc", "fff", "000"])
        rows.append(("host", "jump", "root", f"{prefix}{i:08d}{rng.random():.6f}",
                     rng.randint(1, 30), rng.randint(1, 300)))
    for g in range(200):
        for i in range(rng.randint(1, 6)):
            rows.append((rng.choice(["host", "app"]), f"o{g % 40}", rng.choice(["", "root", "ops"]),
                         f"{rng.randrange(16 ** 6):06x}{g:04d}{i}", rng.randint(1, 5),
                         rng.randint(1, 50)))
    # Rising measures make every row a record inside its chunk.
    for i in range(300):
        rows.append(("app", "rising", "svc", f"b{i:06d}", i + 1, i + 1))
    return rows


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_fold_in_parts_equals_brute_force(spark, seed):
    rows = _random_rows(seed, hot_size=1500)
    assert elect(spark, rows) == brute_force(rows)


def test_result_does_not_depend_on_partitioning(spark):
    rows = _random_rows(7, hot_size=500)
    shuffled = rows[:]
    random.Random(9).shuffle(shuffled)
    assert elect(spark, rows, partitions=1) == elect(spark, shuffled, partitions=7)


def test_sequential_ids_with_a_long_shared_prefix(spark):
    rng = random.Random(5)
    rows = [("host", "jump", "root", f"{i:032d}", rng.randint(1, 20), rng.randint(1, 200))
            for i in range(3000)]
    rows += [("host", "other", "", f"{i:032x}", 1 + i % 3, 5) for i in range(50)]
    assert elect(spark, rows, partitions=3) == brute_force(rows)


def _patterned_rows(n):
    """Adversarial measure orders in one hot group each: rising (every row a
    record), falling (only the first is), and a zigzag where connections
    rise while duration falls."""
    rows = [("host", "rise", "root", f"{i:06d}", i, i) for i in range(n)]
    rows += [("host", "fall", "root", f"{i:06d}", n - i, n - i) for i in range(n)]
    rows += [("host", "zig", "root", f"{i:06d}", i // 2 if i % 2 else i, n - i)
             for i in range(n)]
    return rows


@pytest.mark.parametrize("batch_rows", ["7", "100", "10000"])
def test_groups_run_across_batches(spark, batch_rows):
    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(key)
    spark.conf.set(key, batch_rows)
    try:
        rows = _random_rows(11, hot_size=900) + _patterned_rows(400)
        assert fold_all_in_tree(spark, rows, partitions=5) == brute_force(rows)
        assert elect(spark, rows, partitions=5) == brute_force(rows)
    finally:
        spark.conf.set(key, before)


def test_parts_of_any_size_give_the_same_winner():
    """Random cuts of random groups, folded part by part and then over the parts."""
    rng = random.Random(13)
    for _ in range(300):
        n, high = rng.randint(1, 12), rng.choice((3, 8))
        rows = [("host", "h", "root", f"{i:02}", rng.randint(1, high), rng.randint(1, high)) for i in range(n)]
        parts, start = [], 0
        while start < n:
            stop = rng.randint(start + 1, n)
            parts += part_fold([(*r, r[4], r[5]) for r in rows[start:stop]])
            start = stop
        assert [r[3] for r in part_fold(parts)] == [fold(rows)], rows


def part_fold(rows):
    frame = pd.DataFrame(rows, columns=[*election.MEASURES, "most", "longest"])
    cuts = [frame[:len(frame) // 2], frame[len(frame) // 2:]]  # a group may go on in the next batch
    return [tuple(r) for out in election.fold_groups(iter(cuts)) for r in out.itertuples(index=False, name=None)]


def test_a_group_spreads_over_many_tasks(spark):
    """Each task leaves one row of the group, so no task and no array ever holds it."""
    conf = {"spark.sql.shuffle.partitions": "8", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {k: spark.conf.get(k) for k in conf}
    for k, v in conf.items():
        spark.conf.set(k, v)
    try:
        rows = _patterned_rows(1000)
        assert fold_all_in_tree(spark, rows, partitions=3) == brute_force(rows)
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
