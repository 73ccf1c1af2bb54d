"""Snapshots, CSV export, loads and secret envelopes."""

from __future__ import annotations

import glob
import os
import stat

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F
from access_recon.plans import upgrade
from access_recon.schemas import SNAPSHOT_NAMES
from access_recon.sources.exports import UNREACHABLE_CSV_HEADER, export_unreachable_csv
from access_recon.sources.loads import KeyedTable, insert_ignore
from access_recon.sources.releases import Release, published, write_counted
from access_recon.sources.snapshots import read_snapshot, write_snapshot
from access_recon.sources.tables import SchemaMismatch, read_table
from table_folders import data_dir
from oracle import rows_multiset

# Made up for the test: an envelope of "hello" under the key "fixture-key".
FIXTURE_ENVELOPE = ("AAECAwQFBgcICQoLDA0ODw==EBESExQVFhcYGRobHB0eHw=="
                    "xRIHSWJSDNIj+iWV1QuKaw==reWvhYw=")


def test_snapshots_round_trip_and_are_private(spark, scratch_dir):
    tables = data_dir("odd")
    counts = upgrade.write_snapshots(spark, tables, scratch_dir).collect()
    assert {r.snapshot for r in counts} == set(SNAPSHOT_NAMES)
    frames = upgrade.snapshot_frames(upgrade.SourceTables(spark, tables))
    paths = published(spark, scratch_dir)
    for name in SNAPSHOT_NAMES:
        path = paths[name]
        back = read_snapshot(spark, path, name)
        assert rows_multiset(back.collect()) == rows_multiset(frames[name].collect()), name
        assert stat.S_IMODE(os.stat(path).st_mode) == 0o700
        for entry in os.scandir(path):
            assert stat.S_IMODE(os.stat(entry.path).st_mode) & 0o077 == 0, entry.path
    again = upgrade.write_snapshots(spark, tables, scratch_dir).collect()
    assert sorted(again) == sorted(counts)
    assert not set(published(spark, scratch_dir).values()) & set(paths.values())


def test_readers_see_whole_runs_only(spark, scratch_dir):
    assert published(spark, scratch_dir) == {}
    first = Release(spark, scratch_dir)
    first.write("a", spark.range(3))
    assert first.write("a", spark.range(5)).count() == first.rows["a"] == 5
    first.write("b", spark.range(7))
    assert published(spark, scratch_dir) == {}
    first.publish()
    second = Release(spark, scratch_dir)
    second.write("a", spark.range(9))  # and then the run stops
    paths = published(spark, scratch_dir)
    assert {name: spark.read.parquet(path).count() for name, path in paths.items()} == {"a": 5, "b": 7}
    second.publish()
    assert published(spark, scratch_dir) == second.paths


def test_rows_are_counted_while_writing(spark, scratch_dir):
    assert write_counted(spark.range(1000, numPartitions=7), lambda w: w.json(f"{scratch_dir}/a")) == 1000
    assert write_counted(spark.range(0), lambda w: w.json(f"{scratch_dir}/b")) == 0


def test_snapshot_reader_fails_fast(spark, scratch_dir):
    path = f"{scratch_dir}/bad"
    os.makedirs(path)
    with open(f"{path}/part-0.json", "w") as f:
        f.write('{"id": "a", "name": "x"}\nnot json\n')
    with pytest.raises(Exception):
        read_snapshot(spark, path, "systemuser").collect()
    with pytest.raises(AnalysisException):
        read_snapshot(spark, f"{scratch_dir}/missing", "systemuser").collect()


def test_snapshot_null_lists_read_empty(spark, scratch_dir):
    path = f"{scratch_dir}/filters"
    os.makedirs(path)
    with open(f"{path}/part-0.json", "w") as f:
        f.write('{"id": "f", "filter": "n", "users": null, "rules": null, "extra": 1}\n')
    row = read_snapshot(spark, path, "acl_commandfilter").first()
    assert row.users == [] and row.rules == [] and row.filter == "n"


def test_csv_export(spark, scratch_dir):
    rows = spark.createDataFrame(
        [(" web, 1 ", 'a"b', 22), ("", "10.0.0.1", 3389), ("line\nbreak", "x", 1)],
        "name string, address string, port int")
    path = f"{scratch_dir}/csv"
    assert export_unreachable_csv(rows, path) == 3
    (part,) = glob.glob(f"{path}/part-*.csv")
    text = open(part, encoding="utf-8").read()
    assert text.startswith("﻿" + ",".join(UNREACHABLE_CSV_HEADER) + "\n")
    assert '" web, 1 ","a""b",22\n' in text
    assert ',10.0.0.1,3389\n' in text
    assert '"line\nbreak",x,1\n' in text
    empty = f"{scratch_dir}/empty"
    assert export_unreachable_csv(rows.where("false"), empty) == 0
    assert not os.path.exists(empty)


def test_insert_ignore_is_idempotent(spark):
    target = spark.createDataFrame([("a", 1), ("b", 2)], "id string, v int")
    incoming = spark.createDataFrame([("b", 9), ("c", 3), ("c", 4), ("C", 5)], "id string, v int")
    once = insert_ignore(target, incoming, ["id"], ["id", "v"])
    assert sorted(once.collect()) == sorted([("a", 1), ("b", 2), ("c", 3), ("C", 5)])
    twice = insert_ignore(once, incoming, ["id"], ["id", "v"])
    assert sorted(twice.collect()) == sorted(once.collect())


def test_loads_append_new_rows_and_leave_the_table_in_place(spark, scratch_dir):
    rows = spark.range(1000).select(F.col("id").cast("string").alias("id"), F.lit("old").alias("value"))
    table = KeyedTable(spark, "loads_test", f"{scratch_dir}/table", rows.schema, ["id"], 4)
    assert table.load(rows.where("id < 600")) == 600
    files = set(glob.glob(f"{scratch_dir}/table/*.parquet"))
    incoming = rows.withColumn("value", F.lit("new"))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as for a large table
    plan = table.new_rows(incoming)._jdf.queryExecution().executedPlan().toString()
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    incoming_side, target_side = plan.split("Range (", 1)
    assert "SortMergeJoin" in incoming_side and "Exchange" in incoming_side
    assert "Bucketed: true" in target_side and "Exchange" not in target_side
    assert table.load(incoming.union(incoming)) == 400 and table.load(incoming) == 0
    assert files < set(glob.glob(f"{scratch_dir}/table/*.parquet"))
    assert table.rows.groupBy("value").count().sort("value").collect() == [("new", 400), ("old", 600)]
    spark.sql("DROP TABLE loads_test")  # the files stay, and another session goes on with them
    again = KeyedTable(spark, "loads_test", f"{scratch_dir}/table", rows.schema, ["id"], 4)
    assert again.load(incoming) == 0 and again.rows.count() == 1000
    spark.sql("DROP TABLE loads_test")


def test_declared_schema_is_enforced(spark, scratch_dir):
    spark.createDataFrame([(1, "x")], "id int, ip string").write.parquet(
        f"{scratch_dir}/hosts.parquet")
    with pytest.raises(SchemaMismatch):
        read_table(spark, scratch_dir, "hosts")
    with pytest.raises(AnalysisException):
        read_table(spark, scratch_dir, "apps")


def test_session_quarantine_writes_both_outcomes_once(spark, scratch_dir):
    from access_recon.plans.quarantine import session_quarantine
    from access_recon.sources.tables import read_table
    out = f"{scratch_dir}/quarantine"
    got = session_quarantine(spark, data_dir("odd"), out)
    clean = spark.read.parquet(f"{out}/sessions/outcome=clean")
    held = spark.read.parquet(f"{out}/sessions/outcome=quarantined")
    sessions = read_table(spark, data_dir("odd"), "login_sessions")
    # One row per session id across both tables, and none lost.
    assert clean.count() + held.count() == sessions.select("id").distinct().count()
    assert clean.where("reason IS NOT NULL").count() == 0
    assert held.where("reason IS NULL").count() == 0
    assert sorted(r.id for r in got.collect()) == sorted(r.id for r in held.collect())
