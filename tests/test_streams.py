"""Streaming totals equal the batch result, across batch splits and
restarts."""

from __future__ import annotations

from pyspark.sql import functions as F

from access_recon.operators import accounts as acc
from access_recon.sources.tables import read_table
from access_recon.streaming.state import (current_totals, probe_status_stream,
                                          session_usage_stream, start_session_usage)
from table_folders import data_dir
from oracle import rows_multiset


def _split(spark, df, folder, parts):
    """Write ``df`` as ``parts`` files in a random order, late rows and
    repeats spread over different files."""
    shuffled = df.withColumn("_part", (F.rand(11) * parts).cast("int"))
    for p in range(parts):
        (shuffled.where(F.col("_part") == p).drop("_part").coalesce(1)
         .write.mode("overwrite").parquet(f"{folder}/part{p:02d}"))


def test_usage_stream_survives_restart(spark, scratch_dir):
    sessions = read_table(spark, data_dir("odd"), "login_sessions")
    src = f"{scratch_dir}/sessions"
    _split(spark, sessions, src, 6)
    files = f"{src}/part*/*.parquet"
    state = f"{scratch_dir}/state"
    first = start_session_usage(spark, files, state, max_files_per_trigger=2)
    first.processAllAvailable()
    first.stop()
    result = session_usage_stream(spark, files, state, max_files_per_trigger=1)
    assert rows_multiset(result.collect()) == rows_multiset(acc.session_usage(sessions).collect())
    # Re-running over the same files changes nothing.
    again = session_usage_stream(spark, files, state)
    assert rows_multiset(again.collect()) == rows_multiset(result.collect())
    assert current_totals(spark, state, ["asset_id", "systemuser_id"]).count() == result.count()


def test_probe_stream_counts_every_row(spark, scratch_dir):
    probes = read_table(spark, data_dir("odd"), "port_probes")
    src = f"{scratch_dir}/probes"
    _split(spark, probes, src, 3)
    got = probe_status_stream(spark, f"{src}/part*/*.parquet", f"{scratch_dir}/state",
                              max_files_per_trigger=1)
    want = probes.groupBy("address", "port").agg(
        F.count(F.lit(1)).alias("probes"), F.count_if("reachable").alias("successes"),
        F.max("probed_at").alias("last_probed_at"))
    want = want.withColumn("down", F.col("successes") == 0)
    assert rows_multiset(got.collect()) == rows_multiset(want.collect())


def test_compacted_usage_equals_batch_result(spark, scratch_dir):
    sessions = read_table(spark, data_dir("odd"), "login_sessions")
    src = f"{scratch_dir}/sessions"
    _split(spark, sessions, src, 7)
    files = f"{src}/part*/*.parquet"
    state = f"{scratch_dir}/state"
    # One file per batch and a base every two batches: seven batches leave
    # three bases and one update batch after the newest.
    first = start_session_usage(spark, files, state, max_files_per_trigger=1, compact_every=2)
    first.processAllAvailable()
    first.stop()
    bases = spark.read.parquet(f"{state}/base").select("batch").distinct().collect()
    assert sorted(r.batch for r in bases) == [1, 3, 5]
    want = rows_multiset(acc.session_usage(sessions).collect())
    assert rows_multiset(current_totals(spark, state, ["asset_id", "systemuser_id"])
                         .collect()) == want
    # A restart over the same files adds nothing.
    again = session_usage_stream(spark, files, state, compact_every=2)
    assert rows_multiset(again.collect()) == want


def test_election_stream_reelects_only_what_changed(spark, scratch_dir):
    from access_recon.plans import merge
    from access_recon.streaming.election import credential_election_stream
    tables = data_dir("odd")
    sessions = read_table(spark, tables, "login_sessions")
    src = f"{scratch_dir}/sessions"
    shuffled = sessions.withColumn("_part", (F.rand(5) * 6).cast("int"))
    state = f"{scratch_dir}/state"
    cols = ["kind", "asset_id", "username", "id", "connections", "duration"]
    # First three files, then three more arriving later in the same folder.
    for p in range(6):
        (shuffled.where(F.col("_part") == p).drop("_part").coalesce(1)
         .write.mode("overwrite").parquet(f"{src}/part{p:02d}"))
        if p == 2:
            credential_election_stream(spark, tables, f"{src}/part*/*.parquet", state,
                                       max_files_per_trigger=1).collect()
    got = credential_election_stream(spark, tables, f"{src}/part*/*.parquet", state,
                                     max_files_per_trigger=1)
    want = merge.elect_credentials(spark, tables).select(*cols)
    assert rows_multiset(got.select(*cols).collect()) == rows_multiset(want.collect())
    elections = spark.read.parquet(f"{state}/election/manifest").count()
    assert elections == 2
    # Nothing new: the stored winners are returned as they are.
    again = credential_election_stream(spark, tables, f"{src}/part*/*.parquet", state)
    assert rows_multiset(again.select(*cols).collect()) == rows_multiset(want.collect())
