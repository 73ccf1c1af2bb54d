"""Credential election kept current while sessions stream in."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from access_recon.operators.election import GROUP_KEYS, elect_winners, stored_measures
from access_recon.plans.merge import MergePlan
from access_recon.sources.releases import Release, published
from access_recon.sources.tables import SourceTables
from access_recon.streaming.state import session_usage_stream

WINNER_COLUMNS = [*GROUP_KEYS, "id", "connections", "duration"]


def credential_election_stream(spark: SparkSession, tables_dir: str, sessions_path: str,
                               state_dir: str,
                               max_files_per_trigger: int | None = None) -> DataFrame:
    """Bring the streamed usage up to date, then bring the stored winners up
    to date: the first run elects every group; later runs re-elect only the
    groups holding an account whose usage changed in the update batches
    since the last election (new usage included) and keep every other
    winner, since the account tables are static and an untouched group's
    candidates are the same. The winners of each run are published below
    ``<state>/election`` when they are complete, so a stopped run leaves those
    of before."""
    usage = session_usage_stream(spark, sessions_path, state_dir, max_files_per_trigger)
    updates = spark.read.parquet(f"{state_dir}/updates")
    latest = updates.agg(F.max("batch").alias("b")).first()["b"]
    elected_dir = f"{state_dir}/election"
    path = published(spark, elected_dir).get("winners")
    previous = spark.read.parquet(path) if path else None
    upto = previous.agg(F.max("upto")).first()[0] if path else None
    if upto is not None and upto == latest:
        return previous.select(*WINNER_COLUMNS)
    cands = MergePlan(SourceTables(spark, tables_dir), usage).candidates
    if upto is None:
        winners = elect_winners(stored_measures(cands))
    else:
        changed = (updates.where(F.col("batch") > upto)
                   .select(F.col("asset_id").alias("_owner"),
                           F.col("systemuser_id").alias("_su")).distinct())
        touched = (cands.join(changed, (cands["asset_id"] == changed["_owner"])
                              & (cands["systemuser_id"] == changed["_su"]), "left_semi")
                   .select(*GROUP_KEYS).distinct())
        fresh = elect_winners(stored_measures(cands.join(touched, GROUP_KEYS, "left_semi")))
        winners = (previous.select(*WINNER_COLUMNS).join(touched, GROUP_KEYS, "left_anti")
                   .unionByName(fresh.select(*WINNER_COLUMNS)))
    release = Release(spark, elected_dir)
    stored = release.write("winners", winners.select(*WINNER_COLUMNS, F.lit(latest).alias("upto")))
    release.publish()
    return stored.select(*WINNER_COLUMNS)
