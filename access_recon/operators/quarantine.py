"""Validation of inputs before use: rows that cannot feed a job are set
aside with a reason instead of being dropped silently."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from access_recon.functions.ids import undash_id
from access_recon.operators.assets import attrs_problem


def session_reasons(sessions: DataFrame, hosts: DataFrame, apps: DataFrame) -> DataFrame:
    """One row per session id with ``reason``: unknown_asset, unfinished,
    negative or short (first that applies), NULL when clean.

    The owner lookup is the union of host and app ids; the join is planned
    by size, and a hot owner on the session side is split by adaptive skew
    handling.
    """
    owners = (hosts.select(F.col("id").alias("_owner"))
              .unionByName(apps.select(F.col("id").alias("_owner")))
              .distinct().withColumn("_known", F.lit(True)))
    # Rows equal in id are copies, so a key-only distinct is one row per id.
    unique = sessions.distinct()
    keyed = unique.withColumn("_asset", undash_id("asset_id"))
    joined = keyed.join(owners, keyed["_asset"] == owners["_owner"], "left")
    seconds = F.timestamp_diff("SECOND", F.col("date_start"), F.col("date_end"))
    reason = (F.when(F.col("_known").isNull(), F.lit("unknown_asset"))
              .when(~F.col("is_finished") | F.col("date_end").isNull(), F.lit("unfinished"))
              .when(F.col("date_end") < F.col("date_start"), F.lit("negative"))
              .when(seconds < 1, F.lit("short")))
    return joined.select(*sessions.columns, reason.alias("reason"))


def session_quarantine(sessions: DataFrame, hosts: DataFrame, apps: DataFrame) -> DataFrame:
    """Quarantined sessions: id and reason."""
    return (session_reasons(sessions, hosts, apps)
            .where(F.col("reason").isNotNull()).select("id", "reason"))


def app_attrs_quarantine(apps: DataFrame) -> DataFrame:
    """Apps whose attributes are NULL, malformed or mistyped."""
    return attrs_problem(apps)
