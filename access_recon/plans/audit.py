"""Audit reports over a folder of source tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from access_recon.functions.ids import undash_id
from access_recon.operators import accounts as acc
from access_recon.operators import audit, successors, timelines
from access_recon.session import job_dir
from access_recon.sources.releases import Release
from access_recon.sources.tables import SourceTables, UpgradedTables


def shared_passwords(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Passwords reused across owners, each named by its first account, with how widely."""
    t = SourceTables(spark, tables_dir)
    return audit.shared_passwords(t.host_accounts, t.app_accounts, t.system_users)


def login_failures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Logins with failed sessions, from the session log."""
    return audit.login_failures(SourceTables(spark, tables_dir).login_sessions)


def upgrade_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every host, app and login that the schema upgrade lost or changed."""
    t, new = SourceTables(spark, tables_dir), UpgradedTables.extracted(spark, tables_dir)
    surviving = acc.purge_protocol_mismatch(t.host_accounts, t.system_users, t.hosts)
    return successors.upgrade_audit(t.hosts, t.apps, t.net_domains, acc.owner_accounts(surviving, t.app_accounts),
                                    t.system_users, new["assets"], new["zones"], new["accounts"])


def port_outages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every outage of each probed port."""
    t = SourceTables(spark, tables_dir)
    return (timelines.port_outages(t.port_probes, t.hosts)
            .select("address", "port", "started_at", "last_failed_at", "ended_at", "failed_probes", "hosts"))


def session_peaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The most sessions that each host or app carried at once."""
    return timelines.session_peaks(SourceTables(spark, tables_dir).login_sessions)


def relink_sessions(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The session log with the upgraded assets and accounts, one row per session.

    Writes and publishes two tables below ``out_dir``: ``sessions``, with all
    their columns and the new ids, and ``unresolved``, those of them without a new
    asset or account. Links are looked up once per host or app and login, not
    per session.
    """
    t, new = SourceTables(spark, tables_dir), UpgradedTables.extracted(spark, tables_dir)
    sessions = t.login_sessions.distinct().withColumns(
        {"owner_id": undash_id("asset_id"), "systemuser_id": undash_id("system_user_id")})
    found = successors.session_successors(
        sessions.select("owner_id", "systemuser_id").distinct(), t.hosts, t.apps,
        acc.owner_accounts(t.host_accounts, t.app_accounts), t.system_users, new["assets"], new["accounts"])
    linked = sessions.join(found.withColumnsRenamed({"asset_id": "new_asset_id", "account_id": "new_account_id"}),
                           ["owner_id", "systemuser_id"], "left").drop("owner_id", "systemuser_id")
    release = Release(spark, job_dir(spark, "relink_sessions", out_dir))
    stored = release.write("sessions", linked)
    release.write("unresolved", stored.where("new_asset_id IS NULL OR new_account_id IS NULL"))
    release.publish()
    return stored.select("id", F.col("new_asset_id").alias("asset_id"), "username", F.col("new_account_id").alias("account_id"))
