"""The account merge over stored tables.

Hosts: purge protocol mismatches, aggregate session usage, list credential
candidates, elect one per (host, effective username) and copy the winner's
secrets to same-login accounts. Apps of category db or cloud go through the
same steps without the purge. Accounts of other owners pass through.

A run writes into one folder that only its owner can read: the candidates'
measures and the winners (both without secrets), a journal of every account
that is deleted or overwritten, and the two merged account tables, complete
and in the layout of the source tables.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from access_recon.operators import accounts as acc
from access_recon.operators import election
from access_recon.session import job_dir, private_folder
from access_recon.sources.tables import SourceTables, read_table, table_path

MERGED_COLUMNS = ["kind", "id", "owner_id", "systemuser_id", "name", "username",
                  "password", "private_key", "public_key"]
JOURNAL_COLUMNS = ["kind", "id", "change", "winner_id", "owner_id", "systemuser_id", "name", "username",
                   "password", "private_key", "public_key", "date_created"]
OWNER_COLUMNS = {"host": "asset_id", "app": "app_id"}
DB_CLOUD = ("db", "cloud")


class MergePlan:
    """Lazy frames of one account merge: host accounts after the purge, the
    accounts that may be elected (those and the accounts of db and cloud
    apps), and which of them are candidates, having session usage."""

    def __init__(self, t: SourceTables, usage: DataFrame | None = None):
        self.tables = t
        self.surviving_hosts = acc.purge_protocol_mismatch(t.host_accounts, t.system_users, t.hosts)
        apps = t.app_accounts.join(db_cloud_app_ids(t.apps).withColumnRenamed("id", "app_id"),
                                   "app_id", "left_semi")
        self.accounts = acc.owner_accounts(self.surviving_hosts, apps)
        if usage is None:
            usage = acc.session_usage(t.login_sessions)
        self.candidates = acc.credential_candidates(self.accounts, t.system_users, usage)

    def with_secrets(self, winners: DataFrame) -> DataFrame:
        return acc.with_secrets(winners, self.accounts, self.tables.system_users)

    def elect(self) -> DataFrame:
        """The elected credential per group; stores the candidates' measures."""
        return self.with_secrets(election.elect_winners(election.stored_measures(self.candidates)))


def db_cloud_app_ids(apps: DataFrame) -> DataFrame:
    return apps.where(F.col("category").isin(*DB_CLOUD)).select("id")


def received_secrets(plan: MergePlan, winners: DataFrame) -> dict[str, DataFrame]:
    """Every account after the merge, per kind: the source table's columns, the
    secrets of before (``old_*``) and ``winner_id``. Accounts of hosts that
    don't exist receive nothing."""
    t = plan.tables
    known = winners.join(t.hosts.select(F.col("id").alias("asset_id")), "asset_id", "left_semi")
    old = [F.col(c).alias(f"old_{c}") for c in acc.SECRET_COLUMNS]
    return {
        "host": acc.propagate_credentials(plan.surviving_hosts.select("*", *old), "asset_id", t.system_users,
                                          known.where("kind = 'host'")),
        "app": acc.propagate_credentials(t.app_accounts.select("*", *old), "app_id", t.system_users,
                                         winners.where("kind = 'app'")),
    }


def journal_rows(plan: MergePlan, received: dict[str, DataFrame]) -> DataFrame:
    """The accounts that the merge deletes (``change`` is 'purged') or gives
    other secrets ('overwritten'; NULL turned '' counts), as they were before."""
    t = plan.tables
    purged = acc.mismatch_flag(t.host_accounts, t.system_users, t.hosts).where("purge")
    rows = purged.select(F.lit("host").alias("kind"), F.lit("purged").alias("change"),
                         F.lit(None).cast("string").alias("winner_id"), F.col("asset_id").alias("owner_id"),
                         *[c for c in purged.columns if c not in ("asset_id", "purge")]).select(*JOURNAL_COLUMNS)
    same = " AND ".join(f"{c} <=> old_{c}" for c in acc.SECRET_COLUMNS)
    for kind, accounts in received.items():
        rows = rows.unionByName(accounts.where(f"NOT ({same})").select(
            F.lit(kind).alias("kind"), "id", F.lit("overwritten").alias("change"), "winner_id",
            F.col(OWNER_COLUMNS[kind]).alias("owner_id"), "systemuser_id", "name", "username",
            *[F.col(f"old_{c}").alias(c) for c in acc.SECRET_COLUMNS], "date_created"))
    return rows


def restored_accounts(merged: DataFrame, journal: DataFrame, kind: str) -> DataFrame:
    """The account table as it was before the merge, from the merged table and
    the journal."""
    before = journal.where(F.col("kind") == kind).withColumnRenamed("owner_id", OWNER_COLUMNS[kind])
    return merged.join(before, "id", "left_anti").unionByName(before.select(*merged.columns))


@dataclass
class MergeRun:
    """Stored results of one merge run."""
    out_dir: str
    host_accounts: DataFrame
    app_accounts: DataFrame
    journal: DataFrame
    winners: DataFrame        # group, id and measures, without secrets
    report: DataFrame         # one row per kind

    @property
    def merged(self) -> DataFrame:
        return acc.owner_accounts(self.host_accounts, self.app_accounts).select(*MERGED_COLUMNS)


def run_merge(spark: SparkSession, t: SourceTables, out_dir: str | None = None) -> MergeRun:
    """Run the merge and write its tables under ``out_dir``, the journal before
    the merged accounts. ``t`` may read the accounts of an earlier run."""
    out = private_folder(spark, job_dir(spark, "merge_accounts", out_dir))

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.mode("overwrite").parquet(f"{out}/{name}")
        return spark.read.schema(df.schema).parquet(f"{out}/{name}")

    plan = MergePlan(t)
    measures = election.stored_measures(plan.candidates, f"{out}/candidates")
    winners = stored(election.elect_winners(measures), "winners")
    received = received_secrets(plan, plan.with_secrets(winners))
    journal = stored(journal_rows(plan, received), "journal")
    for name, kind in (("host_accounts", "host"), ("app_accounts", "app")):
        received[kind].select(*t.table(name).columns).write.mode("overwrite").parquet(table_path(out, name))
    report = stored(merge_report(measures, winners, journal), "report")
    return MergeRun(out, read_table(spark, out, "host_accounts"), read_table(spark, out, "app_accounts"),
                    journal, winners, report)


def merge_report(measures: DataFrame, winners: DataFrame, journal: DataFrame) -> DataFrame:
    """One row per kind: purged accounts, candidates, contested groups, winners,
    changed accounts and the winners' summed connections and duration."""
    kinds = measures.sparkSession.createDataFrame([("host",), ("app",)], "kind string")
    groups = measures.groupBy(*election.GROUP_KEYS).agg(F.count("*").alias("n"))
    stats = [groups.groupBy("kind").agg(F.sum("n").alias("candidates"), F.count_if(F.col("n") > 1).alias("contested")),
             winners.groupBy("kind").agg(F.count("*").alias("winners"), F.sum("connections").alias("connections"),
                                         F.sum("duration").alias("duration")),
             journal.groupBy("kind").agg(F.count_if(F.col("change") == "purged").alias("purged"),
                                         F.count_if(F.col("change") == "overwritten").alias("changed"))]
    for part in stats:
        kinds = kinds.join(part, "kind", "left")
    return kinds.select("kind", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in (
        "purged", "candidates", "contested", "winners", "changed", "connections", "duration")])


# ---------------------------------------------------------------------------
# Jobs over a folder of source tables
# ---------------------------------------------------------------------------

def merge_accounts(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every account after the merge (kind, id, owner_id, ...); the merged
    host and app account tables, the journal and the report are written too."""
    return run_merge(spark, SourceTables(spark, tables_dir), out_dir).merged


def merge_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What a merge does, one row per owner kind. No account is written."""
    plan = MergePlan(SourceTables(spark, tables_dir))
    folder = job_dir(spark, "merge_summary")
    measures = election.stored_measures(plan.candidates, f"{folder}/candidates")
    election.elect_winners(measures).write.parquet(f"{folder}/winners")
    winners = spark.read.parquet(f"{folder}/winners")
    journal = journal_rows(plan, received_secrets(plan, plan.with_secrets(winners)))
    return merge_report(measures, winners, journal)


def merge_journal(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every account that the merge deletes or overwrites, with its old values
    and whose credential it received, to review the merge and to undo it."""
    return run_merge(spark, SourceTables(spark, tables_dir), out_dir).journal.select(*JOURNAL_COLUMNS)


def unmerged_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Same-username accounts of one owner that the merge can't give their
    group's credential, for someone to settle by hand."""
    t = SourceTables(spark, tables_dir)
    plan = MergePlan(t)
    winners = election.elect_winners(election.stored_measures(plan.candidates))
    hosts = t.hosts.select(F.lit("host").alias("kind"), F.col("id").alias("owner_id"))
    apps = db_cloud_app_ids(t.apps).select(F.lit("app").alias("kind"), F.col("id").alias("owner_id"))
    accounts = plan.accounts.join(hosts.union(apps), ["kind", "owner_id"], "left_semi")
    return acc.unmerged_duplicates(accounts, t.system_users, winners)


def session_usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return acc.session_usage(SourceTables(spark, tables_dir).login_sessions)


def purge_protocol_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = SourceTables(spark, tables_dir)
    return (acc.purge_protocol_mismatch(t.host_accounts, t.system_users, t.hosts)
            .select(*acc.ACCOUNT_COLUMNS))


def effective_accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = SourceTables(spark, tables_dir)
    return acc.effective_accounts(t.host_accounts, t.app_accounts, t.system_users)


def effective_valid_accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = SourceTables(spark, tables_dir)
    return acc.effective_valid_accounts(t.host_accounts, t.system_users, t.hosts)


def credential_candidates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Candidates over all accounts (before the purge), hosts and apps."""
    t = SourceTables(spark, tables_dir)
    owners = acc.owner_accounts(t.host_accounts, t.app_accounts)
    return acc.credential_candidates(owners, t.system_users, acc.session_usage(t.login_sessions))


def elect_credentials(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The credential that each login on each host or app keeps."""
    return MergePlan(SourceTables(spark, tables_dir)).elect()


def propagate_host_credentials(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = SourceTables(spark, tables_dir)
    plan = MergePlan(t)
    return acc.propagate_credentials(plan.surviving_hosts.select(*acc.ACCOUNT_COLUMNS), "asset_id", t.system_users,
                                     plan.elect().where("kind = 'host'")).drop("winner_id")


def propagate_app_credentials(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = SourceTables(spark, tables_dir)
    accounts = t.app_accounts.select("id", "app_id", "systemuser_id", "name", "username", *acc.SECRET_COLUMNS)
    return acc.propagate_credentials(accounts, "app_id", t.system_users,
                                     MergePlan(t).elect().where("kind = 'app'")).drop("winner_id")


def duplicate_usernames(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = SourceTables(spark, tables_dir)
    return acc.duplicate_usernames(t.host_accounts, t.app_accounts, t.system_users)


def orphan_account_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = SourceTables(spark, tables_dir)
    return acc.orphan_account_report(t.host_accounts, t.app_accounts, t.hosts, t.apps,
                                     t.system_users)


def unused_accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Host and app accounts whose login never had a countable session."""
    t = SourceTables(spark, tables_dir)
    return acc.unused_accounts(acc.owner_accounts(t.host_accounts, t.app_accounts),
                               acc.session_usage(t.login_sessions))


def user_session_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Session totals per portal user."""
    t = SourceTables(spark, tables_dir)
    return acc.user_session_activity(t.login_sessions, t.portal_users)
