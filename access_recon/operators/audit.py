"""Security audit reports over the account tables and the session log.

Both reports are plain aggregations planned for skew: the rows are reduced
with partial (map-side) aggregation before any shuffle on a hot key, so a
password shared by a third of all accounts, or the jump host's login,
costs each map task one row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from access_recon.functions.ids import undash_id
from access_recon.operators.accounts import owner_accounts


def shared_passwords(host_accounts: DataFrame, app_accounts: DataFrame,
                     system_users: DataFrame) -> DataFrame:
    """Effective passwords held by accounts of more than one owner.

    The effective password is the account's, or on NULL its system user's
    (accounts of unknown system users are left out, as in the effective
    account view); '' is no password. A password is named by the first account
    that holds it (kind and id), so the report holds nothing it could be guessed
    from, with the number of accounts, distinct owners (kind and id) and distinct
    system users holding it. Both sides are fingerprinted in their scans, so no
    secret crosses a shuffle or a broadcast.
    """
    def fingerprint(c):
        # NULL stays NULL (inherit), '' stays '' (no password), else SHA-256.
        return F.when(F.col(c) == "", F.lit("")).otherwise(F.sha2(F.col(c), 256))

    acc = owner_accounts(host_accounts, app_accounts).select(
        F.concat_ws(":", "kind", "id").alias("account"), "kind", "owner_id", "systemuser_id",
        fingerprint("password").alias("_fp"))
    su = system_users.select(F.col("id").alias("_su_id"),
                             fingerprint("password").alias("_su_fp"))
    effective = F.coalesce(F.col("_fp"), F.col("_su_fp"), F.lit(""))
    held = (acc.join(su, acc["systemuser_id"] == su["_su_id"], "inner")
            .where(effective != "")
            .select(effective.alias("fingerprint"), "account",
                    F.concat_ws(":", "kind", "owner_id").alias("owner"), "systemuser_id"))
    per_owner = held.groupBy("fingerprint", "owner").agg(F.count(F.lit(1)).alias("n"),
                                                            F.min("account").alias("account"))
    totals = per_owner.groupBy("fingerprint").agg(
        F.min("account").alias("first_account"),
        F.sum("n").cast("bigint").alias("accounts"),
        F.count(F.lit(1)).alias("owners"))
    users = (held.select("fingerprint", "systemuser_id").distinct()
             .groupBy("fingerprint").agg(F.count(F.lit(1)).alias("system_users")))
    return (totals.where(F.col("owners") > 1)
            .join(users, "fingerprint", "inner")
            .select("first_account", "accounts", "owners", "system_users"))


def login_failures(sessions: DataFrame) -> DataFrame:
    """Per (owner, system user) with at least one failed session: distinct
    sessions, failed sessions and the latest start of a failed one.

    Every session counts, finished or not, once per id (rows equal in id
    are copies, so a distinct over the projected columns is one row per
    id). Ids are undashed to match the account tables. The election does
    not look at success, so this shows logins whose elected credential may
    not work.
    """
    unique = (sessions.select("id", "asset_id", "system_user_id", "is_success", "date_start")
              .distinct())
    failed = ~F.col("is_success")
    per_login = unique.groupBy(undash_id("asset_id").alias("asset_id"),
                               undash_id("system_user_id").alias("systemuser_id")).agg(
        F.count(F.lit(1)).alias("sessions"),
        F.count_if(failed).alias("failures"),
        F.max(F.when(failed, F.col("date_start"))).alias("last_failure_start"))
    return per_login.where(F.col("failures") > 0)
