"""Account reconciliation: purge, session usage, credential election and
propagation, duplicate reports, and account templates.

All operators are ``DataFrame -> DataFrame`` and lazy. Host and app variants
share one implementation keyed on an owner column.

Semantics kept on purpose:

* A password is inherited from the system user only when the account's is
  NULL; name, username and keys are inherited only when the account's is
  ''. A NULL key is therefore not inherited and ends as ''.
* The election groups candidates by the *effective* username, while the
  propagation matches accounts by their *system user's* username, so an
  account that overrides its own username can still receive the secrets
  elected for another login.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from access_recon.functions.ids import content_id, undash_id

ACCOUNT_COLUMNS = ["id", "asset_id", "systemuser_id", "name", "username",
                   "password", "private_key", "public_key"]
SECRET_COLUMNS = ["password", "private_key", "public_key"]


def _blank_to(value: Column, fallback: Column) -> Column:
    """``value`` unless it is '', then ``fallback`` (NULL stays NULL)."""
    return F.when(value == F.lit(""), fallback).otherwise(value)


def owner_accounts(host_accounts: DataFrame | None, app_accounts: DataFrame | None) -> DataFrame:
    """Host and app accounts in one frame: kind, id, owner_id, systemuser_id,
    name, username and the three secrets."""
    parts = []
    if host_accounts is not None:
        parts.append(host_accounts.select(
            F.lit("host").alias("kind"), "id", F.col("asset_id").alias("owner_id"),
            "systemuser_id", "name", "username", *SECRET_COLUMNS))
    if app_accounts is not None:
        parts.append(app_accounts.select(
            F.lit("app").alias("kind"), "id", F.col("app_id").alias("owner_id"),
            "systemuser_id", "name", "username", *SECRET_COLUMNS))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


# --------------------------------------------------------------------------
# Session usage
# --------------------------------------------------------------------------

def countable_sessions(sessions: DataFrame) -> DataFrame:
    """Finished sessions with an end that last at least one whole second,
    one row per session id, with ``seconds`` and undashed owner ids.

    The filter runs before the de-duplication (repeats are exact copies, so
    the two commute) and reaches the Parquet scan. Because repeats are
    copies, a key-only ``distinct`` over the projected columns equals one
    row per id and runs as a hash aggregate with map-side combining.
    ``is_success`` is not consulted.
    """
    seconds = F.timestamp_diff("SECOND", F.col("date_start"), F.col("date_end"))
    return (sessions
            .where(F.col("is_finished") & F.col("date_end").isNotNull())
            .select("id", "asset_id", "system_user_id", "date_start", seconds.alias("seconds"))
            .where(F.col("seconds") >= 1)
            .distinct()
            .select(undash_id("asset_id").alias("asset_id"),
                    undash_id("system_user_id").alias("systemuser_id"),
                    "seconds", "date_start"))


def usage_aggregate(counted: DataFrame) -> DataFrame:
    return counted.groupBy("asset_id", "systemuser_id").agg(
        F.count(F.lit(1)).alias("connections"),
        F.sum("seconds").cast("bigint").alias("duration"),
        F.max("date_start").alias("last_connect_time"),
    )


def session_usage(sessions: DataFrame) -> DataFrame:
    """Per (owner, system user): connections, total whole seconds and latest
    start over countable sessions.

    Two shuffles: de-duplication hashes on the session id (evenly spread),
    then the grouping combines partial counts map-side, so the one login
    that holds a large share of the log costs each map task one row.
    """
    return usage_aggregate(countable_sessions(sessions))


# --------------------------------------------------------------------------
# Purge and effective values
# --------------------------------------------------------------------------

def mismatch_flag(accounts: DataFrame, system_users: DataFrame, hosts: DataFrame) -> DataFrame:
    """Host accounts with ``purge``: true when the account's system user is
    automatic and speaks a protocol that is not a substring of the host's
    protocol list (case-sensitive; '' matches everything)."""
    su = system_users.where(F.col("login_mode") == "auto").select(
        F.col("id").alias("_su_id"), F.col("protocol").alias("_protocol"))
    hs = hosts.select(F.col("id").alias("_host_id"), F.col("protocols").alias("_protocols"))
    joined = (accounts
              .join(su, accounts["systemuser_id"] == su["_su_id"], "left")
              .join(hs, accounts["asset_id"] == hs["_host_id"], "left"))
    purge = (F.col("_su_id").isNotNull() & F.col("_host_id").isNotNull()
             & F.col("_protocol").isNotNull() & F.col("_protocols").isNotNull()
             & (F.instr(F.col("_protocols"), F.col("_protocol")) == 0))
    return joined.select(*accounts.columns, F.coalesce(purge, F.lit(False)).alias("purge"))


def purge_protocol_mismatch(accounts: DataFrame, system_users: DataFrame,
                            hosts: DataFrame) -> DataFrame:
    """Surviving host accounts, with all their columns, after deleting protocol
    mismatches; orphans survive. Deleting is a filter on two lookups, not an
    anti join."""
    return mismatch_flag(accounts, system_users, hosts).where(~F.col("purge")).drop("purge")


def effective_accounts(host_accounts: DataFrame, app_accounts: DataFrame,
                       system_users: DataFrame) -> DataFrame:
    """Every account whose system user exists, each secret falling back on
    NULL to the system user's, then to ''. Names are the account's."""
    acc = owner_accounts(host_accounts, app_accounts)
    su = system_users.select(F.col("id").alias("_su_id"),
                             *[F.col(c).alias(f"_su_{c}") for c in SECRET_COLUMNS])
    joined = acc.join(su, acc["systemuser_id"] == su["_su_id"], "inner")
    return joined.select(
        "kind", "id", F.col("owner_id").alias("asset_id"), "systemuser_id", "name", "username",
        *[F.coalesce(F.col(c), F.col(f"_su_{c}"), F.lit("")).alias(c) for c in SECRET_COLUMNS])


def effective_valid_accounts(host_accounts: DataFrame, system_users: DataFrame,
                             hosts: DataFrame) -> DataFrame:
    """Host accounts of automatic system users whose protocol the host lists.
    Names and usernames are inherited when '', and a username still empty
    becomes the text 'null'."""
    su = system_users.where(F.col("login_mode") == "auto").select(
        F.col("id").alias("_su_id"), F.col("name").alias("_su_name"),
        F.col("username").alias("_su_username"), F.col("protocol").alias("_protocol"),
        *[F.col(c).alias(f"_su_{c}") for c in SECRET_COLUMNS])
    hs = hosts.select(F.col("id").alias("_host_id"), F.col("protocols").alias("_protocols"))
    acc = host_accounts.select(*ACCOUNT_COLUMNS)
    joined = (acc.join(su, acc["systemuser_id"] == su["_su_id"], "inner")
              .join(hs, acc["asset_id"] == hs["_host_id"], "inner")
              .where(F.instr(F.col("_protocols"), F.col("_protocol")) > 0))
    username = _blank_to(F.col("username"), F.col("_su_username"))
    return joined.select(
        "id", "asset_id", "systemuser_id",
        _blank_to(F.col("name"), F.col("_su_name")).alias("name"),
        F.when(username.isNull() | (username == ""), F.lit("null")).otherwise(username)
        .alias("username"),
        *[F.coalesce(F.col(c), F.col(f"_su_{c}"), F.lit("")).alias(c) for c in SECRET_COLUMNS])


def effective_login_secrets() -> list[Column]:
    """The secrets an account logs in with, over its own columns and its system
    user's (``_su_*``): only a NULL password is inherited, and only '' keys."""
    def key(c: str) -> Column:
        return F.coalesce(_blank_to(F.col(c), F.col(f"_su_{c}")), F.lit("")).alias(c)
    return [F.coalesce("password", "_su_password", F.lit("")).alias("password"),
            key("private_key"), key("public_key")]


def with_secrets(winners: DataFrame, accounts: DataFrame, system_users: DataFrame) -> DataFrame:
    """Elected accounts (kind, asset_id, username, id, connections, duration)
    with the secrets they log in with. ``accounts`` is as for
    :func:`credential_candidates`."""
    su = system_users.select(F.col("id").alias("systemuser_id"),
                             *[F.col(c).alias(f"_su_{c}") for c in SECRET_COLUMNS])
    return (winners.join(accounts.select("kind", "id", "systemuser_id", *SECRET_COLUMNS), ["kind", "id"])
            .join(su, "systemuser_id")
            .select("kind", "asset_id", "username", "id", *effective_login_secrets(),
                    "connections", "duration"))


def credential_candidates(accounts: DataFrame, system_users: DataFrame,
                          usage: DataFrame) -> DataFrame:
    """Accounts (kind, id, owner_id, ...) that have session usage, with
    effective name, username and secrets, the usage measures and the system
    user's comment. ``accounts`` is the output of :func:`owner_accounts`.

    Usage is aggregated before this join, so the session log never meets
    the account tables row by row.
    """
    su = system_users.select(
        F.col("id").alias("_su_id"), F.col("name").alias("_su_name"),
        F.col("username").alias("_su_username"), F.col("comment").alias("_su_comment"),
        *[F.col(c).alias(f"_su_{c}") for c in SECRET_COLUMNS])
    us = usage.select(F.col("asset_id").alias("_u_owner"),
                      F.col("systemuser_id").alias("_u_su"),
                      "connections", "duration", "last_connect_time")
    joined = (accounts
              .join(su, accounts["systemuser_id"] == su["_su_id"], "inner")
              .join(us, (accounts["owner_id"] == us["_u_owner"])
                    & (accounts["systemuser_id"] == us["_u_su"]), "inner"))

    def inherit(c: str) -> Column:
        return F.coalesce(_blank_to(F.col(c), F.col(f"_su_{c}")), F.lit("")).alias(c)

    return joined.select(
        "kind", "id", F.col("owner_id").alias("asset_id"), "systemuser_id",
        inherit("name"), inherit("username"), *effective_login_secrets(),
        "connections", "duration", "last_connect_time",
        F.coalesce(F.col("_su_comment"), F.lit("")).alias("comment"))


# --------------------------------------------------------------------------
# Propagation
# --------------------------------------------------------------------------

def propagate_credentials(accounts: DataFrame, owner_col: str, system_users: DataFrame,
                          winners: DataFrame) -> DataFrame:
    """Give every account whose owner has a winner, and whose *system user's*
    username equals the winner's effective username, the winner's secrets.

    This rule alone decides, for a winner's own row too. ``winners`` holds one
    row per (asset_id, username), so the left join can't multiply rows.
    Unmatched accounts keep their values. The result has the accounts' columns
    and ``winner_id``, the account whose secrets were received, or NULL.
    """
    su = system_users.select(F.col("id").alias("_su_id"),
                             F.col("username").alias("_su_username"))
    win = winners.select(F.col("asset_id").alias("_w_owner"), F.col("username").alias("_w_user"),
                         F.col("id").alias("winner_id"),
                         *[F.col(c).alias(f"_w_{c}") for c in SECRET_COLUMNS])
    joined = (accounts
              .join(su, accounts["systemuser_id"] == su["_su_id"], "left")
              .join(win, (accounts[owner_col] == win["_w_owner"])
                    & (F.col("_su_username") == win["_w_user"]), "left"))
    received = {c: F.when(F.col("winner_id").isNotNull(), F.col(f"_w_{c}")).otherwise(F.col(c)).alias(c)
                for c in SECRET_COLUMNS}
    return joined.select(*[received.get(c, F.col(c)) for c in accounts.columns], "winner_id")


# --------------------------------------------------------------------------
# Duplicate reports and renaming
# --------------------------------------------------------------------------

def duplicate_usernames(host_accounts: DataFrame, app_accounts: DataFrame,
                        system_users: DataFrame) -> DataFrame:
    """(kind, asset_id, username, n) for non-empty effective usernames held
    by more than one account of the same owner."""
    acc = owner_accounts(host_accounts, app_accounts)
    su = system_users.select(F.col("id").alias("_su_id"), F.col("username").alias("_su_username"))
    joined = acc.join(su, acc["systemuser_id"] == su["_su_id"], "inner")
    username = _blank_to(F.col("username"), F.col("_su_username"))
    return (joined.select("kind", F.col("owner_id").alias("asset_id"), username.alias("username"))
            .where(F.col("username").isNotNull() & (F.col("username") != ""))
            .groupBy("kind", "asset_id", "username").agg(F.count(F.lit(1)).alias("n"))
            .where(F.col("n") > 1))


def unmerged_duplicates(accounts: DataFrame, system_users: DataFrame, winners: DataFrame) -> DataFrame:
    """Accounts sharing owner and effective username that don't receive their
    group's credential. ``reason`` is 'no_winner' when nobody ever used the
    group, and 'other_login' when the account isn't the winner and its system
    user has another username than the group."""
    su = system_users.select(F.col("id").alias("systemuser_id"), F.col("username").alias("su_username"))
    named = (accounts.select("kind", "id", "owner_id", "systemuser_id", "username").join(su, "systemuser_id")
             .withColumn("username", _blank_to(F.col("username"), F.col("su_username"))).where("username <> ''"))
    group = ["kind", "owner_id", "username"]
    shared = named.groupBy(*group).agg(F.count("*").alias("n")).where("n > 1").drop("n")
    elected = winners.select("kind", F.col("asset_id").alias("owner_id"), "username", F.col("id").alias("winner_id"))
    reason = (F.when(F.col("winner_id").isNull(), "no_winner")
              .when((F.col("id") != F.col("winner_id")) & ~F.col("su_username").eqNullSafe(F.col("username")),
                    "other_login"))
    return (named.join(shared, group, "left_semi").join(elected, group, "left").withColumn("reason", reason)
            .where("reason IS NOT NULL")
            .select("kind", "id", "owner_id", "systemuser_id", "username", "reason", "winner_id"))


def shared_logins(accounts_v3: DataFrame) -> DataFrame:
    """The (asset_id, username) pairs of more than one distinct account id."""
    return (accounts_v3.where("username IS NOT NULL").groupBy("asset_id", "username")
            .agg(F.count_distinct("id").alias("ids")).where("ids > 1").drop("ids"))


def multi_secret_accounts(accounts_v3: DataFrame) -> DataFrame:
    """Accounts whose (asset_id, username) has more than one distinct id.

    The pairs are counted with partial aggregation and the result is a
    semi join, so a busy asset is never gathered into one window.
    """
    return (accounts_v3.join(shared_logins(accounts_v3), ["asset_id", "username"], "left_semi")
            .select("id", "name", "username", "asset_id", "secret_type"))


def standard_account_name() -> Column:
    """An empty name becomes the username; text after the last '-' is replaced
    by the secret type; a name without '-' stays."""
    name = F.col("name")
    head = F.expr("left(name, length(name) - length(substring_index(name, '-', -1)))")
    return (F.when(name.isNull() | (name == ""), F.col("username"))
            .when(F.instr(name, "-") > 0, F.concat(head, F.col("secret_type")))
            .otherwise(name))


def standardize_account_names(accounts: DataFrame) -> DataFrame:
    """New names for accounts sharing an asset and username. Names need not end
    unique."""
    return accounts.select("id", standard_account_name().alias("name"))


def rename_shared_logins(accounts_v3: DataFrame) -> DataFrame:
    """All accounts, those that share an asset and username with new names."""
    shared = shared_logins(accounts_v3).withColumn("shared", F.lit(True))
    return (accounts_v3.join(shared, ["asset_id", "username"], "left")
            .withColumn("name", F.when(F.col("shared"), standard_account_name()).otherwise(F.col("name")))
            .select(*accounts_v3.columns))


# --------------------------------------------------------------------------
# Reports on the merge
# --------------------------------------------------------------------------

def orphan_account_report(host_accounts: DataFrame, app_accounts: DataFrame, hosts: DataFrame,
                          apps: DataFrame, system_users: DataFrame) -> DataFrame:
    """Accounts whose owner or system user matches no row (exact id)."""
    owners = (hosts.select(F.lit("host").alias("_o_kind"), F.col("id").alias("_o_id"))
              .unionByName(apps.select(F.lit("app").alias("_o_kind"), F.col("id").alias("_o_id")))
              .withColumn("_o_found", F.lit(True)))
    su = system_users.select(F.col("id").alias("_su_id"), F.lit(True).alias("_su_found"))
    acc = owner_accounts(host_accounts, app_accounts).select("kind", "id", "owner_id",
                                                             "systemuser_id")
    joined = (acc.join(owners, (acc["kind"] == owners["_o_kind"])
                       & (acc["owner_id"] == owners["_o_id"]), "left")
              .join(su, acc["systemuser_id"] == su["_su_id"], "left"))
    return (joined.select("kind", "id", "owner_id", "systemuser_id",
                          F.col("_o_found").isNull().alias("missing_owner"),
                          F.col("_su_found").isNull().alias("missing_systemuser"))
            .where(F.col("missing_owner") | F.col("missing_systemuser")))


# --------------------------------------------------------------------------
# Templates
# --------------------------------------------------------------------------

def account_templates(auto_users: DataFrame) -> DataFrame:
    """One reusable template per non-empty secret of an automatic system
    user (input: its snapshot with NULL as '').

    The token secret is carried by the snapshot, so token templates exist.
    Template ids leave out the org, so equal content in two orgs collides;
    the row of the lowest system user id is kept.
    """
    secrets = F.filter(F.array(
        F.struct(F.lit("password").alias("secret_type"), F.lit("-password").alias("suffix"),
                 F.col("password").alias("secret")),
        F.struct(F.lit("ssh_key").alias("secret_type"), F.lit("-sshkey").alias("suffix"),
                 F.col("private_key").alias("secret")),
        F.struct(F.lit("token").alias("secret_type"), F.lit("-token").alias("suffix"),
                 F.col("token").alias("secret")),
    ), lambda s: s["secret"] != "")
    per_user = auto_users.select(
        F.col("id").alias("systemuser_id"), "name", "username", "type", "org_id", "comment",
        secrets.alias("secrets"))
    exploded = per_user.select(
        "*", F.size("secrets").alias("n"), F.explode("secrets").alias("s")).drop("secrets")
    name = F.when(F.col("n") > 1, F.concat(F.col("name"), F.col("s.suffix"))).otherwise(F.col("name"))
    rows = exploded.select(
        "systemuser_id", name.alias("name"), "username",
        F.col("s.secret_type").alias("secret_type"), F.col("s.secret").alias("secret"),
        ((F.col("type") == "admin")
         | F.lower(F.col("username")).isin("root", "administrator")).alias("privileged"),
        F.lit(True).alias("is_active"), F.lit(False).alias("auto_push"),
        "org_id", "comment", F.lit("Administrator").alias("created_by"))
    rows = rows.withColumn("id", content_id("name", "username", "secret", "secret_type"))
    cols = ["id", "systemuser_id", "name", "username", "secret_type", "secret", "privileged",
            "is_active", "auto_push", "org_id", "comment", "created_by"]
    first = rows.groupBy("id").agg(
        F.min_by(F.struct(*cols[1:]), F.col("systemuser_id")).alias("t"))
    return first.select("id", *[F.col(f"t.{c}").alias(c) for c in cols[1:]])


# The default password rules of a new template, as stored text.
DEFAULT_PASSWORD_RULES = ('{"length": 16, "lowercase": true, "uppercase": true, '
                          '"digit": true, "symbol": true, "exclude_symbols": ""}')


def fill_defaults(df: DataFrame, as_of, table: str = "template") -> DataFrame:
    """Fill default values on new rows; a non-empty existing value is kept.

    Templates get push settings, password rules, a creator and both dates;
    command ACLs and command groups get only the dates. ``as_of`` is the run
    time, passed in so one run writes one time.
    """
    as_of_col = F.lit(as_of).cast("timestamp_ntz")

    def text_default(c: str, value: Column) -> Column:
        if c in df.columns:
            return F.coalesce(F.nullif(F.col(c), F.lit("")), value)
        return value

    def date_default(c: str) -> Column:
        if c in df.columns:
            return F.coalesce(F.col(c).cast("timestamp_ntz"), as_of_col)
        return as_of_col

    if table != "template":
        return df.withColumns({"date_created": date_default("date_created"),
                               "date_updated": date_default("date_updated")})
    created_by = text_default("created_by", F.lit("Administrator"))
    return df.select(
        "id",
        text_default("push_params", F.lit("{}")).alias("push_params"),
        text_default("secret_strategy", F.lit("specific")).alias("secret_strategy"),
        text_default("password_rules", F.lit(DEFAULT_PASSWORD_RULES)).alias("password_rules"),
        created_by.alias("created_by"),
        text_default("updated_by", created_by).alias("updated_by"),
        date_default("date_created").alias("date_created"),
        date_default("date_updated").alias("date_updated"))


# --------------------------------------------------------------------------
# Usage reports
# --------------------------------------------------------------------------

def unused_accounts(accounts: DataFrame, usage: DataFrame) -> DataFrame:
    """Accounts (from :func:`owner_accounts`) whose (owner, system user) has
    no countable session: the election never sees them, so they are the
    first candidates for review or removal. An anti join against the
    aggregated usage; the session log itself is never joined."""
    used = usage.select(F.col("asset_id").alias("owner_id"), "systemuser_id")
    return (accounts.join(used, ["owner_id", "systemuser_id"], "left_anti")
            .select("kind", "id", "owner_id", "systemuser_id", "username"))


def user_session_activity(sessions: DataFrame, users: DataFrame) -> DataFrame:
    """Per portal user with countable sessions: sessions, total whole
    seconds, distinct assets reached and the latest start; user ids are
    undashed to match the user table, and users unknown to it are kept with
    a NULL name.

    Sessions are reduced to (user, asset) partials before the distinct
    count, so a busy user is combined map-side; the user table is a small
    lookup that does not grow with the log.
    """
    seconds = F.timestamp_diff("SECOND", F.col("date_start"), F.col("date_end"))
    counted = (sessions.where(F.col("is_finished") & F.col("date_end").isNotNull())
               .select("id", "user_id", "asset_id", "date_start", seconds.alias("seconds"))
               .where(F.col("seconds") >= 1)
               .distinct())
    per_asset = (counted.groupBy(undash_id("user_id").alias("user_id"),
                                 undash_id("asset_id").alias("asset_id"))
                 .agg(F.count(F.lit(1)).alias("n"), F.sum("seconds").alias("s"),
                      F.max("date_start").alias("last")))
    per_user = per_asset.groupBy("user_id").agg(
        F.sum("n").cast("bigint").alias("sessions"),
        F.sum("s").cast("bigint").alias("duration"),
        F.count(F.lit(1)).alias("assets"),
        F.max("last").alias("last_start"))
    names = users.select(F.col("id").alias("_uid"), F.col("name").alias("name"))
    return (per_user.join(names, per_user["user_id"] == names["_uid"], "left")
            .select("user_id", "name", "sessions", "duration", "assets", "last_start"))
