"""What became of hosts, apps and logins in the upgraded schema."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from access_recon.functions.text import blank_if_null
from access_recon.operators.assets import extract_app_domains, extract_web_assets, prefixed_app_name, web_asset_ids


def app_successors(apps: DataFrame, new_assets: DataFrame) -> DataFrame:
    """Per db or cloud app (id) its upgraded asset (``asset_id``, NULL for none):
    the one of the app's org with the app's prefixed name, the lowest id first."""
    named = new_assets.groupBy("org_id", F.col("name").alias("asset_name")).agg(F.min("id").alias("asset_id"))
    return (apps.where(F.col("category").isin("db", "cloud"))
            .select("id", "org_id", prefixed_app_name(F.col("category"), F.col("name")).alias("asset_name"))
            .join(named, ["org_id", "asset_name"], "left").select("id", "asset_id"))


def effective_logins(accounts: DataFrame, system_users: DataFrame) -> DataFrame:
    """Accounts (from :func:`owner_accounts`) whose system user exists, with the
    username they log in by: their own, or the system user's where it is ''."""
    users = system_users.select(F.col("id").alias("systemuser_id"), F.col("username").alias("shared_username"))
    own = F.col("username")
    return (accounts.select("kind", "id", "owner_id", "systemuser_id", "username").join(users, "systemuser_id")
            .withColumn("username", F.when(own == "", F.col("shared_username")).otherwise(own))
            .drop("shared_username"))


def _zone_names(zones: DataFrame, column: str) -> DataFrame:
    return zones.select(F.col("id").alias(column), F.col("name").alias(f"{column}_name"))


def upgrade_audit(hosts: DataFrame, apps: DataFrame, zones: DataFrame, accounts: DataFrame, system_users: DataFrame,
                  new_assets: DataFrame, new_zones: DataFrame, new_accounts: DataFrame) -> DataFrame:
    """One row per host, db or cloud app, or login that was lost or changed:
    kind, id, issue, old_value, new_value.

    A row without a counterpart has the one issue 'missing'. Otherwise 'name',
    'org' and 'active' (hosts only), 'address' and 'zone' name values that
    differ, and 'login' a username that the counterpart lacks. NULL counts as
    ''. ``accounts`` are those that should have survived.
    """
    new = (new_assets.join(_zone_names(new_zones, "domain_id"), "domain_id", "left")
           .select(F.col("id").alias("asset_id"), *[blank_if_null(c).alias(f"new_{n}") for n, c in {
               "name": F.col("name"), "org": F.col("org_id"), "active": F.col("is_active").cast("string"),
               "address": F.col("address"), "zone": F.col("domain_id_name")}.items()]))
    old_hosts = hosts.join(_zone_names(zones, "domain_id"), "domain_id", "left").select(
        F.lit("host").alias("kind"), "id", F.col("id").alias("successor"), F.col("hostname").alias("name"),
        F.col("org_id").alias("org"), F.col("is_active").cast("string").alias("active"), F.col("ip").alias("address"),
        F.col("domain_id_name").alias("zone"))
    old_apps = extract_app_domains(apps, zones).join(app_successors(apps, new_assets), "id").select(
        F.lit("app").alias("kind"), "id", F.col("asset_id").alias("successor"), "name", F.lit(None).alias("org"),
        F.lit(None).alias("active"), "address", F.col("domain_name").alias("zone"))
    pairs = old_hosts.union(old_apps).join(new, F.col("successor") == F.col("asset_id"), "left")

    def issue(name: str, old: Column, new: Column) -> Column:
        return F.struct(F.lit(name).alias("issue"), blank_if_null(old).alias("old_value"), new.alias("new_value"))

    def compared(*names: str) -> Column:
        return F.filter(F.array(*[issue(n, F.col(n), F.col(f"new_{n}")) for n in names]),
                        lambda i: i["old_value"] != i["new_value"])

    issues = (F.when(F.col("asset_id").isNull(), F.array(issue("missing", F.col("name"), F.lit(""))))
              .when(F.col("kind") == "host", compared("name", "org", "active", "address", "zone"))
              .otherwise(compared("address", "zone")))
    changed = pairs.select("kind", "id", F.explode(issues).alias("i")).select("kind", "id", "i.*")
    logins = (effective_logins(accounts, system_users).where("username <> ''")
              .select("kind", F.col("owner_id").alias("id"), "username").distinct()
              .join(pairs.where("asset_id IS NOT NULL").select("kind", "id", "asset_id"), ["kind", "id"])
              .join(new_accounts.select("asset_id", "username"), ["asset_id", "username"], "left_anti"))
    return changed.union(logins.select("kind", "id", F.lit("login"), "username", F.lit("")))


def session_successors(pairs: DataFrame, hosts: DataFrame, apps: DataFrame, accounts: DataFrame, system_users: DataFrame,
                       new_assets: DataFrame, new_accounts: DataFrame) -> DataFrame:
    """For pairs of a host or app (``owner_id``) and a system user the upgraded
    asset, the username and the upgraded account that stand for them; NULL for none."""
    web = web_asset_ids(extract_web_assets(apps)).select(
        "id", "asset_id", F.col("account_id").alias("web_account_id"))
    successors = (hosts.select("id").join(new_assets.select("id"), "id").select("id", F.col("id").alias("asset_id"))
                  .union(app_successors(apps, new_assets))
                  .withColumn("web_account_id", F.lit(None).cast("string")).union(web)
                  .withColumnRenamed("id", "owner_id"))
    logins = (effective_logins(accounts, system_users).groupBy("owner_id", "systemuser_id")
              .agg(F.min_by(F.struct("username"), F.struct("id", "kind")).alias("login")))
    shared = system_users.select(F.col("id").alias("systemuser_id"), F.col("username").alias("shared_username"))
    first = (new_accounts.where("username <> ''").groupBy("asset_id", "username").agg(F.min("id").alias("new_account_id")))
    username = F.when(F.col("login").isNotNull(), F.col("login.username")).otherwise(F.col("shared_username"))
    return (pairs.join(successors, "owner_id", "left").join(logins, ["owner_id", "systemuser_id"], "left")
            .join(shared, "systemuser_id", "left").withColumn("username", username)
            .join(first, ["asset_id", "username"], "left")
            .select("owner_id", "systemuser_id", "asset_id", "username",
                    F.coalesce("web_account_id", "new_account_id").alias("account_id")))


def access_changes(grants: DataFrame, apps: DataFrame, system_users: DataFrame, new_assets: DataFrame,
                   new_grants: DataFrame, links: DataFrame) -> DataFrame:
    """What each app grant allowed before the upgrade and no longer allows
    ('lost'), or allows only now ('gained'): grant_id, target_id, username, change.

    An app counts as its upgraded asset where it has one. ``new_grants`` and
    ``links`` are the grants and their assets after the post-upgrade phase. The
    username '@ALL' allows everyone, so nothing is lost where it stands.
    """
    web = web_asset_ids(extract_web_assets(apps)).select("id", "asset_id")
    targets = (apps.select("id").join(app_successors(apps, new_assets).union(web), "id", "left")
               .select(F.col("id").alias("app_id"), F.coalesce("asset_id", "id").alias("target_id")))
    grant = F.col("id").alias("grant_id")
    named = system_users.where("username <> ''").select(F.col("id").alias("systemuser_id"), "username")
    users = grants.select(grant, F.explode("systemuser_ids").alias("systemuser_id")).join(named, "systemuser_id")
    before = (grants.select(grant, F.explode("application_ids").alias("app_id")).join(targets, "app_id")
              .select("grant_id", "target_id").distinct()
              .join(users.select("grant_id", "username").distinct(), "grant_id"))
    allowed = (new_grants.select(grant, F.explode(F.array_distinct(F.from_json("accounts", "array<string>"))).alias("username"))
               .where("username <> ''").join(grants.select(grant), "grant_id", "left_semi"))
    after = (links.select(F.col("assetpermission_id").alias("grant_id"), F.col("asset_id").alias("target_id"))
             .distinct().join(allowed, "grant_id"))
    pair, key = ["grant_id", "target_id"], ["grant_id", "target_id", "username"]
    lost = before.join(after, key, "left_anti").join(after.where("username = '@ALL'"), pair, "left_anti")
    gained = after.join(before, key, "left_anti")
    return lost.select(*key, F.lit("lost").alias("change")).union(gained.select(*key, F.lit("gained")))
