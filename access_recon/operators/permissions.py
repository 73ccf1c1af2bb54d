"""Grants on applications and their migration to asset grants."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from access_recon.operators.assets import prefixed_app_name

PERM_COLUMNS = ["id", "name", "org_id", "app_id", "app_name", "app_category", "accounts"]


def grant_usernames(grants: DataFrame, system_users: DataFrame) -> DataFrame:
    """Per grant: JSON array of the distinct usernames of its known system
    users, ascending with NULL first ('' kept); [null] when none is known."""
    links = grants.select(F.col("id").alias("grant_id"),
                          F.explode(F.array_distinct("systemuser_ids")).alias("su_id"))
    su = system_users.select(F.col("id").alias("su_id"), "username")
    # A struct keeps a NULL username inside collect_set.
    per_grant = (links.join(su, "su_id", "inner")
                 .groupBy("grant_id")
                 .agg(F.sort_array(F.collect_set(F.struct("username"))).alias("u")))
    return per_grant.select("grant_id", F.to_json(F.col("u.username")).alias("accounts"))


def app_permission_accounts(grants: DataFrame, apps: DataFrame,
                            system_users: DataFrame) -> DataFrame:
    """One row per (grant, distinct known app), or one blank-app row for a
    grant with no known app, with the grant's usernames as JSON."""
    links = grants.select(F.col("id").alias("grant_id"),
                          F.explode(F.array_distinct("application_ids")).alias("app_id"))
    known = apps.select(F.col("id").alias("app_id"), F.col("name").alias("app_name"),
                        F.col("category").alias("app_category"))
    grant_apps = links.join(known, "app_id", "inner")
    head = grants.select("id", "name", "org_id")
    with_apps = head.join(grant_apps, head["id"] == grant_apps["grant_id"], "left")
    users = grant_usernames(grants, system_users)
    out = with_apps.drop("grant_id").join(users, F.col("id") == users["grant_id"], "left")
    return out.select(
        "id", "name", "org_id",
        F.coalesce("app_id", F.lit("")).alias("app_id"),
        F.coalesce("app_name", F.lit("")).alias("app_name"),
        F.coalesce("app_category", F.lit("")).alias("app_category"),
        F.coalesce("accounts", F.lit("[null]")).alias("accounts"))


def _resolved(app_perms: DataFrame, assets_v3: DataFrame) -> DataFrame:
    """Grant rows with an app, each with the lowest id of the upgraded asset
    named after its app in its org (NULL when none)."""
    rows = (app_perms.where(F.col("app_id") != "")
            .withColumn("asset_name", prefixed_app_name(F.col("app_category"), F.col("app_name"))))
    targets = (assets_v3.groupBy(F.col("org_id").alias("_org"), F.col("name").alias("_name"))
               .agg(F.min("id").alias("asset_id")))
    return rows.join(targets, (rows["org_id"] == targets["_org"])
                     & (rows["asset_name"] == targets["_name"]), "left")


def relink_permissions(app_perms: DataFrame, assets_v3: DataFrame,
                       existing_links: DataFrame | None = None) -> DataFrame:
    """New (assetpermission_id, asset_id) links for grants whose app became
    an upgraded asset; the grant keeps its id. Remote apps are looked up as
    'Cloud-<name>' and so do not resolve; they show in
    :func:`unresolved_permissions` instead of gaining access by guess.
    Links already present are not repeated."""
    found = (_resolved(app_perms, assets_v3).where(F.col("asset_id").isNotNull())
             .select(F.col("id").alias("assetpermission_id"), "asset_id").distinct())
    if existing_links is None:
        return found
    old = existing_links.select("assetpermission_id", "asset_id")
    return old.unionByName(found.join(old, ["assetpermission_id", "asset_id"], "left_anti")) \
        .distinct()


def unresolved_permissions(app_perms: DataFrame, assets_v3: DataFrame) -> DataFrame:
    """Grant and app pairs whose app has no upgraded asset."""
    return (_resolved(app_perms, assets_v3).where(F.col("asset_id").isNull())
            .select("id", "name", "app_id", "app_name", "app_category", "org_id"))


def clean_permission_accounts(perms: DataFrame) -> DataFrame:
    """Grants without any "" in their JSON account list, removed in one pass;
    rows without "" keep their text byte for byte."""
    parsed = F.from_json(F.col("accounts"), "array<string>")
    cleaned = F.to_json(F.array_remove(parsed, ""))
    has_blank = F.coalesce(F.array_contains(parsed, ""), F.lit(False))
    return perms.withColumn("accounts", F.when(has_blank, cleaned).otherwise(F.col("accounts")))


def grant_asset_links(grants: DataFrame) -> DataFrame:
    """The (assetpermission_id, asset_id) links that the grants' lists stand for."""
    return (grants.select(F.col("id").alias("assetpermission_id"), F.explode(F.array_distinct("asset_ids")).alias("asset_id"))
            .where("asset_id IS NOT NULL"))


def with_linked_assets(grants: DataFrame, links: DataFrame) -> DataFrame:
    """Grants whose lists name all assets that they are linked to."""
    lists = (links.groupBy(F.col("assetpermission_id").alias("id"))
             .agg(F.array_sort(F.collect_set("asset_id")).alias("linked")))
    return (grants.join(lists, "id", "left").withColumn("asset_ids", F.coalesce("linked", "asset_ids"))
            .select(*grants.columns))
