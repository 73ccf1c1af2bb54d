"""The post-upgrade phase: what the schema upgrade left out, added to its tables.

Each step reads the tables as the step before left them and writes the next
version of those that it changes, complete and with all their columns. Rows
that are there already win, so a second run on the written tables adds nothing.
Readers see the new versions all at once, when the last step is done.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from access_recon.functions.crypto import encrypt_column
from access_recon.operators import accounts as acc
from access_recon.operators import acls, assets, permissions
from access_recon.session import job_dir
from access_recon.sources.loads import insert_ignore
from access_recon.sources.releases import Release
from access_recon.sources.tables import UpgradedTables


class Upgrade:
    """The upgraded tables while the steps change them."""

    def __init__(self, release: Release, tables: Mapping[str, DataFrame], as_of: dt.datetime):
        self.release, self.tables, self.as_of = release, dict(tables), as_of

    def replace(self, name: str, rows: DataFrame) -> None:
        self.tables[name] = self.release.write(name, rows)

    def insert(self, name: str, rows: DataFrame, keys: list[str]) -> None:
        """Add the rows whose key is new. Columns that the table has and
        ``rows`` lacks become NULL, lists become empty."""
        target = self.tables.get(name, rows.limit(0))
        filled = []
        for field in target.schema:
            value = F.col(field.name) if field.name in rows.columns else (
                F.array() if isinstance(field.dataType, ArrayType) else F.lit(None))
            filled.append(value.cast(field.dataType).alias(field.name))
        self.replace(name, insert_ignore(target, rows.select(*filled), keys))


def add_web_assets(up: Upgrade, web_assets: DataFrame, platforms: DataFrame, key: str) -> None:
    """An asset, an account with its password encrypted and login settings per web app."""
    web = assets.migrate_web_assets(web_assets, assets.website_platform_id(platforms),
                                    encrypt_column("password", key), up.as_of)
    up.insert("assets", web["assets"], ["id"])
    up.insert("accounts", web["accounts"], ["id"])
    up.insert("webs", web["webs"], ["asset_ptr_id"])


def relink_zones(up: Upgrade, app_assets: DataFrame) -> None:
    up.replace("assets", assets.relink_domains(up.tables["assets"], app_assets, up.tables["zones"]))


def relink_grants(up: Upgrade, app_perms: DataFrame) -> None:
    """Grants without empty usernames, linked to the assets that replaced their apps."""
    grants = permissions.clean_permission_accounts(up.tables["grants"])
    links = permissions.grant_asset_links(grants)
    if "grant_assets" in up.tables:
        links = links.union(up.tables["grant_assets"].select(links.columns)).distinct()
    up.replace("grant_assets", permissions.relink_permissions(app_perms, up.tables["assets"], links))
    up.replace("grants", permissions.with_linked_assets(grants, up.tables["grant_assets"]))
    up.replace("unresolved_grants", permissions.unresolved_permissions(app_perms, up.tables["assets"]))


def add_command_acls(up: Upgrade, snapshot: DataFrame, users: DataFrame) -> None:
    """Command ACLs and groups made from the older schema's filters, and their links."""
    filters, rules = acls.snapshot_filter_parts(snapshot)
    acl_rows, group_rows = acls.acl_rows(filters, rules, None), acls.group_rows(filters, rules, users)
    up.insert("acls", acc.fill_defaults(acls.unique_acls(acl_rows), up.as_of, table="acl"), ["id"])
    up.insert("groups", acc.fill_defaults(acls.unique_groups(group_rows), up.as_of, table="group"), ["id"])
    links = {"acl_groups": acls.acl_group_links(acl_rows, group_rows),
             "acl_reviewers": acls.acl_reviewer_links(acl_rows, rules)}
    for name, rows in links.items():
        up.insert(name, rows, rows.columns)


def add_account_templates(up: Upgrade, system_users: DataFrame) -> None:
    templates = acc.account_templates(system_users)
    up.insert("templates", templates.drop("created_by").join(acc.fill_defaults(templates, up.as_of), "id"), ["id"])


def standardize_names(up: Upgrade) -> None:
    up.replace("accounts", acc.rename_shared_logins(up.tables["accounts"]))


def run_post_upgrade(spark: SparkSession, snapshots: Callable[[str], DataFrame], upgraded: Mapping[str, DataFrame],
                     platforms: DataFrame, users: DataFrame, key: str, as_of: dt.datetime | None = None,
                     out_dir: str | None = None) -> Release:
    """Run all steps below ``out_dir`` and publish the tables that they wrote.

    ``snapshots`` gives a snapshot of the pre-upgrade phase by its name.
    ``upgraded`` holds assets, accounts, zones and grants, and after an earlier
    run the other tables that it wrote. ``key`` encrypts web passwords,
    ``as_of`` is the creation time of new rows. Without a platform named
    WebSite the run fails before it writes anything.
    """
    up = Upgrade(Release(spark, job_dir(spark, "post_upgrade", out_dir)), upgraded,
                 as_of or dt.datetime.now().replace(microsecond=0))
    add_web_assets(up, snapshots("web_assets"), platforms, key)
    relink_zones(up, snapshots("app_assets"))
    relink_grants(up, snapshots("app_perms"))
    add_command_acls(up, snapshots("acl_commandfilter"), users)
    add_account_templates(up, snapshots("systemuser"))
    standardize_names(up)
    up.release.publish()
    return up.release


# What identifies and describes a row of each written table: id, the row it
# refers to, name, and one more value.
OVERVIEW = {
    "assets": ("id", "domain_id", "name", "address"),
    "accounts": ("id", "asset_id", "name", "username"),
    "webs": ("asset_ptr_id", None, None, "autofill"),
    "grants": ("id", None, "name", "accounts"),
    "grant_assets": ("assetpermission_id", "asset_id", None, None),
    "acls": ("id", None, "name", "action"),
    "groups": ("id", None, "name", "action"),
    "acl_groups": ("commandfilteracl_id", "commandgroup_id", None, None),
    "acl_reviewers": ("commandfilteracl_id", "user_id", None, None),
    "templates": ("id", None, "name", "username"),
}


def overview(tables: UpgradedTables) -> DataFrame:
    """Every row of the written tables in one form: table_name, id, ref, name and
    value, NULL as ''."""
    parts = []
    for name, columns in OVERVIEW.items():
        values = [F.coalesce(F.col(c), F.lit("")) if c else F.lit("") for c in columns]
        parts.append(tables[name].select(F.lit(name).alias("table_name"), *[
            v.alias(c) for v, c in zip(values, ("id", "ref", "name", "value"))]))
    rows = parts[0]
    for part in parts[1:]:
        rows = rows.union(part)
    return rows
