"""Declared schemas of the source extracts and of the pre-to-post snapshots.

The source tables are raw extracts of a bastion host's access-control
database in its older schema, plus its session log and port probe results.
Timestamps carry no time zone, so they are ``timestamp_ntz``.
"""

from __future__ import annotations

from pyspark.sql.types import StructType, _parse_datatype_string

SOURCE_DDL = {
    "hosts": (
        "id string, ip string, hostname string, protocols string, is_active boolean, "
        "public_ip string, created_by string, date_created timestamp_ntz, comment string, "
        "domain_id string, org_id string, platform_id int, admin_user_id string"),
    "system_users": (
        "id string, name string, username string, password string, private_key string, "
        "public_key string, token string, protocol string, login_mode string, type string, "
        "org_id string, comment string, created_by string, date_created timestamp_ntz"),
    "host_accounts": (
        "id string, asset_id string, systemuser_id string, name string, username string, "
        "password string, private_key string, public_key string, date_created timestamp_ntz"),
    "apps": (
        "id string, name string, category string, type string, attrs string, domain_id string, "
        "org_id string, created_by string, date_created timestamp_ntz, "
        "date_updated timestamp_ntz, comment string"),
    "app_accounts": (
        "id string, app_id string, systemuser_id string, name string, username string, "
        "password string, private_key string, public_key string, date_created timestamp_ntz"),
    "login_sessions": (
        "id string, asset_id string, system_user_id string, user_id string, protocol string, "
        "remote_addr string, is_finished boolean, is_success boolean, "
        "date_start timestamp_ntz, date_end timestamp_ntz, org_id string"),
    "net_domains": (
        "id string, name string, org_id string, comment string, date_created timestamp_ntz"),
    "portal_users": (
        "id string, name string, username string, email string, is_active boolean, "
        "date_joined timestamp_ntz"),
    "command_filters": (
        "id string, name string, is_active boolean, comment string, org_id string, "
        "created_by string, date_created timestamp_ntz, user_ids array<string>, "
        "user_group_ids array<string>, asset_ids array<string>, node_ids array<string>, "
        "application_ids array<string>, systemuser_ids array<string>"),
    "filter_rules": (
        "id string, filter_id string, type string, priority int, content string, "
        "ignore_case boolean, action int, comment string, reviewer_ids array<string>, "
        "date_created timestamp_ntz"),
    "app_grants": (
        "id string, name string, org_id string, is_active boolean, "
        "application_ids array<string>, systemuser_ids array<string>, "
        "date_expired timestamp_ntz"),
    "port_probes": (
        "address string, port int, reachable boolean, probed_at timestamp_ntz"),
}

SOURCE_TABLES = tuple(SOURCE_DDL)

# The same installation's tables after the schema upgrade.
UPGRADED_DDL = {
    "new_zones": "id string, name string, org_id string, comment string",
    "new_assets": (
        "id string, name string, address string, is_active boolean, created_by string, "
        "date_created timestamp_ntz, date_updated timestamp_ntz, comment string, org_id string, "
        "platform_id bigint, domain_id string, connectivity string, custom_info string, "
        "gathered_info string, ports array<int>"),
    "new_accounts": (
        "id string, asset_id string, org_id string, name string, username string, "
        "secret_type string, secret string, privileged boolean, is_active boolean, "
        "date_created timestamp_ntz"),
    "new_grants": (
        "id string, name string, org_id string, is_active boolean, accounts string, "
        "asset_ids array<string>"),
}

# Snapshots handed from the pre phase to the post phase (JSON lines).
SNAPSHOT_DDL = {
    "web_assets": (
        "id string, name string, address string, username string, password string, "
        "org_id string, created_by string, date_created timestamp_ntz, comment string"),
    "app_assets": (
        "id string, name string, address string, org_id string, category string, "
        "created_by string, date_created timestamp_ntz, domain_id string, "
        "domain_name string, comment string"),
    "app_perms": (
        "id string, name string, org_id string, app_id string, app_name string, "
        "app_category string, accounts string"),
    "acl_commandfilter": (
        "id string, filter string, filter_type boolean, comment string, org_id string, "
        "created_by string, users array<string>, user_groups array<string>, "
        "assets array<string>, nodes array<string>, "
        "applications array<struct<id:string,name:string,address:string,category:string,"
        "type:string>>, accounts array<string>, "
        "rules array<struct<id:string,type:string,priority:int,content:string,action:int,"
        "ignore_case:boolean,comment:string,reviewers:string>>"),
    "systemuser": (
        "id string, name string, username string, password string, private_key string, "
        "public_key string, token string, type string, org_id string, comment string"),
}

SNAPSHOT_NAMES = tuple(SNAPSHOT_DDL)


def struct_of(ddl: str) -> StructType:
    """Parse a column list in DDL form into a ``StructType``."""
    parsed = _parse_datatype_string(ddl)
    assert isinstance(parsed, StructType)
    return parsed


def source_schema(name: str) -> StructType:
    return struct_of({**SOURCE_DDL, **UPGRADED_DDL}[name])


def snapshot_schema(name: str) -> StructType:
    return struct_of(SNAPSHOT_DDL[name])
