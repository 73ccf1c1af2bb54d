"""Hosts and applications: extracts of the older schema, attribute parsing,
protocol lists, and the post-upgrade steps for web assets and zones."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from access_recon.functions.ids import content_id, uuid5_hex
from access_recon.functions.text import blank_if_null, is_json_object, json_text
from access_recon.operators.acls import app_address

DB_CLOUD = ("db", "cloud")


def extract_host_assets(hosts: DataFrame) -> DataFrame:
    """All hosts, inactive included, with ip as address and hostname as name."""
    return hosts.select(
        "id", F.col("ip").alias("address"), F.col("hostname").alias("name"), "protocols",
        "is_active", "public_ip", "created_by", "date_created", "comment", "domain_id",
        "org_id", "platform_id", "admin_user_id")


def extract_db_cloud_apps(apps: DataFrame) -> DataFrame:
    """Every app of category db or cloud (exact; all rows, not one page)."""
    return (apps.where(F.col("category").isin(*DB_CLOUD))
            .select("id", "name", "category", "type", "attrs", "domain_id", "org_id"))


AUTO_USER_COLUMNS = ["id", "name", "username", "password", "private_key", "public_key", "token",
                     "type", "org_id", "comment"]


def extract_auto_system_users(system_users: DataFrame) -> DataFrame:
    """System users with login_mode exactly 'auto', NULL fields as ''. The
    token is carried too, so token templates can be built later."""
    return (system_users.where(F.col("login_mode") == "auto")
            .select(*[blank_if_null(c).alias(c) for c in AUTO_USER_COLUMNS]))


def extract_web_assets(apps: DataFrame) -> DataFrame:
    """Chrome remote apps as web assets; target, username and password come
    from their attributes ('' when missing, null or unparsable)."""
    chrome = apps.where((F.col("category") == "remote_app") & (F.col("type") == "chrome"))
    return chrome.select(
        blank_if_null("id").alias("id"), blank_if_null("name").alias("name"),
        json_text("attrs", "chrome_target").alias("address"),
        json_text("attrs", "chrome_username").alias("username"),
        json_text("attrs", "chrome_password").alias("password"),
        blank_if_null("org_id").alias("org_id"), blank_if_null("created_by").alias("created_by"),
        "date_created", blank_if_null("comment").alias("comment"))


def extract_app_domains(apps: DataFrame, domains: DataFrame) -> DataFrame:
    """db and cloud apps with address and zone name, for relinking zones
    after the upgrade changes their ids."""
    zones = domains.select(F.col("id").alias("_zone_id"), F.col("name").alias("_zone_name"))
    dc = apps.where(F.col("category").isin(*DB_CLOUD))
    joined = dc.join(zones, dc["domain_id"] == zones["_zone_id"], "left")
    return joined.select(
        "id", blank_if_null("name").alias("name"),
        app_address(F.col("category"), F.col("attrs")).alias("address"),
        blank_if_null("org_id").alias("org_id"), blank_if_null("category").alias("category"),
        blank_if_null("created_by").alias("created_by"), "date_created",
        blank_if_null("domain_id").alias("domain_id"),
        blank_if_null("_zone_name").alias("domain_name"),
        blank_if_null("comment").alias("comment"))


# Attribute keys of an app and their expected JSON types.
ATTR_TEXT_KEYS = ["host", "database", "cluster", "path", "asset", "ca_cert", "cert_key",
                  "client_cert"]
ATTR_INT_KEYS = ["port"]
ATTR_BOOL_KEYS = ["use_ssl", "allow_invalid_cert"]
_INTEGER_VARIANTS = ("TINYINT", "SMALLINT", "INT", "BIGINT")


def _with_variant(apps: DataFrame) -> DataFrame:
    """Apps with their attributes parsed once into a variant column."""
    return apps.withColumn("_v", F.when(is_json_object(F.col("attrs")), F.try_parse_json(F.col("attrs"))))


def _attr_validity():
    """Checks over the parsed ``_v`` column: is it an object, and does every
    listed key hold its expected JSON type (or nothing, or JSON null)?"""
    v = F.col("_v")
    is_object = F.coalesce(F.schema_of_variant(v).startswith("OBJECT"), F.lit(False))

    def sub(key: str) -> Column:
        return F.try_variant_get(v, f"$.{key}", "variant")

    def absent(key: str) -> Column:
        s = sub(key)
        return s.isNull() | F.is_variant_null(s)

    checks = []
    for key in ATTR_TEXT_KEYS:
        checks.append(absent(key) | (F.schema_of_variant(sub(key)) == "STRING"))
    for key in ATTR_INT_KEYS:
        checks.append(absent(key) | F.schema_of_variant(sub(key)).isin(*_INTEGER_VARIANTS))
    for key in ATTR_BOOL_KEYS:
        checks.append(absent(key) | (F.schema_of_variant(sub(key)) == "BOOLEAN"))
    well_typed = checks[0]
    for c in checks[1:]:
        well_typed = well_typed & c
    return is_object, F.coalesce(well_typed, F.lit(False))


def parse_app_attrs(apps: DataFrame) -> DataFrame:
    """Typed attribute columns of each app plus an address chosen by
    category; any decoding problem blanks every field and sets ok false.

    Parsing uses the built-in variant type, so a number where text is wanted
    or an object certificate is detected instead of being coerced to text.
    The category mapping (db to host, k8s to cluster, app to path) is kept
    as the bastion defines it, so cloud and remote_app apps get ''.
    """
    base = _with_variant(apps.select("id", "category", "attrs"))
    is_object, well_typed = _attr_validity()
    ok = F.col("attrs").isNotNull() & F.col("_v").isNotNull() & is_object & well_typed
    v = F.col("_v")
    cols = []
    for key in ATTR_TEXT_KEYS:
        cols.append(F.when(ok, F.coalesce(F.try_variant_get(v, f"$.{key}", "string"), F.lit("")))
                    .otherwise(F.lit("")).alias(key))
    for key in ATTR_INT_KEYS:
        cols.append(F.when(ok, F.coalesce(F.try_variant_get(v, f"$.{key}", "int"), F.lit(0)))
                    .otherwise(F.lit(0)).alias(key))
    for key in ATTR_BOOL_KEYS:
        cols.append(F.when(ok, F.coalesce(F.try_variant_get(v, f"$.{key}", "boolean"),
                                          F.lit(False)))
                    .otherwise(F.lit(False)).alias(key))
    parsed = base.select("id", "category", *cols, ok.alias("ok"))
    address = (F.when(F.col("category") == "db", F.col("host"))
               .when(F.col("category") == "k8s", F.col("cluster"))
               .when(F.col("category") == "app", F.col("path"))
               .otherwise(F.lit("")))
    return parsed.select("id", "host", "port", "use_ssl", "database", "allow_invalid_cert",
                         "ca_cert", "cert_key", "client_cert", "cluster", "path", "asset",
                         address.alias("address"), "ok")


def attrs_problem(apps: DataFrame) -> DataFrame:
    """Apps whose attributes do not decode, with the reason: 'null',
    'malformed' (not a JSON object) or 'mistyped'."""
    is_object, well_typed = _attr_validity()
    reason = (F.when(F.col("attrs").isNull(), F.lit("null"))
              .when(F.col("_v").isNull() | ~is_object, F.lit("malformed"))
              .when(~well_typed, F.lit("mistyped")))
    return (_with_variant(apps.select("id", "category", "type", "attrs"))
            .select("id", "category", "type", reason.alias("reason"))
            .where(F.col("reason").isNotNull()))


def explode_protocols(hosts: DataFrame) -> DataFrame:
    """One row per protocol token of a host: name before the first '/', port
    from the digits after the last '/' (0 when absent or not numeric)."""
    tokens = hosts.select(
        F.col("id").alias("asset_id"),
        F.explode(F.filter(F.split(F.col("protocols"), " +"), lambda t: t != "")).alias("t"))
    tail = F.substring_index(F.col("t"), "/", -1)
    port = (F.when((F.instr(F.col("t"), "/") > 0) & tail.rlike("^[0-9]+$"),
                   F.coalesce(F.expr("try_cast(substring_index(t, '/', -1) AS INT)"), F.lit(0)))
            .otherwise(F.lit(0)))
    return tokens.select("asset_id", F.substring_index(F.col("t"), "/", 1).alias("name"),
                         port.alias("port"))


def annotate_public_ip(hosts: DataFrame) -> DataFrame:
    """Comments with 'public_ip: <ip>' appended after a blank line."""
    ip = F.col("public_ip")
    text = F.concat(F.lit("public_ip: "), ip)
    comment = F.col("comment")
    new = (F.when(ip.isNull() | (ip == ""), comment)
           .when(comment.isNull() | (comment == ""), text)
           .otherwise(F.concat(comment, F.lit("\n\n"), text)))
    return hosts.select("id", new.alias("comment"))


def assign_ids(df: DataFrame, columns: list[str]) -> DataFrame:
    """Repeatable surrogate keys: uuid5 of the chosen columns joined by ':'
    (NULL as ''); with no columns, a random version-4 UUID."""
    from access_recon.functions.ids import random_uuid_hex
    new_id = content_id(*columns) if columns else random_uuid_hex()
    return df.select("id", new_id.alias("new_id"))


# --------------------------------------------------------------------------
# Post-upgrade: web assets
# --------------------------------------------------------------------------

WEB_ASSET_CONSTANTS = {
    "is_active": True, "connectivity": "-", "custom_info": "{}", "gathered_info": "{}",
}
WEB_ACCOUNT_CONSTANTS = {
    "secret_type": "password", "privileged": False, "source": "local", "version": 1,
}
WEB_SETTINGS = {
    "autofill": "no", "username_selector": "name=username", "password_selector": "name=password",
    "submit_selector": "id=login_button", "script": "[]",
}


def web_asset_ids(web_assets: DataFrame) -> DataFrame:
    """Repeatable ids of migrated web assets and their accounts, derived from
    the app id so a rerun adds nothing. Snapshots without an app id fall back
    to hashing org, name and address."""
    key = F.when(F.col("id") != "", F.col("id")).otherwise(
        F.concat_ws(":", "org_id", "name", "address"))
    return web_assets.withColumns({
        "asset_id": uuid5_hex(F.concat(F.lit("web-asset:"), key)),
        "account_id": uuid5_hex(F.concat(F.lit("web-account:"), key)),
    })


def website_platform_id(platforms: DataFrame) -> int:
    """Id of the platform named 'WebSite' (case ignored); a missing platform
    is an error. The lookup yields one small value, read once."""
    row = (platforms.where(F.lower(F.col("name")) == "website")
           .agg(F.min("id").alias("id")).first())
    if row is None or row["id"] is None:
        raise ValueError("no platform named WebSite")
    return int(row["id"])


def migrate_web_assets(web_assets: DataFrame, platform_id: int, encrypted_password: Column,
                       as_of) -> dict[str, DataFrame]:
    """The three new rows of each web asset: asset, account (password
    encrypted by the caller's expression) and web login settings.

    Returns a dict with ``assets``, ``accounts``, ``webs`` and ``view`` (one
    row per web asset with the columns of all three).
    """
    as_of_col = F.lit(as_of).cast("timestamp_ntz")
    keyed = web_asset_ids(web_assets).withColumn("secret", encrypted_password)
    assets = keyed.select(
        F.col("asset_id").alias("id"), "name", "address",
        *[F.lit(v).alias(k) for k, v in WEB_ASSET_CONSTANTS.items()],
        "created_by", as_of_col.alias("date_created"), as_of_col.alias("date_updated"),
        "comment", "org_id", F.lit(platform_id).cast("int").alias("platform_id"),
        F.lit(None).cast("string").alias("domain_id"))
    accounts = keyed.select(
        F.col("account_id").alias("id"), "asset_id", "org_id", "name", "username",
        F.lit("password").alias("secret_type"), "secret",
        F.lit(False).alias("privileged"), F.lit("local").alias("source"),
        F.lit(1).alias("version"), F.lit("-").alias("connectivity"), "comment", "created_by",
        F.col("created_by").alias("updated_by"), as_of_col.alias("date_created"),
        as_of_col.alias("date_updated"), F.lit(True).alias("is_active"))
    webs = keyed.select(F.col("asset_id").alias("asset_ptr_id"),
                        *[F.lit(v).alias(k) for k, v in WEB_SETTINGS.items()])
    view = keyed.select(
        "asset_id", "account_id", "name", "address", "org_id",
        F.lit(platform_id).cast("int").alias("platform_id"), "username",
        F.lit("password").alias("secret_type"), "secret",
        *[F.lit(v).alias(k) for k, v in WEB_SETTINGS.items()])
    return {"assets": assets, "accounts": accounts, "webs": webs, "view": view}


# --------------------------------------------------------------------------
# Post-upgrade: zones
# --------------------------------------------------------------------------

def prefixed_app_name(category: Column, name: Column) -> Column:
    """Name an app takes as an upgraded asset: 'DB-' for db, else 'Cloud-'."""
    return F.when(category == "db", F.concat(F.lit("DB-"), name)).otherwise(
        F.concat(F.lit("Cloud-"), name))


def relink_domains(assets_v3: DataFrame, app_domains: DataFrame,
                   domains_v3: DataFrame) -> DataFrame:
    """All assets, each migrated db or cloud asset in the zone named like its app's.

    The zone is chosen per snapshot row: same org preferred, then the lowest
    id. Zones are first reduced to one per name and org and one per name, so
    a name that many orgs use adds no rows. The chosen pairs are made unique
    on the asset's match key before the update join, so assets cannot
    multiply; a row with no zone found changes nothing.
    """
    wanted = (app_domains.where(F.col("domain_name") != "")
              .select(F.col("id").alias("app_id"), "org_id", F.col("domain_name").alias("zone_name"),
                      prefixed_app_name(F.col("category"), F.col("name")).alias("name"), "address"))
    own = (domains_v3.groupBy(F.col("org_id"), F.col("name").alias("zone_name"))
           .agg(F.min("id").alias("own_zone")))
    any_org = domains_v3.groupBy(F.col("name").alias("zone_name")).agg(F.min("id").alias("any_zone"))
    best = (wanted.join(own, ["org_id", "zone_name"], "left").join(any_org, "zone_name", "left")
            .withColumn("zone_id", F.coalesce("own_zone", "any_zone")).where("zone_id IS NOT NULL"))
    # Several apps may stand for the same asset; the one with the highest id decides.
    per_asset = best.groupBy("org_id", "name", "address").agg(F.max_by("zone_id", "app_id").alias("new_domain_id"))
    return (assets_v3.join(per_asset, ["org_id", "name", "address"], "left")
            .withColumn("domain_id", F.coalesce("new_domain_id", "domain_id")).select(*assets_v3.columns))
