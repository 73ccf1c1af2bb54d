"""Command filters: the nested snapshot of the older schema and its split
into the newer schema's command ACLs and command groups.

Each child list is aggregated per filter first and then joined to the
filter headers once, so no filter fans out into a product of its children.

Known narrowing kept on purpose: user groups, nodes, applications and rule
priorities are carried in the snapshot but do not reach the new ACLs, so a
migrated ACL can cover less than its filter did.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from access_recon.functions.ids import content_id, uuid5_hex
from access_recon.functions.labels import action_label, action_label_cn
from access_recon.functions.text import bastion_json, blank_if_null, json_text

APP_FIELDS = ["id", "name", "address", "category", "type"]
RULE_FIELDS = ["id", "type", "priority", "content", "action", "ignore_case", "comment",
               "reviewers"]


def extract_command_filters(filters: DataFrame) -> DataFrame:
    """Filter headers, inactive ones included."""
    return filters.select("id", "name", "is_active", "comment", "org_id", "created_by")


def _clean_ids(c: Column) -> Column:
    """Distinct non-empty ids, ascending."""
    return F.array_sort(F.array_distinct(F.filter(c, lambda x: x.isNotNull() & (x != ""))))


def rule_reviewers(rules: DataFrame) -> DataFrame:
    """Each rule with its distinct non-empty reviewer ids, ascending and
    comma-joined ('' for none). A row-wise expression: no shuffle."""
    return rules.select(
        "id", "filter_id", "type", "priority", "content", "action", "ignore_case", "comment",
        F.array_join(_clean_ids(F.col("reviewer_ids")), ",").alias("reviewers"))


def reviewer_names(rules: DataFrame, users: DataFrame) -> DataFrame:
    """Per rule, display names of its known reviewers ordered by user id and
    joined with ', '; '' when none is known."""
    links = rules.select(F.col("id").alias("rule_id"),
                         F.explode(_clean_ids(F.col("reviewer_ids"))).alias("user_id"))
    names = users.select(F.col("id").alias("user_id"), F.col("name").alias("user_name"))
    known = (links.join(names, "user_id", "inner")
             .groupBy("rule_id")
             .agg(F.array_sort(F.collect_list(F.struct("user_id", "user_name"))).alias("u")))
    return (rules.select("id").join(known, rules["id"] == known["rule_id"], "left")
            .select("id", F.coalesce(F.array_join(F.col("u.user_name"), ", "), F.lit(""))
                    .alias("names")))


def app_address(category: Column, attrs: Column) -> Column:
    """Address of an app for filters and snapshots: JSON key host for db
    apps, cluster for any other category."""
    return F.when(category == "db", json_text(attrs, "host")).otherwise(json_text(attrs, "cluster"))


def filter_applications(filters: DataFrame, apps: DataFrame) -> DataFrame:
    """One row per (filter, linked application id); an unknown app gives
    blank fields."""
    links = filters.select(F.col("id").alias("filter_id"),
                           F.explode(F.array_distinct("application_ids")).alias("id"))
    info = apps.select(
        F.col("id").alias("_app_id"), blank_if_null("name").alias("_name"),
        app_address(F.col("category"), F.col("attrs")).alias("_address"),
        blank_if_null("category").alias("_category"), blank_if_null("type").alias("_type"))
    joined = links.join(info, links["id"] == info["_app_id"], "left")
    return joined.select(
        "filter_id", "id",
        *[F.coalesce(F.col(f"_{c}"), F.lit("")).alias(c)
          for c in ["name", "address", "category", "type"]])


def filter_accounts(filters: DataFrame, system_users: DataFrame) -> DataFrame:
    """Per filter with at least one known system user: its users' distinct
    non-NULL usernames, ascending ('' kept)."""
    links = filters.select(F.col("id").alias("filter_id"),
                           F.explode(F.array_distinct("systemuser_ids")).alias("su_id"))
    su = system_users.select(F.col("id").alias("su_id"), "username")
    return (links.join(su, "su_id", "inner")
            .groupBy("filter_id")
            .agg(F.array_sort(F.collect_set("username")).alias("accounts")))


def _rules_by_filter(rules: DataFrame) -> DataFrame:
    with_reviewers = rule_reviewers(rules)
    return (with_reviewers.groupBy("filter_id")
            .agg(F.array_sort(F.collect_list(F.struct(*RULE_FIELDS))).alias("rules")))


def assemble_command_filters(filters: DataFrame, rules: DataFrame, apps: DataFrame,
                             system_users: DataFrame) -> DataFrame:
    """The nested filter snapshot: header, sorted id lists, applications,
    accounts and rules; missing children give empty arrays."""
    app_rows = (filter_applications(filters, apps)
                .groupBy("filter_id")
                .agg(F.array_sort(F.collect_list(F.struct(*APP_FIELDS))).alias("applications")))
    accounts = filter_accounts(filters, system_users)
    rule_rows = _rules_by_filter(rules)
    head = filters.select(
        "id", F.col("name").alias("filter"), F.col("is_active").alias("filter_type"),
        "comment", "org_id", "created_by",
        F.array_sort("user_ids").alias("users"), F.array_sort("user_group_ids").alias("user_groups"),
        F.array_sort("asset_ids").alias("assets"), F.array_sort("node_ids").alias("nodes"))
    out = (head
           .join(app_rows, head["id"] == app_rows["filter_id"], "left").drop("filter_id")
           .join(accounts, head["id"] == accounts["filter_id"], "left").drop("filter_id")
           .join(rule_rows, head["id"] == rule_rows["filter_id"], "left").drop("filter_id"))
    app_type = "array<struct<id:string,name:string,address:string,category:string,type:string>>"
    rule_type = ("array<struct<id:string,type:string,priority:int,content:string,action:int,"
                 "ignore_case:boolean,comment:string,reviewers:string>>")
    return out.select(
        "id", "filter", "filter_type", "comment", "org_id", "created_by",
        "users", "user_groups", "assets", "nodes",
        F.coalesce("applications", F.expr(f"CAST(array() AS {app_type})")).alias("applications"),
        F.coalesce("accounts", F.expr("CAST(array() AS array<string>)")).alias("accounts"),
        F.coalesce("rules", F.expr(f"CAST(array() AS {rule_type})")).alias("rules"))


def label_rule_actions(rules: DataFrame) -> DataFrame:
    return rules.select("id", "action", action_label("action").alias("label"),
                        action_label_cn("action").alias("label_cn"))


def _id_selector(ids: Column) -> Column:
    """{"type":"ids","ids":[...]} with the ids key left out when empty."""
    sorted_ids = F.array_sort(ids)
    return bastion_json(F.to_json(F.struct(
        F.lit("ids").alias("type"),
        F.when(F.size(sorted_ids) > 0, sorted_ids).alias("ids"))))


def acl_selectors(filters: DataFrame, system_users: DataFrame) -> DataFrame:
    """The new schema's JSON scope of each filter: accounts as '@SPEC'
    followed by the filter's usernames, assets and users as id selectors."""
    accounts = filter_accounts(filters, system_users)
    joined = filters.join(accounts, filters["id"] == accounts["filter_id"], "left")
    names = F.coalesce(F.col("accounts"), F.expr("CAST(array() AS array<string>)"))
    return joined.select(
        "id",
        bastion_json(F.to_json(F.concat(F.array(F.lit("@SPEC")), names))).alias("accounts"),
        _id_selector(F.col("asset_ids")).alias("assets"),
        _id_selector(F.col("user_ids")).alias("users"))


ACL_COLUMNS = ["id", "filter_id", "name", "priority", "action", "is_active", "accounts",
               "assets", "users", "comment", "org_id", "created_by", "updated_by"]


def _rule_actions(rules: DataFrame) -> DataFrame:
    return rules.select("filter_id", action_label("action").alias("action")).distinct()


def acl_rows(filters: DataFrame, rules: DataFrame, system_users: DataFrame | None) -> DataFrame:
    """One ACL per (filter, distinct rule action), before ids are made
    unique; id = uuid5(action:name:users:assets:accounts:comment).

    With ``system_users`` the account selector is looked up; without it the
    filters must carry an ``accounts`` list (as the snapshot does)."""
    actions = _rule_actions(rules)
    selectors = (acl_selectors(filters, system_users) if system_users is not None
                 else selectors_from_accounts(filters)).withColumnRenamed("id", "_sel_id")
    head = filters.select(F.col("id").alias("filter_id"), "name", "is_active",
                          blank_if_null("comment").alias("comment"),
                          blank_if_null("org_id").alias("org_id"),
                          blank_if_null("created_by").alias("created_by"))
    joined = (head.join(actions, "filter_id", "inner")
              .join(selectors, F.col("filter_id") == F.col("_sel_id"), "inner"))
    rows = joined.select(
        "filter_id", F.concat(blank_if_null("name"), F.lit("-"), F.col("action")).alias("name"),
        F.lit(50).alias("priority"), "action", "is_active", "accounts", "assets", "users",
        "comment", "org_id", "created_by", F.col("created_by").alias("updated_by"))
    return rows.withColumn(
        "id", content_id("action", "name", "users", "assets", "accounts", "comment"))


def split_acls_by_action(filters: DataFrame, rules: DataFrame,
                         system_users: DataFrame | None) -> DataFrame:
    """ACLs with unique ids: among rows with equal ids the first by
    (org_id, filter id) is kept."""
    return unique_acls(acl_rows(filters, rules, system_users))


def unique_acls(rows: DataFrame) -> DataFrame:
    first = rows.groupBy("id").agg(F.min_by(
        F.struct(*ACL_COLUMNS[1:]), F.struct("org_id", "filter_id")).alias("a"))
    return first.select("id", *[F.col(f"a.{c}").alias(c) for c in ACL_COLUMNS[1:]])


GROUP_COLUMNS = ["id", "rule_id", "filter_id", "name", "type", "content", "ignore_case",
                 "comment", "action", "org_id", "created_by", "updated_by"]


def group_rows(filters: DataFrame, rules: DataFrame, users: DataFrame) -> DataFrame:
    """One command group per rule of a known filter, before ids are made
    unique."""
    head = filters.select(F.col("id").alias("filter_id"), F.col("name").alias("filter_name"),
                          blank_if_null("org_id").alias("org_id"),
                          blank_if_null("created_by").alias("created_by"))
    names = reviewer_names(rules, users).withColumnRenamed("id", "_rn_id")
    r = rules.select(F.col("id").alias("rule_id"), "filter_id", "type", "content", "ignore_case",
                     blank_if_null("comment").alias("rule_comment"),
                     action_label("action").alias("action"))
    joined = (r.join(head, "filter_id", "inner")
              .join(names, F.col("rule_id") == F.col("_rn_id"), "left"))
    filter_name = blank_if_null("filter_name")
    suffix = F.substring(uuid5_hex(F.concat(filter_name, F.col("action"), blank_if_null("content"),
                                            F.col("rule_comment"))), -4, 4)
    rows = joined.select(
        "rule_id", "filter_id",
        F.concat(filter_name, F.lit("-"), F.col("action"), F.lit("-"), suffix).alias("name"),
        blank_if_null("type").alias("type"), blank_if_null("content").alias("content"),
        "ignore_case",
        F.concat(F.col("rule_comment"), F.lit("\nreviewers: "), blank_if_null("names"))
        .alias("comment"),
        "action", "org_id", "created_by", F.col("created_by").alias("updated_by"))
    ignore = F.when(F.col("ignore_case"), F.lit("true")).otherwise(F.lit("false"))
    return rows.withColumn(
        "id", content_id("type", "name", "content", ignore, "comment", "action", "org_id"))


def command_groups(filters: DataFrame, rules: DataFrame, users: DataFrame) -> DataFrame:
    """Command groups with unique ids; equal ids keep the lowest rule id."""
    return unique_groups(group_rows(filters, rules, users))


def unique_groups(rows: DataFrame) -> DataFrame:
    first = rows.groupBy("id").agg(
        F.min_by(F.struct(*GROUP_COLUMNS[1:]), F.col("rule_id")).alias("g"))
    return first.select("id", *[F.col(f"g.{c}").alias(c) for c in GROUP_COLUMNS[1:]])


def acl_group_links(acls: DataFrame, groups: DataFrame) -> DataFrame:
    """(ACL, group) pairs of the same filter and action, built from rows
    before id de-duplication so that colliding ids still link."""
    a = acls.select(F.col("id").alias("commandfilteracl_id"), "filter_id", "action")
    g = groups.select(F.col("id").alias("commandgroup_id"), "filter_id", "action")
    return (a.join(g, ["filter_id", "action"], "inner")
            .select("commandfilteracl_id", "commandgroup_id").distinct())


def acl_reviewer_links(acls: DataFrame, rules: DataFrame) -> DataFrame:
    """(ACL, reviewer) pairs: the union of reviewer ids of the filter's rules
    with the ACL's action; '' entries are dropped, unknown ids kept."""
    reviewers = (rules.select("filter_id", action_label("action").alias("action"),
                              F.explode(_clean_ids(F.col("reviewer_ids"))).alias("user_id"))
                 .distinct())
    a = acls.select(F.col("id").alias("commandfilteracl_id"), "filter_id", "action")
    return (a.join(reviewers, ["filter_id", "action"], "inner")
            .select("commandfilteracl_id", "user_id").distinct())


# --------------------------------------------------------------------------
# The same split, starting from the nested snapshot
# --------------------------------------------------------------------------

def snapshot_filter_parts(snapshot: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(filters, rules) frames in source-table shape from the nested
    snapshot: the snapshot's ``accounts`` replace the system-user lookup and
    reviewer ids come back from the comma-joined text."""
    filters = snapshot.select(
        "id", F.col("filter").alias("name"), F.col("filter_type").alias("is_active"),
        "comment", "org_id", "created_by", F.col("users").alias("user_ids"),
        F.col("assets").alias("asset_ids"), "accounts")
    rules = snapshot.select(F.col("id").alias("filter_id"), F.explode("rules").alias("r")).select(
        F.col("r.id").alias("id"), "filter_id", F.col("r.type").alias("type"),
        F.col("r.priority").alias("priority"), F.col("r.content").alias("content"),
        F.col("r.ignore_case").alias("ignore_case"), F.col("r.action").alias("action"),
        F.col("r.comment").alias("comment"),
        F.filter(F.split(F.col("r.reviewers"), ","), lambda x: x != "").alias("reviewer_ids"))
    return filters, rules


def selectors_from_accounts(filters: DataFrame) -> DataFrame:
    """JSON selectors from filters that already carry their usernames."""
    return filters.select(
        "id",
        bastion_json(F.to_json(F.concat(F.array(F.lit("@SPEC")),
                                        F.array_sort("accounts")))).alias("accounts"),
        _id_selector(F.col("asset_ids")).alias("assets"),
        _id_selector(F.col("user_ids")).alias("users"))


def acl_scope_loss(filters: DataFrame, rules: DataFrame) -> DataFrame:
    """Filters that protect less once they are command ACLs, which have no user
    groups, nodes, applications or rule priorities. Filters without rules
    become no ACL and are left out."""
    def distinct_ids(c: str):
        return F.size(F.array_distinct(F.array_compact(c))).cast("bigint")
    priorities = (rules.groupBy(F.col("filter_id").alias("id"))
                  .agg(F.count_distinct("priority").alias("priorities")))
    return (filters.join(priorities, "id")
            .select("id", "name", "org_id", "is_active", distinct_ids("user_group_ids").alias("user_groups"),
                    distinct_ids("node_ids").alias("nodes"), distinct_ids("application_ids").alias("applications"),
                    "priorities", (distinct_ids("user_ids") == 0).alias("no_users"),
                    (distinct_ids("asset_ids") == 0).alias("no_assets"))
            .where("user_groups > 0 OR nodes > 0 OR applications > 0 OR priorities > 1"))
