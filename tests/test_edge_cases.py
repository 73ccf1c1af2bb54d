"""Small hand-built tables with the awkward cases of each operator."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from access_recon.functions.ids import content_id, dash_id, undash_id, uuid5_hex
from access_recon.operators import accounts as acc
from access_recon.operators import acls, assets, paging, permissions, reachability as reach
from access_recon.sources.tables import SourceTables
from table_folders import data_dir

HOST_DDL = ("id string, ip string, hostname string, protocols string, is_active boolean, "
            "public_ip string, comment string")
SU_DDL = ("id string, name string, username string, password string, private_key string, "
          "public_key string, token string, protocol string, login_mode string, type string, "
          "org_id string, comment string")
ACC_DDL = ("id string, asset_id string, systemuser_id string, name string, username string, "
           "password string, private_key string, public_key string")


def test_uuid5_vectors(spark):
    df = spark.createDataFrame([("abc",), ("",), ("运维:root:x:password",)], "t string")
    got = [r[0] for r in df.select(uuid5_hex("t")).collect()]
    assert got == ["b01d877968c6576dbef426488c9c9223", "e129f27c51035c5c844bcdf0a15e160d",
                   "f3c6f6fb2ae953a8ba264d28d6ff861a"]


def test_id_forms_round_trip(spark):
    df = spark.createDataFrame([("ad75887322c860010000000000000000",), ("short",), (None,)], "i string")
    back = df.select(undash_id(dash_id("i")).alias("i"), dash_id("i").alias("d")).collect()
    assert [r.i for r in back] == ["ad75887322c860010000000000000000", "short", None]
    assert back[0].d == "ad758873-22c8-6001-0000-000000000000"


def test_purge_keeps_matches_orphans_and_nulls(spark):
    hosts = spark.createDataFrame([("h", "", "h", "ssh/22", True, None, None)], HOST_DDL)
    users = spark.createDataFrame([
        ("u1", "a", "a", None, None, None, None, "rdp", "auto", "common", "o", None),
        ("u2", "b", "b", None, None, None, None, "rdp", "manual", "common", "o", None),
        ("u3", "c", "c", None, None, None, None, "ssh", "auto", "common", "o", None),
        ("u4", "d", "d", None, None, None, None, "", "auto", "common", "o", None),
        ("u5", "e", "e", None, None, None, None, None, "auto", "common", "o", None),
    ], SU_DDL)
    accts = spark.createDataFrame(
        [(f"a{i}", "h", f"u{i}", "", "", None, None, None) for i in range(1, 6)]
        + [("a9", "missing-host", "u1", "", "", None, None, None)], ACC_DDL)
    left = {r.id for r in acc.purge_protocol_mismatch(accts, users, hosts).collect()}
    assert left == {"a2", "a3", "a4", "a5", "a9"}


def test_usage_counts_only_whole_finished_seconds(spark):
    t0 = dt.datetime(2025, 1, 1)
    rows = [
        ("s1", "aaaaaaaa-bbbb-cccc-dddd-eeeeeeeeeeee", "11111111-2222-3333-4444-555555555555",
         True, t0, t0 + dt.timedelta(seconds=60)),
        ("s1", "aaaaaaaa-bbbb-cccc-dddd-eeeeeeeeeeee", "11111111-2222-3333-4444-555555555555",
         True, t0, t0 + dt.timedelta(seconds=60)),
        ("s2", "aaaaaaaa-bbbb-cccc-dddd-eeeeeeeeeeee", "11111111-2222-3333-4444-555555555555",
         True, t0, t0 + dt.timedelta(milliseconds=200)),
        ("s3", "aaaaaaaa-bbbb-cccc-dddd-eeeeeeeeeeee", "11111111-2222-3333-4444-555555555555",
         True, t0, t0 - dt.timedelta(seconds=5)),
        ("s4", "aaaaaaaa-bbbb-cccc-dddd-eeeeeeeeeeee", "11111111-2222-3333-4444-555555555555",
         True, t0, None),
        ("s5", "aaaaaaaa-bbbb-cccc-dddd-eeeeeeeeeeee", "11111111-2222-3333-4444-555555555555",
         False, t0, t0 + dt.timedelta(seconds=60)),
    ]
    df = spark.createDataFrame(rows, "id string, asset_id string, system_user_id string, "
                                     "is_finished boolean, date_start timestamp_ntz, "
                                     "date_end timestamp_ntz")
    (row,) = acc.session_usage(df).collect()
    assert (row.asset_id, row.connections, row.duration) == \
        ("aaaaaaaabbbbccccddddeeeeeeeeeeee", 1, 60)


def test_candidate_secret_inheritance(spark):
    users = spark.createDataFrame(
        [("u", "n", "root", "P", "K", None, None, "ssh", "auto", "common", "o", None)], SU_DDL)
    accts = acc.owner_accounts(spark.createDataFrame(
        [("a1", "h", "u", "", "", None, "", None), ("a2", "h", "u", "", "", "", None, None)],
        ACC_DDL), None)
    usage = spark.createDataFrame([("h", "u", 1, 10, dt.datetime(2025, 1, 1))],
                                  "asset_id string, systemuser_id string, connections bigint, "
                                  "duration bigint, last_connect_time timestamp_ntz")
    got = {r.id: (r.password, r.private_key)
           for r in acc.credential_candidates(accts, users, usage).collect()}
    assert got == {"a1": ("P", "K"), "a2": ("", "")}


def test_ports_sorted_numerically_and_distinct(spark):
    a = spark.createDataFrame([("h", "n", "10.0.0.1")], "id string, name string, address string")
    p = spark.createDataFrame([("h", 22), ("h", 3389), ("h", 443), ("h", 22)],
                              "asset_id string, port int")
    assert reach.asset_ports(a, p).first().ports == "22,443,3389"


def test_disable_skips_null_and_tagged_comments(spark):
    hosts = spark.createDataFrame(
        [("h1", True, "x"), ("h2", True, None),
         ("h3", True, "old " + reach.DISABLED_TAG), ("h4", True, "y")],
        "id string, is_active boolean, comment string")
    down = spark.createDataFrame([("h1",), ("h2",), ("h3",)], "id string")
    out = {r.id: (r.is_active, r.comment, r.changed)
           for r in reach.disable_unreachable_assets(hosts, down).collect()}
    assert out["h1"] == (False, "x " + reach.DISABLED_TAG, True)
    assert out["h2"] == (True, None, False)
    assert out["h3"][2] is False and out["h4"] == (True, "y", False)
    again = reach.disable_unreachable_assets(
        spark.createDataFrame([(k, v[0], v[1]) for k, v in out.items()],
                              "id string, is_active boolean, comment string"), down)
    assert {r.id: (r.is_active, r.comment) for r in again.collect()} == \
        {k: (v[0], v[1]) for k, v in out.items()}


def test_standardize_names(spark):
    df = spark.createDataFrame([(str(i), n, "u", "ssh_key") for i, n in
                                enumerate(["", "a-b-c", "a-", "ab"])],
                               "id string, name string, username string, secret_type string")
    got = [r.name for r in acc.standardize_account_names(df).orderBy("id").collect()]
    assert got == ["u", "a-b-ssh_key", "a-ssh_key", "ab"]


def test_clean_permission_accounts(spark):
    df = spark.createDataFrame([("g", "a", '["a","",null,""]'), ("h", "b", '[ "x" ]')],
                               "id string, app_id string, accounts string")
    got = {r.id: r.accounts for r in permissions.clean_permission_accounts(df).collect()}
    assert got == {"g": '["a",null]', "h": '[ "x" ]'}


def test_templates_and_defaults(spark):
    users = spark.createDataFrame(
        [("su", "ops", "root", "P", "K", "", "", "common", "o", "")],
        "id string, name string, username string, password string, private_key string, "
        "public_key string, token string, type string, org_id string, comment string")
    got = {r.name: (r.id, r.privileged) for r in acc.account_templates(users).collect()}
    assert got == {"ops-password": ("0c8d6a3dc31a5e28914ad88f8f7cbe7d", True),
                   "ops-sshkey": ("22c34382178c56e7902822e9ccf389d2", True)}
    filled = acc.fill_defaults(acc.account_templates(users), dt.datetime(2026, 1, 1)).first()
    assert filled.password_rules == acc.DEFAULT_PASSWORD_RULES
    assert (filled.created_by, filled.updated_by, filled.push_params) == \
        ("Administrator", "Administrator", "{}")


FILTER_DDL = ("id string, name string, is_active boolean, comment string, org_id string, "
              "created_by string, user_ids array<string>, user_group_ids array<string>, "
              "asset_ids array<string>, node_ids array<string>, application_ids array<string>, "
              "systemuser_ids array<string>")
RULE_DDL = ("id string, filter_id string, type string, priority int, content string, "
            "ignore_case boolean, action int, comment string, reviewer_ids array<string>")


def test_acl_and_group_ids(spark):
    filters = spark.createDataFrame(
        [("f", "danger", True, "c", "o1", "admin", ["u1"], [], [], [], [], ["s"])], FILTER_DDL)
    users = spark.createDataFrame(
        [("s", "n", "root", None, None, None, None, "ssh", "auto", "common", "o1", None)], SU_DDL)
    rules = spark.createDataFrame([("r", "f", "command", 1, "reboot", True, 0, "r", [])], RULE_DDL)
    acl = acls.split_acls_by_action(filters, rules, users).first()
    assert (acl.name, acl.assets, acl.id) == \
        ("danger-reject", '{"type":"ids"}', "5575c2568f595e96971056d816d5d428")
    portal = spark.createDataFrame([("u1", "User")], "id string, name string")
    group = acls.command_groups(filters, rules, portal).first()
    assert (group.name, group.id) == ("danger-reject-7ccb", "1fd59846ade25a209981104f996f4fc6")


def test_selector_escapes(spark):
    filters = spark.createDataFrame(
        [("f", "n", True, None, "o", None, ["b", "a<"], [], [], [], [], [])], FILTER_DDL)
    users = spark.createDataFrame([], SU_DDL)
    sel = acls.acl_selectors(filters, users).first()
    assert sel.users == '{"type":"ids","ids":["a\\u003c","b"]}'
    assert sel.accounts == '["@SPEC"]'


def test_explode_protocols_odd_tokens(spark):
    hosts = spark.createDataFrame(
        [("h", "", "h", "  ssh/22  sshx/2x rdp telnet/23/99 ", True, None, None),
         ("n", "", "n", None, True, None, None)], HOST_DDL)
    got = sorted((r.name, r.port) for r in assets.explode_protocols(hosts).collect())
    assert got == [("rdp", 0), ("ssh", 22), ("sshx", 0), ("telnet", 99)]


def test_parse_attrs_blanks_mistyped(spark):
    apps = spark.createDataFrame(
        [("a", "db", '{"host": "h", "port": 5432, "use_ssl": true}'),
         ("b", "db", '{"host": 5}'), ("c", "db", '{"ca_cert": {"x": 1}}'),
         ("d", "db", None), ("e", "db", '{"host": "x", "port": 33'),
         ("f", "k8s", '{"cluster": "k", "port": null}')],
        "id string, category string, attrs string")
    got = {r.id: (r.address, r.port, r.use_ssl, r.ok) for r in assets.parse_app_attrs(apps).collect()}
    assert got == {"a": ("h", 5432, True, True), "b": ("", 0, False, False),
                   "c": ("", 0, False, False), "d": ("", 0, False, False),
                   "e": ("", 0, False, False), "f": ("k", 0, False, True)}
    reasons = {r.id: r.reason for r in assets.attrs_problem(
        apps.withColumn("type", F.lit("t"))).collect()}
    assert reasons == {"b": "mistyped", "c": "mistyped", "d": "null", "e": "malformed"}


def test_page_info_arithmetic(spark):
    df45 = spark.range(45).withColumn("id", F.col("id").cast("string"))
    info = paging.page_info(df45, 3, 20).first()
    assert (info.pages, info.offset, info.previous, info.next) == (3, 40, 2, 3)
    empty = paging.page_info(df45.where("false"), 1, 0).first()
    assert (empty.pages, empty.previous, empty.next, empty.is_empty, empty.limit) == \
        (0, 1, 2, True, 20)


def test_page_is_disjoint_and_complete(spark):
    df = spark.createDataFrame([(f"{i:03d}", i % 3) for i in range(50)], "id string, g int")
    seen = []
    for p in range(1, 5):
        seen += [r.id for r in paging.page(df, [("g", True)], p, 15).collect()]
    assert sorted(seen) == sorted(f"{i:03d}" for i in range(50))


def test_content_id_writes_null_as_empty(spark):
    df = spark.createDataFrame([("a", None)], "x string, y string")
    assert df.select(content_id("x", "y")).first()[0] == \
        spark.createDataFrame([("a:",)], "t string").select(uuid5_hex("t")).first()[0]
