"""The post-upgrade phase and the upgrade audit on a few made-up rows."""

from __future__ import annotations

import datetime as dt

import pytest
from access_recon.operators.successors import access_changes, upgrade_audit
from access_recon.plans import post_upgrade
from access_recon.schemas import SNAPSHOT_DDL, SOURCE_DDL, UPGRADED_DDL
from access_recon.sources.tables import UpgradedTables

KEY = "unit-test-key"  # made up for the test
AS_OF = dt.datetime(2026, 7, 1)


def table(spark, ddl, *rows):
    """Rows given by some of their columns; the others are NULL."""
    empty = spark.createDataFrame([], ddl)
    return spark.createDataFrame([tuple(r.get(c) for c in empty.columns) for r in rows], empty.schema)


@pytest.fixture(scope="module")
def run(spark, tmp_path_factory):
    def snapshot(name):
        rows = {
            "web_assets": [dict(id="w1", name="wiki", address="https://wiki", username="web", password="s3cret",
                                org_id="o1", created_by="", comment="")],
            "app_assets": [  # two apps stand for one asset: the higher id decides
                dict(id="p1", name="db", address="10.0.0.1", org_id="o1", category="db", domain_name="south"),
                dict(id="p2", name="db", address="10.0.0.1", org_id="o1", category="db", domain_name="north")],
            "app_perms": [
                dict(id="g1", name="grant", org_id="o1", app_id="p1", app_name="db", app_category="db", accounts="[]"),
                dict(id="g1", name="grant", org_id="o1", app_id="p9", app_name="gone", app_category="db", accounts="[]")],
            "acl_commandfilter": [dict(id="f1", filter="no-rm", filter_type=True, comment="", org_id="o1", created_by="me",
                                       users=["u1"], assets=["a1"], accounts=["root"],
                                       rules=[("r1", "command", 1, "rm", 0, True, "", "u1,u9")])],
            "systemuser": [dict(id="s1", name="ops", username="root", password="P", private_key="K", public_key="",
                                token="", type="common", org_id="o1", comment="")],
        }
        return table(spark, SNAPSHOT_DDL[name], *rows[name])

    upgraded = {
        "zones": table(spark, UPGRADED_DDL["new_zones"], dict(id="z1", name="north", org_id="o1"),
                       dict(id="z0", name="north", org_id="o2"), dict(id="z2", name="south", org_id="o1")),
        "assets": table(spark, UPGRADED_DDL["new_assets"],
                        dict(id="a1", name="host", address="10.0.0.9", org_id="o1", domain_id="z2", ports=[22]),
                        dict(id="a2", name="DB-db", address="10.0.0.1", org_id="o1", comment="kept", ports=[])),
        "accounts": table(spark, UPGRADED_DDL["new_accounts"],
                          dict(id="c1", asset_id="a1", name="ops-x", username="root", secret_type="ssh_key", secret="k"),
                          dict(id="c2", asset_id="a1", name=None, username="root", secret_type="password", secret="p"),
                          dict(id="c3", asset_id="a1", name="solo-x", username="ops", secret_type="password")),
        "grants": table(spark, UPGRADED_DDL["new_grants"],
                        dict(id="g1", name="grant", org_id="o1", is_active=True, accounts='["","root"]', asset_ids=[]),
                        dict(id="g2", name="hosts", org_id="o1", accounts='[ "a" ]', asset_ids=["a1", None, "a1"])),
    }
    out = str(tmp_path_factory.mktemp("post") / "run")

    def phase(tables, platforms=((8, "website"),)):
        post_upgrade.run_post_upgrade(
            spark, snapshot, tables, spark.createDataFrame(platforms, "id int, name string"),
            spark.createDataFrame([("u1", "Ann")], "id string, name string"), KEY, AS_OF, out)
        return UpgradedTables.released(spark, out)

    return phase, upgraded


def overview_rows(tables):
    return sorted(map(tuple, post_upgrade.overview(tables).collect()))


def test_a_second_run_adds_nothing(run):
    phase, upgraded = run
    once = phase(upgraded)
    before = overview_rows(once)
    assert overview_rows(phase({**upgraded, **once})) == before


def test_audit_names_each_kind_of_issue(spark):
    hosts = table(spark, SOURCE_DDL["hosts"],
                  dict(id="h1", hostname="same", ip="1", org_id="o", is_active=True, protocols="ssh/22", domain_id="z1"),
                  dict(id="h2", hostname="old", ip="2", org_id="o", is_active=True, domain_id="z1"),
                  dict(id="h3", hostname="lost", ip="3", org_id="o", is_active=True))
    apps = table(spark, SOURCE_DDL["apps"],
                 dict(id="p1", name="db", category="db", org_id="o", attrs='{"host": "4"}'),
                 dict(id="p2", name="k8s", category="cloud", org_id="o"), dict(id="p3", name="web", category="remote_app", org_id="o"))
    zones = table(spark, SOURCE_DDL["net_domains"], dict(id="z1", name="north", org_id="o"))
    users = table(spark, SOURCE_DDL["system_users"], dict(id="s1", username="root"))
    accounts = spark.createDataFrame(
        [("host", "c1", "h1", "s1", ""), ("host", "c2", "h1", "s1", "Ann"), ("host", "c3", "h1", "s1", "Ann"),
         ("host", "c4", "h3", "s1", ""), ("app", "c5", "p1", "s1", ""), ("host", "c6", "h1", "none", "ghost")],
        "kind string, id string, owner_id string, systemuser_id string, username string")
    new_assets = table(spark, UPGRADED_DDL["new_assets"],
                       dict(id="h1", name="same", address="1", org_id="o", is_active=True, domain_id="n1"),
                       dict(id="h2", name="new", address="9", org_id="other", is_active=False, domain_id="gone"),
                       dict(id="x2", name="DB-db", address="4", org_id="o"), dict(id="x1", name="DB-db", address="", org_id="o"))
    new_zones = table(spark, UPGRADED_DDL["new_zones"], dict(id="n1", name="north", org_id="o"))
    new_accounts = table(spark, UPGRADED_DDL["new_accounts"], dict(id="a1", asset_id="h1", username="root"),
                         dict(id="a2", asset_id="h1", username="ann"))
    got = upgrade_audit(hosts, apps, zones, accounts, users, new_assets, new_zones, new_accounts)
    assert sorted(map(tuple, got.collect())) == sorted([
        ("host", "h1", "login", "Ann", ""),
        ("host", "h2", "name", "old", "new"), ("host", "h2", "org", "o", "other"),
        ("host", "h2", "active", "true", "false"), ("host", "h2", "address", "2", "9"), ("host", "h2", "zone", "north", ""),
        ("host", "h3", "missing", "lost", ""),
        ("app", "p1", "address", "4", ""), ("app", "p1", "login", "root", ""), ("app", "p2", "missing", "k8s", "")])


def test_access_changes_compare_pairs(spark):
    """An upgraded app, a lost one and a web app; one grant that allows everyone afterwards."""
    apps = table(spark, SOURCE_DDL["apps"], dict(id="p1", name="db", category="db", org_id="o"),
                 dict(id="p2", name="gone", category="cloud", org_id="o"))
    users = table(spark, SOURCE_DDL["system_users"], dict(id="s1", username="root"), dict(id="s2", username="Ann"),
                  dict(id="s3", username=""))
    grants = table(spark, SOURCE_DDL["app_grants"],
                   dict(id="g1", application_ids=["p1", "p2", "p1", "none"], systemuser_ids=["s1", "s2", "s3", "none"]),
                   dict(id="g2", application_ids=["p1"], systemuser_ids=["s1"]),
                   dict(id="g3", application_ids=["p1"], systemuser_ids=["s1"]))
    new_assets = table(spark, UPGRADED_DDL["new_assets"], dict(id="a1", name="DB-db", org_id="o"))
    new_grants = table(spark, UPGRADED_DDL["new_grants"], dict(id="g1", accounts='["root","ops","",null,"root"]'),
                       dict(id="g2", accounts='["@ALL"]'), dict(id="g3", accounts="not json"), dict(id="g4", accounts='["x"]'))
    links = spark.createDataFrame([("g1", "a1"), ("g2", "a1"), ("g3", "a1"), ("g4", "a1")],
                                  "assetpermission_id string, asset_id string")
    got = access_changes(grants, apps, users, new_assets, new_grants, links)
    assert sorted(map(tuple, got.collect())) == [
        ("g1", "a1", "Ann", "lost"), ("g1", "a1", "ops", "gained"), ("g1", "p2", "Ann", "lost"), ("g1", "p2", "root", "lost"),
        ("g2", "a1", "@ALL", "gained"), ("g3", "a1", "root", "lost")]
