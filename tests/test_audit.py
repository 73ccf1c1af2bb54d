"""Audit reports on small hand-built tables with their awkward cases."""

from __future__ import annotations

import datetime as dt

from access_recon.operators import audit

SU_DDL = "id string, password string"
ACC_DDL = "id string, asset_id string, systemuser_id string, password string"
APP_ACC_DDL = "id string, app_id string, systemuser_id string, password string"
SESSION_DDL = ("id string, asset_id string, system_user_id string, is_success boolean, "
               "date_start timestamp_ntz")


def _accounts(spark, rows, ddl):
    df = spark.createDataFrame(rows, ddl)
    for c in ("name", "username", "private_key", "public_key"):
        df = df.withColumn(c, df["id"].substr(0, 0))
    return df


def test_shared_passwords_inherit_and_skip(spark):
    # Made-up secrets for the test.
    users = spark.createDataFrame([("su1", "dflt"), ("su2", None), ("su3", "other")], SU_DDL)
    hosts = _accounts(spark, [
        ("a1", "h1", "su1", None),      # inherits "dflt"
        ("a2", "h2", "su1", "dflt"),    # same text on another host
        ("a3", "h2", "su3", "dflt"),    # a third account, second system user
        ("a4", "h3", "su2", ""),        # no password
        ("a5", "h4", "su2", None),      # NULL with a NULL default: no password
        ("a6", "h5", "nobody", "dflt"),  # unknown system user: left out
        ("a7", "h6", "su3", None),      # "other" on one host only
        ("a8", "h6", "su3", "other"),
    ], ACC_DDL)
    apps = _accounts(spark, [("b1", "p1", "su3", None)], APP_ACC_DDL)
    got = {r.first_account: (r.accounts, r.owners, r.system_users)
           for r in audit.shared_passwords(hosts, apps, users).collect()}
    # "other": two accounts on host h6 and one on app p1, so two owners.
    assert got == {"host:a1": (3, 2, 2), "app:b1": (3, 2, 1)}


def test_shared_passwords_same_owner_only_is_not_reported(spark):
    users = spark.createDataFrame([("su1", "x")], SU_DDL)
    hosts = _accounts(spark, [("a1", "h1", "su1", None), ("a2", "h1", "su1", "x")], ACC_DDL)
    apps = _accounts(spark, [("b1", "h1", "su1", "y")], APP_ACC_DDL)
    assert audit.shared_passwords(hosts, apps, users).count() == 0


def test_login_failures_count_each_session_once(spark):
    t = dt.datetime(2025, 3, 1, 10, 0, 0)
    dashed = "00000000-0000-0000-0000-0000000000aa"
    rows = [
        ("s1", dashed, "u1", False, t),
        ("s1", dashed, "u1", False, t),           # exact repeat
        ("s2", dashed, "u1", True, t + dt.timedelta(hours=1)),
        ("s3", dashed, "u1", False, t - dt.timedelta(days=1)),
        ("s4", "plain", "u1", True, t),           # never fails: not reported
    ]
    got = [r.asDict() for r in audit.login_failures(
        spark.createDataFrame(rows, SESSION_DDL)).collect()]
    assert got == [{"asset_id": "0" * 30 + "aa",
                    "systemuser_id": "u1", "sessions": 3, "failures": 2,
                    "last_failure_start": t}]
