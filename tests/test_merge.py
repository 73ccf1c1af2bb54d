"""The account merge as a whole: rerun, undo, secrets on disk, resuming."""

from __future__ import annotations

import os
import stat

import pytest

from access_recon.plans import merge, upgrade
from access_recon.sources.releases import published
from access_recon.sources.tables import SourceTables
from oracle import rows_multiset
from table_folders import data_dir


def rows(df):
    return rows_multiset(df.select(*sorted(df.columns)).collect())


@pytest.fixture(scope="module")
def first_run(spark, tmp_path_factory):
    out = str(tmp_path_factory.mktemp("upgrade") / "run")
    return out, upgrade.pre_upgrade(spark, data_dir("sf0.001"), out).first()


def test_second_run_on_merged_accounts_changes_no_winner(spark, first_run, tmp_path):
    out, summary = first_run
    before = published(spark, out)
    again = upgrade.pre_upgrade(spark, data_dir("sf0.001"), f"{tmp_path}/again", accounts_dir=before["merge"]).first()
    after = published(spark, f"{tmp_path}/again")
    assert summary.purged > 0 and again.purged == 0
    winners = [rows(spark.read.parquet(f"{run['merge']}/winners")) for run in (before, after)]
    assert winners[0] == winners[1]
    for name in upgrade.SNAPSHOT_NAMES:
        assert rows(upgrade.read_snapshot(spark, before[name], name)) == \
            rows(upgrade.read_snapshot(spark, after[name], name))


def test_journal_undoes_the_merge(spark, first_run):
    merged = published(spark, first_run[0])["merge"]
    before = SourceTables(spark, data_dir("sf0.001"))
    after = SourceTables(spark, data_dir("sf0.001"), merged)
    journal = spark.read.parquet(f"{merged}/journal")
    for kind, name in (("host", "host_accounts"), ("app", "app_accounts")):
        assert rows(after.table(name)) != rows(before.table(name))
        assert rows(merge.restored_accounts(after.table(name), journal, kind)) == rows(before.table(name))


def test_secrets_stay_in_a_private_folder(spark, first_run):
    paths = published(spark, first_run[0])
    for folder in (first_run[0], *paths.values()):
        assert stat.S_IMODE(os.stat(folder).st_mode) == 0o700
    for name in ("candidates", "winners"):
        assert not {"password", "private_key", "public_key"} & set(
            spark.read.parquet(f"{paths['merge']}/{name}").columns)


def test_stopped_first_phase_runs_again(spark, tmp_path):
    upgrade.mark_phase(spark, str(tmp_path), "post")
    assert upgrade.auto_run_upgrade(spark, data_dir("sf0.001"), str(tmp_path)).first().phase == "pre"
    with pytest.raises(ValueError, match="upgraded tables"):  # the second phase is next
        upgrade.auto_run_upgrade(spark, data_dir("sf0.001"), str(tmp_path))


def test_login_on_an_unknown_host_is_elected_but_not_merged(spark):
    """Made-up rows: one account of a host that no longer exists, with a session."""
    t = SourceTables(spark, data_dir("sf0.001"))
    user = t.system_users.where("username <> ''").first()
    host = "0" * 32
    t.host_accounts = spark.createDataFrame(
        [("a1", host, user.id, "", "", None, "", "", None)], t.host_accounts.schema)
    usage = spark.createDataFrame([(host, user.id, 1, 5, None)],
                                  "asset_id string, systemuser_id string, connections long, duration long, "
                                  "last_connect_time timestamp_ntz")
    plan = merge.MergePlan(t, usage)
    winners = plan.elect()
    assert [r.id for r in winners.collect()] == ["a1"]
    account = merge.received_secrets(plan, winners)["host"].first()
    assert account.password is None and account.winner_id is None
