"""The two upgrade phases and the entry point that resumes between them.

Pre phase (older schema): merge accounts, then write five JSON-lines
snapshots the post phase needs. The schema upgrade itself runs outside this
library; what follows it is in :mod:`access_recon.plans.post_upgrade`.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from access_recon.operators import accounts as acc
from access_recon.operators import acls, assets, permissions
from access_recon.plans.merge import run_merge
from access_recon.schemas import SNAPSHOT_NAMES
from access_recon.session import job_dir, path_exists
from access_recon.sources.releases import Release, published
from access_recon.sources.snapshots import read_snapshot, write_snapshot
from access_recon.sources.tables import SourceTables


def snapshot_frames(t: SourceTables) -> dict[str, DataFrame]:
    """The five snapshots as lazy frames. In the filter snapshot the name is
    stored under ``filter`` and is_active under ``filter_type``."""
    return {
        "web_assets": assets.extract_web_assets(t.apps),
        "app_assets": assets.extract_app_domains(t.apps, t.net_domains),
        "app_perms": permissions.app_permission_accounts(t.app_grants, t.apps, t.system_users),
        "acl_commandfilter": acls.assemble_command_filters(t.command_filters, t.filter_rules,
                                                           t.apps, t.system_users),
        "systemuser": assets.extract_auto_system_users(t.system_users),
    }


def write_snapshots(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the five snapshots below ``out_dir``, publish them together and
    report the lines written per snapshot."""
    release = Release(spark, job_dir(spark, "snapshots", out_dir))
    counts = write_snapshot_set(SourceTables(spark, tables_dir), release)
    release.publish()
    return spark.createDataFrame(list(counts.items()), "snapshot string, rows bigint")


def write_snapshot_set(t: SourceTables, release: Release) -> dict[str, int]:
    return {name: write_snapshot(frame, release.new_path(name)) for name, frame in snapshot_frames(t).items()}


def published_snapshots(spark: SparkSession, folder: str) -> Callable[[str], DataFrame]:
    """Reads a snapshot of the latest complete run below ``folder`` by its name."""
    paths = published(spark, folder)
    return lambda name: read_snapshot(spark, paths[name], name)


def read_snapshots(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the system user snapshot and read it back with its schema."""
    path = Release(spark, job_dir(spark, "snapshots", out_dir)).new_path("systemuser")
    write_snapshot(snapshot_frames(SourceTables(spark, tables_dir))["systemuser"], path)
    return read_snapshot(spark, path, "systemuser")


# --------------------------------------------------------------------------
# Phase marker
# --------------------------------------------------------------------------

MARKER = "phase_marker"


def read_phase(spark: SparkSession, state_dir: str) -> str | None:
    """The phase recorded under ``state_dir``, or None when none is."""
    if not path_exists(spark, f"{state_dir}/{MARKER}"):
        return None
    row = spark.read.text(f"{state_dir}/{MARKER}").first()
    return row["value"] if row else None


def mark_phase(spark: SparkSession, state_dir: str, phase: str) -> None:
    spark.createDataFrame([(phase,)], "value string").coalesce(1).write.mode("overwrite") \
        .text(f"{state_dir}/{MARKER}")


# --------------------------------------------------------------------------
# Pre phase
# --------------------------------------------------------------------------

PRE_SUMMARY_DDL = ("purged bigint, host_winners bigint, app_winners bigint, "
                   "host_updated bigint, app_updated bigint, web_assets bigint, "
                   "app_assets bigint, app_perms bigint, acl_commandfilter bigint, "
                   "systemuser bigint")


def pre_upgrade(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                accounts_dir: str | None = None) -> DataFrame:
    """Run the pre phase below ``out_dir``, a folder only its owner can read:
    mark the run as past pre before any work, merge accounts, write the
    snapshots, publish the merge and the snapshots together, and return one row
    of counts.

    ``accounts_dir`` names a folder of already merged accounts, such as the
    published ``merge`` of an earlier run; running on them purges nothing more
    and elects the same winners."""
    release = Release(spark, job_dir(spark, "upgrade", out_dir))
    mark_phase(spark, release.folder, "post")
    t = SourceTables(spark, tables_dir, accounts_dir)
    report = {r["kind"]: r for r in run_merge(spark, t, release.new_path("merge")).report.collect()}
    snaps = write_snapshot_set(t, release)
    release.publish()
    row = (report["host"]["purged"], report["host"]["winners"], report["app"]["winners"],
           report["host"]["changed"], report["app"]["changed"],
           *[snaps[n] for n in SNAPSHOT_NAMES])
    return spark.createDataFrame([row], PRE_SUMMARY_DDL)


# --------------------------------------------------------------------------
# Both phases
# --------------------------------------------------------------------------

def auto_run_upgrade(spark: SparkSession, tables_dir: str, state_dir: str,
                     post_upgrade: Callable[[Callable[[str], DataFrame], str], Release] | None = None) -> DataFrame:
    """Run whichever phase the marker in ``state_dir`` calls for: pre when
    there is none or when no pre run got as far as publishing its snapshots,
    then post. ``post_upgrade`` runs the post phase on the snapshots it is
    given, in the folder it is given. Returns one row with the phase run and
    the counts it produced as JSON text."""
    phase = read_phase(spark, state_dir) or "pre"
    if phase == "post" and not published(spark, state_dir):
        phase = "pre"
    if phase == "done":
        return spark.createDataFrame([("done", "[]")], "phase string, counts string")
    if phase == "pre":
        result = pre_upgrade(spark, tables_dir, state_dir)
    else:
        if post_upgrade is None:
            raise ValueError("the post phase needs the upgraded tables")
        release = post_upgrade(published_snapshots(spark, state_dir), f"{state_dir}/post")
        mark_phase(spark, state_dir, "done")
        result = spark.createDataFrame(list(release.rows.items()), "table_name string, rows bigint")
    counts = result.agg(F.to_json(F.collect_list(F.struct("*"))).alias("counts"))
    return counts.select(F.lit(phase).alias("phase"), "counts")


def account_templates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Templates from the automatic system users of the source tables."""
    users = assets.extract_auto_system_users(SourceTables(spark, tables_dir).system_users)
    return acc.account_templates(users)


def fill_template_defaults(spark: SparkSession, tables_dir: str,
                           as_of: dt.datetime | None = None) -> DataFrame:
    """Default settings of the templates from the source tables."""
    as_of = as_of or dt.datetime.now().replace(microsecond=0)
    return acc.fill_defaults(account_templates(spark, tables_dir), as_of)
