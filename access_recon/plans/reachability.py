"""The reachability job: find asset ports that never answered a probe, then
disable those assets or export them, and report totals."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from access_recon.operators import reachability as reach
from access_recon.session import job_dir
from access_recon.sources.exports import export_unreachable_csv


@dataclass
class ReachabilityRun:
    out_dir: str
    unreachable: DataFrame     # id, name, address, port
    summary: DataFrame         # scanned, failed_ports, flagged, disabled
    csv_rows: int | None       # rows exported, when the strategy exports


def inactive_assets(spark: SparkSession, assets: DataFrame, protocols: DataFrame,
                    probes: DataFrame, strategy: str = "export",
                    out_dir: str | None = None) -> ReachabilityRun:
    """Unreachable endpoints of ``assets`` (id, name, address, is_active,
    comment) with ports from ``protocols`` (asset_id, port).

    With strategy 'disabled' the updated asset table is written to
    ``<out>/assets``; any other strategy writes the endpoints as CSV to
    ``<out>/unreachable_csv``. The endpoints and the summary are stored too,
    so later reads do not re-run the probe aggregation.
    """
    out = job_dir(spark, "inactive_assets", out_dir)
    ports = reach.asset_ports(assets, protocols)
    endpoints = reach.explode_endpoints(ports)
    reach.unreachable_endpoints(endpoints, probes).write.mode("overwrite") \
        .parquet(f"{out}/unreachable")
    unreachable = spark.read.parquet(f"{out}/unreachable")
    updated = reach.disable_unreachable_assets(assets, unreachable)
    csv_rows = None
    if strategy == "disabled":
        updated.drop("flagged", "changed").write.mode("overwrite").parquet(f"{out}/assets")
    else:
        csv_rows = export_unreachable_csv(unreachable, f"{out}/unreachable_csv")
    reach.reachability_summary(ports, unreachable, updated).write.mode("overwrite") \
        .parquet(f"{out}/summary")
    return ReachabilityRun(out, unreachable, spark.read.parquet(f"{out}/summary"), csv_rows)
