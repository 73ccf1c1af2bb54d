"""Reachability of asset ports from probe results, and the actions on
assets found unreachable."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Text appended to the comment of a disabled asset.
DISABLED_TAG = "Disabled: Port unreachable detected."


def asset_ports(assets: DataFrame, protocols: DataFrame) -> DataFrame:
    """Each asset with at least one port: its distinct ports ascending,
    comma-joined. Ports are de-duplicated map-side before the shuffle."""
    ports = (protocols.select("asset_id", "port")
             .groupBy("asset_id")
             .agg(F.array_join(F.sort_array(F.collect_set("port")), ",").alias("ports")))
    return (assets.select("id", "name", "address")
            .join(ports, F.col("id") == ports["asset_id"], "inner")
            .select("id", "name", "address", "ports"))


def explode_endpoints(ports: DataFrame) -> DataFrame:
    """One row per (asset, port) from the comma-joined lists."""
    pieces = ports.select("id", "name", "address",
                          F.explode(F.split(F.col("ports"), ",")).alias("p"))
    return (pieces.select("id", "name", "address", F.trim(F.col("p")).alias("p"))
            .where(F.col("p") != "")
            .select("id", "name", "address", F.expr("try_cast(p AS INT)").alias("port")))


def probe_verdicts(probes: DataFrame) -> DataFrame:
    """Per probed (address, port): whether any probe answered. Partial
    aggregation folds the many repeats of busy endpoints map-side."""
    return probes.groupBy("address", "port").agg(F.bool_or("reachable").alias("answered"))


def unreachable_endpoints(endpoints: DataFrame, probes: DataFrame) -> DataFrame:
    """Endpoints probed at least once and never answered; never-probed
    endpoints are unknown and left out."""
    down = probe_verdicts(probes).where(~F.col("answered")).select("address", "port")
    return endpoints.join(down, ["address", "port"], "left_semi") \
        .select("id", "name", "address", "port")


def disable_unreachable_assets(assets: DataFrame, unreachable: DataFrame) -> DataFrame:
    """Deactivate assets with any unreachable port and tag their comment.

    A NULL or already tagged comment leaves the row as it is, so running
    twice equals running once. Returns the assets with ``changed``.
    """
    flagged = unreachable.select(F.col("id").alias("_flag_id")).distinct() \
        .withColumn("_flagged", F.lit(True))
    joined = assets.join(flagged, assets["id"] == flagged["_flag_id"], "left")
    change = (F.coalesce(F.col("_flagged"), F.lit(False)) & F.col("comment").isNotNull()
              & ~F.col("comment").contains(DISABLED_TAG))
    change = F.coalesce(change, F.lit(False))
    return joined.select(
        *[c for c in assets.columns if c not in ("is_active", "comment")],
        F.when(change, F.lit(False)).otherwise(F.col("is_active")).alias("is_active"),
        F.when(change, F.concat(F.col("comment"), F.lit(" " + DISABLED_TAG)))
        .otherwise(F.col("comment")).alias("comment"),
        F.coalesce(F.col("_flagged"), F.lit(False)).alias("flagged"),
        change.alias("changed"))


def reachability_summary(ports: DataFrame, unreachable: DataFrame,
                         disabled: DataFrame) -> DataFrame:
    """One row: assets scanned, failed ports, flagged assets, assets changed.

    The three inputs are tagged and unioned into one global aggregate, so no
    join is needed to put the counts side by side.
    """
    tagged = (ports.select(F.lit("scan").alias("tag"), F.lit(None).cast("string").alias("id"),
                           F.lit(False).alias("changed"))
              .unionByName(unreachable.select(F.lit("fail").alias("tag"), "id",
                                              F.lit(False).alias("changed")))
              .unionByName(disabled.select(F.lit("asset").alias("tag"),
                                           F.lit(None).cast("string").alias("id"), "changed")))
    return tagged.agg(
        F.count_if(F.col("tag") == "scan").alias("scanned"),
        F.count_if(F.col("tag") == "fail").alias("failed_ports"),
        F.count_distinct(F.when(F.col("tag") == "fail", F.col("id"))).alias("flagged"),
        F.count_if((F.col("tag") == "asset") & F.col("changed")).alias("disabled"))
