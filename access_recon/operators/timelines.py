"""How things stood at every moment: outages of ports, sessions at once.

Both need running totals along time. One port or host may have most rows, so
totals are kept per hour first, and each hour is a task's work of its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from access_recon.functions.ids import undash_id


def running_total(rows: DataFrame, keys: list[str], at: str, value: str) -> DataFrame:
    """``rows`` with ``total``, the sum of ``value`` over the same keys up to and
    including this row's time ``at``. There is one row per keys and time."""
    hourly = rows.withColumn("hour", F.date_trunc("hour", at))
    earlier = Window.partitionBy(*keys).orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    before = (hourly.groupBy(*keys, "hour").agg(F.sum(value).alias("in_hour"))
              .select(*keys, "hour", F.coalesce(F.sum("in_hour").over(earlier), F.lit(0)).alias("before")))
    so_far = Window.partitionBy(*keys, "hour").orderBy(at).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (hourly.withColumn("total", F.sum(value).over(so_far)).join(before, [*keys, "hour"])
            .withColumn("total", F.col("total") + F.col("before")).drop("hour", "before"))


def port_outages(probes: DataFrame, hosts: DataFrame) -> DataFrame:
    """Every outage of each probed port: from its first failed moment to the next
    successful one.

    Probes at one instant form a moment, which is up if any of them succeeded.
    The moments down that follow the same number of moments up are one outage,
    and the next moment up ends it.
    """
    port = ["address", "port"]
    moments = (probes.groupBy(*port, "probed_at")
               .agg(F.max(F.col("reachable").cast("int")).alias("up"), F.count("*").alias("probes")))
    counted = running_total(moments, port, "probed_at", "up").withColumn("ups_before", F.col("total") - F.col("up"))
    down = F.col("up") == 0
    outages = (counted.groupBy(*port, "ups_before")
               .agg(F.min(F.when(down, F.col("probed_at"))).alias("started_at"),
                    F.max(F.when(down, F.col("probed_at"))).alias("last_failed_at"),
                    F.max(F.when(~down, F.col("probed_at"))).alias("ended_at"),
                    F.sum(F.when(down, F.col("probes"))).alias("failed_probes"))
               .where("started_at IS NOT NULL").drop("ups_before"))
    owners = hosts.groupBy(F.col("ip").alias("address")).agg(F.count("*").alias("hosts"))
    return outages.join(owners, "address", "left").withColumn("hosts", F.coalesce("hosts", F.lit(0)))


def session_peaks(sessions: DataFrame) -> DataFrame:
    """Per host or app its finished sessions, the most that ran at once, and when
    that was first so. A session no longer runs at the instant it ends."""
    counted = (sessions.where("is_finished AND date_end > date_start").select("id", "asset_id", "date_start", "date_end")
               .distinct().withColumn("asset_id", undash_id("asset_id")))
    changes = counted.select("asset_id", F.explode(F.array(
        F.struct(F.col("date_start").alias("at"), F.lit(1).alias("change"), F.lit(1).alias("started")),
        F.struct(F.col("date_end").alias("at"), F.lit(-1).alias("change"), F.lit(0).alias("started")))).alias("c"))
    moments = changes.groupBy("asset_id", "c.at").agg(F.sum("c.change").alias("change"), F.sum("c.started").alias("started"))
    running = running_total(moments, ["asset_id"], "at", "change")
    return running.groupBy("asset_id").agg(
        F.sum("started").alias("sessions"), F.max("total").alias("peak"),
        F.min_by("at", F.struct(-F.col("total"), F.col("at"))).alias("peak_at"))
