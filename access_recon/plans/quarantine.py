"""Input validation jobs: clean rows and set-aside rows are both written."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from access_recon.operators import quarantine
from access_recon.session import job_dir
from access_recon.sources.tables import SourceTables


def session_quarantine(spark: SparkSession, tables_dir: str,
                       out_dir: str | None = None) -> DataFrame:
    """Write every checked session once, partitioned by outcome: the clean
    sessions are ``<out>/sessions/outcome=clean`` and the quarantined ones
    with their reason ``<out>/sessions/outcome=quarantined`` (each folder a
    Parquet table of its own). The session log, the largest table, is
    written in one pass and never read back whole. Returns the quarantined
    rows."""
    out = job_dir(spark, "session_quarantine", out_dir)
    t = SourceTables(spark, tables_dir)
    reasons = quarantine.session_reasons(t.login_sessions, t.hosts, t.apps)
    outcome = F.when(F.col("reason").isNull(), F.lit("clean")).otherwise(F.lit("quarantined"))
    checked = reasons.withColumn("outcome", outcome)
    schema = checked.schema
    checked.write.mode("overwrite").partitionBy("outcome").parquet(f"{out}/sessions")
    stored = spark.read.schema(schema).parquet(f"{out}/sessions")
    return stored.where(F.col("outcome") == "quarantined").select("id", "reason")


def app_attrs_quarantine(spark: SparkSession, tables_dir: str,
                         out_dir: str | None = None) -> DataFrame:
    """Write apps with undecodable attributes and their reason to
    ``<out>/quarantined``; return them."""
    out = job_dir(spark, "app_attrs_quarantine", out_dir)
    apps = SourceTables(spark, tables_dir).apps
    quarantine.app_attrs_quarantine(apps).write.mode("overwrite").parquet(f"{out}/quarantined")
    return spark.read.parquet(f"{out}/quarantined")
