"""Streaming jobs over a folder of source tables: each table's Parquet
files are read as a file stream, with state kept under the job folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from access_recon.session import job_dir
from access_recon.streaming.election import credential_election_stream as _election
from access_recon.streaming.state import probe_status_stream as _probes
from access_recon.streaming.state import session_usage_stream as _usage


def table_files(tables_dir: str, table: str) -> str:
    """Glob of a table's Parquet files (a single file or a folder of parts)."""
    return f"{tables_dir.rstrip('/')}/{table}.parquet*"


def session_usage_stream(spark: SparkSession, tables_dir: str,
                         state_dir: str | None = None) -> DataFrame:
    state = job_dir(spark, "session_usage_stream", state_dir)
    return _usage(spark, table_files(tables_dir, "login_sessions"), state)


def probe_status_stream(spark: SparkSession, tables_dir: str,
                        state_dir: str | None = None) -> DataFrame:
    state = job_dir(spark, "probe_status_stream", state_dir)
    return _probes(spark, table_files(tables_dir, "port_probes"), state)


def credential_election_stream(spark: SparkSession, tables_dir: str,
                               state_dir: str | None = None) -> DataFrame:
    state = job_dir(spark, "credential_election_stream", state_dir)
    return _election(spark, tables_dir, table_files(tables_dir, "login_sessions"), state)
