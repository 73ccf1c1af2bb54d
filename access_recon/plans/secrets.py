"""Secret encryption jobs. The key is always an argument, never stored."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from access_recon.functions.crypto import decrypt_column, encrypt_column
from access_recon.sources.tables import SourceTables


def encrypt_passwords(spark: SparkSession, tables_dir: str, key: str) -> DataFrame:
    """System user passwords as envelopes, with their length."""
    su = SourceTables(spark, tables_dir).system_users
    enc = su.select("id", encrypt_column("password", key).alias("password"))
    return enc.select("id", "password", F.length("password").alias("length"))


def decrypt_passwords(encrypted: DataFrame, key: str) -> DataFrame:
    """Plaintext and ok flag of each envelope in ``encrypted.password``."""
    dec = encrypted.select("id", decrypt_column("password", key).alias("d"))
    return dec.select("id", F.col("d.plaintext").alias("plaintext"), F.col("d.ok").alias("ok"))
