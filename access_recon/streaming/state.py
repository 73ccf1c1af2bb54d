"""Structured Streaming jobs that keep usage and probe totals current.

Each job reads its log as a file stream, keeps running totals in Spark's
state store and hands every micro-batch's changed rows to a sink that
writes them under ``<state>/updates/batch=<id>``, overwriting on replay, so
a restart from the checkpoint never double counts. Every ``compact_every``
batches the sink also writes the whole current table under
``<state>/base/batch=<id>``; the current table is the latest row per key
over the newest base and the update batches after it, so reading it does
not grow with the age of the stream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.utils import AnalysisException

from access_recon.functions.ids import undash_id
from access_recon.schemas import SOURCE_DDL

ROCKSDB_PROVIDER = ("org.apache.spark.sql.execution.streaming.state."
                    "RocksDBStateStoreProvider")


def _use_rocksdb_state(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB (off-heap, spills to local disk and
    is checkpointed), unless the session already chose a provider."""
    key = "spark.sql.streaming.stateStore.providerClass"
    current = spark.conf.get(key, None)
    if not current or current.endswith("HDFSBackedStateStoreProvider"):
        spark.conf.set(key, ROCKSDB_PROVIDER)


def stream_table(spark: SparkSession, path: str, table: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """A file stream of one source table's Parquet files with its declared
    schema. ``path`` may be a folder or a glob of files."""
    reader = spark.readStream.schema(SOURCE_DDL[table])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


# Update batches folded into a new base table at most this many batches apart.
COMPACT_EVERY = 20


def _run(totals: DataFrame, state_dir: str, name: str, keys: list[str],
         compact_every: int = COMPACT_EVERY) -> StreamingQuery:
    updates = f"{state_dir}/updates"

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch", F.lit(batch_id).cast("bigint")).write.mode("overwrite") \
            .parquet(f"{updates}/batch={batch_id}")
        if (batch_id + 1) % compact_every == 0:
            # Deterministic in the batches up to batch_id, so a replay after
            # a restart writes the same base again.
            base = current_totals(batch.sparkSession, state_dir, keys, upto=batch_id)
            base.withColumn("batch", F.lit(batch_id).cast("bigint")).write \
                .mode("overwrite").parquet(f"{state_dir}/base/batch={batch_id}")

    return (totals.writeStream.queryName(name).outputMode("update")
            .option("checkpointLocation", f"{state_dir}/checkpoint")
            .foreachBatch(write_batch)
            .trigger(availableNow=True)
            .start())


def _latest_base(spark: SparkSession, state_dir: str,
                 upto: int | None) -> tuple[DataFrame | None, int | None]:
    """The newest base table written before batch ``upto`` and its batch id."""
    try:
        bases = spark.read.parquet(f"{state_dir}/base")
    except AnalysisException:
        return None, None
    if upto is not None:
        bases = bases.where(F.col("batch") < upto)
    newest = bases.agg(F.max("batch").alias("b")).first()["b"]
    if newest is None:
        return None, None
    return bases.where(F.col("batch") == newest), int(newest)


def current_totals(spark: SparkSession, state_dir: str, keys: list[str],
                   upto: int | None = None) -> DataFrame:
    """The latest row per key: the newest base table, then every update
    batch written after it (up to batch ``upto`` when given)."""
    rows = spark.read.parquet(f"{state_dir}/updates")
    if upto is not None:
        rows = rows.where(F.col("batch") <= upto)
    base, newest = _latest_base(spark, state_dir, upto)
    if base is not None:
        rows = base.unionByName(rows.where(F.col("batch") > newest))
    values = [c for c in rows.columns if c not in keys and c != "batch"]
    latest = rows.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col("batch")).alias("v"))
    return latest.select(*keys, *[F.col(f"v.{c}").alias(c) for c in values])


USAGE_KEYS = ["asset_id", "systemuser_id"]


def start_session_usage(spark: SparkSession, sessions_path: str, state_dir: str,
                        max_files_per_trigger: int | None = None,
                        compact_every: int = COMPACT_EVERY) -> StreamingQuery:
    """Start (or resume) the session usage stream over all files available.

    Countable sessions (finished, with an end, at least one whole second)
    are de-duplicated on id with state kept for every id ever seen, so a
    repeat counts once however late it comes; no row is dropped for
    lateness. Totals per (owner, system user) are updated in place.
    """
    _use_rocksdb_state(spark)
    sessions = stream_table(spark, sessions_path, "login_sessions", max_files_per_trigger)
    seconds = F.timestamp_diff("SECOND", F.col("date_start"), F.col("date_end"))
    countable = (sessions.where(F.col("is_finished") & F.col("date_end").isNotNull())
                 .select("id", "asset_id", "system_user_id", "date_start", seconds.alias("seconds"))
                 .where(F.col("seconds") >= 1)
                 .dropDuplicates(["id"]))
    totals = (countable.groupBy(undash_id("asset_id").alias("asset_id"),
                                undash_id("system_user_id").alias("systemuser_id"))
              .agg(F.count(F.lit(1)).alias("connections"),
                   F.sum("seconds").cast("bigint").alias("duration"),
                   F.max("date_start").alias("last_connect_time")))
    return _run(totals, state_dir, "session_usage", USAGE_KEYS, compact_every)


def session_usage_stream(spark: SparkSession, sessions_path: str, state_dir: str,
                         max_files_per_trigger: int | None = None,
                         compact_every: int = COMPACT_EVERY) -> DataFrame:
    """Run the usage stream over everything available, then return the
    current usage table."""
    query = start_session_usage(spark, sessions_path, state_dir, max_files_per_trigger,
                                compact_every)
    query.awaitTermination()
    return current_totals(spark, state_dir, USAGE_KEYS)


PROBE_KEYS = ["address", "port"]


def start_probe_status(spark: SparkSession, probes_path: str, state_dir: str,
                       max_files_per_trigger: int | None = None,
                       compact_every: int = COMPACT_EVERY) -> StreamingQuery:
    """Start (or resume) the probe status stream: per (address, port) the
    attempts, successes and last probe time. Repeated identical rows each
    count, so there is no de-duplication state."""
    _use_rocksdb_state(spark)
    probes = stream_table(spark, probes_path, "port_probes", max_files_per_trigger)
    totals = probes.groupBy("address", "port").agg(
        F.count(F.lit(1)).alias("probes"),
        F.count_if(F.col("reachable")).alias("successes"),
        F.max("probed_at").alias("last_probed_at"))
    return _run(totals, state_dir, "probe_status", PROBE_KEYS, compact_every)


def probe_status_stream(spark: SparkSession, probes_path: str, state_dir: str,
                        max_files_per_trigger: int | None = None,
                        compact_every: int = COMPACT_EVERY) -> DataFrame:
    query = start_probe_status(spark, probes_path, state_dir, max_files_per_trigger,
                               compact_every)
    query.awaitTermination()
    current = current_totals(spark, state_dir, PROBE_KEYS)
    return current.select(*PROBE_KEYS, "probes", "successes", "last_probed_at",
                          (F.col("successes") == 0).alias("down"))
