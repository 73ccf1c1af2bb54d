"""Training corpus from raw documents: clean, de-duplicate, decontaminate, mix and shard.

``run`` applies STAGES in order. Each stage gets the documents that the one
before kept, read back from Parquet in the cluster's shared folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from access_recon.llm import jobs
from access_recon.llm.decontamination import remove_contaminated
from access_recon.llm.jaccard_join import near_duplicates
from access_recon.llm.mixing import mix_sources
from access_recon.llm.sharding import assign_shards
from access_recon.llm.tables import stored
from access_recon.llm.toxicity import score_toxicity


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the toxicity model, fitted to the labels, doesn't reject."""
    labels = jobs.toxicity_labels(jobs.read(spark, tables_dir, "labels"))
    rows = docs.select("doc_id", "text", F.struct(*[c for c in docs.columns if c != "text"]).alias("row"))
    clean = score_toxicity(rows, labels).where(F.col("score") < jobs.TOXIC_FROM)
    return clean.select(*[c if c == "text" else f"row.`{c}`" for c in docs.columns])


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One row of each group of near-duplicates.

    Rows count by id and text together, so an id may be repeated or null. Of
    wholly repeated rows one stays, too. Rows without words are in no group and
    all stay.
    """
    rows = docs.select(F.xxhash64("doc_id", "text").alias("key"), F.struct(*docs.columns).alias("row"))
    keys = stored(near_duplicates(docs.select(F.xxhash64("doc_id", "text").alias("doc_id"), "text"))
                  .where("n_shingles > 0").groupBy(F.col("doc_id").alias("key"))
                  .agg(F.min("component_id").alias("stays"), F.count("*").alias("n_rows"))
                  .where("key <> stays OR n_rows > 1"), "repeated-documents")
    once = (rows.join(keys.where("key = stays"), "key", "left_semi")
            .groupBy("key").agg(F.first("row").alias("row")))
    return rows.join(keys, "key", "left_anti").select("row.*").union(once.select("row.*"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without any passage of the benchmark."""
    return remove_contaminated(docs, jobs.read(spark, tables_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Each document as often as the mix takes it, to the nearest whole copy."""
    rows = docs.select("doc_id", "text", "source", F.struct(*docs.columns).alias("row"))
    taken = mix_sources(rows, jobs.cycled_weights(docs))
    copies = F.when(F.col("size") > 0, F.round(F.col("taken") / F.col("size"))).otherwise(1).cast("int")
    return taken.select("row", F.explode(F.sequence(F.lit(0), copies)).alias("copy")).where("copy > 0").select("row.*")


def shard(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The corpus in sixteen contiguous shards of near-equal bytes."""
    return assign_shards(docs, ["doc_id"], jobs.byte_size())


STAGES = [("toxicity", drop_toxic), ("near duplicates", drop_near_duplicates),
          ("decontamination", drop_contaminated), ("mixing", mix), ("sharding", shard)]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The sharded corpus made from the table documents."""
    docs = jobs.read(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
