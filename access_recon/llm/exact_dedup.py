"""Exact de-duplication against a persistent index of text digests."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from access_recon.llm.tables import lower_ascii, stored

INDEX_SCHEMA = "digest BINARY, keep_id BIGINT, group_size BIGINT, batch STRING"


class DigestIndex:
    """One row per known text, in a table bucketed and sorted by digest.

    New batches are merged against the sorted buckets, so the index itself is
    never shuffled, however large it has grown. ``table`` names the table and
    ``path`` its folder; a folder filled by an earlier session is picked up.
    """

    def __init__(self, spark: SparkSession, table: str, path: str, buckets: int = 64):
        self.spark, self.table, self.buckets = spark, table, buckets
        spark.sql(f"CREATE TABLE IF NOT EXISTS {table} ({INDEX_SCHEMA}) USING parquet "
                  f"CLUSTERED BY (digest) SORTED BY (digest) INTO {buckets} BUCKETS "
                  f"LOCATION '{path}'")

    def close(self) -> None:
        """Take the table out of the catalog. Its folder stays and can be opened again."""
        self.spark.sql(f"DROP TABLE {self.table}")

    def deduplicate(self, docs: DataFrame, batch: str | None = None) -> DataFrame:
        """Add the texts of ``docs`` to the index; tell which documents stay.

        Texts are equal when they are identical after lower-casing A-Z; null
        counts as empty. Of equal texts in one batch the largest ``doc_id``
        stays (null ids last; of repeated rows with that id, one). A text that
        an earlier batch brought stays with that batch. Returns one row per
        document: doc_id, keep_id, group_size (copies in the batch that brought
        the text), kept, digest. Other columns of ``docs`` are not read.

        ``batch`` names these documents. A job that stopped can run again under
        the same name and gets the answer that the first run would have given.
        """
        batch = batch or uuid.uuid4().hex
        text = lower_ascii(F.coalesce("text", F.lit("")))
        digests = stored(docs.select("doc_id", F.unhex(F.sha2(text, 256)).alias("digest"))
                         .withColumn("row", F.monotonically_increasing_id()), "digests")
        # One row per text, stored so that the joins below don't move ahead of the grouping.
        groups = stored(digests.groupBy("digest")
                        .agg(F.max(F.struct("doc_id", "row")).alias("keep"), F.count("*").alias("group_size")), "texts")
        fresh = self.unknown(groups).select("digest", "keep.doc_id", "group_size", F.lit(batch))
        fresh.write.insertInto(self.table)
        answers = stored(groups.select("digest", F.col("keep.row").alias("keep_row"))
                         .join(self.known(), "digest"), "known-texts")
        return (digests.join(answers, "digest")
                .select("doc_id", "keep_id", "group_size",
                        ((F.col("batch") == batch) & (F.col("keep_row") == F.col("row"))).alias("kept"),
                        "digest"))

    def known(self) -> DataFrame:
        return self.spark.table(self.table).hint("merge")

    def unknown(self, texts: DataFrame) -> DataFrame:
        """Those of ``texts`` that aren't in the index, by a merge with its sorted buckets."""
        return texts.join(self.known(), "digest", "left_anti")
