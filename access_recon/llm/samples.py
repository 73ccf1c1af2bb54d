"""Bounded samples of labelled documents, from which classifiers learn."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document is kept from learning: a fixed quarter of all ids."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 4 == 2, F.lit(False))


def lowest_draws(ids: DataFrame, per_label: int) -> DataFrame:
    """The rows of ``ids`` that can be among the ``per_label`` lowest draws of their label.

    Counts by range of ``draw``, a hash, tell which ranges are needed, so that
    few rows more than wanted are left to rank, however many a label has.
    """
    ids = ids.withColumn("part", F.shiftright("draw", 52))
    lower = Window.partitionBy("label").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    needed = (ids.groupBy("label", "part").agg(F.count("*").alias("n"))
              .withColumn("before", F.coalesce(F.sum("n").over(lower), F.lit(0))).where(F.col("before") < per_label))
    return ids.join(F.broadcast(needed.select("label", "part")), ["label", "part"], "left_semi").drop("part")


def labelled_texts(docs: DataFrame, labels: DataFrame, per_label: int, longest: int | None = None,
                   seed: int = 11) -> DataFrame:
    """Up to ``per_label`` texts of each label: doc_id, label, text.

    ``docs`` has doc_id and text, ``labels`` doc_id and label; nulls are left
    out, and so are drawn texts of more than ``longest`` characters. Ids are
    drawn from the labels alone, so only texts that were drawn leave their task.
    """
    ids = (labels.where("doc_id IS NOT NULL AND label IS NOT NULL").select("doc_id", "label").distinct()
           .withColumn("draw", F.xxhash64("doc_id", F.lit(seed))))
    place = F.row_number().over(Window.partitionBy("label").orderBy("draw", "doc_id"))
    drawn = (lowest_draws(ids, per_label).withColumn("place", place).where(F.col("place") <= per_label)
             .select("doc_id", "label"))
    texts = docs.select("doc_id", "text").where("text IS NOT NULL")
    if longest:
        texts = texts.where(F.length("text") <= longest)
    return texts.join(F.broadcast(drawn), "doc_id").groupBy("doc_id", "label").agg(F.min("text").alias("text"))


def labelled_sample(docs: DataFrame, labels: DataFrame, per_label: int, longest: int | None = None,
                    seed: int = 11) -> list[tuple[str, object]]:
    """The rows of ``labelled_texts`` as (text, label) in a fixed order."""
    return sorted((r.text, r.label) for r in labelled_texts(docs, labels, per_label, longest, seed).collect())
