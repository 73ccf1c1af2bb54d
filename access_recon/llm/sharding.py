"""Contiguous shards of near-equal byte size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from access_recon.llm.tables import stored


def assign_shards(rows: DataFrame, order_by: list[str], size: Column,
                  shards: int = 16) -> DataFrame:
    """``rows`` with ``size``, ``shard`` (from 0) and ``slot`` (from 0 in each shard).

    Rows are laid end to end in the order of ``order_by``; the line is cut
    at ``shards`` equal targets and a row belongs to the piece that holds its
    middle, so a shard misses its target by less than one row at either end.

    The rows are sorted and stored once. Totals per stored partition give
    each partition's place on the line; only positions and sizes are read
    for that. A table with one row per partition and shard then tells each
    row its shard.

    Rows with equal or null ordering values are placed next to each other in
    any order (nulls first). No rows give no rows. ``size`` must not be null.
    Columns of ``rows`` named size, shard or slot are replaced.
    """
    keep = [c for c in rows.columns if c.lower() not in ("size", "shard", "slot")]
    packed = rows.select(F.struct(*[F.col(f"`{c}`") for c in keep]).alias("row"),
                         size.cast("long").alias("size"),
                         F.struct(*[F.col(f"`{c}`") for c in order_by]).alias("order"))
    line = stored(packed.repartitionByRange("order").sortWithinPartitions("order").drop("order")
                  .withColumn("position", F.monotonically_increasing_id()), "sharding")
    # monotonically_increasing_id holds the partition above bit 33.
    line = line.withColumn("part", F.shiftright("position", 33))

    sizes = line.select("part", "position", "size")
    parts = (sizes.groupBy("part").agg(F.sum("size").alias("bytes"))
             .withColumn("start", F.sum("bytes").over(Window.orderBy("part")) - F.col("bytes"))
             .withColumn("total", F.sum("bytes").over(Window.partitionBy())))
    inside = F.sum("size").over(Window.partitionBy("part").orderBy("position")) - F.col("size")
    pieces = (sizes.withColumn("inside", inside)
              .join(parts.select("part", "start", "total"), "part")
              .withColumn("shard", F.expr(f"least({shards - 1}, cast(floor("
                                          f"(2 * (start + inside) + size) * {shards}D / (2 * total)) as int))"))
              .groupBy("part", "shard")
              .agg(F.min("position").alias("first"), F.max("position").alias("last"),
                   F.count("*").alias("n"))
              .withColumn("slot0", F.sum("n").over(Window.partitionBy("shard").orderBy("part")) - F.col("n")))
    pieces = stored(pieces.withColumnRenamed("part", "of_part"), "shard-pieces")
    return (line.join(F.broadcast(pieces),  # partitions + shards rows
                      (F.col("part") == F.col("of_part")) & F.col("position").between(F.col("first"), F.col("last")))
            .select("row.*", "size", "shard", (F.col("slot0") + F.col("position") - F.col("first")).alias("slot")))
