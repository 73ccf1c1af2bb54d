"""Mixing sources to target weights by highest quotients."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from access_recon.llm.tables import stored, word_count

SOURCE_BUCKETS_SHIFT = 52  # the top 12 bits of a document's draw: 4096 buckets for each source


def draw(seed: int) -> Column:
    """A document's place in the seeded order of its source."""
    return F.xxhash64(F.lit(seed), "doc_id", "text")


def source_targets(sources: DataFrame, share: float, most: float) -> DataFrame:
    """Add ``target``: ``share`` of all words, dealt by ``weight``.

    ``sources`` has source, weight (above 0) and source_size. No target passes
    ``most`` times its source's size; the excess goes to the others by weight.
    In the order of size over weight, the sources up to some place are capped,
    and the rest get one common number of words for each unit of weight.
    """
    order = Window.orderBy(F.col("cap") / F.col("weight"), "source")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    return (sources.withColumn("cap", most * F.col("source_size"))
            .withColumn("budget", share * F.sum("source_size").over(everything))
            .withColumn("per_unit", (F.col("budget") - F.coalesce(F.sum("cap").over(before), F.lit(0.0)))
                        / (F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0))))
            # The common rate is that of the first source it does not cap.
            .withColumn("rate", F.min(F.when(F.col("per_unit") * F.col("weight") <= F.col("cap"), F.struct(
                F.col("cap") / F.col("weight"), "source", "per_unit"))).over(everything)["per_unit"])
            .withColumn("target", F.least("cap", F.coalesce(F.col("rate") * F.col("weight"), F.col("cap"))))
            .select("source", "weight", "source_size", "target"))


def block_quotas(targets: DataFrame, block_words: int, shards: int) -> DataFrame:
    """Blocks that each source gives to each shard: source, shard, blocks.

    Blocks are awarded one by one to the source with the highest
    target / (2 * blocks so far + 1); shards take equal runs of the awards.
    An award never depends on later ones, so the state after any number of
    them can be found directly: each source holds about its share, and only
    the last few awards around that are ranked by their quotients.
    """
    everything = Window.partitionBy()
    house = Window.partitionBy("shard")
    seats = (targets.where("target > 0")
             .withColumn("all_words", F.sum("target").over(everything))
             .withColumn("n_sources", F.count("*").over(everything))
             .withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1))))
             .withColumn("house", F.floor(F.round(F.col("all_words") / block_words) * (F.col("shard") + 1) / shards))
             .withColumn("even", F.col("target") / F.col("all_words") * F.col("house"))
             .withColumn("spread", F.col("n_sources") / F.greatest(2 * F.col("house"), F.lit(1)))
             .withColumn("least", F.greatest(F.lit(0), F.floor(F.col("even") * (1 - F.col("spread")) - 0.5)))
             .withColumn("most", F.ceil(F.col("even") * (1 + F.col("spread")) + 0.5))
             .withColumn("open", F.col("house") - F.sum("least").over(house))
             .withColumn("held", F.explode(F.sequence("least", "most")))
             .withColumn("rank", F.row_number().over(
                 house.orderBy((F.col("target") / (2 * F.col("held") + 1)).desc(), "source", "held"))))
    state = (seats.groupBy("source", "shard")
             .agg((F.first("least") + F.count(F.when(F.col("rank") <= F.col("open"), 1))).alias("state")))
    earlier = F.lag("state", 1, 0).over(Window.partitionBy("source").orderBy("shard"))
    return state.select("source", "shard", (F.col("state") - earlier).cast("long").alias("blocks"))


def mix_sources(docs: DataFrame, weights: DataFrame, share: float = 1.5, most: float = 2.0,
                block_words: int = 32, shards: int = 16, seed: int = 7) -> DataFrame:
    """``docs`` with size, source_size, target and ``taken``, the words the mix takes.

    ``weights`` has one row (source, weight) for each source; null is a source
    like any other. A source's documents stand in a seeded order and its blocks
    are cut from there, starting over at the end, so every document is taken as
    often as any other of its source, give or take one. A rerun takes the same
    words. Null and empty texts have size 0 and give nothing; a source without
    words has target 0. Columns of ``docs`` with the names above are replaced.

    Documents are measured in one narrow stored table. What the mix takes
    from a source is told by how often it is taken whole and where the last
    turn ends, so the texts themselves are never shuffled.
    """
    measured = stored(docs.select("source", word_count(F.col("text")).alias("size"), draw(seed).alias("draw")),
                      "mix-sizes")
    bucket = F.shiftright("draw", SOURCE_BUCKETS_SHIFT)
    buckets = stored(measured.groupBy("source", bucket.alias("bucket")).agg(F.sum("size").alias("size")),
                     "mix-buckets")
    sizes = buckets.groupBy("source").agg(F.sum("size").alias("source_size")).alias("s")
    sources = (sizes.join(weights.alias("w"), F.expr("s.source <=> w.source"))
               .select("s.source", "w.weight", "source_size"))
    targets = stored(source_targets(sources, share, most), "mix-targets")
    quotas = block_quotas(targets, block_words, shards).groupBy("source").agg(F.sum("blocks").alias("blocks"))
    takes = (targets.alias("t").join(quotas.alias("q"), F.expr("t.source <=> q.source"), "left")
             .select("t.source", "source_size", "target",
                     F.least(F.coalesce(F.col("blocks") * block_words, F.lit(0)),
                             F.floor(F.col("source_size") * most)).alias("words"))
             .withColumn("turns", F.expr("if(source_size > 0, words div source_size, 0)"))
             .withColumn("rest", F.col("words") - F.col("turns") * F.col("source_size")))

    # The document at which the last turn ends: first its bucket, then its draw.
    def ending(sized: DataFrame, *by: str) -> DataFrame:
        return (sized.withColumn("upto", F.sum("size").over(Window.partitionBy("source").orderBy(*by)))
                .where("upto > rest and upto - size <= rest"))

    last_bucket = ending(buckets.alias("b").join(takes.alias("t"), F.expr("b.source <=> t.source"))
                         .select("b.*", "rest"), "bucket")
    left = last_bucket.select("source", "bucket", (F.col("rest") - F.col("upto") + F.col("size")).alias("rest"))
    last_draw = ending(measured.alias("m").join(left.alias("l"), F.expr("m.source <=> l.source")
                                                & (F.shiftright("m.draw", SOURCE_BUCKETS_SHIFT) == F.col("l.bucket")))
                       .groupBy("m.source", "draw", "rest").agg(F.sum("size").alias("size")), "draw")
    plan = stored(takes.alias("t").join(last_draw.alias("d"), F.expr("t.source <=> d.source"), "left")
                  .select("t.source", "source_size", "target", "turns", F.col("d.draw").alias("end"),
                          (F.col("d.rest") - F.col("upto") + F.col("size")).alias("end_words"),
                          F.col("d.size").alias("end_size")), "mix-plan")

    named = ("size", "source_size", "target", "taken")
    keep = [c for c in docs.columns if c.lower() not in named]
    sized = docs.select(F.struct(*[F.col(f"`{c}`") for c in keep]).alias("row"),
                        word_count(F.col("text")).alias("size"), draw(seed).alias("draw"))
    last_turn = (F.when(F.col("draw") < F.col("end"), F.col("size"))
                 .when(F.col("draw") == F.col("end"),  # repeated rows share what is left
                       F.floor(F.col("size") / F.col("end_size") * F.col("end_words")))
                 .otherwise(0))
    return (sized.join(plan, F.expr("row.source <=> source"))
            .select("row.*", "size", "source_size", "target",
                    (F.col("size") * F.col("turns") + last_turn).cast("long").alias("taken")))
