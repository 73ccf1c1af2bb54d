"""One account per owner and effective username, elected from session history.

The rule is a left fold: take a group's candidates in ascending account id;
the first is best, and each later one replaces it when its connections or its
duration is greater. Only ids and measures take part, never secrets.

Most groups are settled by aggregates. The first row with the most
connections and the first with the longest duration both replace whatever was
best before them, so the later of the two is certain to be the best when the
fold reaches it. If no later row beats it, it wins. Only groups where one does
are folded on from that row, part by part, so a group that holds a third of all
accounts never lands in one task or array.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from access_recon.session import job_dir

GROUP_KEYS = ["kind", "asset_id", "username"]
MEASURES = [*GROUP_KEYS, "id", "connections", "duration"]


def stored_measures(candidates: DataFrame, path: str | None = None) -> DataFrame:
    """The candidates' ids and measures as a stored table, since the election
    reads them several times."""
    spark = candidates.sparkSession
    path = path or f"{job_dir(spark, 'election')}/candidates"
    candidates.select(*MEASURES).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def certain_bests(measures: DataFrame) -> DataFrame:
    """Per group the row (``best``) that is best when the fold reaches it,
    whatever came before: the last of the group's maxima."""
    row = F.struct("id", "connections", "duration")
    return (measures.groupBy(*GROUP_KEYS)
            .agg(F.min_by(row, F.struct(-F.col("connections"), F.col("id"))).alias("most"),
                 F.min_by(row, F.struct(-F.col("duration"), F.col("id"))).alias("longest"))
            .select(*GROUP_KEYS, F.greatest("most", "longest").alias("best")))


def elect_winners(measures: DataFrame) -> DataFrame:
    """Winner (``id``, ``connections``, ``duration``) per group of ``measures``."""
    bests = certain_bests(measures)
    later = measures.join(bests, GROUP_KEYS).where("id >= best.id")
    beaten = (later.where("id > best.id AND (connections > best.connections OR duration > best.duration)")
              .select(*GROUP_KEYS).distinct())
    settled = bests.join(beaten, GROUP_KEYS, "left_anti").select(*GROUP_KEYS, "best.*")
    rest = later.join(beaten, GROUP_KEYS, "left_semi").select(*MEASURES)
    return settled.unionByName(fold_in_tree(rest))


def fold_groups(batches):
    """For ``mapInPandas`` over rows sorted by (group, id): one row per group, the
    fold of its rows here. Only the current group's fold is kept in between."""
    import pandas as pd

    best = None
    for rows in batches:
        done = []
        for row in rows.itertuples(index=False, name=None):
            *group, _, connections, duration, most, longest = row
            if best is None or best[:3] != group:
                done += [best] if best else []
                best = list(row)
                continue
            if most > best[4] or longest > best[5]:
                best[3:6] = row[3:6]
            best[6:] = max(best[6], most), max(best[7], longest)
        yield pd.DataFrame(done, columns=rows.columns)
    if best:
        yield pd.DataFrame([best], columns=rows.columns)


def fold_in_tree(measures: DataFrame) -> DataFrame:
    """The fold's winner of every group, folded in parts and then over the parts.

    A part needs only its own winner and its two maxima to stand for all its
    rows. If neither maximum exceeds the best of before, no row of the part
    does. If one does, the fold gets to the part's winner, whatever was best
    before: the last row that sets a new maximum replaces it in any case, and
    from there on the fold goes as it went inside the part.

    Rows are range-partitioned on (group, id), so a hot group spreads over many
    tasks whatever its ids look like, and leaves one row in each. Only the first
    and the last group of a task can go on in others, so at most two rows a task
    are left for the last fold.
    """
    spark = measures.sparkSession
    path = f"{job_dir(spark, 'election')}/parts"
    rows = measures.select(*MEASURES, F.col("connections").alias("most"), F.col("duration").alias("longest"))

    def fold(ordered: DataFrame) -> DataFrame:
        return ordered.sortWithinPartitions(*GROUP_KEYS, "id").mapInPandas(fold_groups, rows.schema)

    # Stored, since a second run of the same plan may cut the groups elsewhere.
    fold(rows.repartitionByRange(*GROUP_KEYS, "id")).write.parquet(path)
    parts = spark.read.schema(rows.schema).parquet(path)
    cut = parts.groupBy(*GROUP_KEYS).count().where("count > 1")
    whole = parts.join(cut, GROUP_KEYS, "left_anti")
    return whole.unionByName(fold(parts.join(cut, GROUP_KEYS, "left_semi").repartition(1))).select(*MEASURES)
