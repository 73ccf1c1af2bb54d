"""Idempotent loads into keyed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from access_recon.sources.releases import write_counted


def insert_ignore(target: DataFrame, incoming: DataFrame, keys: list[str],
                  order_by: list[str] | None = None) -> DataFrame:
    """The target plus each incoming row whose key is new; existing rows win.

    Among incoming rows sharing a new key, the first in ``order_by`` (all
    columns by default) is kept. Loading the same rows again changes nothing.
    Keys compare exactly. One shuffle on the keys de-duplicates the incoming
    rows and an anti join on the keys drops those already present.
    """
    new = first_rows(incoming.select(*target.columns), keys, order_by).join(target.select(*keys), keys, "left_anti")
    return target.unionByName(new.select(*target.columns))


def first_rows(rows: DataFrame, keys: list[str], order_by: list[str] | None = None) -> DataFrame:
    """Of the rows with the same key the first in ``order_by``, all columns by default."""
    rest = [c for c in rows.columns if c not in keys]
    if not rest:
        return rows.distinct()
    first = F.min_by(F.struct(*rest), F.struct(*(order_by or rows.columns))).alias("_row")
    return rows.groupBy(*keys).agg(first).select(*[F.col(c if c in keys else f"_row.{c}").alias(c) for c in rows.columns])


class KeyedTable:
    """A stored table that loads only ever append to.

    It lies in buckets by key, sorted in each. So a load shuffles just its own
    rows, to where the buckets are, and neither moves nor writes again what is
    there. A load that stopped half-way is run again and adds what is missing.
    Another session opens the same table by its path.
    """

    def __init__(self, spark: SparkSession, name: str, path: str, schema: StructType, keys: list[str],
                 buckets: int = 64):
        self.spark, self.name, self.keys, self.buckets = spark, name, keys, buckets
        by = ", ".join(f"`{k}`" for k in keys)
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema)
        spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({columns}) USING parquet "
                  f"CLUSTERED BY ({by}) SORTED BY ({by}) INTO {buckets} BUCKETS LOCATION '{path}'")

    @property
    def rows(self) -> DataFrame:
        return self.spark.table(self.name)

    def new_rows(self, incoming: DataFrame, order_by: list[str] | None = None) -> DataFrame:
        """The first row of each key that the table lacks."""
        rows = first_rows(incoming.select(*self.rows.columns), self.keys, order_by)
        known = self.rows.select(*self.keys, F.lit(True).alias("_known"))
        # An outer join, since an anti join would move below the repartitioning, and the table with it.
        return (rows.repartition(self.buckets, *self.keys).join(known, self.keys, "left")
                .where("_known IS NULL").select(*rows.columns))

    def load(self, incoming: DataFrame, order_by: list[str] | None = None) -> int:
        """Append the rows whose key is new, the first of each key in
        ``order_by``, and return how many those were."""
        added = write_counted(self.new_rows(incoming, order_by), lambda w: w.insertInto(self.name))
        self.spark.catalog.refreshTable(self.name)
        return added
