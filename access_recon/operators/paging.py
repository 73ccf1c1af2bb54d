"""Pages of a sorted table and the pager's totals."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DEFAULT_LIMIT = 20


def normalize(page: int, limit: int) -> tuple[int, int]:
    """Page below 1 means 1; limit 0 means the default of 20."""
    return max(int(page), 1), (DEFAULT_LIMIT if int(limit) == 0 else int(limit))


def sort_columns(order_by: list[tuple[str, bool]] | None) -> list[Column]:
    """``order_by`` holds (column, descending) pairs; the default is id
    descending. A final tie-break on id ascending keeps pages disjoint."""
    keys = order_by or [("id", True)]
    cols = [F.col(c).desc() if desc else F.col(c).asc() for c, desc in keys]
    return cols if "id" in [c for c, _ in keys] else [*cols, F.col("id").asc()]


def page(df: DataFrame, order_by: list[tuple[str, bool]] | None = None, page: int = 1,
         limit: int = DEFAULT_LIMIT) -> DataFrame:
    """Rows (page-1)*limit+1 .. page*limit in the order of :func:`sort_columns`.

    Offset plus limit plans as a top-k: each partition keeps its best
    page*limit rows and no full sort of the table happens. For pages far back
    or many of them, :class:`SortedTable` reads less.
    """
    page, limit = normalize(page, limit)
    return df.orderBy(*sort_columns(order_by)).offset((page - 1) * limit).limit(limit)


class SortedTable:
    """A table stored in ranges of its sort order, to turn to any page of it.

    The rows of each range are counted once. A page's place follows from these
    counts, so only the ranges that hold it are read, however far back it is.
    """

    def __init__(self, df: DataFrame, path: str, order_by: list[tuple[str, bool]] | None = None):
        self.columns, self.order = df.columns, sort_columns(order_by)
        (df.repartitionByRange(*self.order).withColumn("_range", F.spark_partition_id())
         .write.partitionBy("_range").parquet(path))
        self.rows = df.sparkSession.read.parquet(path)
        self.counts = sorted(map(tuple, self.rows.groupBy("_range").count().collect()))

    def page(self, page: int = 1, limit: int = DEFAULT_LIMIT) -> DataFrame:
        """The rows that :func:`page` returns."""
        page, limit = normalize(page, limit)
        start, before, skipped, ranges = (page - 1) * limit, 0, 0, []
        for number, count in self.counts:
            if before + count <= start:
                skipped = before + count
            elif before < start + limit:
                ranges.append(number)
            before += count
        return (self.rows.where(F.col("_range").isin(ranges)).select(*self.columns).orderBy(*self.order)
                .offset(start - skipped).limit(limit))


def page_info(df: DataFrame, page: int = 1, limit: int = DEFAULT_LIMIT) -> DataFrame:
    """One row of pager totals; past the last page, next is still page+1."""
    page, limit = normalize(page, limit)
    total = df.agg(F.count(F.lit(1)).alias("total"))
    pages = F.ceil(F.col("total") / F.lit(limit)).cast("bigint")
    return total.select(
        "total", pages.alias("pages"),
        F.lit((page - 1) * limit).cast("bigint").alias("offset"),
        F.lit(limit).cast("int").alias("limit"), F.lit(page).cast("int").alias("page"),
        F.lit(max(page - 1, 1)).cast("int").alias("previous"),
        F.when(F.lit(page) == pages, F.lit(page)).otherwise(F.lit(page + 1)).cast("int")
        .alias("next"),
        (F.col("total") == 0).alias("is_empty"))
