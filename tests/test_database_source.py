"""Reading a database in ranges, with Spark's own SQL in the database's place."""

from __future__ import annotations

from functools import reduce

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from access_recon.schemas import SOURCE_TABLES
from access_recon.sources.jdbc import LINK_TABLES, STORED_AS, Database, even_bounds, range_predicates
from access_recon.sources.tables import read_table
from oracle import rows_multiset
from table_folders import data_dir


class ViewDatabase(Database):
    """A database whose tables are views of the session."""

    def __init__(self, spark, tables_dir):
        super().__init__(spark, "unused")
        self.parts = {}
        for name in SOURCE_TABLES:
            rows = read_table(spark, tables_dir, name)
            for column, link, owner, member in LINK_TABLES.get(name, []):
                (rows.select(F.col("id").alias(owner), F.explode(column).alias(member)).where(F.col(member).isNotNull())
                 .distinct().createOrReplaceTempView(link))
                rows = rows.drop(column)
            renamed = rows.toDF(*[c.upper() for c in rows.columns]) if name == "hosts" else rows
            renamed.createOrReplaceTempView(STORED_AS.get(name, name))

    def rows(self, table, predicates=None):
        rows = self.spark.sql(f"SELECT * FROM {table}")
        if predicates is None:
            return rows
        self.parts[table] = [rows.where(p) for p in predicates]
        return reduce(DataFrame.union, self.parts[table])


@pytest.fixture(scope="module")
def database(spark):
    return ViewDatabase(spark, data_dir("odd"))


@pytest.mark.parametrize("name", SOURCE_TABLES)
def test_tables_equal_the_extract(spark, database, name):
    extract = read_table(spark, data_dir("odd"), name)
    lists = [column for column, *_ in LINK_TABLES.get(name, [])]
    extract = extract.withColumns({c: F.array_sort(F.array_distinct(F.array_compact(c))) for c in lists})
    back = database.read_table(name, STORED_AS.get(name, name), ranges=5)
    assert back.schema.simpleString() == extract.schema.simpleString()
    assert rows_multiset(back.collect()) == rows_multiset(extract.collect())


def test_ranges_are_of_near_equal_size(database):
    """Also where all keys begin alike, and where one address has most rows."""
    database.read_table("port_probes", "port_probes", ranges=8)
    sizes = [part.count() for part in database.parts["port_probes"]]
    assert len(sizes) == 9 and sizes[-1] == 0
    assert max(sizes) < 2 * sum(sizes) / 8


def test_every_row_meets_one_predicate(spark):
    values = [None, "", "a", "b", "B", "é", "zz"]
    rows = spark.createDataFrame([(a, b) for a in values for b in (None, 1, 2, 3)], "a string, b int")
    bounds = even_bounds([("a", 2), ("a'", 1), ("b", 1), ("b", 1), ("é\\", 3), ("é", 3)], 6)
    assert bounds == [("a", 2), ("b", 1), ("é", 3)]
    met = [F.when(F.expr(p), 1).otherwise(0) for p in range_predicates(["a", "b"], bounds)]
    assert {r[0] for r in rows.select(reduce(lambda x, y: x + y, met)).collect()} == {1}
    assert range_predicates(["a"], even_bounds([], 4)) == ["a IS NOT NULL", "NOT (a IS NOT NULL)"]


def test_a_missing_column_is_named(spark, database):
    with pytest.raises(ValueError, match="assets_domain lacks the columns ip, hostname"):
        database.read_table("hosts", "assets_domain")
