"""Reading source tables straight from the bastion's database over JDBC.

A table is read in ranges of its key, each by a task of its own. The ranges
end at keys drawn from the table, so they hold about equally many rows however
the keys are spread. Lists, which the database keeps as link tables, are put
together again.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from access_recon.schemas import source_schema

# Names of the source tables in the bastion's database. Probe results have none.
STORED_AS = {
    "hosts": "assets_asset",
    "system_users": "assets_systemuser",
    "host_accounts": "assets_authbook",
    "apps": "applications_application",
    "app_accounts": "applications_account",
    "login_sessions": "terminal_session",
    "net_domains": "assets_domain",
    "portal_users": "users_user",
    "command_filters": "assets_commandfilter",
    "filter_rules": "assets_commandfilterrule",
    "app_grants": "perms_applicationpermission",
}

# Per table with lists: the list column, its link table, and there the columns
# of the owner's and the member's id.
LINK_TABLES = {
    "command_filters": [
        ("user_ids", "assets_commandfilter_users", "commandfilter_id", "user_id"),
        ("user_group_ids", "assets_commandfilter_user_groups", "commandfilter_id", "usergroup_id"),
        ("asset_ids", "assets_commandfilter_assets", "commandfilter_id", "asset_id"),
        ("node_ids", "assets_commandfilter_nodes", "commandfilter_id", "node_id"),
        ("application_ids", "assets_commandfilter_applications", "commandfilter_id", "application_id"),
        ("systemuser_ids", "assets_commandfilter_system_users", "commandfilter_id", "systemuser_id"),
    ],
    "filter_rules": [
        ("reviewer_ids", "assets_commandfilterrule_reviewers", "commandfilterrule_id", "user_id"),
    ],
    "app_grants": [
        ("application_ids", "perms_applicationpermission_applications", "applicationpermission_id", "application_id"),
        ("systemuser_ids", "perms_applicationpermission_system_users", "applicationpermission_id", "systemuser_id"),
    ],
}

# One address can have most probes, so the time of the probe splits them further.
RANGE_KEYS = {"port_probes": ["address", "probed_at"]}
DRAWN_PER_RANGE = 100


def literal(value: str | int | dt.datetime) -> str:
    if isinstance(value, dt.datetime):
        return f"TIMESTAMP '{value}'"
    return str(value) if isinstance(value, int) else f"'{value}'"


def reaches(columns: list[str], bound: tuple) -> str:
    """A condition: the columns, taken in their order, are at or behind ``bound``."""
    column, value = columns[0], literal(bound[0])
    if len(columns) == 1:
        return f"{column} >= {value}"
    return f"({column} > {value} OR ({column} = {value} AND {reaches(columns[1:], bound[1:])}))"


def range_predicates(columns: list[str], bounds: list[tuple]) -> list[str]:
    """Conditions of which every row meets exactly one: a range before, between
    and behind the rising ``bounds``, and the rows with a NULL in the columns."""
    known = " AND ".join(f"{c} IS NOT NULL" for c in columns)
    starts = [reaches(columns, b) for b in bounds]
    froms, untils = ["", *[f" AND {s}" for s in starts]], [*[f" AND NOT ({s})" for s in starts], ""]
    return [known + a + b for a, b in zip(froms, untils)] + [f"NOT ({known})"]


def even_bounds(drawn: list[tuple], ranges: int) -> list[tuple]:
    """Of the drawn keys, in the database's order, those that cut them into equal parts."""
    usable = [k for k in drawn if not any(isinstance(v, str) and ("'" in v or "\\" in v) for v in k)]
    return list(dict.fromkeys(usable[len(usable) * i // ranges] for i in range(1, ranges) if usable))


class Database:
    """The bastion's database. ``random`` is its function for a number from 0 to 1."""

    def __init__(self, spark: SparkSession, url: str, properties: dict[str, str] | None = None,
                 fetch_size: int = 10_000, random: str = "RAND()"):
        self.spark, self.url, self.random = spark, url, random
        self.properties = {"fetchsize": str(fetch_size), **(properties or {})}

    def rows(self, table: str, predicates: list[str] | None = None) -> DataFrame:
        """The rows of a table or subquery, one partition per predicate."""
        return self.spark.read.jdbc(self.url, table, predicates=predicates, properties=self.properties)

    def in_ranges(self, table: str, keys: list[str], ranges: int) -> DataFrame:
        """All rows of a table in about ``ranges`` parts of near-equal size.

        The bounds come from about DRAWN_PER_RANGE keys a range. The database
        orders them, since its order of texts need not be Spark's; the limit is
        never reached and only keeps databases from dropping the order.
        """
        count = self.rows(f"(SELECT COUNT(*) AS n FROM {table}) counted").first()[0]
        wanted, columns = ranges * DRAWN_PER_RANGE, ", ".join(keys)
        known = " AND ".join(f"{k} IS NOT NULL" for k in keys)
        drawn = self.rows(f"(SELECT {columns} FROM {table} WHERE {known} AND {self.random} < {wanted / max(count, 1):.12f} "
                          f"ORDER BY {columns} LIMIT {10 * wanted}) drawn")
        bounds = even_bounds([tuple(r) for r in drawn.collect()], ranges)
        return self.rows(table, range_predicates(keys, bounds))

    def lists(self, name: str, ranges: int) -> DataFrame:
        """The list columns of a table by owner id, from its link tables in one shuffle."""
        links = [self.in_ranges(table, [owner], ranges).select(
            F.col(owner).alias("id"), F.lit(column).alias("list"), F.col(member).alias("member"))
            for column, table, owner, member in LINK_TABLES[name]]
        members = [F.array_sort(F.collect_set(F.when(F.col("list") == column, F.col("member")))).alias(column)
                   for column, *_ in LINK_TABLES[name]]
        return reduce(DataFrame.union, links).groupBy("id").agg(*members)

    def read_table(self, name: str, stored_as: str | None = None, ranges: int = 16) -> DataFrame:
        """One source table with its declared columns and types.

        Column names match in any case. Lists hold distinct ids in rising order;
        an owner without members has an empty one.
        """
        table = stored_as or STORED_AS[name]
        rows = self.in_ranges(table, RANGE_KEYS.get(name, ["id"]), ranges)
        declared, in_links = source_schema(name), [column for column, *_ in LINK_TABLES.get(name, [])]
        stored = {c.lower(): c for c in rows.columns}
        if missing := [f.name for f in declared if f.name not in in_links and f.name.lower() not in stored]:
            raise ValueError(f"{name}: {table} lacks the columns {', '.join(missing)}")
        rows = rows.select(*[F.col(stored[f.name.lower()]).cast(f.dataType).alias(f.name)
                             for f in declared if f.name not in in_links])
        if in_links:
            rows = rows.join(self.lists(name, ranges), "id", "left").withColumns(
                {c: F.coalesce(c, F.array().cast("array<string>")) for c in in_links})
        return rows.select(*declared.names)
