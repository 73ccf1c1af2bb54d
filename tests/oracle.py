"""Comparing Spark results with reference SQL run in DuckDB."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter

import duckdb

SOURCE_TABLES = ["hosts", "system_users", "host_accounts", "apps", "app_accounts",
                 "login_sessions", "net_domains", "portal_users", "command_filters",
                 "filter_rules", "app_grants", "port_probes", "new_zones", "new_assets",
                 "new_accounts", "new_grants"]


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with every source table as a view of its name."""
    con = duckdb.connect()
    for t in SOURCE_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con


def norm(v):
    """A comparable, hashable form of one value from either engine."""
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, decimal.Decimal):
        return int(v) if v == int(v) else float(v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, dict):
        return tuple(norm(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if hasattr(v, "item"):
        return norm(v.item())
    return v


def rows_multiset(rows) -> Counter:
    return Counter(tuple(norm(x) for x in r) for r in rows)


def sql_rows(con, sql: str) -> tuple[list[str], list[tuple]]:
    rel = con.sql(sql)
    return [c for c in rel.columns], rel.fetchall()


def diff(spark_df, con, sql: str, limit: int = 5) -> str | None:
    """None when both sides hold the same columns and the same multiset of
    rows; else a short description of the difference."""
    names, expected = sql_rows(con, sql)
    if list(spark_df.columns) != names:
        return f"columns differ: spark {spark_df.columns} sql {names}"
    got = rows_multiset(spark_df.collect())
    want = rows_multiset(expected)
    if got == want:
        return None
    extra = list((got - want).elements())[:limit]
    missing = list((want - got).elements())[:limit]
    return (f"{sum(got.values())} rows vs {sum(want.values())} expected;\n"
            f"  only in spark: {extra}\n  only in sql: {missing}")
