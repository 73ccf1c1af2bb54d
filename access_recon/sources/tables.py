"""Reading the source extracts with their declared schemas."""

from __future__ import annotations

from functools import cached_property, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from access_recon.schemas import SOURCE_TABLES, UPGRADED_DDL, source_schema
from access_recon.sources.releases import published


class SchemaMismatch(ValueError):
    """A stored table lacks a declared column or stores it with another type."""


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one source table as Parquet with its declared schema.

    The stored schema is compared with the declared one from the file
    footers before any data is read, so a missing table, a missing column or
    a column of another type fails at once instead of turning into NULLs.
    Only the declared columns are returned, from the same read that checked
    them; later projections prune further and filters are pushed down to
    the scan.
    """
    declared = source_schema(name)
    path = table_path(tables_dir, name)
    frame = spark.read.parquet(path)
    stored_types = {f.name: f.dataType for f in frame.schema.fields}
    for field in declared.fields:
        found = stored_types.get(field.name)
        if found is None:
            raise SchemaMismatch(f"{name}: column {field.name} is missing")
        if found.simpleString() != field.dataType.simpleString():
            raise SchemaMismatch(
                f"{name}: column {field.name} is {found.simpleString()}, "
                f"declared {field.dataType.simpleString()}")
    # Every declared column is stored with its declared type, so selecting
    # them from this read equals a read with the declared schema, and the
    # files are listed once.
    return frame.select(*[field.name for field in declared.fields])


class SourceTables:
    """Lazily read source tables of one folder; each is read at most once.
    The two account tables may come from another folder, that of a merge."""

    def __init__(self, spark: SparkSession, tables_dir: str, accounts_dir: str | None = None):
        self.spark = spark
        self.tables_dir = tables_dir
        self.accounts_dir = accounts_dir or tables_dir

    def table(self, name: str) -> DataFrame:
        return getattr(self, name)

    @cached_property
    def hosts(self) -> DataFrame:
        return read_table(self.spark, self.tables_dir, "hosts")

    @cached_property
    def system_users(self) -> DataFrame:
        return read_table(self.spark, self.tables_dir, "system_users")

    @cached_property
    def host_accounts(self) -> DataFrame:
        return read_table(self.spark, self.accounts_dir, "host_accounts")

    @cached_property
    def apps(self) -> DataFrame:
        return read_table(self.spark, self.tables_dir, "apps")

    @cached_property
    def app_accounts(self) -> DataFrame:
        return read_table(self.spark, self.accounts_dir, "app_accounts")

    @cached_property
    def login_sessions(self) -> DataFrame:
        return read_table(self.spark, self.tables_dir, "login_sessions")

    @cached_property
    def net_domains(self) -> DataFrame:
        return read_table(self.spark, self.tables_dir, "net_domains")

    @cached_property
    def portal_users(self) -> DataFrame:
        return read_table(self.spark, self.tables_dir, "portal_users")

    @cached_property
    def command_filters(self) -> DataFrame:
        return read_table(self.spark, self.tables_dir, "command_filters")

    @cached_property
    def filter_rules(self) -> DataFrame:
        return read_table(self.spark, self.tables_dir, "filter_rules")

    @cached_property
    def app_grants(self) -> DataFrame:
        return read_table(self.spark, self.tables_dir, "app_grants")

    @cached_property
    def port_probes(self) -> DataFrame:
        return read_table(self.spark, self.tables_dir, "port_probes")


class UpgradedTables(dict):
    """The tables of the upgraded schema by name: zones, assets, accounts and
    grants, and what the post-upgrade phase added to them."""

    @classmethod
    def extracted(cls, spark: SparkSession, tables_dir: str) -> UpgradedTables:
        """The tables as the schema upgrade left them."""
        return cls({name.removeprefix("new_"): read_table(spark, tables_dir, name) for name in UPGRADED_DDL})

    @classmethod
    def released(cls, spark: SparkSession, folder: str) -> UpgradedTables:
        """The tables of the latest complete run below ``folder``."""
        return cls({name: spark.read.parquet(path) for name, path in published(spark, folder).items()})


def table_profile(df: DataFrame, name: str) -> DataFrame:
    """One row of counts for a table: all rows, distinct non-null keys and
    rows with a NULL key. The key is the first column, or (address, port)
    for probe results, which have no id."""
    if name == "port_probes":
        key = F.when(F.col("address").isNotNull() & F.col("port").isNotNull(),
                     F.struct("address", "port"))
        first = F.col("address")
    else:
        key = F.col(df.columns[0])
        first = key
    return df.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct(key).alias("distinct_ids"),
        F.count_if(first.isNull()).alias("null_first"),
    ).select(F.lit(name).alias("table_name"), "rows", "distinct_ids", "null_first")


def load_source_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Read all twelve source tables with their declared schemas and report
    row and distinct-key counts per table (one aggregate per table, unioned)."""
    frames = [table_profile(read_table(spark, tables_dir, name), name)
              for name in SOURCE_TABLES]
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame)
    return out


def load_upgraded_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Read the upgraded schema's tables and report, per table, rows, distinct
    ids and rows with a reference that matches no id, to look at before the
    post-upgrade job changes them."""
    zones, assets, accounts, grants = (read_table(spark, tables_dir, name) for name in UPGRADED_DDL)
    row = F.struct("id", "asset_ids").alias("row")
    lost_grants = (grants.select(row, F.explode("asset_ids").alias("ref")).where("ref IS NOT NULL")
                   .join(assets.select(F.col("id").alias("ref")), "ref", "left_anti").select("row").distinct())
    dangling = {
        "new_zones": zones.where("FALSE"),
        "new_assets": assets.where("domain_id IS NOT NULL").join(
            zones.select(F.col("id").alias("domain_id")), "domain_id", "left_anti"),
        "new_accounts": accounts.where("asset_id IS NOT NULL").join(
            assets.select(F.col("id").alias("asset_id")), "asset_id", "left_anti"),
        "new_grants": grants.select(row).join(lost_grants, "row", "left_semi"),
    }
    none = F.lit(0).cast("bigint")
    counts = []
    for name, frame in zip(UPGRADED_DDL, (zones, assets, accounts, grants)):
        table = F.lit(name).alias("table_name")
        counts.append(frame.agg(F.count("*").alias("rows"), F.count_distinct("id").alias("distinct_ids"))
                      .select(table, "*", none.alias("dangling")))
        counts.append(dangling[name].agg(F.count("*").alias("dangling"))
                      .select(table, none.alias("rows"), none.alias("distinct_ids"), "dangling"))
    return (reduce(DataFrame.unionByName, counts).groupBy("table_name")
            .agg(*[F.sum(c).alias(c) for c in ("rows", "distinct_ids", "dangling")]))
