"""JSON-lines snapshots handed from the pre-upgrade phase to the post phase.

A snapshot is a folder of JSON-lines part files written by Spark in
parallel. Writing replaces the folder; reading uses the declared schema and
fails fast on a malformed line or a missing folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from access_recon.schemas import SNAPSHOT_DDL, snapshot_schema
from access_recon.sources.releases import write_counted

# Timestamps keep their microseconds in the JSON text.
TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"


def restrict_to_owner(spark: SparkSession, path: str) -> None:
    """Make a snapshot folder readable by its owner only (0700, files 0600);
    snapshots hold secrets. Permissions are set through the Hadoop file
    system of the path, so this works on a cluster file system as well as a
    local disk; stores without permissions leave them as they are."""
    jvm = spark.sparkContext._jvm
    folder = jvm.org.apache.hadoop.fs.Path(path)
    fs = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(folder):
        return
    permission = jvm.org.apache.hadoop.fs.permission.FsPermission
    fs.setPermission(folder, permission("700"))
    for status in fs.listStatus(folder):
        if status.isFile():
            fs.setPermission(status.getPath(), permission("600"))


def write_snapshot(df: DataFrame, path: str) -> int:
    """Overwrite the snapshot at ``path`` with ``df``'s rows; return how many
    there were, counted in the same pass."""
    rows = write_counted(df, lambda w: w.mode("overwrite").option("ignoreNullFields", "false")
                         .option("timestampNTZFormat", TIMESTAMP_FORMAT).json(path))
    restrict_to_owner(df.sparkSession, path)
    return rows


def read_snapshot(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read a snapshot with its declared schema. Undeclared fields are
    ignored, lists stored as JSON null read as empty lists, and a malformed
    line fails the job (FAILFAST); a missing folder fails at once."""
    schema = snapshot_schema(name)
    df = (spark.read.schema(SNAPSHOT_DDL[name]).option("mode", "FAILFAST")
          .option("timestampNTZFormat", TIMESTAMP_FORMAT).json(path))
    cols = []
    for field in schema.fields:
        if isinstance(field.dataType, ArrayType):
            empty = F.expr(f"CAST(array() AS {field.dataType.simpleString()})")
            cols.append(F.coalesce(F.col(field.name), empty).alias(field.name))
        else:
            cols.append(F.col(field.name))
    return df.select(*cols)
