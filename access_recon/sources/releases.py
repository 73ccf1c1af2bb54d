"""Tables that one run writes and that readers see all at once.

Every run writes into folders of its own. Its last step appends one small file
to the folder's manifest, naming where each table lies. Readers go by the
latest run in the manifest, so they see a whole run or the one before, never a
mixture, also while a run is at work or after one has stopped half-way.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, DataFrameWriter, Observation, SparkSession
from pyspark.sql import functions as F

from access_recon.session import path_exists, private_folder

MANIFEST_DDL = "run string, table_name string, path string"


def write_counted(rows: DataFrame, save: Callable[[DataFrameWriter], None]) -> int:
    """Write ``rows`` and return how many there were, counted while writing."""
    written = Observation()
    save(rows.observe(written, F.count(F.lit(1)).alias("rows")).write)
    return written.get["rows"]


class Release:
    """The tables of one run below ``folder``, which only its owner can enter."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = private_folder(spark, folder)
        self.run = f"{dt.datetime.now(dt.timezone.utc):%Y%m%dT%H%M%S.%f}-{uuid.uuid4().hex[:8]}"
        self.paths: dict[str, str] = {}
        self.rows: dict[str, int] = {}

    def new_path(self, name: str) -> str:
        """A folder of this run for the next version of a table. The last one is published."""
        version = int(self.paths[name].rsplit("-", 1)[1]) + 1 if name in self.paths else 1
        self.paths[name] = f"{self.folder}/runs/{self.run}/{name}-{version}"
        return self.paths[name]

    def write(self, name: str, rows: DataFrame) -> DataFrame:
        """Write the next version of a table as Parquet and read it back."""
        path = self.new_path(name)
        self.rows[name] = write_counted(rows, lambda w: w.parquet(path))
        return self.spark.read.schema(rows.schema).parquet(path)

    def publish(self) -> None:
        """Make the last version of each table the one that readers see."""
        entries = [(self.run, name, path) for name, path in self.paths.items()]
        (self.spark.createDataFrame(entries, MANIFEST_DDL).coalesce(1)
         .write.mode("append").parquet(f"{self.folder}/manifest"))


def published(spark: SparkSession, folder: str) -> dict[str, str]:
    """Where the tables of the latest complete run below ``folder`` lie; empty if there is none."""
    if not path_exists(spark, f"{folder}/manifest"):
        return {}
    latest = spark.read.schema(MANIFEST_DDL).parquet(f"{folder}/manifest").groupBy("run").agg(F.collect_list(F.struct("table_name", "path")).alias("tables"))
    row = latest.orderBy(F.desc("run")).first()
    return dict(row.tables) if row else {}
