"""CSV export of unreachable endpoints for people to read."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Header of the export, in the bastion operators' language: asset name,
# asset address, unreachable port.
UNREACHABLE_CSV_HEADER = ["资产名称", "资产地址", "不可达端口"]
BYTE_ORDER_MARK = "\ufeff"


def export_unreachable_csv(rows: DataFrame, path: str) -> int:
    """Write name, address and port as one UTF-8 CSV file with a byte-order mark and
    the fixed header; return the number of data rows. No file is written
    when there is no row. Values are written as they are (no trimming, empty
    text as an empty field); fields holding a comma, quote or line break are
    quoted with doubled quotes."""
    count = rows.count()
    if count == 0:
        return 0
    header = [BYTE_ORDER_MARK + UNREACHABLE_CSV_HEADER[0], *UNREACHABLE_CSV_HEADER[1:]]
    out = rows.select(F.col("name").alias(header[0]), F.col("address").alias(header[1]),
                      F.col("port").cast("string").alias(header[2]))
    # One task streams the rows into the file; those before it stay parallel.
    (out.repartition(1).write.mode("overwrite")
     .option("header", "true").option("encoding", "UTF-8")
     .option("quote", '"').option("escape", '"')
     .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
     .option("emptyValue", "").option("nullValue", "")
     .option("lineSep", "\n")
     .csv(path))
    return count
