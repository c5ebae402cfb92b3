"""Row positions in file order.

Spark has no row order, but keep-first rules need one.  The position of a row is
the number of rows in earlier files (files in name order) plus its position
inside its own file.  Only one row per file (or per file split) is ordered, so
the rows themselves are never sorted or gathered.

Parquet stores each row's index in its file (``_metadata.row_index``).  Text
formats such as CSV do not; there the position inside a file is the number of
rows in earlier splits of that file plus the row's position inside its split,
read from ``monotonically_increasing_id`` (ids rise in read order within a task,
and a split is read by one task from its start).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def has_row_index(scan: DataFrame) -> bool:
    return "row_index" in scan.select("_metadata.*").columns


def _offsets(per_unit: DataFrame, order) -> DataFrame:
    # One row per file or split reaches this window.
    before = Window.orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return per_unit.withColumn("_offset", F.coalesce(F.sum("_rows").over(before), F.lit(0)).cast("bigint"))


def row_ordinal(scan: DataFrame, name: str = "ordinal") -> DataFrame:
    """Add a 0-based ``name`` column numbering the rows of a file scan in file order.

    ``scan`` must come straight from ``spark.read``.  The result is a
    permutation of ``0 .. n-1`` that follows file names, then stored order.
    """
    if has_row_index(scan):
        rows = scan.select(
            "*", F.col("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_pos")
        )
        per_file = rows.groupBy("_file").agg(F.count(F.lit(1)).alias("_rows"))
        out = rows.join(_offsets(per_file, ["_file"]).drop("_rows"), "_file")
        return out.withColumn(name, (F.col("_offset") + F.col("_pos")).cast("bigint")).drop("_file", "_pos", "_offset")

    rows = scan.select(
        "*",
        F.col("_metadata.file_path").alias("_file"),
        F.col("_metadata.file_block_start").alias("_split"),
        F.monotonically_increasing_id().alias("_id"),
    )
    per_split = rows.groupBy("_file", "_split").agg(
        F.count(F.lit(1)).alias("_rows"), F.min("_id").alias("_first_id")
    )
    out = rows.join(_offsets(per_split, ["_file", "_split"]).drop("_rows"), ["_file", "_split"])
    pos = F.col("_offset") + F.col("_id") - F.col("_first_id")
    return out.withColumn(name, pos.cast("bigint")).drop("_file", "_split", "_id", "_first_id", "_offset")
