"""Exact medians that no single task computes from all distinct values.

Values are counted first, combined on the map side.  Ranges of values, each about
one percent wide, then get their first rank from the counts; there are at most
some ten thousand of them, however many values there are.  Only the values of the
one or two ranges that hold the middle ranks are ranked one by one.

The result equals ``median``: the middle value, or the mean of the middle two if
there is an even number of values.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Ranges for each doubling of a value.
RANGES = 64


def value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """column_name, value and n: how often each value stands in each column, NULLs left out."""
    values = [F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("value")) for c in columns]
    rows = df.select(F.inline(F.array(*values))).where(F.col("value").isNotNull())
    return rows.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))


def medians_of_counts(counts: DataFrame, columns: Sequence[str]) -> DataFrame:
    """One row with the median of every column in ``counts``; NULL for a column without values."""
    v = F.col("value")
    wide = F.signum(v) * F.round(F.lit(RANGES) * F.log2(F.lit(1.0) + F.abs(v)))
    ranged = counts.withColumn("range", F.when(F.isnan(v), F.lit(float("inf"))).otherwise(wide))

    in_column = Window.partitionBy("column_name")
    earlier = in_column.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    total = F.sum("in_range").over(in_column)
    ranges = (
        ranged.groupBy("column_name", "range")
        .agg(F.sum("n").alias("in_range"))
        .withColumn("before", F.coalesce(F.sum("in_range").over(earlier), F.lit(0)))
        # The 0-based ranks of the middle values.
        .withColumns({"low": F.floor((total - 1) / 2), "high": F.floor(total / 2)})
    )
    middle = ranges.where("before <= high and low < before + in_range").drop("in_range")

    so_far = Window.partitionBy("column_name", "range").orderBy("value").rowsBetween(Window.unboundedPreceding, 0)
    ranked = ranged.join(middle, ["column_name", "range"]).withColumn("end", F.col("before") + F.sum("n").over(so_far))

    def at(column: str, rank: str) -> Column:
        holds = (F.col("end") - F.col("n") <= F.col(rank)) & (F.col(rank) < F.col("end"))
        return F.max(F.when((F.col("column_name") == column) & holds, v))

    return ranked.agg(*[((at(c, "low") + at(c, "high")) / 2).alias(c) for c in columns])


def exact_medians(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """One row with the exact median of every column."""
    return medians_of_counts(value_counts(df, columns), columns)
