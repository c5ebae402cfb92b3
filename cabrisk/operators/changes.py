"""Differences between two versions of a table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _digests(columns: list[str]) -> tuple[Column, Column]:
    """Two 64-bit hashes of the columns; hashing skips NULLs, so their places count too."""
    nulls = [F.col(c).isNull() for c in columns]
    return F.xxhash64(F.lit(1), *columns, *nulls), F.xxhash64(F.lit(2), *columns, *nulls)


def count_changes(earlier: DataFrame, later: DataFrame, key: list[str]) -> DataFrame:
    """One row: keys only in ``later`` (added), only in ``earlier`` (removed), and in both with other values (changed).

    Rows meet as keys and hashes, so a wide table is no dearer to compare than a
    narrow one.  Two NULLs are equal, in keys too.  Without a key, both tables are
    a single row.  A column that only one version has counts as a change.
    """
    sides = []
    for number, table in enumerate((earlier, later)):
        others = sorted(c for c in table.columns if c not in key)
        named = F.lit(",".join(others))
        one, two = _digests(others)
        sides.append(table.select(*key, F.lit(number).alias("_side"), F.xxhash64(named, one).alias("_one"), two.alias("_two")))
    hashes = [F.max(F.when(F.col("_side") == i, F.col(c))).alias(f"{c}{i}") for i in (0, 1) for c in ("_one", "_two")]
    rows = sides[0].unionByName(sides[1]).groupBy(*key).agg(*hashes)
    before, after = F.col("_one0").isNotNull(), F.col("_one1").isNotNull()
    differ = (F.col("_one0") != F.col("_one1")) | (F.col("_two0") != F.col("_two1"))
    return rows.agg(
        F.count_if(after & ~before).alias("added"), F.count_if(before & ~after).alias("removed"), F.count_if(before & after & differ).alias("changed")
    )
