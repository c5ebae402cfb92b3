"""Connected components of a graph that only Spark holds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabrisk.session import run_dir


def components(edges: DataFrame) -> DataFrame:
    """node and root (the smallest node it is linked with) for every node of edges (a, b), in any direction.

    Each round ties every node's larger neighbours to its smallest one, then its
    smaller ones.  That ends in stars after about as many rounds as the logarithm
    of the longest path.  Every round is written to the session's shared folder.
    """
    spark = edges.sparkSession
    folder = run_dir(spark, "components")
    pair = F.struct(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
    state = edges.filter("a != b").select(pair.alias("p")).select("p.*").distinct()
    step, before = 0, None
    while True:
        state.write.parquet(f"{folder}/step={step}")
        state = spark.read.parquet(f"{folder}/step={step}")
        now = state.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(20,0)"))).first()
        if now == before:
            return state.select(F.col("u").alias("node"), F.col("v").alias("root")).union(state.select("v", "v")).distinct()
        step, before = step + 1, now

        both = state.union(state.select("v", "u"))
        least = both.groupBy("u").agg(F.min("v").alias("least")).select("u", F.least("u", "least").alias("least"))
        larger = both.filter("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("least").alias("v")).distinct()
        least = larger.groupBy("u").agg(F.min("v").alias("least"))
        smaller = larger.join(least, "u").filter("v != least").select(F.col("v").alias("u"), F.col("least").alias("v"))
        state = smaller.union(least).distinct()
