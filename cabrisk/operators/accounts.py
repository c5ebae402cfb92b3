"""Scores driver accounts by the trips they really drove, and repairs their stored history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabrisk import config
from cabrisk.functions import labels
from cabrisk.operators.drivers import RISK, score, score_parts


def store_by_trip(df: DataFrame, name: str, path: str, buckets: int) -> DataFrame:
    """``df`` stored as table ``name`` in ``buckets`` buckets by trip_id.

    Tables stored so with as many buckets join on trip_id without a shuffle, every
    time they are used.
    """
    dealt = df.repartition(buckets, "trip_id")
    dealt.write.bucketBy(buckets, "trip_id").sortBy("trip_id").option("path", path).saveAsTable(name)
    return df.sparkSession.read.table(name)


def account_operations(zoned: DataFrame, trip_drivers: DataFrame, accounts: DataFrame, grid: DataFrame) -> DataFrame:
    """Trips and risk per driver account, zone and pickup hour.

    ``trip_drivers`` names trips by trip_id.  Trips are counted per driver before they
    meet accounts and grid, so a driver with very many trips arrives as a few rows.
    """
    driven = zoned.select("trip_id", "zone_id", "hour").join(trip_drivers.where("driver_id is not null"), "trip_id")
    counts = driven.groupBy("driver_id", "zone_id", "hour").agg(F.count(F.lit(1)).alias("trips_in_period"))
    known = counts.join(accounts.select(F.col("user_id").alias("driver_id")), "driver_id", "left_semi")
    return _with_current_risk(known, grid).select("driver_id", "zone_id", "hour", "trips_in_period", "avg_risk_in_zone")


def _with_current_risk(operations: DataFrame, grid: DataFrame) -> DataFrame:
    """Adds the 0-1 risk of each operation's cell; the grid has a cell for every zone and hour."""
    risk = (F.col("risk_score") / F.lit(100)).cast(RISK).alias("avg_risk_in_zone")
    return operations.join(grid.select("zone_id", "hour", risk), ["zone_id", "hour"])


def account_scores(accounts: DataFrame, operations: DataFrame) -> DataFrame:
    """Every account with its zones, hours, trips, score and level; no score without trips."""
    work = operations.groupBy("driver_id").agg(F.count_distinct("zone_id").alias("zones"), F.count_distinct("hour").alias("hours"))
    parts = score_parts(operations, "driver_id").join(work, "driver_id")
    joined = accounts.withColumnRenamed("user_id", "driver_id").join(parts, "driver_id", "left")
    count = lambda c: F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
    result = F.when(F.col("operations").isNotNull(), score(F.col("trips_scored"), F.col("_weighted"))).alias("score")
    return joined.select("driver_id", "user_name", count("zones"), count("hours"), count("trips_scored"), result).withColumn(
        "risk_level", labels.score_level(F.col("score"))
    )


def split_history(history: DataFrame, accounts: DataFrame, zones: DataFrame, path: str) -> tuple[DataFrame, DataFrame]:
    """Usable and quarantined rows of the stored history, written side by side in one pass below ``path``.

    A row is quarantined, unchanged and with its reasons, if its driver has no account,
    its zone doesn't exist or its hour isn't one of the day.
    """
    known = accounts.select(F.col("user_id").alias("driver_id"), F.lit(True).alias("_driver")).distinct()
    placed = zones.select("zone_id", F.lit(True).alias("_zone")).distinct()
    checks = {
        "unknown driver": F.col("_driver").isNull(),
        "unknown zone": F.col("_zone").isNull(),
        "hour out of range": ~F.coalesce(F.col("hour").between(0, config.HOURS_PER_DAY - 1), F.lit(False)),
    }
    reason = F.concat_ws(", ", *(F.when(wrong, F.lit(text)) for text, wrong in checks.items()))
    judged = history.join(known, "driver_id", "left").join(placed, "zone_id", "left")
    judged = judged.select(*history.columns, reason.alias("reason"), (reason == "").alias("usable"))
    judged.write.partitionBy("usable").parquet(path)
    stored = _stored_history(history.sparkSession, path, judged)
    return stored.where("usable").select(history.columns), stored.where("not usable").drop("usable")


def _stored_history(spark: SparkSession, path: str, judged: DataFrame) -> DataFrame:
    # The schema is given because an empty history leaves no file to take it from.
    return spark.read.schema(judged.schema).parquet(path)


def repaired_history(usable: DataFrame, grid: DataFrame) -> DataFrame:
    """One row per driver, zone and hour: repeated operations added up, with the cell's current risk.

    Repairing the result again changes neither trips nor risk.
    """
    trips = F.sum(F.coalesce("trips_in_period", F.lit(0))).cast("bigint").alias("trips_in_period")
    merged = usable.groupBy("driver_id", "zone_id", "hour").agg(trips, F.count(F.lit(1)).alias("merged_rows"))
    return _with_current_risk(merged, grid).select(
        "driver_id", "zone_id", "hour", "trips_in_period", "avg_risk_in_zone", "merged_rows"
    )
