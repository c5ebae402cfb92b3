"""Readers for driver accounts and their stored work history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

ACCOUNT_COLUMNS = ("user_id", "user_name")
HISTORY_COLUMNS = ("id", "driver_id", "zone_id", "hour", "trips_in_period", "avg_risk_in_zone")


def scan_driver_accounts(spark: SparkSession, path: str) -> DataFrame:
    df = spark.read.parquet(path)
    return df.select(
        F.col("user_id").cast("bigint").alias("user_id"),
        F.col("user_name").cast("string").alias("user_name"),
    )


def scan_work_history(spark: SparkSession, path: str) -> DataFrame:
    df = spark.read.parquet(path)
    return df.select(
        F.col("id").cast("bigint").alias("id"),
        F.col("driver_id").cast("bigint").alias("driver_id"),
        F.col("zone_id").cast("int").alias("zone_id"),
        F.col("hour").cast("int").alias("hour"),
        F.col("trips_in_period").cast("bigint").alias("trips_in_period"),
        F.col("avg_risk_in_zone").cast("decimal(10,4)").alias("avg_risk_in_zone"),
    )


def scan_trip_drivers(spark: SparkSession, path: str) -> DataFrame:
    """Who drove a raw trip: ``src_row, driver_id``."""
    return spark.read.parquet(path).select(F.col("src_row").cast("bigint"), F.col("driver_id").cast("bigint"))
