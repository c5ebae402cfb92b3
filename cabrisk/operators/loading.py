"""Loading clean trips into the typed trip table.

The trip table needs a vendor, both times and both locations; a clean row missing
any of them is rejected rather than loaded.  ``trip_id`` is ``src_row + 1``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Trip-table column -> clean column, in the order a rejection cause is reported.
REQUIRED = (
    ("vendor", "VendorID"),
    ("pickup_location", "PULocationID"),
    ("dropoff_location", "DOLocationID"),
    ("pickup_time", "tpep_pickup_datetime"),
    ("dropoff_time", "tpep_dropoff_datetime"),
)


def loadable() -> Column:
    """True where every column the trip table requires is present."""
    cond = F.lit(True)
    for _, c in REQUIRED:
        cond = cond & F.col(c).isNotNull()
    return cond


def load_trip_table(clean: DataFrame) -> DataFrame:
    """The typed trip table: one row per loadable clean row."""
    money = "decimal(10,2)"
    return clean.where(loadable()).select(
        (F.col("src_row") + F.lit(1)).cast("bigint").alias("trip_id"),
        F.col("VendorID").cast("int").alias("vendor_id"),
        F.col("tpep_pickup_datetime").cast("timestamp_ntz").alias("pickup_time"),
        F.col("tpep_dropoff_datetime").cast("timestamp_ntz").alias("dropoff_time"),
        F.col("passenger_count").try_cast("int").alias("passenger_count"),
        F.col("trip_distance").try_cast(money).alias("trip_distance"),
        F.col("PULocationID").cast("int").alias("pickup_location_id"),
        F.col("DOLocationID").cast("int").alias("dropoff_location_id"),
        F.col("fare_amount").try_cast(money).alias("fare_amount"),
        F.col("total_amount").try_cast(money).alias("total_amount"),
    )


def rejection_cause() -> Column:
    expr = None
    for cause, c in REQUIRED:
        cond = F.col(c).isNull()
        expr = F.when(cond, cause) if expr is None else expr.when(cond, cause)
    return expr


def load_rejects(clean: DataFrame, first: int = 5, total: int | None = None) -> DataFrame:
    """The first ``first`` rejected rows by ``src_row``, each with its cause and the total rejected.

    The total is a scalar subquery over the rejects unless it is known already; the
    sample is a top-k, so neither brings more than ``first`` rows together.
    """
    rejected = clean.where(~loadable()).select("src_row", rejection_cause().alias("cause"))
    counted = rejected.agg(F.count(F.lit(1))).scalar() if total is None else F.lit(total)
    sample = rejected.orderBy("src_row").limit(first)
    return sample.select(
        F.col("src_row").cast("bigint"), "cause", counted.cast("bigint").alias("rejected_total")
    )
