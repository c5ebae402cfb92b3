"""Dashboard and service lookups: top zones, one zone, one driver, id ranges."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cabrisk.functions.rounding import div_round, to_units


def top_zones(metrics: DataFrame, zones: DataFrame, k: int = 10, hour: int | None = None) -> DataFrame:
    """The ``k`` riskiest zones per hour (or in one ``hour``), empty cells included.

    Ordered by risk descending, then zone id; ``rank`` runs 1..k.  The per-hour
    ``row_number() <= k`` is planned as a group limit, so each task keeps at most
    ``k`` rows per hour before the shuffle.
    """
    m = metrics if hour is None else metrics.where(F.col("hour") == F.lit(hour))
    order = Window.partitionBy("hour").orderBy(F.col("risk_score").desc(), F.col("zone_id").asc())
    ranked = m.select("*", F.row_number().over(order).alias("rank")).where(F.col("rank") <= k)
    boroughs = zones.select("zone_id", F.coalesce(F.col("borough"), F.lit("")).alias("borough"))
    joined = ranked.join(boroughs, "zone_id", "left")
    return joined.select(
        F.col("hour").cast("int"),
        F.col("rank").cast("int"),
        F.col("zone_id").cast("int"),
        "zone_name",
        F.coalesce(F.col("borough"), F.lit("")).alias("borough"),
        "risk_score",
        "trip_count",
        F.col("exposure_index").alias("exposure_score"),
    )


def zone_detail(details: DataFrame, zone_id, hour: int | None = None) -> DataFrame:
    """One zone's detail rows, for one hour or all 24.  ``zone_id`` may be a column."""
    zid = zone_id if not isinstance(zone_id, int) else F.lit(zone_id)
    d = details.where(F.col("zone_id") == zid)
    if hour is not None:
        d = d.where(F.col("hour") == F.lit(hour))
    return d.select(
        "zone_id",
        "hour",
        "zone_name",
        "trip_count",
        "avg_trip_duration",
        "exposure_index",
        "revenue_volatility",
        "stability_score",
        "risk_score",
    )


def driver_history(accounts: DataFrame, history: DataFrame, driver_id: int) -> DataFrame:
    """One account's stored operations, valid or not, numbered by hour, zone and id."""
    acc = accounts.where(F.col("user_id") == F.lit(driver_id))
    ops = history.where(F.col("driver_id") == F.lit(driver_id))
    joined = ops.join(acc, ops["driver_id"] == acc["user_id"])
    order = Window.partitionBy("driver_id").orderBy("hour", "zone_id", "id")
    return joined.select(
        F.row_number().over(order).cast("int").alias("seq"),
        "driver_id",
        "user_name",
        "id",
        "zone_id",
        "hour",
        "trips_in_period",
        "avg_risk_in_zone",
    )


def driver_id_range(accounts: DataFrame) -> DataFrame:
    """Lowest and highest account id and the number of accounts."""
    return accounts.agg(
        F.min("user_id").cast("bigint").alias("min_id"),
        F.max("user_id").cast("bigint").alias("max_id"),
        F.count(F.lit(1)).cast("bigint").alias("drivers"),
    )


def driver_summary(accounts: DataFrame, history: DataFrame, head: int = 10, tail: int = 5) -> DataFrame:
    """Operations, trips and plain mean risk of the ``head`` lowest and ``tail`` highest ids.

    Both id sets are top-k selections; only their few accounts meet the history,
    through a semi join, before the per-account aggregate.
    """
    low = accounts.orderBy(F.col("user_id").asc()).limit(head)
    high = accounts.orderBy(F.col("user_id").desc()).limit(tail)
    chosen = low.unionByName(high).distinct()
    ops = history.join(chosen.select(F.col("user_id").alias("driver_id")), "driver_id", "left_semi")
    parts = ops.groupBy("driver_id").agg(
        F.count(F.lit(1)).alias("_ops"),
        F.sum("trips_in_period").alias("_trips"),
        F.sum(F.col("avg_risk_in_zone")).alias("_risk_sum"),
        F.count("avg_risk_in_zone").alias("_risk_n"),
    )
    joined = chosen.join(parts, chosen["user_id"] == parts["driver_id"], "left")
    mean = div_round(to_units(F.col("_risk_sum"), 4), F.col("_risk_n") * F.lit(10_000), 4)
    return joined.select(
        F.col("user_id").cast("bigint"),
        "user_name",
        F.coalesce(F.col("_ops"), F.lit(0)).cast("bigint").alias("operations"),
        F.coalesce(F.col("_trips"), F.lit(0)).cast("bigint").alias("trips"),
        F.coalesce(mean, F.lit(0)).cast("decimal(10,4)").alias("mean_risk"),
    )


def accounts_without_history(accounts: DataFrame, history: DataFrame) -> DataFrame:
    """Accounts whose id appears as no driver in the stored history."""
    # Distinct ids first: a driver with a large share of the history collapses map-side.
    ids = history.select(F.col("driver_id").alias("user_id")).distinct()
    return accounts.join(ids, "user_id", "left_anti")
