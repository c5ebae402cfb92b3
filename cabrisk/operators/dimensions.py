"""Zone, location and driver dimensions derived from the lookup and the trips."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def zone_dimension(lookup: DataFrame) -> DataFrame:
    """One row per distinct non-NULL zone name, compared exactly.

    Borough and service zone come from the lowest LocationID of the name, and
    ``zone_id`` numbers the names 1, 2, ... in order of that LocationID.  The
    lookup has one row per location, so the numbering window sees at most as
    many rows as there are zone names.
    """
    firsts = (
        lookup.where(F.col("Zone").isNotNull())
        .groupBy("Zone")
        .agg(
            F.min_by(F.struct("Borough", "service_zone"), F.col("LocationID")).alias("_first"),
            F.min("LocationID").alias("_first_loc"),
        )
    )
    order = Window.orderBy("_first_loc")
    return firsts.select(
        F.row_number().over(order).cast("int").alias("zone_id"),
        F.col("Zone").alias("zone_name"),
        F.col("_first.Borough").alias("borough"),
        F.col("_first.service_zone").alias("service_zone"),
    )


def location_dimension(lookup: DataFrame, zones: DataFrame) -> DataFrame:
    """Every lookup location with the id of its zone, matched by exact name."""
    z = zones.select(F.col("zone_name").alias("_zname"), "zone_id")
    joined = lookup.join(z, lookup["Zone"] == z["_zname"], "left")
    return joined.select(
        F.col("LocationID").cast("int").alias("loc_id"),
        F.col("Borough").alias("borough"),
        F.col("Zone").alias("zone_name"),
        F.col("service_zone"),
        F.col("zone_id").cast("int").alias("zone_id"),
    )


def known_location_ids(lookup: DataFrame) -> DataFrame:
    """The distinct LocationIDs of the lookup, the set trips are checked against."""
    return lookup.select(F.col("LocationID").cast("int").alias("loc_id")).where(
        F.col("loc_id").isNotNull()
    ).distinct()


def zone_hour_grid(zones: DataFrame, hours: int = 24) -> DataFrame:
    """Every zone with every hour of the day, built by exploding a fixed hour list."""
    return zones.select(
        "zone_id", "zone_name", F.explode(F.sequence(F.lit(0), F.lit(hours - 1))).alias("hour")
    )


def driver_dimension(trips: DataFrame, names: DataFrame | None = None) -> DataFrame:
    """Drivers as the distinct (vendor_id, pickup_location_id) pairs of the trip table.

    Both must be non-NULL; locations outside the lookup get a driver too.  Ids
    run 1, 2, ... in ascending vendor, then location.  ``names`` may supply
    display names as ``(driver_id, driver_name)``; drivers without one are
    named ``Driver <id>``.  The pairs are collapsed by
    a partially aggregated ``distinct`` before the single numbering window,
    which therefore sees only one row per driver.
    """
    pairs = (
        trips.select("vendor_id", "pickup_location_id")
        .where(F.col("vendor_id").isNotNull() & F.col("pickup_location_id").isNotNull())
        .distinct()
    )
    # One row per (vendor, location) pair reaches this window: a few vendors
    # times the location ids seen, not the trips.
    order = Window.orderBy("vendor_id", "pickup_location_id")
    numbered = pairs.select(
        F.row_number().over(order).cast("bigint").alias("driver_id"), "vendor_id", "pickup_location_id"
    )
    default = F.concat(F.lit("Driver "), F.col("driver_id").cast("string"))
    if names is None:
        return numbered.withColumn("driver_name", default)
    given = names.select(F.col("driver_id").cast("bigint"), F.col("driver_name").alias("_given"))
    return numbered.join(given, "driver_id", "left").select(
        "driver_id", "vendor_id", "pickup_location_id", F.coalesce(F.col("_given"), default).alias("driver_name")
    )


def shared_zone_names(locations: DataFrame, zones: DataFrame) -> DataFrame:
    """Locations whose zone name is shared with other locations.

    A zone keeps the borough and service zone of its lowest location, so the
    other locations of a shared name may be folded into a zone of another
    borough.  One row per such location, with its own borough and the zone's.
    """
    per_zone = locations.where(F.col("zone_id").isNotNull()).groupBy("zone_id").agg(
        F.count(F.lit(1)).alias("locations_in_zone")
    )
    shared = per_zone.where(F.col("locations_in_zone") > 1)
    z = zones.select("zone_id", F.col("borough").alias("zone_borough"), F.col("service_zone").alias("zone_service_zone"))
    return (
        locations.join(shared, "zone_id")
        .join(z, "zone_id")
        .select(
            "zone_id",
            "zone_name",
            "loc_id",
            "borough",
            "zone_borough",
            (~F.col("borough").eqNullSafe(F.col("zone_borough"))).alias("borough_differs"),
            F.col("locations_in_zone").cast("bigint"),
        )
    )
