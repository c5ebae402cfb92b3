"""Driver operations, scores, profiles and reports.

Two sources of driver work exist: operations derived from the trip table (one
driver per vendor and pickup location) and the stored work history of driver
accounts.  Both are scored the same way: the trip-weighted mean of the zone-hour
risk (0-1), mapped onto 10 (safest) to 80 (riskiest).  All drivers are scored in
one grouped job; a single driver is a filter on it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabrisk import config
from cabrisk.functions import labels
from cabrisk.functions.rounding import div_round, to_units

RISK = "decimal(10,4)"
SCORE = "decimal(10,2)"


def seed_driver_operations(
    trips: DataFrame, locations: DataFrame, metrics: DataFrame, drivers: DataFrame
) -> DataFrame:
    """Trips per derived driver, zone and pickup hour, with the cell's risk on a 0-1 scale.

    Trips are first counted per (vendor, location, hour) -- a partially
    aggregated shuffle of small rows -- and only those counts meet the driver,
    location and grid tables, all of which are bounded by the lookup.
    """
    counts = (
        trips.where(F.col("vendor_id").isNotNull() & F.col("pickup_location_id").isNotNull())
        .groupBy("vendor_id", "pickup_location_id", F.hour("pickup_time").cast("int").alias("hour"))
        .agg(F.count(F.lit(1)).alias("trips_in_period"))
    )
    return operations_of_counts(counts, locations, metrics, drivers)


def operations_of_counts(counts: DataFrame, locations: DataFrame, metrics: DataFrame, drivers: DataFrame) -> DataFrame:
    """The derived drivers' operations from trips_in_period by vendor, pickup location and hour."""
    locs = locations.where(F.col("zone_id").isNotNull()).select(
        F.col("loc_id").alias("pickup_location_id"), "zone_id"
    )
    ops = counts.join(locs, "pickup_location_id").join(
        drivers.select("driver_id", "vendor_id", "pickup_location_id"), ["vendor_id", "pickup_location_id"]
    )
    cells = metrics.select("zone_id", "hour", "risk_score")
    ops = ops.join(cells, ["zone_id", "hour"], "left")
    return ops.select(
        F.col("driver_id").cast("bigint"),
        F.col("vendor_id").cast("int"),
        F.col("pickup_location_id").cast("int"),
        F.col("zone_id").cast("int"),
        F.col("hour").cast("int"),
        F.col("trips_in_period").cast("bigint"),
        F.coalesce(F.col("risk_score") / F.lit(100), F.lit(0)).cast(RISK).alias("avg_risk_in_zone"),
    )


def drivers_without_operations(drivers: DataFrame, ops: DataFrame) -> DataFrame:
    """Derived drivers that have no operation."""
    return drivers.join(ops.select("driver_id").distinct(), "driver_id", "left_anti").select(
        "driver_id", "vendor_id", "pickup_location_id"
    )


def valid_operations(history: DataFrame, zones: DataFrame) -> DataFrame:
    """Stored operations whose zone exists and whose hour is 0-23, with the zone name.

    The zone table is bounded by the lookup, so Spark's size-checked
    auto-broadcast keeps the history from being shuffled for this join.
    """
    z = zones.select("zone_id", "zone_name")
    ok = history.where(F.col("hour").between(0, config.HOURS_PER_DAY - 1))
    return ok.join(z, "zone_id").select(
        "id", "driver_id", "zone_id", "zone_name", "hour", "trips_in_period", "avg_risk_in_zone"
    )


def score_parts(ops: DataFrame, key: str) -> DataFrame:
    """Per ``key``: operations, trips and the exact trip-weighted risk sum.

    A NULL trip count or risk counts as 0.
    """
    trips = F.coalesce(F.col("trips_in_period"), F.lit(0)).cast("bigint")
    risk = F.coalesce(F.col("avg_risk_in_zone"), F.lit(0)).cast(RISK)
    return ops.groupBy(key).agg(
        F.count(F.lit(1)).alias("operations"),
        F.sum(trips).alias("trips_scored"),
        F.sum(risk * trips.cast("decimal(20,0)")).alias("_weighted"),
    )


def score(trips: Column, weighted: Column) -> Column:
    """``10 + 70 * weighted / trips`` rounded half-to-even to cents, clamped to 10-80.

    In hundredths the score is ``1000 + 7000 * weighted / trips``; with the
    weighted sum in ten-thousandths that is one integer fraction, rounded exactly.
    10 when the trips sum to 0.
    """
    w4 = to_units(weighted, 4)
    span = config.SCORE_SPAN
    # score*100 = floor*100 + span*100*(w4/10^4)/trips = floor*100 + span*w4/(100*trips)
    frac = div_round(F.lit(span) * w4, F.lit(100) * trips.cast("decimal(38,0)"), 0, mode="half_even")
    raw = (F.lit(config.SCORE_FLOOR * 100) + frac) / F.lit(100)
    clamped = F.least(F.greatest(raw, F.lit(config.SCORE_FLOOR)), F.lit(config.SCORE_CEILING))
    return F.when(trips == 0, F.lit(config.SCORE_FLOOR)).otherwise(clamped).cast(SCORE)


def driver_risk_scores(drivers: DataFrame, ops: DataFrame, metrics: DataFrame) -> DataFrame:
    """Every derived driver with trips scored, score and level (NULL without operations).

    An operation counts only where its (zone, hour) is a cell of the grid.
    """
    cells = metrics.select("zone_id", "hour")
    counted = ops.join(cells, ["zone_id", "hour"], "left_semi")
    parts = score_parts(counted, "driver_id")
    joined = drivers.join(parts, "driver_id", "left")
    s = F.when(F.col("operations").isNotNull(), score(F.col("trips_scored"), F.col("_weighted")))
    return joined.select(
        F.col("driver_id").cast("bigint"),
        F.col("vendor_id").cast("int"),
        F.col("pickup_location_id").cast("int"),
        F.coalesce(F.col("trips_scored"), F.lit(0)).cast("bigint").alias("trips_scored"),
        s.alias("score"),
    ).withColumn("risk_level", labels.score_level(F.col("score")))


def stored_history_scores(accounts: DataFrame, valid_ops: DataFrame) -> DataFrame:
    """Every account scored from its valid stored operations (NULL without any)."""
    parts = score_parts(valid_ops, "driver_id").withColumnRenamed("driver_id", "user_id")
    joined = accounts.join(parts, "user_id", "left")
    s = F.when(F.col("operations").isNotNull(), score(F.col("trips_scored"), F.col("_weighted")))
    return joined.select(
        F.col("user_id").cast("bigint").alias("driver_id"),
        "user_name",
        F.coalesce(F.col("operations"), F.lit(0)).cast("bigint").alias("operations"),
        F.coalesce(F.col("trips_scored"), F.lit(0)).cast("bigint").alias("trips_scored"),
        s.alias("score"),
    ).withColumn("risk_level", labels.score_level(F.col("score")))


def operating_profile(valid_ops: DataFrame) -> DataFrame:
    """Per driver with valid operations: sorted distinct zones and hours, their counts and trips."""
    prof = valid_ops.groupBy("driver_id").agg(
        F.array_sort(F.collect_set(F.struct("zone_id", "zone_name"))).alias("zones"),
        F.array_sort(F.collect_set("hour")).alias("hours"),
        F.sum(F.coalesce(F.col("trips_in_period"), F.lit(0))).alias("total_trips"),
    )
    return prof.select(
        F.col("driver_id").cast("bigint"),
        "zones",
        "hours",
        F.size("zones").cast("int").alias("zone_count"),
        F.size("hours").cast("int").alias("hour_count"),
        F.col("total_trips").cast("bigint"),
    )


def operation_risk_band(valid_ops: DataFrame) -> DataFrame:
    """Each valid operation with its risk band."""
    return valid_ops.select(
        "id", "driver_id", "zone_id", "hour", "avg_risk_in_zone",
        labels.operation_band(F.col("avg_risk_in_zone")).alias("band"),
    )


def driver_trips_by_hour(valid_ops: DataFrame) -> DataFrame:
    """Trips per driver and hour of day across zones."""
    return valid_ops.groupBy("driver_id", "hour").agg(
        F.sum(F.coalesce(F.col("trips_in_period"), F.lit(0))).cast("bigint").alias("trips")
    )


def _report_columns(name: Column, profile_zones: Column, profile_hours: Column, trips: Column, sc: Column, lvl: Column):
    zones_text = labels.zone_list_text(profile_zones)
    hours_text = labels.hour_list_text(profile_hours)
    return (
        zones_text.alias("zones"),
        hours_text.alias("hours"),
        labels.report_message(name, zones_text, hours_text, sc, lvl).alias("message"),
        labels.report_explanation(F.size(profile_zones), zones_text, hours_text, trips, sc, lvl).alias("explanation"),
    )


def driver_risk_report(scores: DataFrame, ops: DataFrame, metrics: DataFrame) -> DataFrame:
    """Per derived driver with counted operations: profile text, score, level and prose."""
    cells = metrics.select("zone_id", "hour", "zone_name")
    counted = ops.join(cells, ["zone_id", "hour"])
    prof = counted.groupBy("driver_id").agg(
        F.array_sort(F.collect_set(F.struct("zone_id", "zone_name"))).alias("_zones"),
        F.array_sort(F.collect_set("hour")).alias("_hours"),
    )
    joined = scores.where(F.col("score").isNotNull()).join(prof, "driver_id")
    name = F.concat(F.lit("Driver "), F.col("driver_id").cast("string"))
    zones_text, hours_text, message, explanation = _report_columns(
        name, F.col("_zones"), F.col("_hours"), F.col("trips_scored"), F.col("score"), F.col("risk_level")
    )
    return joined.select(
        "driver_id",
        name.alias("driver_name"),
        zones_text,
        hours_text,
        F.size("_zones").cast("int").alias("zone_count"),
        F.size("_hours").cast("int").alias("hour_count"),
        F.col("trips_scored").cast("bigint").alias("total_trips"),
        "score",
        "risk_level",
        message,
        explanation,
    )


def stored_driver_report(scores: DataFrame, valid_ops: DataFrame) -> DataFrame:
    """Per account with a stored-history score: the scoring service's full answer."""
    prof = operating_profile(valid_ops)
    joined = scores.where(F.col("score").isNotNull()).join(prof.drop("total_trips"), "driver_id")
    zones_text, hours_text, message, explanation = _report_columns(
        F.col("user_name"), F.col("zones"), F.col("hours"), F.col("trips_scored"), F.col("score"), F.col("risk_level")
    )
    return joined.select(
        "driver_id",
        F.col("user_name").alias("name"),
        zones_text,
        hours_text,
        F.col("trips_scored").cast("bigint").alias("total_trips"),
        "score",
        "risk_level",
        message,
        explanation,
    )


def driver_report_for_id(driver_id: int, accounts: DataFrame, report: DataFrame) -> DataFrame:
    """One row for one id: its stored report, or why there is none, and which ids exist."""
    if driver_id is None:
        raise ValueError("a driver id is needed")
    ids = accounts.agg(
        F.min("user_id").cast("bigint").alias("min_id"),
        F.max("user_id").cast("bigint").alias("max_id"),
        F.count(F.lit(1)).cast("bigint").alias("drivers"),
        F.max(F.when(F.col("user_id") == driver_id, F.struct("user_name"))).alias("_account"),
    ).withColumn("driver_id", F.lit(driver_id).cast("bigint"))
    own = report.where(F.col("driver_id") == driver_id).drop("name")
    found = F.col("_account").isNotNull()
    no_report = F.when(
        found, F.format_string("%s has no recorded trips yet, so there is no score.", F.col("_account.user_name"))
    ).otherwise(F.format_string("No driver has id %d; ids run from %d to %d.", "driver_id", "min_id", "max_id"))
    return ids.join(own, "driver_id", "left").select(
        "driver_id",
        found.alias("found"),
        F.col("_account.user_name").alias("name"),
        *("zones", "hours", "total_trips", "score", "risk_level", "min_id", "max_id", "drivers"),
        F.coalesce("message", no_report).alias("message"),
        "explanation",
    )


def risk_level_distribution(spark, scores: DataFrame) -> DataFrame:
    """Drivers per risk level, NULL scores as 'Unscored'; always five rows."""
    order = [label for _, label in config.SCORE_LEVELS] + [config.TOP_SCORE_LEVEL, "Unscored"]
    levels = spark.createDataFrame([(i, lv) for i, lv in enumerate(order)], "_ord int, risk_level string")
    counts = scores.groupBy(F.coalesce(F.col("risk_level"), F.lit("Unscored")).alias("risk_level")).agg(
        F.count(F.lit(1)).alias("_n")
    )
    return levels.join(counts, "risk_level", "left").select(
        "risk_level", F.coalesce(F.col("_n"), F.lit(0)).cast("bigint").alias("drivers")
    )


def stored_vs_current_cell_risk(valid_ops: DataFrame, metrics: DataFrame) -> DataFrame:
    """Each valid stored operation next to its cell's current risk (0-1) and the drift."""
    cells = metrics.select("zone_id", "hour", (F.col("risk_score") / F.lit(100)).cast(RISK).alias("current_risk"))
    joined = valid_ops.join(cells, ["zone_id", "hour"], "left")
    return joined.select(
        "id",
        "driver_id",
        "zone_id",
        "hour",
        "avg_risk_in_zone",
        "current_risk",
        (F.col("avg_risk_in_zone") - F.col("current_risk")).cast(RISK).alias("drift"),
        F.coalesce(F.col("avg_risk_in_zone") > F.lit(1), F.lit(False)).alias("scale_suspect"),
    )


def high_risk_driver_operations(
    scores: DataFrame, ops: DataFrame, metrics: DataFrame, threshold: int = config.HIGH_RISK_THRESHOLD
) -> DataFrame:
    """Operations in high-risk cells of drivers whose level is the top one."""
    top = scores.where(F.col("risk_level") == config.TOP_SCORE_LEVEL).select("driver_id", "score")
    cells = metrics.where(F.col("risk_score") >= F.lit(threshold)).select("zone_id", "hour", "risk_score")
    return (
        ops.join(top, "driver_id")
        .join(cells, ["zone_id", "hour"])
        .select("driver_id", "zone_id", "hour", "trips_in_period", "risk_score", "score")
    )
