"""The zone-by-hour-of-day risk grid and its headline figures.

A cell is ``(zone_id, hour of pickup)`` with all dates pooled.  The trips are
read once: a single partially aggregated ``groupBy`` reduces them to per-cell
partials (trip count, summed whole minutes, and the exact decimal sums of fares
and squared fares).  Everything after that -- exposure, congestion, the per-zone
fare volatility, the global normalizers, the risk and the 24-hour fill -- runs on
at most zones x 24 rows, so it costs the same at any data size.

Each stored metric is rounded half-up to two places before the next one reads
it, as the values are kept in ``DECIMAL(10,2)`` columns.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cabrisk import config
from cabrisk.functions.rounding import div_round, double_half_up, to_units
from cabrisk.operators.dimensions import zone_hour_grid

METRIC = "decimal(10,2)"


def _zero() -> Column:
    return F.lit(0).cast(METRIC)

METRIC_COLUMNS = (
    "zone_id",
    "hour",
    "zone_name",
    "trip_count",
    "exposure_index",
    "avg_trip_duration",
    "congestion_index",
    "revenue_volatility",
    "risk_score",
)


# Exact sums over trips that can be added up and taken away.
PARTIALS = ("trip_count", "_minutes", "_fares", "_fare_sum", "_fare_sq")


def trips_with_zone(trips: DataFrame, locations: DataFrame) -> DataFrame:
    """Trips whose pickup location has a zone, with that zone and the pickup hour."""
    locs = locations.where(F.col("zone_id").isNotNull()).select(
        F.col("loc_id").alias("_loc"), "zone_id", F.col("zone_name").alias("_zone_name")
    )
    joined = trips.join(locs, trips["pickup_location_id"] == locs["_loc"])
    return joined.select(
        "trip_id",
        "pickup_location_id",
        "zone_id",
        F.col("_zone_name").alias("zone_name"),
        F.hour("pickup_time").cast("int").alias("hour"),
        "pickup_time",
        "dropoff_time",
        "fare_amount",
    )


def partial_sums(trips: DataFrame, *by: str) -> DataFrame:
    """Per group of trips: their number, summed elapsed whole minutes, and exact fare sums."""
    minutes = F.timestamp_diff("MINUTE", F.col("pickup_time"), F.col("dropoff_time"))
    fare = F.col("fare_amount").cast("decimal(12,2)")
    return trips.groupBy(*by).agg(
        F.count(F.lit(1)).alias("trip_count"),
        F.sum(minutes).alias("_minutes"),
        F.count(fare).alias("_fares"),
        F.sum(fare).alias("_fare_sum"),
        F.sum(fare * fare).alias("_fare_sq"),
    )


def cell_partials(zoned: DataFrame) -> DataFrame:
    """The partial sums of every non-empty cell."""
    return partial_sums(zoned, "zone_id", "hour")


def trip_sums(trips: DataFrame) -> DataFrame:
    """Partial sums of the trip table by vendor, pickup location and hour.

    The grid, the headline figures, the drivers and their operations all follow from
    these few rows, to which trips can be added and from which they can be taken away.
    """
    return partial_sums(trips.withColumn("hour", F.hour("pickup_time").cast("int")), "vendor_id", "pickup_location_id", "hour")


def add_sums(sums: DataFrame, *by: str) -> DataFrame:
    """Partial sums of larger groups, or of several sets of trips; groups left without trips go."""
    added = sums.groupBy(*by).agg(*[F.sum(c).cast(sums.schema[c].dataType).alias(c) for c in PARTIALS])
    return added.where("trip_count <> 0")


def negative_sums(sums: DataFrame) -> DataFrame:
    """Sums that take their trips away when added to others."""
    return sums.withColumns({c: (-F.col(c)).cast(sums.schema[c].dataType) for c in PARTIALS})


def cells_of_sums(sums: DataFrame, locations: DataFrame) -> DataFrame:
    """The partial sums of every non-empty cell, from those by pickup location."""
    locs = locations.where(F.col("zone_id").isNotNull()).select(F.col("loc_id").alias("pickup_location_id"), "zone_id")
    return add_sums(sums.join(locs, "pickup_location_id"), "zone_id", "hour")


def population_stddev(n: Column, s: Column, sq: Column) -> Column:
    """Population standard deviation from a count, a sum and a sum of squares.

    The variance numerator ``n*sq - s*s`` is formed in exact decimals, so no
    cancellation error enters before the final square root.
    """
    num = n.cast("decimal(20,0)") * sq - s * s
    var = num.cast("double") / (n.cast("double") * n.cast("double"))
    return F.when(n > 0, F.sqrt(F.greatest(var, F.lit(0.0))))


def _weight_parts() -> tuple[int, int, int, int]:
    """Integer form of the risk weights: (scale, exposure, congestion, volatility)."""
    we = Decimal(config.EXPOSURE_WEIGHT)
    exp = -we.as_tuple().exponent if we.as_tuple().exponent < 0 else 0
    scale = 10**exp
    return scale, int(we * scale), int(config.CONGESTION_WEIGHT), int(config.VOLATILITY_WEIGHT)


def risk_score(exposure: Column, congestion: Column, volatility: Column, cmax: Column, vmax: Column) -> Column:
    """``w_e*exposure + w_c*congestion/cmax + w_v*volatility/vmax`` rounded half-up, exactly.

    All five inputs have two places; in hundredths the sum is one fraction of
    integers, which :func:`div_round` rounds without intermediate truncation.
    Pass plain column references: each input appears several times.
    """
    scale, we, wc, wv = _weight_parts()
    e, c, v = to_units(exposure, 2), to_units(congestion, 2), to_units(volatility, 2)
    cm, vm = to_units(cmax, 2), to_units(vmax, 2)
    num = F.lit(we) * e * cm * vm + F.lit(100 * scale * wc) * c * vm + F.lit(100 * scale * wv) * v * cm
    den = F.lit(100 * scale) * cm * vm
    return div_round(num, den, 2).cast(METRIC)


def nonempty_cells(partials: DataFrame) -> DataFrame:
    """Metrics of every cell with trips (before the 24-hour fill), from its partial sums.

    Each step is its own projection over named columns, so the plan stays
    small; the windows run over the cells frame, at most zones x 24 rows.
    """
    per_zone = Window.partitionBy("zone_id")
    per_hour = Window.partitionBy("hour")
    everywhere = Window.partitionBy()
    cells = partials.select(
        "zone_id",
        "hour",
        "trip_count",
        "_minutes",
        F.max("trip_count").over(per_hour).alias("_hour_max"),
        F.sum("_fares").over(per_zone).alias("_zone_n"),
        F.sum("_fare_sum").over(per_zone).alias("_zone_sum"),
        F.sum("_fare_sq").over(per_zone).alias("_zone_sq"),
    )
    step1 = cells.select(
        "zone_id",
        "hour",
        F.col("trip_count").cast("bigint").alias("trip_count"),
        div_round(F.col("trip_count") * F.lit(100), F.col("_hour_max"), 2).cast(METRIC).alias("exposure_index"),
        div_round(F.col("_minutes"), F.col("trip_count"), 2).cast(METRIC).alias("avg_trip_duration"),
        population_stddev(F.col("_zone_n"), F.col("_zone_sum"), F.col("_zone_sq")).alias("_vol"),
    )
    step2 = step1.select(
        "zone_id",
        "hour",
        "trip_count",
        "exposure_index",
        "avg_trip_duration",
        F.coalesce(double_half_up(F.col("_vol"), 2), F.lit(0)).cast(METRIC).alias("revenue_volatility"),
        F.round(
            F.coalesce(F.col("avg_trip_duration"), _zero()) * F.coalesce(F.col("exposure_index"), _zero()) / F.lit(100),
            2,
        )
        .cast(METRIC)
        .alias("congestion_index"),
    )
    one = F.lit(1).cast(METRIC)
    step3 = step2.select(
        "*",
        F.coalesce(F.nullif(F.max("congestion_index").over(everywhere), _zero()), one).alias("_cmax"),
        F.coalesce(F.nullif(F.max("revenue_volatility").over(everywhere), _zero()), one).alias("_vmax"),
    )
    return step3.select(
        "zone_id",
        "hour",
        "trip_count",
        "exposure_index",
        "avg_trip_duration",
        "congestion_index",
        "revenue_volatility",
        risk_score(
            F.coalesce(F.col("exposure_index"), _zero()),
            F.col("congestion_index"),
            F.col("revenue_volatility"),
            F.col("_cmax"),
            F.col("_vmax"),
        ).alias("risk_score"),
    )


def zone_hourly_metrics(zoned: DataFrame, zones: DataFrame) -> DataFrame:
    """The filled grid of trips that have a zone."""
    return filled_grid(cell_partials(zoned), zones)


def filled_grid(partials: DataFrame, zones: DataFrame) -> DataFrame:
    """Every zone of ``zones`` for every hour, empty cells all 0."""
    cells = nonempty_cells(partials)
    grid = zone_hour_grid(zones, config.HOURS_PER_DAY)
    joined = grid.join(cells, ["zone_id", "hour"], "left")
    return joined.select(
        F.col("zone_id").cast("int").alias("zone_id"),
        F.col("hour").cast("int").alias("hour"),
        "zone_name",
        F.coalesce(F.col("trip_count"), F.lit(0)).cast("bigint").alias("trip_count"),
        *[
            F.coalesce(F.col(c), _zero()).cast(METRIC).alias(c)
            for c in ("exposure_index", "avg_trip_duration", "congestion_index", "revenue_volatility", "risk_score")
        ],
    )


def zone_hourly_risk(metrics: DataFrame) -> DataFrame:
    """Five-column risk view of the grid."""
    return metrics.select("zone_id", "hour", "zone_name", "risk_score", "trip_count")


def zone_hourly_details(metrics: DataFrame) -> DataFrame:
    """Detail view with ``stability_score = 100 - risk_score``."""
    return metrics.select(
        "zone_id",
        "hour",
        "zone_name",
        "trip_count",
        "exposure_index",
        "avg_trip_duration",
        "revenue_volatility",
        "risk_score",
        (F.lit(100).cast(METRIC) - F.coalesce(F.col("risk_score"), _zero())).cast(METRIC).alias("stability_score"),
    )


def nonempty_cell_count(zoned: DataFrame, zones: DataFrame) -> DataFrame:
    """Cells with trips, next to the size of the full grid."""
    cells = zoned.select("zone_id", "hour").distinct().agg(F.count(F.lit(1)).alias("cells"))
    grid = zones.agg((F.count(F.lit(1)) * F.lit(config.HOURS_PER_DAY)).alias("grid_cells")).scalar()
    return cells.select(F.col("cells").cast("bigint"), grid.cast("bigint").alias("grid_cells"))


def trips_by_hour(trips: DataFrame) -> DataFrame:
    """Trips per pickup hour over the whole trip table; empty hours are absent."""
    return (
        trips.groupBy(F.hour("pickup_time").cast("int").alias("hour"))
        .agg(F.count(F.lit(1)).cast("bigint").alias("trips"))
    )


def overview(trips: DataFrame, metrics: DataFrame, threshold: int = config.HIGH_RISK_THRESHOLD) -> DataFrame:
    """Total trips, high-risk zones, hour of the busiest cell and mean positive volatility."""
    return headline_figures(trips.agg(F.count(F.lit(1))).scalar(), metrics, threshold)


def headline_figures(total: Column, metrics: DataFrame, threshold: int = config.HIGH_RISK_THRESHOLD) -> DataFrame:
    """The overview, given the number of all trips."""
    busy = F.col("trip_count") > 0
    # min_by skips rows whose ordering is NULL, which leaves out empty cells.
    peak = F.min_by(F.col("hour"), F.when(busy, F.struct(-F.col("trip_count"), F.col("zone_id"), F.col("hour"))))
    positive = F.col("revenue_volatility") > 0
    vol_sum = F.sum(F.when(positive, F.col("revenue_volatility")))
    vol_n = F.count_if(positive)
    agg = metrics.agg(
        F.count_distinct(F.when(F.col("risk_score") >= F.lit(threshold), F.col("zone_id"))).alias("_hr"),
        peak.alias("_peak"),
        vol_sum.alias("_vs"),
        vol_n.alias("_vn"),
    )
    return agg.select(
        total.cast("bigint").alias("total_trips"),
        F.col("_hr").cast("bigint").alias("high_risk_zones_count"),
        F.coalesce(F.col("_peak"), F.lit(0)).cast("int").alias("peak_exposure_hour"),
        F.coalesce(div_round(to_units(F.col("_vs"), 2), F.col("_vn") * F.lit(100), 2), F.lit(0))
        .cast(METRIC)
        .alias("revenue_volatility_score"),
    )


def high_risk_zones(metrics: DataFrame, threshold: int = config.HIGH_RISK_THRESHOLD) -> DataFrame:
    """Zones reaching the threshold in some hour, with their peak risk and how many hours."""
    hot = metrics.where(F.col("risk_score") >= F.lit(threshold))
    return hot.groupBy("zone_id", "zone_name").agg(
        F.max("risk_score").cast(METRIC).alias("max_risk"),
        F.count(F.lit(1)).cast("int").alias("high_risk_hours"),
    )


def hourly_density(spark, metrics: DataFrame) -> DataFrame:
    """Trips with a zone summed per hour; always 24 rows, 0 where no trips."""
    sums = metrics.groupBy("hour").agg(F.sum("trip_count").alias("_t"))
    hours = spark.range(config.HOURS_PER_DAY).select(F.col("id").cast("int").alias("hour"))
    return hours.join(sums, "hour", "left").select(
        "hour", F.coalesce(F.col("_t"), F.lit(0)).cast("bigint").alias("trips")
    )


def zone_hour_extremes(spark, metrics: DataFrame) -> DataFrame:
    """Busiest cell, busiest hour and riskiest cell, ties to lowest zone then hour."""
    busy = F.col("trip_count") > 0
    cells = metrics.agg(
        F.min_by(F.struct("zone_id", "hour"), F.when(busy, F.struct(-F.col("trip_count"), "zone_id", "hour")))
        .alias("_busy"),
        F.min_by(F.struct("zone_id", "hour"), F.when(busy, F.struct(-F.col("risk_score"), "zone_id", "hour")))
        .alias("_risky"),
        F.count_if(busy).alias("_n"),
    )
    density = hourly_density(spark, metrics)
    busiest_hour = density.agg(F.min_by("hour", F.struct(-F.col("trips"), "hour"))).scalar()
    return cells.select(
        F.col("_busy.zone_id").cast("int").alias("busiest_cell_zone_id"),
        F.col("_busy.hour").cast("int").alias("busiest_cell_hour"),
        F.when(F.col("_n") > 0, busiest_hour).cast("int").alias("busiest_hour"),
        F.col("_risky.zone_id").cast("int").alias("riskiest_cell_zone_id"),
        F.col("_risky.hour").cast("int").alias("riskiest_cell_hour"),
    )


def zone_daily_trips(zoned: DataFrame) -> DataFrame:
    """Trips and fare volatility per zone and pickup date.

    The risk grid pools all dates into hours of the day; this view keeps the
    dates apart, to show whether a zone's pooled figures hide a trend.  One
    partially aggregated pass; volatility is the population standard deviation
    of fares, rounded half-up to cents.
    """
    fare = F.col("fare_amount").cast("decimal(12,2)")
    day = zoned.groupBy("zone_id", "zone_name", F.to_date("pickup_time").alias("pickup_date")).agg(
        F.count(F.lit(1)).alias("trips"),
        F.count(fare).alias("_n"),
        F.sum(fare).alias("_s"),
        F.sum(fare * fare).alias("_sq"),
    )
    return day.select(
        F.col("zone_id").cast("int"),
        "zone_name",
        "pickup_date",
        F.col("trips").cast("bigint"),
        F.coalesce(double_half_up(population_stddev(F.col("_n"), F.col("_s"), F.col("_sq")), 2), F.lit(0))
        .cast(METRIC)
        .alias("fare_volatility"),
    )
