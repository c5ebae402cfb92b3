"""Named streaming jobs over a folder of raw tables.

Each function starts its streams over the folder's files with fresh state
below the shared checkpoint folder, lets them catch up with everything that has
landed (``availableNow``), and returns the result table as a batch DataFrame.
The same ``start_*`` calls with a fixed checkpoint folder and a landing folder
as source run them as continuous incremental jobs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabrisk import config
from cabrisk.operators import dimensions, loading, metrics
from cabrisk.plans.inputs import table_path
from cabrisk.session import run_dir
from cabrisk.sources.sinks import TableSet
from cabrisk.sources.trips import scan_zone_lookup
from cabrisk.streaming import trips as st

QUALITY_SCHEMA = (
    "src_row bigint, missing_key boolean, bad_location boolean, bad_distance boolean, bad_fare boolean, "
    "bad_passengers boolean, bad_duration boolean, future_pickup boolean"
)


def _trip_schema(spark: SparkSession, tables_dir: str):
    return spark.read.parquet(table_path(tables_dir, "trip_records")).schema


def stream_clean_state(spark: SparkSession, trips_path: str, checkpoint: str, schema):
    """Run the state stream until caught up: first row per trip key, medians, and the trips' columns."""
    st.run_until_caught_up(st.start_clean_state(spark, trips_path, checkpoint, schema))
    columns = schema.fieldNames()
    return *st.read_clean_state(spark, checkpoint, columns), columns


def streaming_clean_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean trips kept current as trip files land; the published version equals the batch cleaning."""
    base = run_dir(spark, "streaming_clean_trips")
    trips = table_path(tables_dir, "trip_records")
    lookup = scan_zone_lookup(spark, table_path(tables_dir, "zone_lookup"))
    first, medians, columns = stream_clean_state(spark, trips, f"{base}/checkpoint", _trip_schema(spark, tables_dir))
    clean = st.clean_from_state(first, medians, lookup, columns)
    store = TableSet(spark, f"{base}/published")
    run_id = store.begin()
    written = store.write(run_id, "clean_trips", clean)
    store.commit(run_id, ["clean_trips"], config.DEFAULT_RULES.as_of)
    return store.read("clean_trips")


def streaming_zone_hour_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips per pickup zone and hour of day over everything that has arrived, late rows included."""
    base = run_dir(spark, "streaming_zone_hour_counts")
    trips = table_path(tables_dir, "trip_records")
    lookup = scan_zone_lookup(spark, table_path(tables_dir, "zone_lookup"))
    first, medians, columns = stream_clean_state(spark, trips, f"{base}/checkpoint", _trip_schema(spark, tables_dir))
    clean = st.clean_from_state(first, medians, lookup, columns)
    zones = dimensions.zone_dimension(lookup)
    zoned = metrics.trips_with_zone(loading.load_trip_table(clean), dimensions.location_dimension(lookup, zones))
    return zoned.groupBy("zone_id", "hour").agg(F.count(F.lit(1)).cast("bigint").alias("trip_count"))


def streaming_trip_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A live quality feed: each distinct arriving raw trip with its missing-key and range flags."""
    base = run_dir(spark, "streaming_trip_quality")
    lookup = scan_zone_lookup(spark, table_path(tables_dir, "zone_lookup"))
    q = st.start_trip_quality(
        spark,
        table_path(tables_dir, "trip_records"),
        lookup,
        f"{base}/flags",
        f"{base}/checkpoints/flags",
        _trip_schema(spark, tables_dir),
    )
    st.run_until_caught_up(q)
    return spark.read.schema(QUALITY_SCHEMA).parquet(f"{base}/flags")


def streaming_text_feed_parse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The text feed parsed as it arrives; unreadable rows are also kept raw in a quarantine table."""
    base = run_dir(spark, "streaming_text_feed_parse")
    q = st.start_text_feed_parse(
        spark,
        table_path(tables_dir, "trip_feed_text"),
        f"{base}/typed",
        f"{base}/quarantine",
        f"{base}/checkpoints/parse",
    )
    st.run_until_caught_up(q)
    return spark.read.parquet(f"{base}/typed").drop("epoch")


def streaming_dedup_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per distinct trip key from the arriving raw feed: the first delivery's raw values."""
    base = run_dir(spark, "streaming_dedup_trips")
    trips = table_path(tables_dir, "trip_records")
    first, _, _ = stream_clean_state(spark, trips, f"{base}/checkpoint", _trip_schema(spark, tables_dir))
    return first.select(
        "src_row",
        "VendorID",
        "tpep_pickup_datetime",
        "tpep_dropoff_datetime",
        "passenger_count",
        "trip_distance",
        "PULocationID",
        "DOLocationID",
        "fare_amount",
        "total_amount",
    )
