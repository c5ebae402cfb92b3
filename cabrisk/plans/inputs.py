"""The lazily built frames of one tables folder.

:class:`TripRiskTables` reads the raw inputs from a folder of Parquet files
(``trip_records``, ``trip_corrections``, ``trip_drivers``, ``trip_feed_text``,
``zone_lookup``, ``driver_accounts``, ``work_history``) and derives every intermediate frame on first use.  Nothing
runs until an action is called on a returned frame; frames used by several
outputs are defined once, so one query plan can reuse their exchanges.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabrisk import config
from cabrisk.config import CleaningRules
from cabrisk.operators import cleaning, dimensions, drivers, loading, metrics, text_feed
from cabrisk.sources import drivers as driver_sources
from cabrisk.sources import trips as trip_sources


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


class TripRiskTables:
    """Inputs and derived frames for one folder of raw tables."""

    def __init__(
        self,
        spark: SparkSession,
        tables_dir: str,
        rules: CleaningRules = config.DEFAULT_RULES,
        raw_trips: DataFrame | None = None,
    ):
        self.spark = spark
        self.tables_dir = tables_dir
        self.rules = rules
        if raw_trips is not None:
            self.raw_trips = raw_trips

    # -- raw inputs -------------------------------------------------------
    @cached_property
    def raw_trips(self) -> DataFrame:
        return trip_sources.scan_trips_parquet(self.spark, table_path(self.tables_dir, "trip_records"))

    @cached_property
    def raw_text(self) -> DataFrame:
        return trip_sources.scan_trip_feed_text(self.spark, table_path(self.tables_dir, "trip_feed_text"))

    @cached_property
    def lookup(self) -> DataFrame:
        return trip_sources.scan_zone_lookup(self.spark, table_path(self.tables_dir, "zone_lookup"))

    @cached_property
    def accounts(self) -> DataFrame:
        return driver_sources.scan_driver_accounts(self.spark, table_path(self.tables_dir, "driver_accounts"))

    @cached_property
    def history(self) -> DataFrame:
        return driver_sources.scan_work_history(self.spark, table_path(self.tables_dir, "work_history"))

    @cached_property
    def corrections(self) -> DataFrame:
        return trip_sources.scan_trips_parquet(self.spark, table_path(self.tables_dir, "trip_corrections"))

    @cached_property
    def corrected_trips(self) -> DataFrame:
        """Raw trips with later corrections in place of the rows they replace."""
        return trip_sources.replace_rows(self.raw_trips, self.corrections)

    @cached_property
    def trip_drivers(self) -> DataFrame:
        return driver_sources.scan_trip_drivers(self.spark, table_path(self.tables_dir, "trip_drivers"))

    # -- dimensions -------------------------------------------------------
    @cached_property
    def zones(self) -> DataFrame:
        return dimensions.zone_dimension(self.lookup)

    @cached_property
    def locations(self) -> DataFrame:
        return dimensions.location_dimension(self.lookup, self.zones)

    # -- cleaning ---------------------------------------------------------
    @cached_property
    def cleaning(self) -> cleaning.CleaningRun:
        return cleaning.clean(self.raw_trips, self.lookup, self.rules)

    @cached_property
    def parsed_text(self) -> DataFrame:
        return text_feed.parse_trip_feed(self.raw_text)

    @cached_property
    def text_cleaning(self) -> cleaning.CleaningRun:
        return cleaning.clean(
            self.parsed_text,
            self.lookup,
            self.rules,
            key=text_feed.TEXT_TRIP_KEY,
            output_columns=text_feed.FEED_COLUMNS,
        )

    @property
    def clean(self) -> DataFrame:
        return self.cleaning.clean

    # -- trip table and grid ----------------------------------------------
    @cached_property
    def trip_table(self) -> DataFrame:
        return loading.load_trip_table(self.clean)

    @cached_property
    def text_trip_table(self) -> DataFrame:
        return loading.load_trip_table(self.text_cleaning.clean)

    @cached_property
    def zoned(self) -> DataFrame:
        return metrics.trips_with_zone(self.trip_table, self.locations)

    @cached_property
    def metrics(self) -> DataFrame:
        return metrics.zone_hourly_metrics(self.zoned, self.zones)

    @cached_property
    def details(self) -> DataFrame:
        return metrics.zone_hourly_details(self.metrics)

    # -- derived drivers ---------------------------------------------------
    @cached_property
    def drivers(self) -> DataFrame:
        return dimensions.driver_dimension(self.trip_table)

    @cached_property
    def operations(self) -> DataFrame:
        return drivers.seed_driver_operations(self.trip_table, self.locations, self.metrics, self.drivers)

    @cached_property
    def driver_scores(self) -> DataFrame:
        return drivers.driver_risk_scores(self.drivers, self.operations, self.metrics)

    # -- stored driver history --------------------------------------------
    @cached_property
    def valid_operations(self) -> DataFrame:
        return drivers.valid_operations(self.history, self.zones)

    @cached_property
    def stored_scores(self) -> DataFrame:
        return drivers.stored_history_scores(self.accounts, self.valid_operations)

    def location_zone(self, location_id: int):
        """The zone id of one lookup location, as a scalar subquery."""
        return self.locations.where(F.col("loc_id") == F.lit(location_id)).select("zone_id").scalar()
