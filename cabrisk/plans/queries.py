"""Named batch jobs over a folder of raw tables.

Each function takes ``(spark, tables_dir)`` and returns a lazy DataFrame; the
caller decides when to act on it.  ``tables_dir`` holds ``trip_records``,
``trip_feed_text``, ``zone_lookup``, ``driver_accounts`` and ``work_history``
as Parquet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabrisk import config
from cabrisk.operators import cleaning, dimensions, drivers, loading, lookups, metrics, quality, text_feed
from cabrisk.plans.inputs import TripRiskTables, table_path
from cabrisk.sources.ordinal import row_ordinal as _row_ordinal
from cabrisk.sources.trips import scan_unnumbered_trips

# The dashboard opens on this hour, and the airport loop is this lookup location.
DASHBOARD_HOUR = 17
AIRPORT_LOCATION = 132
SAMPLE_DRIVER = 1


def _t(spark: SparkSession, tables_dir: str, rules=config.DEFAULT_RULES) -> TripRiskTables:
    return TripRiskTables(spark, tables_dir, rules)


# -- cleaning and audit ----------------------------------------------------------


def clean_trips(spark, tables_dir) -> DataFrame:
    """Clean raw typed trips: drop missing keys, impute, deduplicate, drop rule breakers, normalize."""
    return _t(spark, tables_dir).clean


def clean_trips_from_text(spark, tables_dir) -> DataFrame:
    """The text export cleaned by the same rules after each value is parsed."""
    return _t(spark, tables_dir).text_cleaning.clean


def clean_unnumbered_trips(spark, tables_dir) -> DataFrame:
    """Trips cleaned as from an ordinary file: of repeated trips the first in file order stays."""
    raw = scan_unnumbered_trips(spark, table_path(tables_dir, "trip_records"))
    return cleaning.clean(raw, _t(spark, tables_dir).lookup).clean.withColumnRenamed("src_row", "file_row")


def source_profile(spark, tables_dir) -> DataFrame:
    t = _t(spark, tables_dir)
    return quality.source_profile(t.raw_trips, t.lookup)


def null_profile(spark, tables_dir) -> DataFrame:
    return quality.null_profile(_t(spark, tables_dir).raw_trips)


def range_profile(spark, tables_dir) -> DataFrame:
    return quality.range_profile(_t(spark, tables_dir).cleaning.deduped)


def issue_samples(spark, tables_dir) -> DataFrame:
    return quality.issue_samples(_t(spark, tables_dir).cleaning)


def stage_counts(spark, tables_dir) -> DataFrame:
    return quality.stage_counts(quality.audit_counts(_t(spark, tables_dir).cleaning))


def exclusion_breakdown(spark, tables_dir) -> DataFrame:
    return quality.exclusion_breakdown(quality.audit_counts(_t(spark, tables_dir).cleaning))


def retention_summary(spark, tables_dir) -> DataFrame:
    return quality.retention_summary(quality.audit_counts(_t(spark, tables_dir).cleaning))


def what_if_cleaning_bounds(spark, tables_dir) -> DataFrame:
    """Retention under the stricter bounds, next to the final count under the defaults."""
    strict = quality.retention_summary(quality.audit_counts(_t(spark, tables_dir, config.STRICT_RULES).cleaning))
    default_final = quality.audit_counts(_t(spark, tables_dir).cleaning).select("final_count").scalar()
    return strict.withColumn("default_final_count", default_final.cast("bigint"))


def field_statistics(spark, tables_dir) -> DataFrame:
    return quality.field_statistics(_t(spark, tables_dir).clean)


def trips_missing_critical(spark, tables_dir) -> DataFrame:
    return quality.trips_missing_critical(_t(spark, tables_dir).raw_trips)


def imputation_medians(spark, tables_dir) -> DataFrame:
    return quality.imputation_medians(_t(spark, tables_dir).cleaning)


def approx_imputation_medians(spark, tables_dir) -> DataFrame:
    return quality.approx_imputation_medians(_t(spark, tables_dir).cleaning)


def approx_clean_field_medians(spark, tables_dir) -> DataFrame:
    return quality.approx_clean_field_medians(_t(spark, tables_dir).clean)


def approx_distinct_trip_keys(spark, tables_dir) -> DataFrame:
    return quality.approx_distinct_trip_keys(_t(spark, tables_dir).raw_trips)


def duplicate_trip_removals(spark, tables_dir) -> DataFrame:
    run = _t(spark, tables_dir).cleaning
    return cleaning.duplicate_removals(run.complete, run.key).select(
        F.col("src_row").cast("bigint"), F.col("kept_src_row").cast("bigint")
    )


def rule_hits(spark, tables_dir) -> DataFrame:
    return quality.rule_hits(_t(spark, tables_dir).cleaning)


def rule_hits_by_pickup_zone(spark, tables_dir) -> DataFrame:
    t = _t(spark, tables_dir)
    return quality.rule_hits_by_pickup_zone(t.cleaning, t.locations)


def unparsable_timestamps(spark, tables_dir) -> DataFrame:
    return text_feed.unparsable_timestamps(_t(spark, tables_dir).raw_text)


def row_ordinal(spark, tables_dir) -> DataFrame:
    """The text export's rows numbered 0.. in file order."""
    scan = spark.read.parquet(table_path(tables_dir, "trip_feed_text"))
    return _row_ordinal(scan).select("ordinal", F.col("src_row").cast("bigint"))


def load_rejects(spark, tables_dir) -> DataFrame:
    """Clean text-export rows the trip table cannot hold: first five with cause, and the total."""
    return loading.load_rejects(_t(spark, tables_dir).text_cleaning.clean)


def load_trip_table(spark, tables_dir) -> DataFrame:
    return _t(spark, tables_dir).trip_table


def audit_document(spark, tables_dir) -> DataFrame:
    """The cleaning run's nested audit document, stamped with the run's as-of time."""
    t = _t(spark, tables_dir)
    run = t.cleaning
    counts = quality.audit_counts(run)
    return quality.audit_document(
        counts, quality.issue_samples(run), quality.field_statistics(run.clean), t.rules.as_of.isoformat()
    )


def constraint_violations(spark, tables_dir) -> DataFrame:
    t = _t(spark, tables_dir)
    return quality.constraint_violations(t.history, t.accounts, t.zones)


# -- dimensions and grid -------------------------------------------------------


def zone_dimension(spark, tables_dir) -> DataFrame:
    return _t(spark, tables_dir).zones


def location_dimension(spark, tables_dir) -> DataFrame:
    return _t(spark, tables_dir).locations


def trips_with_zone(spark, tables_dir) -> DataFrame:
    return _t(spark, tables_dir).zoned


def zone_hourly_metrics(spark, tables_dir) -> DataFrame:
    return _t(spark, tables_dir).metrics


def text_feed_zone_hourly_metrics(spark, tables_dir) -> DataFrame:
    """The risk grid built from the text export instead of the typed file."""
    t = _t(spark, tables_dir)
    zoned = metrics.trips_with_zone(t.text_trip_table, t.locations)
    return metrics.zone_hourly_metrics(zoned, t.zones)


def zone_hourly_risk(spark, tables_dir) -> DataFrame:
    return metrics.zone_hourly_risk(_t(spark, tables_dir).metrics)


def zone_hourly_details(spark, tables_dir) -> DataFrame:
    return _t(spark, tables_dir).details


def nonempty_cell_count(spark, tables_dir) -> DataFrame:
    t = _t(spark, tables_dir)
    return metrics.nonempty_cell_count(t.zoned, t.zones)


def trips_by_hour(spark, tables_dir) -> DataFrame:
    return metrics.trips_by_hour(_t(spark, tables_dir).trip_table)


def overview_kpis(spark, tables_dir) -> DataFrame:
    t = _t(spark, tables_dir)
    return metrics.overview(t.trip_table, t.metrics)


def high_risk_zones(spark, tables_dir) -> DataFrame:
    return metrics.high_risk_zones(_t(spark, tables_dir).metrics)


def hourly_density(spark, tables_dir) -> DataFrame:
    return metrics.hourly_density(spark, _t(spark, tables_dir).metrics)


def zone_hour_extremes(spark, tables_dir) -> DataFrame:
    return metrics.zone_hour_extremes(spark, _t(spark, tables_dir).metrics)


def riskiest_zones_at_17(spark, tables_dir) -> DataFrame:
    """The dashboard's opening question: the ten riskiest zones at 17:00."""
    t = _t(spark, tables_dir)
    return lookups.top_zones(t.metrics, t.zones, k=10, hour=DASHBOARD_HOUR).drop("hour")


def top_zones_by_hour(spark, tables_dir) -> DataFrame:
    t = _t(spark, tables_dir)
    return lookups.top_zones(t.metrics, t.zones, k=10)


def zone_detail(spark, tables_dir) -> DataFrame:
    """All 24 hours of the airport loop's zone."""
    t = _t(spark, tables_dir)
    return lookups.zone_detail(t.details, t.location_zone(AIRPORT_LOCATION))


# -- derived drivers -------------------------------------------------------------


def driver_dimension(spark, tables_dir) -> DataFrame:
    return _t(spark, tables_dir).drivers


def seed_driver_operations(spark, tables_dir) -> DataFrame:
    return _t(spark, tables_dir).operations


def drivers_without_operations(spark, tables_dir) -> DataFrame:
    t = _t(spark, tables_dir)
    return drivers.drivers_without_operations(t.drivers, t.operations)


def driver_risk_scores(spark, tables_dir) -> DataFrame:
    return _t(spark, tables_dir).driver_scores


def driver_risk_report(spark, tables_dir) -> DataFrame:
    t = _t(spark, tables_dir)
    return drivers.driver_risk_report(t.driver_scores, t.operations, t.metrics)


def risk_level_distribution(spark, tables_dir) -> DataFrame:
    return drivers.risk_level_distribution(spark, _t(spark, tables_dir).driver_scores)


def high_risk_driver_operations(spark, tables_dir) -> DataFrame:
    t = _t(spark, tables_dir)
    return drivers.high_risk_driver_operations(t.driver_scores, t.operations, t.metrics)


# -- stored driver history -------------------------------------------------------


def valid_operations(spark, tables_dir) -> DataFrame:
    return _t(spark, tables_dir).valid_operations


def accounts_without_history(spark, tables_dir) -> DataFrame:
    t = _t(spark, tables_dir)
    return lookups.accounts_without_history(t.accounts, t.history)


def driver_history(spark, tables_dir) -> DataFrame:
    t = _t(spark, tables_dir)
    return lookups.driver_history(t.accounts, t.history, SAMPLE_DRIVER)


def driver_id_range(spark, tables_dir) -> DataFrame:
    return lookups.driver_id_range(_t(spark, tables_dir).accounts)


def driver_summary(spark, tables_dir) -> DataFrame:
    t = _t(spark, tables_dir)
    return lookups.driver_summary(t.accounts, t.history)


def operating_profile(spark, tables_dir) -> DataFrame:
    t = _t(spark, tables_dir)
    with_account = t.valid_operations.join(
        t.accounts.select(F.col("user_id").alias("driver_id")), "driver_id", "left_semi"
    )
    return drivers.operating_profile(with_account)


def operation_risk_band(spark, tables_dir) -> DataFrame:
    return drivers.operation_risk_band(_t(spark, tables_dir).valid_operations)


def driver_trips_by_hour(spark, tables_dir) -> DataFrame:
    return drivers.driver_trips_by_hour(_t(spark, tables_dir).valid_operations)


def stored_history_driver_scores(spark, tables_dir) -> DataFrame:
    return _t(spark, tables_dir).stored_scores


def stored_driver_report(spark, tables_dir) -> DataFrame:
    t = _t(spark, tables_dir)
    return drivers.stored_driver_report(t.stored_scores, t.valid_operations)


def driver_report_for_id(spark, tables_dir, driver_id: int = SAMPLE_DRIVER) -> DataFrame:
    """The stored report of one driver, or the ids that exist if there is no such driver."""
    t = _t(spark, tables_dir)
    return drivers.driver_report_for_id(driver_id, t.accounts, stored_driver_report(spark, tables_dir))


def stored_vs_current_cell_risk(spark, tables_dir) -> DataFrame:
    t = _t(spark, tables_dir)
    return drivers.stored_vs_current_cell_risk(t.valid_operations, t.metrics)


# -- driver accounts by their own trips ---------------------------------------------


def account_scores_from_trips(spark, tables_dir) -> DataFrame:
    """Every driver account scored by the trips that name it as their driver.

    Zoned trips and drivers are stored in buckets by trip, and the accounts' operations
    as a table of their own.
    """
    from uuid import uuid4

    from cabrisk.operators import accounts
    from cabrisk.session import run_dir

    t = _t(spark, tables_dir)
    folder, run = run_dir(spark, "account_scores"), uuid4().hex
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    named = t.trip_drivers.select((F.col("src_row") + 1).alias("trip_id"), "driver_id")
    zoned = accounts.store_by_trip(t.zoned, f"zoned_trips_{run}", f"{folder}/zoned_trips", buckets)
    named = accounts.store_by_trip(named, f"trip_drivers_{run}", f"{folder}/trip_drivers", buckets)
    grid = metrics.zone_hourly_metrics(zoned, t.zones)
    accounts.account_operations(zoned, named, t.accounts, grid).write.parquet(f"{folder}/operations")
    return accounts.account_scores(t.accounts, spark.read.parquet(f"{folder}/operations"))


def repaired_work_history(spark, tables_dir) -> DataFrame:
    """The stored driver history with repeated operations merged and current risks; unusable rows are stored apart."""
    from cabrisk.operators import accounts
    from cabrisk.session import run_dir

    t = _t(spark, tables_dir)
    usable, _ = accounts.split_history(t.history, t.accounts, t.zones, run_dir(spark, "work_history"))
    return accounts.repaired_history(usable, t.metrics)


# -- files and table sets -----------------------------------------------------


def nightly_refresh(spark, tables_dir) -> DataFrame:
    """Rebuild every table into a fresh folder under the shared checkpoint folder."""
    from cabrisk.plans.refresh import nightly_refresh as refresh
    from cabrisk.session import run_dir

    return refresh(spark, tables_dir, run_dir(spark, "nightly_refresh"))


def incremental_refresh(spark, tables_dir) -> DataFrame:
    """The risk grid once corrected, cancelled and late trips are in.

    Refreshes all tables from the raw trips, then brings them up to date from the
    changed trips alone.
    """
    from cabrisk.plans import refresh
    from cabrisk.session import run_dir
    from cabrisk.sources.sinks import TableSet

    root = run_dir(spark, "incremental_refresh")
    refresh.nightly_refresh(spark, tables_dir, root)
    refresh.apply_corrections(spark, tables_dir, root)
    return TableSet(spark, root).read("zone_hourly_metrics")


def refresh_diff(spark, tables_dir) -> DataFrame:
    """What corrected, cancelled and late trips change in every refreshed table.

    Refreshes all tables from the raw trips, then again with the corrections in place.
    """
    from cabrisk.plans import refresh
    from cabrisk.session import run_dir
    from cabrisk.sources.sinks import TableSet

    root = run_dir(spark, "refresh_diff")
    refresh.nightly_refresh(spark, tables_dir, root)
    refresh.nightly_refresh(spark, tables_dir, root, raw_trips=_t(spark, tables_dir).corrected_trips)
    return refresh.refresh_diff(TableSet(spark, root))


def clean_trips_csv_roundtrip(spark, tables_dir) -> DataFrame:
    """Clean trips written as CSV with a header, then read back with their own schema."""
    from cabrisk.session import run_dir
    from cabrisk.sources.sinks import read_clean_csv, write_clean_csv

    clean = _t(spark, tables_dir).clean
    path = f"{run_dir(spark, 'clean_trips_csv')}/clean_trips"
    write_clean_csv(clean, path)
    return read_clean_csv(spark, path, clean.schema)


# -- checks on the inputs ---------------------------------------------------------


def shared_zone_names(spark, tables_dir) -> DataFrame:
    """Lookup locations folded into a zone they share with other locations."""
    t = _t(spark, tables_dir)
    return dimensions.shared_zone_names(t.locations, t.zones)


def removals_by_pickup_hour(spark, tables_dir) -> DataFrame:
    """Outlier-rule hits per pickup hour and rule, next to the rows kept in that hour."""
    return quality.removals_by_pickup_hour(_t(spark, tables_dir).cleaning)


def zone_daily_trips(spark, tables_dir) -> DataFrame:
    """Trips and fare volatility per zone and pickup date, beside the pooled hour-of-day grid."""
    return metrics.zone_daily_trips(_t(spark, tables_dir).zoned)
