"""The nightly rebuild: raw trips and lookup in, every serving table out.

One run cleans the raw trips, loads the trip table, builds the zone and
location dimensions, the zone-hour grid with its two views, the headline
figures, the derived drivers and their operations, and writes the clean-trip
CSV and the audit document.  Each table is written once and read back, so
every later step starts from stored rows rather than recomputing the chain;
the heavy pass over the raw trips (deduplication and rule flags) happens once.
The set becomes visible only when its commit record is written.  Rows are counted
while they are written; rows that the trip table cannot hold are reported in the
commit record, and the first of them in ``_rejected_trips``.

A run also keeps what later corrections need: how often each value of the filled
columns was delivered, and sums over the trips by vendor, pickup location and hour.
Both can be added to and taken from, and all tables but the trips follow from the sums.
:func:`apply_corrections` uses them to publish the next run from the trips that changed.
"""

from __future__ import annotations

from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from cabrisk import config
from cabrisk.functions.quantiles import medians_of_counts, value_counts
from cabrisk.operators import changes, cleaning, dimensions, drivers, loading, metrics, quality
from cabrisk.plans.inputs import TripRiskTables
from cabrisk.sources.sinks import TableSet, write_audit_json, write_clean_csv
from cabrisk.sources.trips import replace_rows

# Every table with the columns that identify its rows; the headline figures are one row.
TABLES = {
    "trip": ["trip_id"],
    "zone": ["zone_id"],
    "location": ["loc_id"],
    "drivers": ["driver_id"],
    "driver_operations": ["driver_id", "zone_id", "hour"],
    "zone_hourly_metrics": ["zone_id", "hour"],
    "zone_hourly_risk": ["zone_id", "hour"],
    "zone_hourly_details": ["zone_id", "hour"],
    "overview_metrics": [],
}
# When a run took place is no difference between runs.
REFRESH_TIME = "last_updated"
# What a run keeps for the next one.
VALUE_COUNTS, TRIP_SUMS, CORRECTIONS = "_value_counts", "_trip_sums", "_corrections"


def nightly_refresh(
    spark: SparkSession,
    tables_dir: str,
    out_root: str,
    refreshed_at: datetime | None = None,
    rules: config.CleaningRules = config.DEFAULT_RULES,
    raw_trips: DataFrame | None = None,
) -> DataFrame:
    """Rebuild all nine tables under ``out_root`` and return ``(table_name, row_count)``.

    ``raw_trips`` takes the place of the folder's ``trip_records``.
    """
    refreshed_at = refreshed_at or rules.as_of
    t = TripRiskTables(spark, tables_dir, rules, raw_trips)
    store = TableSet(spark, out_root)
    run_id = store.begin()
    counts = store.write(run_id, VALUE_COUNTS, value_counts(cleaning.drop_missing_critical(t.raw_trips), cleaning.IMPUTED))
    run = cleaning.clean(t.raw_trips, t.lookup, rules, medians=medians_of_counts(counts, cleaning.IMPUTED))
    store.write(run_id, CORRECTIONS, t.raw_trips.limit(0))

    flagged = store.write(run_id, "_flagged_trips", run.flagged)
    clean = cleaning.normalize(flagged.where(~F.col("removed")), run.output_columns)
    write_clean_csv(clean, store.run_path(run_id, "_clean_trips_csv"))

    loaded = Observation()
    seen = clean.observe(loaded, F.count_if(~loading.loadable()).alias("rejected"))
    trip = store.write(run_id, "trip", loading.load_trip_table(seen))
    rejected = loaded.get["rejected"]
    if rejected:
        store.write(run_id, "_rejected_trips", loading.load_rejects(clean, total=rejected))
    sums = store.write(run_id, TRIP_SUMS, metrics.trip_sums(trip))
    _write_derived_tables(store, run_id, t, sums, refreshed_at)

    stored = _stored_run(run, flagged, clean)
    doc = quality.audit_document(
        quality.audit_counts(stored),
        quality.issue_samples(stored),
        quality.field_statistics(clean, store.write(run_id, "_field_counts", quality.field_counts(clean))),
        refreshed_at.isoformat(),
    )
    write_audit_json(doc, store.run_path(run_id, "_audit_document"))

    record = store.commit(run_id, TABLES, refreshed_at, rejected)
    return record.select("table_name", "row_count")


def _write_derived_tables(store: TableSet, run_id: str, t: TripRiskTables, sums: DataFrame, refreshed_at: datetime) -> None:
    """Every table but the trips, from the sums over them."""
    zones = store.write(run_id, "zone", t.zones)
    locations = store.write(run_id, "location", dimensions.location_dimension(t.lookup, zones))
    grid = store.write(run_id, "zone_hourly_metrics", metrics.filled_grid(metrics.cells_of_sums(sums, locations), zones))
    store.write(run_id, "zone_hourly_risk", metrics.zone_hourly_risk(grid))
    store.write(run_id, "zone_hourly_details", metrics.zone_hourly_details(grid))
    total = F.coalesce(sums.agg(F.sum("trip_count")).scalar(), F.lit(0))
    kpis = metrics.headline_figures(total, grid).withColumn(REFRESH_TIME, F.lit(refreshed_at).cast("timestamp"))
    store.write(run_id, "overview_metrics", kpis)
    derived = store.write(run_id, "drivers", dimensions.driver_dimension(sums))
    worked = sums.select("vendor_id", "pickup_location_id", "hour", F.col("trip_count").alias("trips_in_period"))
    store.write(run_id, "driver_operations", drivers.operations_of_counts(worked, locations, grid, derived))


def apply_corrections(
    spark: SparkSession,
    tables_dir: str,
    out_root: str,
    refreshed_at: datetime | None = None,
    rules: config.CleaningRules = config.DEFAULT_RULES,
    raw_trips: DataFrame | None = None,
) -> DataFrame:
    """Publish the tables as they are once ``trip_corrections`` are in, and return ``(table_name, row_count)``.

    Starts from the last committed run, which must have been built from the same raw
    trips (and perhaps earlier corrections).  A correction replaces every copy of its
    row; one without a full trip key cancels the trip, and a later delivery of that trip
    then counts in its place.  The nine tables equal those of a full refresh over the
    corrected trips; applying the same corrections again changes nothing.

    Only deliveries of the trip keys that corrections touch are cleaned again, as they
    were and as they are now.  If a fill value moves, so are those of trips that lack it.
    All other trips are copied as they are stored.  The raw trips are read to find those
    deliveries, but not shuffled while the touched keys are few enough to broadcast.  The clean CSV and the audit document
    are left to the next full refresh, as is the sample of rejected trips.
    """
    refreshed_at = refreshed_at or rules.as_of
    t = TripRiskTables(spark, tables_dir, rules, raw_trips)
    store = TableSet(spark, out_root)
    last = store.latest_run()
    earlier = store.read(CORRECTIONS, last)
    run_id = store.begin()
    corrections = store.write(run_id, CORRECTIONS, replace_rows(earlier, t.corrections))
    before, after = replace_rows(t.raw_trips, earlier), replace_rows(t.raw_trips, corrections)

    sent = t.corrections.select("src_row").distinct()
    gone = cleaning.drop_missing_critical(before.join(sent, "src_row", "left_semi"))
    gone = store.write(run_id, "_replaced_trips", gone.select(*config.TRIP_KEY, *cleaning.IMPUTED))
    come = cleaning.drop_missing_critical(t.corrections)
    old_counts = store.read(VALUE_COUNTS, last)
    fewer = value_counts(gone, cleaning.IMPUTED).withColumn("n", -F.col("n"))
    counts = old_counts.union(fewer).union(value_counts(come, cleaning.IMPUTED))
    counts = counts.groupBy("column_name", "value").agg(F.sum("n").alias("n")).where("n <> 0")
    counts = store.write(run_id, VALUE_COUNTS, counts)

    old_fill, fill = (medians_of_counts(c, cleaning.IMPUTED) for c in (old_counts, counts))
    was, now = old_fill.first(), fill.first()
    touched = gone.select(*config.TRIP_KEY).union(come.select(*config.TRIP_KEY))
    for column in cleaning.IMPUTED:
        if was[column] != now[column]:
            lacking = cleaning.drop_missing_critical(after).where(F.col(column).isNull())
            touched = touched.union(lacking.select(*config.TRIP_KEY))
    touched = store.write(run_id, "_touched_keys", touched.distinct())

    def of_touched_trips(rows: DataFrame) -> DataFrame:
        return rows.join(touched, list(config.TRIP_KEY), "left_semi").select(rows.columns)

    # The raw trips are matched with the touched keys once, for both states.
    deliveries = store.write(run_id, "_touched_deliveries", of_touched_trips(t.raw_trips))

    def cleaned(replacing: DataFrame, medians: DataFrame, name: str) -> DataFrame:
        rows = of_touched_trips(replace_rows(deliveries, replacing))
        return store.write(run_id, name, cleaning.clean(rows, t.lookup, rules, medians=medians).clean)

    old, new = cleaned(earlier, old_fill, "_trips_before"), cleaned(corrections, fill, "_trips_after")
    old_trips, new_trips = loading.load_trip_table(old), loading.load_trip_table(new)
    kept = store.read("trip", last).join(old_trips.select("trip_id"), "trip_id", "left_anti")
    store.write(run_id, "trip", kept.unionByName(new_trips))

    sums = store.read(TRIP_SUMS, last).union(metrics.negative_sums(metrics.trip_sums(old_trips)))
    sums = metrics.add_sums(sums.union(metrics.trip_sums(new_trips)), "vendor_id", "pickup_location_id", "hour")
    _write_derived_tables(store, run_id, t, store.write(run_id, TRIP_SUMS, sums), refreshed_at)

    rejected = [rows.where(~loading.loadable()).count() for rows in (old, new)]
    record = store.commit(run_id, TABLES, refreshed_at, store.rejected_rows(last) - rejected[0] + rejected[1])
    return record.select("table_name", "row_count")


def refresh_diff(store: TableSet) -> DataFrame:
    """Rows added, removed and changed in every table between the last two committed runs."""
    runs = store.committed_runs(2)
    if len(runs) < 2:
        raise ValueError(f"two committed runs are needed under {store.root}")
    later, earlier = runs
    found = [
        changes.count_changes(store.read(name, earlier).drop(REFRESH_TIME), store.read(name, later).drop(REFRESH_TIME), key)
        .select(F.lit(name).alias("table_name"), "*")
        for name, key in TABLES.items()
    ]
    return reduce(DataFrame.unionAll, found)


def _stored_run(run: cleaning.CleaningRun, flagged: DataFrame, clean: DataFrame) -> cleaning.CleaningRun:
    """The run with its flagged and clean frames replaced by their stored copies."""
    return cleaning.CleaningRun(
        raw=run.raw,
        complete=run.complete,
        medians=run.medians,
        imputed=run.imputed,
        deduped=run.deduped,
        flagged=flagged,
        clean=clean,
        rules=run.rules,
        key=run.key,
        output_columns=run.output_columns,
    )
