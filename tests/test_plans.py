"""Physical plans: no Python in the hot path, no all-pairs joins, broadcast dimensions,
map-side reduction before shuffles, pruned scans; results independent of partitioning
and of a key that holds a large share of the rows."""

from __future__ import annotations

from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from cabrisk.operators import cleaning
from cabrisk.plans import queries


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


BATCH = [
    "clean_trips",
    "clean_trips_from_text",
    "zone_hourly_metrics",
    "overview_kpis",
    "top_zones_by_hour",
    "driver_risk_scores",
    "driver_risk_report",
    "stored_history_driver_scores",
    "stored_driver_report",
    "issue_samples",
    "duplicate_trip_removals",
    "constraint_violations",
]


@pytest.mark.parametrize("name", BATCH)
def test_no_python_and_no_all_pairs_join(spark, tables, name):
    plan = plan_of(getattr(queries, name)(spark, tables))
    for banned in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert banned not in plan, banned


@pytest.mark.parametrize("name", ["trips_with_zone", "clean_trips", "rule_hits"])
def test_trip_side_never_shuffled_for_dimension_joins(spark, tables, name):
    """Joins of trips with the lookup, locations or zones run as broadcast hash joins."""
    df = getattr(queries, name)(spark, tables)
    df.collect()
    plan = plan_of(df)
    assert "isFinalPlan=true" in plan
    assert "BroadcastHashJoin" in plan
    assert "SortMergeJoin" not in plan and "ShuffledHashJoin" not in plan


def test_dedup_reduces_before_the_shuffle(spark, tables):
    plan = plan_of(queries.clean_trips(spark, tables))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_grid_scan_reads_only_needed_columns(spark, tables):
    df = queries.zone_hourly_metrics(spark, tables)
    schemas = [line for line in df._jdf.queryExecution().executedPlan().toString().splitlines() if "ReadSchema" in line]
    trip_scans = [s for s in schemas if "tpep_pickup_datetime" in s]
    assert trip_scans
    for s in trip_scans:
        assert "tip_amount" not in s and "Airport_fee" not in s


def test_results_do_not_depend_on_partitioning(spark, tiny_tables, monkeypatch):
    t = queries._t(spark, tiny_tables)
    base = cleaning.clean(t.raw_trips, t.lookup).clean
    shuffled = cleaning.clean(t.raw_trips.repartition(7), t.lookup.repartition(3)).clean
    assert base.exceptAll(shuffled).count() == 0 and shuffled.exceptAll(base).count() == 0


def test_hot_trip_key(spark):
    """One trip key holds most rows, many as repeated deliveries of one row."""
    lookup = spark.createDataFrame([(1, "B", "Z1", "S"), (2, "B", "Z2", "S")], "LocationID int, Borough string, Zone string, service_zone string")
    pickup = datetime(2025, 1, 10, 8, 0, 0)
    hot = [(i, pickup) for i in range(100, 2100)] + [(50, pickup)] * 3000
    cold = [(i, pickup + timedelta(minutes=i)) for i in range(5000, 5100)]
    rows = [
        (src, 1, p, p + timedelta(minutes=10), 1.0, 2.0, 1.0, "N", 1, 2, "Cash", 12.0, 0.0, 0.5, 1.0, 0.0, 1.0, 14.5, 2.5, 0.0)
        for src, p in hot + cold
    ]
    schema = (
        "src_row bigint, VendorID int, tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz, "
        "passenger_count double, trip_distance double, RatecodeID double, store_and_fwd_flag string, PULocationID int, "
        "DOLocationID int, payment_type string, fare_amount double, extra double, mta_tax double, tip_amount double, "
        "tolls_amount double, improvement_surcharge double, total_amount double, congestion_surcharge double, Airport_fee double"
    )
    raw = spark.createDataFrame(rows, schema).repartition(16)
    run = cleaning.clean(raw, lookup)
    kept = sorted(r.src_row for r in run.clean.collect())
    assert kept == [50] + list(range(5000, 5100))
    removals = cleaning.duplicate_removals(run.complete, run.key)
    assert removals.count() == len(hot) - 1
    per_kept = {r.kept_src_row: r.n for r in removals.groupBy("kept_src_row").agg(F.count("*").alias("n")).collect()}
    assert per_kept == {50: len(hot) - 1}
    assert removals.where("src_row = 50").count() == 2999
