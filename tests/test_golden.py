"""A nine-trip case small enough to check by hand, from the lookup to driver scores."""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from cabrisk.operators import dimensions, drivers, lookups, metrics

LOOKUP = [
    (1, "North", "Alpha", "A"),
    (2, "South", "Alpha", "B"),
    (3, "South", "Beta", "B"),
    (4, "East", "Gamma", "C"),
]


def ts(hm: str) -> datetime:
    h, m, *s = (int(x) for x in hm.split(":"))
    return datetime(2025, 1, 6, h, m, s[0] if s else 0)


# trip_id, vendor_id, pickup_location_id, pickup, dropoff, fare
TRIPS = [
    (1, 1, 1, "08:00:50", "08:11:10", "10.00"),
    (2, 1, 1, "08:30", "08:50", "20.00"),
    (3, 2, 2, "08:40", "09:10", "30.00"),
    (4, 1, 1, "09:00", "09:10", "20.00"),
    (5, 1, 1, "09:15", "09:25", "20.00"),
    (6, 1, 3, "08:05", "08:10", "8.00"),
    (7, 2, 3, "09:05", "09:20", "8.00"),
    (8, 2, 3, "09:30", "09:55", "11.00"),
    (9, 1, 99, "09:45", "09:50", "5.00"),
]


@pytest.fixture(scope="module")
def golden(spark):
    lookup = spark.createDataFrame(LOOKUP, "LocationID int, Borough string, Zone string, service_zone string")
    trips = spark.createDataFrame(
        [
            (tid, vid, loc, ts(a), ts(b), 1, Decimal("1.00"), 1, Decimal(f), Decimal(f))
            for tid, vid, loc, a, b, f in TRIPS
        ],
        "trip_id bigint, vendor_id int, pickup_location_id int, pickup_time timestamp_ntz, dropoff_time timestamp_ntz, "
        "passenger_count int, trip_distance decimal(10,2), dropoff_location_id int, fare_amount decimal(10,2), "
        "total_amount decimal(10,2)",
    )
    zones = dimensions.zone_dimension(lookup)
    locations = dimensions.location_dimension(lookup, zones)
    zoned = metrics.trips_with_zone(trips, locations)
    grid = metrics.zone_hourly_metrics(zoned, zones)
    return {"lookup": lookup, "trips": trips, "zones": zones, "locations": locations, "zoned": zoned, "grid": grid}


def test_zone_ids_follow_first_location(golden):
    rows = {r.zone_name: r for r in golden["zones"].collect()}
    assert rows["Alpha"].zone_id == 1 and rows["Alpha"].borough == "North"
    assert rows["Beta"].zone_id == 2 and rows["Gamma"].zone_id == 3


def test_grid_cells(golden):
    grid = golden["grid"]
    assert grid.count() == 72
    cells = {(r.zone_id, r.hour): r for r in grid.collect()}
    expected = {
        (1, 8): (3, "100.00", "20.00", "20.00", "6.32", "100.00"),
        (1, 9): (2, "100.00", "10.00", "10.00", "6.32", "85.00"),
        (2, 8): (1, "33.33", "5.00", "1.67", "1.41", "22.53"),
        (2, 9): (2, "100.00", "20.00", "20.00", "1.41", "76.69"),
    }
    for key, (n, exp, dur, cong, vol, risk) in expected.items():
        r = cells[key]
        assert (r.trip_count, r.exposure_index, r.avg_trip_duration, r.congestion_index, r.revenue_volatility, r.risk_score) == (
            n,
            Decimal(exp),
            Decimal(dur),
            Decimal(cong),
            Decimal(vol),
            Decimal(risk),
        )
    others = [r for k, r in cells.items() if k not in expected]
    assert all(r.trip_count == 0 and r.risk_score == 0 for r in others)


def test_details_stability_complements_risk(golden):
    det = metrics.zone_hourly_details(golden["grid"])
    assert det.where(F.col("risk_score") + F.col("stability_score") != 100).count() == 0
    assert det.where("zone_id = 2 AND hour = 8").first().stability_score == Decimal("77.47")


def test_overview(golden):
    r = metrics.overview(golden["trips"], golden["grid"]).first()
    assert (r.total_trips, r.high_risk_zones_count, r.peak_exposure_hour, r.revenue_volatility_score) == (
        9,
        2,
        8,
        Decimal("3.87"),
    )


def test_density_and_trips_by_hour(spark, golden):
    dens = {r.hour: r.trips for r in metrics.hourly_density(spark, golden["grid"]).collect()}
    assert len(dens) == 24 and dens[8] == 4 and dens[9] == 4 and sum(dens.values()) == 8
    by_hour = {r.hour: r.trips for r in metrics.trips_by_hour(golden["trips"]).collect()}
    assert by_hour == {8: 4, 9: 5}


def test_top_zones_at_eight(golden):
    top = lookups.top_zones(golden["grid"], golden["zones"], k=10, hour=8).orderBy("rank").collect()
    assert [r.zone_name for r in top] == ["Alpha", "Beta", "Gamma"]


def test_driver_scores(golden):
    derived = dimensions.driver_dimension(golden["trips"])
    ops = drivers.seed_driver_operations(golden["trips"], golden["locations"], golden["grid"], derived)
    scores = {r.driver_id: r for r in drivers.driver_risk_scores(derived, ops, golden["grid"]).collect()}
    expected = {
        1: (1, 1, 4, Decimal("74.75"), "Very High"),
        2: (1, 3, 1, Decimal("25.77"), "Medium"),
        3: (1, 99, 0, None, None),
        4: (2, 2, 1, Decimal("80.00"), "Very High"),
        5: (2, 3, 2, Decimal("63.68"), "High"),
    }
    for did, (vid, loc, trips, score, level) in expected.items():
        r = scores[did]
        assert (r.vendor_id, r.pickup_location_id, r.trips_scored, r.score, r.risk_level) == (vid, loc, trips, score, level)
    lonely = drivers.drivers_without_operations(derived, ops).collect()
    assert [r.driver_id for r in lonely] == [3]


def test_driver_names_table(spark, golden):
    names = spark.createDataFrame([(2, "Ana"), (5, "Bo")], "driver_id long, driver_name string")
    got = {r.driver_id: r.driver_name for r in dimensions.driver_dimension(golden["trips"], names).collect()}
    assert got == {1: "Driver 1", 2: "Ana", 3: "Driver 3", 4: "Driver 4", 5: "Bo"}
