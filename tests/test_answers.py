"""Answers for one driver, ordinary trip files and issue samples, checked by hand."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from cabrisk.operators import cleaning, quality
from cabrisk.plans import queries
from cabrisk.sources.trips import scan_unnumbered_trips, scan_zone_lookup

# Made-up trips: the second repeats the first with another tip, the third is delivered twice.
TRIPS = """tpep_pickup_datetime,tpep_dropoff_datetime,PULocationID,DOLocationID,fare_amount,passenger_count,trip_distance,total_amount,tip_amount
2025-01-02 08:00:00,2025-01-02 08:10:00,1,2,10.0,1,2.0,12.0,1.0
2025-01-02 08:00:00,2025-01-02 08:10:00,1,2,10.0,1,2.0,14.0,3.0
2025-01-02 09:00:00,2025-01-02 09:10:00,1,2,10.0,,2.0,12.0,1.0
2025-01-02 09:00:00,2025-01-02 09:10:00,1,2,10.0,,2.0,12.0,1.0
2025-01-02 10:00:00,2025-01-02 10:10:00,1,2,900.0,2,,902.0,1.0
"""


def test_report_for_one_driver(spark, tables):
    stored = queries.stored_driver_report(spark, tables).orderBy("driver_id").first()
    row = queries.driver_report_for_id(spark, tables, stored.driver_id).collect()
    assert len(row) == 1 and row[0].found
    shared = ("driver_id", "name", "zones", "hours", "total_trips", "score", "risk_level", "message")
    assert [row[0][c] for c in shared] == [stored[c] for c in shared]
    unknown = queries.driver_report_for_id(spark, tables, -5).first()
    assert not unknown.found and unknown.name is None and unknown.score is None
    assert str(unknown.max_id) in unknown.message
    with pytest.raises(ValueError):
        queries.driver_report_for_id(spark, tables, None)


@pytest.fixture()
def run(spark, tables, tmp_path):
    (tmp_path / "trips.csv").write_text(TRIPS)
    raw = scan_unnumbered_trips(spark, str(tmp_path / "trips.csv"))
    times = {c: F.col(c).cast("timestamp_ntz") for c in ("tpep_pickup_datetime", "tpep_dropoff_datetime")}
    return cleaning.clean(raw.withColumns(times), scan_zone_lookup(spark, f"{tables}/zone_lookup.parquet"))


def test_first_trip_of_a_plain_csv_file_stays(run):
    assert [(r.src_row, r.tip_amount) for r in run.clean.orderBy("src_row").collect()] == [(0, 1.0), (2, 1.0)]


def test_each_issue_is_sampled_once(run):
    rows = quality.issue_samples(run).collect()
    assert len({(r.stage, r.reason, r.row_ref, r.field) for r in rows}) == len(rows)
    assert sorted((r.row_ref, r.value) for r in rows if r.stage == "duplicates") == [
        (1, "2025-01-02 08:00:00"),
        (3, "2025-01-02 09:00:00"),
    ]
    assert [(r.row_ref, r.value) for r in rows if r.stage == "outliers"] == [(4, "900.0")]


def test_duplicates_are_sampled_from_the_first_rows(spark, tables):
    """Made-up trips, one a second; five of them repeat the trip before them."""
    again = F.col("id").isin(20_000, 40_000, 60_000, 80_000, 90_000)
    second = F.col("id") - F.when(again, 1).otherwise(0)
    start = F.timestamp_seconds(F.lit(1_700_000_000) + second).cast("timestamp_ntz")
    trips = spark.range(100_000).select(
        F.col("id").alias("src_row"), start.alias("tpep_pickup_datetime"), (start + F.expr("interval 10 minutes")).alias("tpep_dropoff_datetime"),
        F.lit(1.0).alias("passenger_count"), F.lit(2.0).alias("trip_distance"), F.lit(1).alias("PULocationID"), F.lit(2).alias("DOLocationID"),
        F.lit(9.0).alias("fare_amount"),
    )
    run = cleaning.clean(trips, scan_zone_lookup(spark, f"{tables}/zone_lookup.parquet"))
    assert quality.around_first_removals(run, 3).agg(F.count("*"), F.max("src_row")).first() == (65_536, 65_535)
    assert sorted(r.row_ref for r in quality.issue_samples(run).collect()) == [20_000, 40_000, 60_000]
