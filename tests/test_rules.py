"""Boundary cases of every cleaning rule, rounding, parsing, bands and file order."""

from __future__ import annotations

from datetime import datetime, timedelta
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from cabrisk import config
from cabrisk.functions import labels
from cabrisk.functions.parsing import parse_double, parse_int, parse_timestamp
from cabrisk.functions.rounding import div_round
from cabrisk.operators import cleaning, drivers, quality
from cabrisk.sources.ordinal import row_ordinal
from cabrisk.sources.trips import nan_as_null

RAW_SCHEMA = (
    "src_row bigint, VendorID int, tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz, "
    "passenger_count double, trip_distance double, RatecodeID double, store_and_fwd_flag string, PULocationID int, "
    "DOLocationID int, payment_type string, fare_amount double, extra double, mta_tax double, tip_amount double, "
    "tolls_amount double, improvement_surcharge double, total_amount double, congestion_surcharge double, Airport_fee double"
)
BASE = datetime(2025, 1, 10, 8, 0, 0)


def trip(src_row, **kw):
    """A valid trip; keyword arguments override single fields.  Each row gets its own pickup minute."""
    pickup = kw.pop("pickup", BASE + timedelta(minutes=src_row))
    row = dict(
        src_row=src_row,
        VendorID=1,
        tpep_pickup_datetime=pickup,
        tpep_dropoff_datetime=kw.pop("dropoff", pickup + timedelta(minutes=10) if pickup else BASE),
        passenger_count=1.0,
        trip_distance=2.0,
        RatecodeID=1.0,
        store_and_fwd_flag="N",
        PULocationID=1,
        DOLocationID=2,
        payment_type="Cash",
        fare_amount=12.0,
        extra=0.0,
        mta_tax=0.5,
        tip_amount=1.0,
        tolls_amount=0.0,
        improvement_surcharge=1.0,
        total_amount=14.5,
        congestion_surcharge=2.5,
        Airport_fee=0.0,
    )
    row.update(kw)
    return row


@pytest.fixture(scope="module")
def lookup(spark):
    rows = [(i, "B", f"Z{i}", "S") for i in range(1, 11)]
    return spark.createDataFrame(rows, "LocationID int, Borough string, Zone string, service_zone string")


def run(spark, lookup, rows, rules=config.DEFAULT_RULES):
    df = nan_as_null(spark.createDataFrame([tuple(r.values()) for r in rows], RAW_SCHEMA))
    return cleaning.clean(df, lookup, rules)


def kept(spark, lookup, rows):
    return sorted(r.src_row for r in run(spark, lookup, rows).clean.collect())


@pytest.mark.parametrize(
    "field,values",
    [
        ("trip_distance", [0.099, 0.1, 100.0, 100.001]),
        ("fare_amount", [2.49, 2.5, 500.0, 500.01]),
        ("passenger_count", [0.0, 1.0, 6.0, 7.0]),
    ],
)
def test_range_bounds_are_inclusive(spark, lookup, field, values):
    rows = [trip(i, **{field: v}) for i, v in enumerate(values)]
    assert kept(spark, lookup, rows) == [1, 2]


def test_duration_bounds(spark, lookup):
    secs = [59, 60, 8 * 3600, 8 * 3600 + 1]
    rows = [trip(i, dropoff=BASE + timedelta(minutes=i, seconds=s)) for i, s in enumerate(secs)]
    assert kept(spark, lookup, rows) == [1, 2]


def test_future_pickup(spark, lookup):
    as_of = config.DEFAULT_RULES.as_of
    rows = [trip(0, pickup=as_of), trip(1, pickup=as_of + timedelta(seconds=1))]
    assert kept(spark, lookup, rows) == [0]


def test_unknown_location(spark, lookup):
    rows = [trip(0), trip(1, PULocationID=99), trip(2, DOLocationID=0)]
    assert kept(spark, lookup, rows) == [0]


def test_missing_key_and_nan_fare_dropped(spark, lookup):
    rows = [trip(0), trip(1, fare_amount=float("nan")), trip(2, PULocationID=None), trip(3, pickup=None)]
    r = run(spark, lookup, rows)
    assert sorted(x.src_row for x in r.clean.collect()) == [0]
    missing = quality.trips_missing_critical(r.raw).collect()
    assert {x.src_row: x.missing_columns for x in missing} == {
        1: "fare_amount",
        2: "PULocationID",
        3: "tpep_pickup_datetime",
    }


def test_median_fill_then_truncate(spark, lookup):
    rows = [trip(0, passenger_count=1.0), trip(1, passenger_count=2.0), trip(2, passenger_count=None)]
    r = run(spark, lookup, rows)
    got = {x.src_row: x.passenger_count for x in r.clean.collect()}
    assert got == {0: 1, 1: 2, 2: 1}
    med = {x.column_name: (x.median, x.filled_rows) for x in quality.imputation_medians(r).collect()}
    assert med["passenger_count"] == (1.5, 1)


def test_keep_first_of_a_trip_key(spark, lookup):
    rows = [trip(5, VendorID=2, pickup=BASE), trip(3, VendorID=1, pickup=BASE), trip(3, VendorID=1, pickup=BASE)]
    r = run(spark, lookup, rows)
    out = r.clean.collect()
    assert [(x.src_row, x.VendorID) for x in out] == [(3, 1)]
    removals = sorted((x.src_row, x.kept_src_row) for x in cleaning.duplicate_removals(r.imputed, r.key).collect())
    assert removals == [(3, 3), (5, 3)]
    counts = quality.audit_counts(r).first()
    assert (counts.initial_count, counts.duplicate, counts.final_count) == (3, 2, 1)


def test_cent_rounding_is_half_even_on_doubles(spark, lookup):
    values = [0.125, 0.545, 1.015, 2.665]
    rows = [trip(i, tip_amount=v) for i, v in enumerate(values)]
    got = [x.tip_amount for x in sorted(run(spark, lookup, rows).clean.collect(), key=lambda x: x.src_row)]
    assert got == [0.12, 0.55, 1.01, 2.66]


def test_times_lose_fractions_and_categories_upper(spark, lookup):
    pickup = BASE + timedelta(microseconds=750_000)
    out = run(spark, lookup, [trip(0, pickup=pickup, payment_type=" crédit card ")]).clean.first()
    assert out.tpep_pickup_datetime == BASE
    assert out.payment_type == " CRÉDIT CARD "


def test_overlapping_hits(spark, lookup):
    r = run(spark, lookup, [trip(0), trip(1, fare_amount=1.0, trip_distance=0.0)])
    rows = {x.reason: (x.hits, x.pct_of_removed) for x in quality.exclusion_breakdown(quality.audit_counts(r)).collect()}
    assert rows == {"Anomalous fare amount": (1, 100.0), "Anomalous trip distance": (1, 100.0)}


def test_passenger_mode_prefers_lowest(spark, lookup):
    rows = [trip(i, passenger_count=v) for i, v in enumerate([2.0, 2.0, 1.0, 1.0])]
    stats = {x.field: x for x in quality.field_statistics(run(spark, lookup, rows).clean).collect()}
    assert stats["passenger_count"].mode_value == 1


def test_text_values(spark):
    df = spark.createDataFrame(
        [(" 2.0", "1,250.00", "2025-01-02T09:16:12"), ("n/a", "12.5", "2025-02-30 10:00:00"), ("2.5", "-3", "junk"),
         ("", ".5", "2025-01-20 08:22:06.000000")],
        "i string, d string, t string",
    )
    got = df.select(parse_int(F.col("i")).alias("i"), parse_double(F.col("d")).alias("d"), parse_timestamp(F.col("t")).alias("t")).collect()
    assert [r.i for r in got] == [2, None, None, None]
    assert [r.d for r in got] == [None, 12.5, -3.0, 0.5]
    assert [r.t for r in got] == [datetime(2025, 1, 2, 9, 16, 12), None, None, datetime(2025, 1, 20, 8, 22, 6)]


def test_exact_division_rounding(spark):
    df = spark.createDataFrame([(1, 8), (5, 2), (-5, 2), (7, 2), (2, 3), (1, 0)], "n long, d long")
    got = df.select(
        div_round(F.col("n"), F.col("d"), 1, "half_up").alias("up"),
        div_round(F.col("n") * 10, F.col("d") * 10, 0, "half_even").alias("even"),
    ).collect()
    assert [r.up for r in got] == [Decimal("0.1"), Decimal("2.5"), Decimal("-2.5"), Decimal("3.5"), Decimal("0.7"), None]
    assert [r.even for r in got] == [Decimal("0"), Decimal("2"), Decimal("-2"), Decimal("4"), Decimal("1"), None]


def test_score_rounds_half_even_and_levels(spark):
    ops = spark.createDataFrame(
        [(1, 1, 1, 1, Decimal("0.2135")), (2, 1, 1, 0, Decimal("0.9000")), (3, 1, 1, 3, Decimal("1.5000"))],
        "driver_id long, zone_id int, hour int, trips_in_period long, avg_risk_in_zone decimal(10,4)",
    )
    parts = drivers.score_parts(ops, "driver_id")
    got = {
        r.driver_id: (r.s, r.lv)
        for r in parts.select(
            "driver_id",
            drivers.score(F.col("trips_scored"), F.col("_weighted")).alias("s"),
        )
        .withColumn("lv", labels.score_level(F.col("s")))
        .collect()
    }
    assert got[1] == (Decimal("24.94"), "Low")
    assert got[2] == (Decimal("10.00"), "Low")
    assert got[3] == (Decimal("80.00"), "Very High")


def test_levels_and_bands(spark):
    df = spark.createDataFrame(
        [(Decimal("24.99"), Decimal("0.3299")), (Decimal("25.00"), Decimal("0.3300")), (Decimal("45.00"), Decimal("0.6700")),
         (Decimal("65.00"), Decimal("1.2000")), (None, None)],
        "s decimal(10,2), r decimal(10,4)",
    )
    got = df.select(labels.score_level(F.col("s")).alias("lv"), labels.operation_band(F.col("r")).alias("b")).collect()
    assert [r.lv for r in got] == ["Low", "Medium", "High", "Very High", None]
    assert [r.b for r in got] == ["Low", "Medium", "High", "High", None]


def test_row_ordinal_follows_file_names(spark, scratch_dir):
    for name, ids in (("b", [10, 11]), ("a", [5, 6, 7]), ("c", [1])):
        pq.write_table(pa.table({"src_row": pa.array(ids, pa.int64())}), f"{scratch_dir}/{name}.parquet")
    out = row_ordinal(spark.read.parquet(scratch_dir)).orderBy("ordinal").collect()
    assert [(r.ordinal, r.src_row) for r in out] == [(0, 5), (1, 6), (2, 7), (3, 10), (4, 11), (5, 1)]


def test_row_ordinal_for_csv_splits(spark, scratch_dir):
    """Several CSV files, each cut into several splits, still number in file order."""
    import csv

    expected = []
    for name, start, n in (("b", 1000, 1500), ("a", 0, 2000), ("c", 5000, 700)):
        with open(f"{scratch_dir}/{name}.csv", "w", newline="") as fh:
            w = csv.writer(fh)
            w.writerow(["src_row", "note"])
            for i in range(start, start + n):
                w.writerow([i, "x" * (i % 13)])
    for name, start, n in (("a", 0, 2000), ("b", 1000, 1500), ("c", 5000, 700)):
        expected += list(range(start, start + n))
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        scan = spark.read.option("header", True).schema("src_row long, note string").csv(scratch_dir)
        assert scan.rdd.getNumPartitions() > 3
        out = row_ordinal(scan).orderBy("ordinal").collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    assert [r.ordinal for r in out] == list(range(len(expected)))
    assert [r.src_row for r in out] == expected


def test_row_ordinal_job_follows_stored_order(spark, tables):
    from cabrisk.plans import queries

    stored = pq.read_table(f"{tables}/trip_feed_text.parquet", columns=["src_row"])["src_row"].to_pylist()
    out = queries.row_ordinal(spark, tables).orderBy("ordinal").collect()
    assert [r.ordinal for r in out] == list(range(len(stored)))
    assert [r.src_row for r in out] == stored
