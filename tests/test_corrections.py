"""Corrections applied to stored tables end in what a full refresh over the corrected trips gives."""

from __future__ import annotations

import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from cabrisk.operators import lookups
from cabrisk.plans import queries
from cabrisk.plans.inputs import TripRiskTables
from cabrisk.plans.refresh import TABLES, apply_corrections, nightly_refresh, refresh_diff
from cabrisk.sources.sinks import TableSet


def unchanged(store: TableSet) -> bool:
    return all((r.added, r.removed, r.changed) == (0, 0, 0) for r in refresh_diff(store).collect())


def equal_tables(a: TableSet, b: TableSet) -> None:
    for name in TABLES:
        x, y = a.read(name), b.read(name)
        assert x.schema == y.schema, name
        assert x.exceptAll(y).count() == 0 and y.exceptAll(x).count() == 0, name


@pytest.mark.parametrize("folder", ["tiny_tables", "odd_tables"])
def test_corrections_equal_a_full_refresh(spark, request, folder, scratch_dir):
    tables = request.getfixturevalue(folder)
    store, full = TableSet(spark, f"{scratch_dir}/steps"), TableSet(spark, f"{scratch_dir}/full")
    nightly_refresh(spark, tables, store.root)
    apply_corrections(spark, tables, store.root)
    assert not unchanged(store)
    nightly_refresh(spark, tables, full.root, raw_trips=TripRiskTables(spark, tables).corrected_trips)
    equal_tables(store, full)
    assert store.rejected_rows(store.latest_run()) == full.rejected_rows(full.latest_run())
    apply_corrections(spark, tables, store.root)
    assert unchanged(store)


def test_corrections_that_move_the_fill_values(spark, tiny_tables, scratch_dir):
    """Two sets of made-up corrections in turn: the first changes the usual passenger count, so trips
    without one change too; the second cancels all trips of one vendor and takes back some of the first."""
    trips = pq.read_table(f"{tiny_tables}/trip_records.parquet").slice(0, 400)
    schema, rows = trips.schema, trips.to_pylist()
    first = [{**r, "passenger_count": 5} for r in rows[:300] if r["passenger_count"] is not None]
    second = [{**r, "fare_amount": None} for r in rows if r["VendorID"] == 2] + [r for r in rows[:50] if r["VendorID"] != 2]
    lookup = pq.read_table(f"{tiny_tables}/zone_lookup.parquet")
    store = TableSet(spark, f"{scratch_dir}/steps")
    raw = None
    for step, sent in enumerate([first, second]):
        folder = f"{scratch_dir}/{step}"
        os.makedirs(folder)
        for name, table in (("trip_records", trips), ("zone_lookup", lookup), ("trip_corrections", pa.Table.from_pylist(sent, schema))):
            pq.write_table(table, f"{folder}/{name}.parquet")
        if not step:
            nightly_refresh(spark, folder, store.root)
        apply_corrections(spark, folder, store.root)
        assert not unchanged(store)
        raw = TripRiskTables(spark, folder, raw_trips=raw).corrected_trips
        full = TableSet(spark, f"{scratch_dir}/full{step}")
        nightly_refresh(spark, folder, full.root, raw_trips=raw)
        equal_tables(store, full)
    assert store.read("trip").where("passenger_count = 5").count() > 0


def test_dashboard_answers_come_from_stored_tables(spark, tiny_tables, scratch_dir):
    store = TableSet(spark, f"{scratch_dir}/tables")
    nightly_refresh(spark, tiny_tables, store.root)
    top = lookups.top_zones(store.read("zone_hourly_metrics"), store.read("zone"), hour=17)
    assert not any("trip_records" in path for path in top.inputFiles())
    columns = ["zone_id", "risk_score", "trip_count"]
    expected = queries.riskiest_zones_at_17(spark, tiny_tables).orderBy("rank").select(columns).collect()
    assert top.orderBy("rank").select(columns).collect() == expected


def test_raw_trips_are_matched_with_corrections_once(spark, tiny_tables, scratch_dir):
    """What is cleaned again comes from the stored deliveries of the touched trips."""
    store = TableSet(spark, f"{scratch_dir}/tables")
    nightly_refresh(spark, tiny_tables, store.root)
    apply_corrections(spark, tiny_tables, store.root)
    touched, raw = store.read("_touched_keys"), TripRiskTables(spark, tiny_tables).raw_trips
    expected = raw.join(touched, touched.columns, "left_semi").select(raw.columns)
    found = store.read("_touched_deliveries")
    assert 0 < found.count() < raw.count()
    assert found.exceptAll(expected).count() == 0 and expected.exceptAll(found).count() == 0
