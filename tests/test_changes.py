"""Differences between versions of a table, and between refresh runs."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from cabrisk.operators.changes import count_changes
from cabrisk.plans.inputs import TripRiskTables
from cabrisk.plans.refresh import TABLES, nightly_refresh, refresh_diff
from cabrisk.sources.sinks import TableSet

SCHEMA = "k int, j string, a string, b double"


def counted(spark, earlier, later, key):
    tables = [spark.createDataFrame(rows, SCHEMA) for rows in (earlier, later)]
    return tuple(count_changes(*tables, key).first())


def test_planted_changes(spark):
    earlier = [(1, "x", None, 1.0), (2, "x", "a", None), (3, "x", None, None), (4, None, "a", 1.0), (5, "x", "a", 2.0)]
    # Row 2 moves its value to the other column's NULL, 3 stays, 4 has a NULL key, 5 goes, 6 and 7 come.
    later = [(1, "x", "", 1.0), (2, "x", None, 7.0), (3, "x", None, None), (4, None, "a", 1.0), (6, "x", "a", 2.0), (7, None, "a", 2.0)]
    assert counted(spark, earlier, later, ["k", "j"]) == (2, 1, 2)
    assert counted(spark, earlier, earlier, ["k", "j"]) == (0, 0, 0)
    assert counted(spark, [], later, ["k"]) == (6, 0, 0)
    assert counted(spark, earlier[:1], later[:1], []) == (0, 0, 1)
    assert counted(spark, [], [], ["k"]) == (0, 0, 0)


def test_refresh_runs_are_compared(spark, tiny_tables, scratch_dir):
    store = TableSet(spark, f"{scratch_dir}/tables")
    nightly_refresh(spark, tiny_tables, store.root)
    with pytest.raises(ValueError, match="two committed runs"):
        refresh_diff(store)
    nightly_refresh(spark, tiny_tables, store.root)
    same = refresh_diff(store).collect()
    assert {r.table_name for r in same} == set(TABLES) and len(same) == 9
    assert all((r.added, r.removed, r.changed) == (0, 0, 0) for r in same)

    corrected = TripRiskTables(spark, tiny_tables).corrected_trips
    nightly_refresh(spark, tiny_tables, store.root, raw_trips=corrected)
    # A run that stopped before its commit is never compared.
    store.write(store.begin(), "trip", store.read("trip").limit(1))
    found = {r.table_name: r for r in refresh_diff(store).collect()}
    later, earlier = store.committed_runs(2)
    before, after = (store.read("trip", run).toPandas().set_index("trip_id") for run in (earlier, later))
    both = before.index.intersection(after.index)
    differ = (before.loc[both].astype(str) != after.loc[both].astype(str)).any(axis=1).sum()
    assert tuple(found["trip"])[1:] == (len(after) - len(both), len(before) - len(both), differ)
    assert differ > 0
    for name, r in found.items():
        assert r.added - r.removed == store.read(name, later).count() - store.read(name, earlier).count()


def test_corrections_replace_every_copy(spark, tiny_tables):
    t = TripRiskTables(spark, tiny_tables)
    corrections = spark.read.parquet(f"{tiny_tables}/trip_corrections.parquet")
    replaced = t.raw_trips.join(corrections.select("src_row").distinct(), "src_row", "left_semi").count()
    assert replaced > 0
    assert t.corrected_trips.count() == t.raw_trips.count() - replaced + corrections.count()
    assert t.corrected_trips.where(F.col("fare_amount").isNull()).count() > 0
