"""Driver accounts scored by their own trips, and the repaired work history."""

from __future__ import annotations

from pyspark.sql import functions as F

from cabrisk.operators import accounts
from cabrisk.plans import queries
from cabrisk.plans.inputs import TripRiskTables


def test_stored_trips_join_without_a_shuffle(spark, tiny_tables, scratch_dir):
    t = TripRiskTables(spark, tiny_tables)
    zoned = accounts.store_by_trip(t.zoned, "test_zoned_trips", f"{scratch_dir}/zoned", 4)
    named = t.trip_drivers.select((F.col("src_row") + 1).alias("trip_id"), "driver_id")
    named = accounts.store_by_trip(named, "test_trip_drivers", f"{scratch_dir}/named", 4)
    # Joins as large tables do.
    driven = zoned.hint("merge").join(named, "trip_id")
    plan = driven._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Exchange" not in plan
    assert driven.count() == t.zoned.join(t.trip_drivers, F.col("trip_id") == F.col("src_row") + 1).count()


def test_history_is_split_and_repaired(spark, scratch_dir):
    columns = "id bigint, driver_id bigint, zone_id int, hour int, trips_in_period bigint, avg_risk_in_zone decimal(10,4)"
    rows = [(1, 1, 1, 0, 5, None), (2, 1, 1, 0, None, None), (3, 1, 1, 0, 7, None), (4, 9, 1, 0, 1, None), (5, 1, 8, 24, 1, None), (6, 2, 2, 23, 0, None)]
    history = spark.createDataFrame(rows, columns)
    users = spark.createDataFrame([(1, "A"), (2, "B")], "user_id bigint, user_name string")
    grid = spark.createDataFrame([(z, h, 10.5 * z) for z in (1, 2) for h in range(24)], "zone_id int, hour int, risk_score double")
    grid = grid.withColumn("risk_score", F.col("risk_score").cast("decimal(10,2)"))
    usable, apart = accounts.split_history(history, users, grid.select("zone_id").distinct(), f"{scratch_dir}/history")
    assert {(r.id, r.reason) for r in apart.collect()} == {(4, "unknown driver"), (5, "unknown zone, hour out of range")}
    assert usable.unionByName(apart.drop("reason")).exceptAll(history).count() == 0
    repaired = accounts.repaired_history(usable, grid)
    got = {(r.driver_id, r.zone_id, r.hour): (r.trips_in_period, float(r.avg_risk_in_zone), r.merged_rows) for r in repaired.collect()}
    assert got == {(1, 1, 0): (12, 0.105, 3), (2, 2, 23): (0, 0.21, 1)}
    nothing, _ = accounts.split_history(history.limit(0), users, grid, f"{scratch_dir}/none")
    assert accounts.repaired_history(nothing, grid).count() == 0


def test_repaired_history_adds_up(spark, tables, scratch_dir):
    t = TripRiskTables(spark, tables)
    usable, apart = accounts.split_history(t.history, t.accounts, t.zones, f"{scratch_dir}/history")
    repaired = queries.repaired_work_history(spark, tables)
    assert repaired.agg(F.sum("merged_rows")).first()[0] + apart.count() == t.history.count()
    assert repaired.where("avg_risk_in_zone not between 0 and 1").count() == 0
    again = accounts.repaired_history(repaired, t.metrics).drop("merged_rows")
    assert again.exceptAll(repaired.drop("merged_rows")).count() == 0 and again.count() == repaired.count()
