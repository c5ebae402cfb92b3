"""Jobs without a reference statement, checked against brute-force versions."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from cabrisk.plans import queries


@pytest.fixture(params=["tables", "odd_tables"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_approx_imputation_medians_within_two_percent(spark, folder):
    exact = {r.column_name: r for r in queries.imputation_medians(spark, folder).collect()}
    for r in queries.approx_imputation_medians(spark, folder).collect():
        e = exact[r.column_name]
        assert r.filled_rows == e.filled_rows
        assert abs(r.median - e.median) <= 0.02 * abs(e.median)


def test_approx_clean_medians_within_two_percent(spark, folder):
    clean = queries.clean_trips(spark, folder)
    for r in queries.approx_clean_field_medians(spark, folder).collect():
        exact = clean.agg(F.median(r.field)).first()[0]
        assert abs(r.median - exact) <= 0.02 * abs(exact)


def test_approx_distinct_keys_within_five_percent(spark, folder):
    t = queries._t(spark, folder)
    key = ["tpep_pickup_datetime", "tpep_dropoff_datetime", "PULocationID", "DOLocationID", "fare_amount"]
    present = t.raw_trips.dropna(subset=key)
    exact_rows = present.count()
    exact_keys = present.select(*key).distinct().count()
    r = queries.approx_distinct_trip_keys(spark, folder).first()
    assert r.rows == exact_rows
    assert abs(r.distinct_keys_estimate - exact_keys) <= 0.05 * exact_keys


def test_operating_profile_by_brute_force(spark, folder):
    t = queries._t(spark, folder)
    ops = t.valid_operations.toPandas()
    accounts = set(t.accounts.toPandas()["user_id"])
    ops = ops[ops["driver_id"].isin(accounts)]
    got = {r.driver_id: r for r in queries.operating_profile(spark, folder).collect()}
    assert set(got) == set(ops["driver_id"])
    for did, g in ops.groupby("driver_id"):
        r = got[did]
        zones = sorted(set(zip(g["zone_id"], g["zone_name"])))
        assert [(z.zone_id, z.zone_name) for z in r.zones] == zones
        assert list(r.hours) == sorted(set(g["hour"]))
        assert (r.zone_count, r.hour_count) == (len(zones), len(set(g["hour"])))
        assert r.total_trips == int(g["trips_in_period"].fillna(0).sum())


def test_driver_report_text_by_brute_force(spark, tables):
    ops = queries.seed_driver_operations(spark, tables).toPandas()
    grid = queries.zone_hourly_metrics(spark, tables).select("zone_id", "zone_name").distinct().toPandas()
    names = dict(zip(grid["zone_id"], grid["zone_name"]))
    report = {r.driver_id: r for r in queries.driver_risk_report(spark, tables).collect()}
    scores = {r.driver_id: r for r in queries.driver_risk_scores(spark, tables).collect()}
    assert set(report) == {d for d, s in scores.items() if s.score is not None}
    for did, g in list(ops.groupby("driver_id"))[:200]:
        r = report[did]
        zone_ids = sorted(set(g["zone_id"]))
        hours = sorted(set(g["hour"]))
        assert r.zones == ", ".join(f"{names[z]} (Zone {z})" for z in zone_ids)
        assert r.hours == ", ".join(f"{h}:00" for h in hours)
        assert r.total_trips == int(g["trips_in_period"].sum())
        assert r.driver_name == f"Driver {did}"
        assert str(r.score) in r.message and r.risk_level in r.message
        assert r.zones in r.explanation and r.hours in r.explanation


def test_stored_report_matches_profile_and_scores(spark, tables):
    report = {r.driver_id: r for r in queries.stored_driver_report(spark, tables).collect()}
    scores = {r.driver_id: r for r in queries.stored_history_driver_scores(spark, tables).collect()}
    profile = {r.driver_id: r for r in queries.operating_profile(spark, tables).collect()}
    assert set(report) == {d for d, s in scores.items() if s.score is not None}
    for did, r in report.items():
        p = profile[did]
        assert r.zones == ", ".join(f"{z.zone_name} (Zone {z.zone_id})" for z in p.zones)
        assert r.hours == ", ".join(f"{h}:00" for h in p.hours)
        assert (r.score, r.risk_level, r.total_trips) == (scores[did].score, scores[did].risk_level, scores[did].trips_scored)
        assert r.name == scores[did].user_name
