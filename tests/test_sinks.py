"""Writers: committed table sets, the clean-trip CSV round trip and the audit document."""

from __future__ import annotations

import json
from datetime import datetime

from pyspark.sql import functions as F

from cabrisk.plans import queries
from cabrisk.plans.refresh import TABLES, nightly_refresh
from cabrisk.sources.sinks import TableSet, new_run_id, read_clean_csv, write_clean_csv


def same_rows(a, b):
    assert a.count() == b.count()
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_refresh_twice_gives_the_same_tables(spark, tiny_tables, scratch_dir):
    root = f"{scratch_dir}/tables"
    when = datetime(2025, 2, 15)
    first = {r.table_name: r.row_count for r in nightly_refresh(spark, tiny_tables, root, when).collect()}
    store = TableSet(spark, root)
    run1 = store.latest_run()
    snapshot = {name: store.read(name, run1) for name in TABLES}
    second = {r.table_name: r.row_count for r in nightly_refresh(spark, tiny_tables, root, when).collect()}
    assert first == second and set(first) == set(TABLES)
    run2 = store.latest_run()
    assert run2 != run1
    for name in TABLES:
        same_rows(store.read(name, run2), snapshot[name])
    assert first["zone_hourly_metrics"] == 24 * first["zone"]
    assert first["overview_metrics"] == 1


def test_uncommitted_run_is_invisible(spark, tiny_tables, scratch_dir):
    root = f"{scratch_dir}/tables"
    nightly_refresh(spark, tiny_tables, root, datetime(2025, 2, 15))
    store = TableSet(spark, root)
    committed = store.latest_run()
    before = store.read("trip").count()
    # A later run that stops after writing one table and never commits.
    stopped = new_run_id()
    store.write(stopped, "trip", store.read("trip").limit(1))
    assert store.latest_run() == committed
    assert store.read("trip").count() == before


def test_expired_runs(spark, scratch_dir):
    store = TableSet(spark, f"{scratch_dir}/tables")
    assert store.expired_runs().count() == 0
    when, runs = datetime(2025, 2, 15), []
    for step in ("commit", "commit", "stop", "commit", "stop"):
        runs.append(store.begin())
        store.write(runs[-1], "numbers", spark.range(len(runs)))
        if step == "commit":
            store.commit(runs[-1], ["numbers"], when)
    assert store.committed_runs(5) == [runs[3], runs[1], runs[0]]
    # The last run may still be going on.
    assert {tuple(r) for r in store.expired_runs().collect()} == {(runs[0], "replaced"), (runs[2], "abandoned")}
    assert store.read("numbers").count() == 4


def test_refresh_reports_rejected_trips(spark, tiny_tables, scratch_dir):
    trips = spark.read.parquet(f"{tiny_tables}/trip_records.parquet")
    no_vendor = F.when(F.col("src_row") % 3 > 0, F.col("VendorID"))
    root = f"{scratch_dir}/tables"
    counts = nightly_refresh(spark, tiny_tables, root, raw_trips=trips.withColumn("VendorID", no_vendor)).collect()
    store = TableSet(spark, root)
    record = spark.read.parquet(f"{root}/_commits").first()
    first = store.read("_rejected_trips").collect()
    clean = queries.clean_trips(spark, tiny_tables)
    assert record.rejected_rows == first[0].rejected_total == clean.where("src_row % 3 = 0 or VendorID is null").count()
    assert len(first) == 5 and {r.cause for r in first} == {"vendor"}
    assert {r.table_name: r.row_count for r in counts} == {name: store.read(name).count() for name in TABLES}


def test_refresh_tables_match_the_jobs(spark, tiny_tables, scratch_dir):
    root = f"{scratch_dir}/tables"
    nightly_refresh(spark, tiny_tables, root, datetime(2025, 2, 15))
    store = TableSet(spark, root)
    same_rows(store.read("zone_hourly_metrics"), queries.zone_hourly_metrics(spark, tiny_tables))
    same_rows(store.read("trip"), queries.load_trip_table(spark, tiny_tables))
    same_rows(store.read("driver_operations"), queries.seed_driver_operations(spark, tiny_tables))
    kpi = store.read("overview_metrics").drop("last_updated")
    same_rows(kpi, queries.overview_kpis(spark, tiny_tables))


def test_csv_round_trip_is_exact(spark, tiny_tables, scratch_dir):
    clean = queries.clean_trips(spark, tiny_tables)
    path = f"{scratch_dir}/clean_csv"
    write_clean_csv(clean, path)
    same_rows(read_clean_csv(spark, path, clean.schema), clean)
    header = spark.read.text(path).where(F.col("value").startswith("src_row,")).count()
    assert header >= 1
    # Times are written without fractions.
    sample = spark.read.text(path).where(~F.col("value").startswith("src_row,")).first().value
    assert "." not in sample.split(",")[2]


def test_csv_keeps_every_text(spark, scratch_dir):
    # Made-up texts: line breaks, empty and missing, padding, quotes, escapes, commas.
    texts = ["a\nb", "a\rb", "a\r\nb", "", None, " x ", 'q"u', "b\\", 'b\\"c', "a,b", "\\N", "null", "\n", '""', "#", "é\t"]
    rows = spark.createDataFrame([(i, t, t) for i, t in enumerate(texts)], "src_row int, a string, b string").repartition(3)
    write_clean_csv(rows, f"{scratch_dir}/texts", file_rows=2)
    back = read_clean_csv(spark, f"{scratch_dir}/texts", rows.schema)
    assert sorted(map(tuple, back.collect())) == [(i, t, t) for i, t in enumerate(texts)]
    assert back.rdd.getNumPartitions() > 1


def test_audit_document_reconciles(spark, tiny_tables):
    doc = json.loads(queries.audit_document(spark, tiny_tables).first().document)
    stages = [s["stage"] for s in doc["stages"]]
    assert stages == ["integration", "missing_values", "duplicates", "outliers", "normalization"]
    counts = {r.stage: r.rows_removed for r in queries.stage_counts(spark, tiny_tables).collect()}
    assert {s["stage"]: s["records_affected"] for s in doc["stages"]} == counts
    rec = doc["records"]
    assert rec["initial_count"] - rec["final_count"] == rec["total_excluded"] == sum(counts.values())
    breakdown = {r.reason: r.hits for r in queries.exclusion_breakdown(spark, tiny_tables).collect()}
    assert rec["exclusion_reasons"] == breakdown
    assert set(doc["field_statistics"]) == {"trip_distance", "fare_amount", "total_amount", "passenger_count"}
    issues = {s["stage"]: len(s["issues_found"]) for s in doc["stages"]}
    assert issues["integration"] == 0 and issues["normalization"] == 0
