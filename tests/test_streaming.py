"""Streaming jobs end in exactly the batch answer, survive restarts and ignore re-deliveries."""

from __future__ import annotations

import os

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from cabrisk.operators import cleaning
from cabrisk.plans import queries
from cabrisk.plans.inputs import table_path
from cabrisk.sources.trips import nan_as_null, scan_zone_lookup
from cabrisk.streaming import jobs
from cabrisk.streaming import trips as st


def same_rows(a, b):
    assert a.count() == b.count()
    assert a.exceptAll(b).count() == 0
    assert b.exceptAll(a).count() == 0


def test_streaming_clean_equals_batch(spark, tiny_tables):
    same_rows(jobs.streaming_clean_trips(spark, tiny_tables), queries.clean_trips(spark, tiny_tables))


def test_streaming_counts_equal_grid(spark, tiny_tables):
    grid = queries.zone_hourly_metrics(spark, tiny_tables).where("trip_count > 0").select("zone_id", "hour", "trip_count")
    same_rows(jobs.streaming_zone_hour_counts(spark, tiny_tables), grid)


def test_streaming_dedup_keeps_first_delivery(spark, tiny_tables):
    from pyspark.sql import Window

    key = ("tpep_pickup_datetime", "tpep_dropoff_datetime", "PULocationID", "DOLocationID", "fare_amount")
    raw = queries._t(spark, tiny_tables).raw_trips
    present = raw.where(cleaning.key_present(key))
    ranked = present.withColumn("_r", F.row_number().over(Window.partitionBy(*key).orderBy("src_row")))
    got = jobs.streaming_dedup_trips(spark, tiny_tables)
    expected = ranked.where("_r = 1").select(*got.columns)
    same_rows(got, expected)


def test_streaming_quality_one_row_per_src_row(spark, tiny_tables):
    got = jobs.streaming_trip_quality(spark, tiny_tables)
    raw = queries._t(spark, tiny_tables).raw_trips
    assert got.count() == raw.select("src_row").distinct().count()
    missing = raw.where(~cleaning.key_present(("tpep_pickup_datetime", "tpep_dropoff_datetime", "PULocationID", "DOLocationID", "fare_amount")))
    assert got.where("missing_key").count() == missing.select("src_row").distinct().count()


def test_streaming_text_parse_quarantines_unreadable(spark, tiny_tables):
    got = jobs.streaming_text_feed_parse(spark, tiny_tables)
    raw = queries._t(spark, tiny_tables).raw_text
    assert got.count() == raw.select("src_row").distinct().count()
    bad_times = queries.unparsable_timestamps(spark, tiny_tables).select("src_row").distinct()
    flagged = got.where(F.col("bad_fields").contains("datetime")).select("src_row")
    assert flagged.exceptAll(bad_times).count() == 0 and bad_times.exceptAll(flagged).count() == 0
    assert got.where("quarantined <> (bad_fields <> '')").count() == 0


def test_incremental_landing_with_restarts(spark, tiny_tables, scratch_dir):
    """Files land one by one, one of them twice, and the stream stops once after a micro-batch
    has updated the state but before it is finished; the clean rows equal the batch cleaning."""
    table = pq.read_table(table_path(tiny_tables, "trip_records"))
    third = table.num_rows // 3
    parts = [table.slice(0, third), table.slice(third, third), table.slice(2 * third)]
    landing, checkpoint = f"{scratch_dir}/landing", f"{scratch_dir}/checkpoint"
    os.makedirs(landing)
    schema = spark.read.parquet(table_path(tiny_tables, "trip_records")).schema
    lookup = scan_zone_lookup(spark, table_path(tiny_tables, "zone_lookup"))

    def stop_before_the_end(batch, _):
        batch.write.format("noop").mode("append").save()
        raise RuntimeError("stopped")

    for i, part in enumerate([*parts, parts[1]]):
        pq.write_table(part, f"{landing}/part-{i}.parquet")
        if i == 1:
            state = st.clean_state(nan_as_null(st.read_trip_stream(spark, landing, schema)))
            broken = state.writeStream.foreachBatch(stop_before_the_end).option("checkpointLocation", checkpoint)
            with pytest.raises(StreamingQueryException, match="stopped"):
                broken.outputMode("update").trigger(availableNow=True).start().awaitTermination()
        first, medians, columns = jobs.stream_clean_state(spark, landing, checkpoint, schema)
        clean = st.clean_from_state(first, medians, lookup, columns)
        landed = nan_as_null(spark.read.schema(schema).parquet(landing))
        same_rows(clean, cleaning.clean(landed, lookup).clean)


def landed_in_parts(tables: str, name: str, landing: str) -> str:
    """The table's rows in five small files."""
    table = pq.read_table(table_path(tables, name))
    os.makedirs(landing)
    part = table.num_rows // 5 + 1
    for i in range(5):
        pq.write_table(table.slice(i * part, part), f"{landing}/part-{i}.parquet")
    return landing


def batch_rows(query) -> list[int]:
    """Rows that each micro-batch read, once the query has caught up."""
    st.run_until_caught_up(query)
    return [p["numInputRows"] for p in query.recentProgress if p["numInputRows"]]


def test_small_files_share_a_micro_batch(spark, tiny_tables, scratch_dir):
    trips = landed_in_parts(tiny_tables, "trip_records", f"{scratch_dir}/trips")
    rows = spark.read.parquet(trips)
    assert batch_rows(st.start_clean_state(spark, trips, f"{scratch_dir}/state", rows.schema)) == [rows.count()]


def test_keyed_state_stays_off_the_heap(spark, tiny_tables, scratch_dir):
    """A session that names no state store gets RocksDB for the query and is left as it was."""
    name = "spark.sql.streaming.stateStore.providerClass"
    before = spark.conf.get(name)
    spark.conf.unset(name)
    try:
        trips = table_path(tiny_tables, "trip_records")
        batch_rows(st.start_clean_state(spark, trips, f"{scratch_dir}/state", spark.read.parquet(trips).schema))
        assert spark.conf.get(name, None) is None
    finally:
        spark.conf.set(name, before)
    with open(f"{scratch_dir}/state/offsets/0") as f:
        assert "RocksDBStateStoreProvider" in f.read()


def test_small_text_files_are_parsed_together(spark, tiny_tables, scratch_dir):
    feed = landed_in_parts(tiny_tables, "trip_feed_text", f"{scratch_dir}/feed")
    query = st.start_text_feed_parse(spark, feed, f"{scratch_dir}/typed", f"{scratch_dir}/bad", f"{scratch_dir}/state")
    # Each batch is read once, though it is written to two tables.
    assert batch_rows(query) == [spark.read.parquet(feed).count()]
    typed = spark.read.parquet(f"{scratch_dir}/typed")
    assert spark.read.parquet(f"{scratch_dir}/bad").count() == typed.where("quarantined").count() > 0


def test_small_files_are_counted_together(spark, tiny_tables, scratch_dir, monkeypatch):
    landed_in_parts(tiny_tables, "trip_records", f"{scratch_dir}/trip_records.parquet")
    pq.write_table(pq.read_table(table_path(tiny_tables, "zone_lookup")), f"{scratch_dir}/zone_lookup.parquet")
    batches, wait = [], st.run_until_caught_up
    monkeypatch.setattr(st, "run_until_caught_up", lambda q: (wait(q), batches.extend(q.recentProgress)))
    same_rows(jobs.streaming_zone_hour_counts(spark, scratch_dir), jobs.streaming_zone_hour_counts(spark, tiny_tables))
    assert len([p for p in batches if p["numInputRows"]]) == 2


def test_small_files_are_flagged_together(spark, tiny_tables, scratch_dir):
    trips = landed_in_parts(tiny_tables, "trip_records", f"{scratch_dir}/trips")
    rows = spark.read.parquet(trips)
    lookup = scan_zone_lookup(spark, table_path(tiny_tables, "zone_lookup"))
    query = st.start_trip_quality(spark, trips, lookup, f"{scratch_dir}/flags", f"{scratch_dir}/state", rows.schema)
    assert batch_rows(query) == [rows.count()]
