"""Profiles and the audit trail of a cleaning run.

Every figure here is read from the frames of one :class:`~cabrisk.operators.cleaning.CleaningRun`,
so removed rows always reconcile with the clean output.  The stage figures come
from one aggregate over the flagged rows plus two counts (raw rows, rows with a
full key) that run as scalar subqueries; everything after that is a handful of
rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cabrisk import config
from cabrisk.functions.quantiles import medians_of_counts, value_counts
from cabrisk.operators.cleaning import RULE_FLAGS, CleaningRun, key_present

# Exclusion reasons of the audit log, in rule order.
REASONS = (
    ("missing", "Missing critical field"),
    ("duplicate", "Duplicate record"),
    ("bad_location", "Invalid location ID"),
    ("bad_distance", "Anomalous trip distance"),
    ("bad_fare", "Anomalous fare amount"),
    ("bad_passengers", "Invalid passenger count"),
    ("bad_duration", "Invalid trip duration"),
    ("future_pickup", "Future timestamp (temporal anomaly)"),
)

# Issue-sample labels per outlier rule: (flag, field, reason).  The future rule has none.
ISSUE_LABELS = (
    ("bad_location", "Location ID", "Invalid location ID"),
    ("bad_distance", "trip_distance", "Anomalous distance"),
    ("bad_fare", "fare_amount", "Anomalous fare"),
    ("bad_passengers", "passenger_count", "Invalid passenger count"),
    ("bad_duration", "trip_duration", "Invalid duration"),
)

MONEY_FIELDS = ("trip_distance", "fare_amount", "total_amount")

STAGES = ("integration", "missing_values", "duplicates", "outliers", "normalization")

# Raw column name behind each helper key column of the text export.
KEY_FIELD_NAMES = {"_pickup_key": "tpep_pickup_datetime", "_dropoff_key": "tpep_dropoff_datetime"}


def audit_counts(run: CleaningRun) -> DataFrame:
    """One row: rows in, after each stage, and hits per rule."""
    # Both raw counts come from one pass over the raw rows, as one scalar subquery.
    raw_counts = run.raw.agg(
        F.struct(
            F.count(F.lit(1)).alias("initial"), F.count_if(key_present(run.key)).alias("complete")
        ).alias("c")
    ).scalar()
    initial = raw_counts["initial"]
    complete = raw_counts["complete"]
    agg = run.flagged.agg(
        F.count(F.lit(1)).alias("deduped_count"),
        F.count_if(F.col("removed")).alias("outlier_removed"),
        *[F.count_if(F.col(f)).alias(f) for f in RULE_FLAGS],
    )
    out = agg.select(
        initial.cast("bigint").alias("initial_count"),
        complete.cast("bigint").alias("complete_count"),
        F.col("deduped_count").cast("bigint"),
        F.col("outlier_removed").cast("bigint"),
        *[F.col(f).cast("bigint") for f in RULE_FLAGS],
    )
    return out.withColumns(
        {
            "final_count": F.col("deduped_count") - F.col("outlier_removed"),
            "missing": F.col("initial_count") - F.col("complete_count"),
            "duplicate": F.col("complete_count") - F.col("deduped_count"),
        }
    )


def stage_counts(counts: DataFrame) -> DataFrame:
    """Rows removed by each stage and rows remaining after it, in stage order."""
    removed = {
        "integration": F.lit(0).cast("bigint"),
        "missing_values": F.col("missing"),
        "duplicates": F.col("duplicate"),
        "outliers": F.col("outlier_removed"),
        "normalization": F.lit(0).cast("bigint"),
    }
    remaining = {
        "integration": F.col("initial_count"),
        "missing_values": F.col("complete_count"),
        "duplicates": F.col("deduped_count"),
        "outliers": F.col("final_count"),
        "normalization": F.col("final_count"),
    }
    rows = F.array(
        *[
            F.struct(
                F.lit(i + 1).alias("stage_order"),
                F.lit(name).alias("stage"),
                removed[name].alias("rows_removed"),
                remaining[name].alias("rows_remaining"),
            )
            for i, name in enumerate(STAGES)
        ]
    )
    return counts.select(F.inline(rows)).select(
        F.col("stage_order").cast("int"), "stage", F.col("rows_removed").cast("bigint"), F.col("rows_remaining").cast("bigint")
    )


def exclusion_breakdown(counts: DataFrame) -> DataFrame:
    """Hits per reason, largest first, as a percent of rows removed (rule hits overlap)."""
    rows = F.array(*[F.struct(F.lit(label).alias("reason"), F.col(col).alias("hits")) for col, label in REASONS])
    removed = F.col("initial_count") - F.col("final_count")
    exploded = counts.select(F.inline(rows), removed.alias("_removed")).where(F.col("hits") > 0)
    # At most eight rows reach this window.
    order = Window.orderBy(F.col("hits").desc(), F.col("reason").asc())
    return exploded.select(
        F.row_number().over(order).cast("int").alias("rank"),
        "reason",
        F.col("hits").cast("bigint"),
        F.when(F.col("_removed") > 0, F.col("hits") * F.lit(100.0) / F.col("_removed"))
        .otherwise(F.lit(0.0))
        .cast("double")
        .alias("pct_of_removed"),
    )


def retention_summary(counts: DataFrame) -> DataFrame:
    """Initial, final and excluded rows with percentages, and the overlapping hit total."""
    total_hits = F.lit(0)
    for col, _ in REASONS:
        total_hits = total_hits + F.col(col)
    initial = F.col("initial_count")
    excluded = initial - F.col("final_count")
    pct = lambda x: F.when(initial > 0, x * F.lit(100.0) / initial).otherwise(F.lit(0.0)).cast("double")
    return counts.select(
        initial.cast("bigint").alias("initial_count"),
        F.col("final_count").cast("bigint"),
        excluded.cast("bigint").alias("excluded"),
        pct(excluded).alias("excluded_pct"),
        pct(F.col("final_count")).alias("retained_pct"),
        total_hits.cast("bigint").alias("total_hits"),
    )


def source_profile(raw: DataFrame, lookup: DataFrame) -> DataFrame:
    """Row counts of both inputs and the lookup's location id coverage."""
    trip_rows = raw.agg(F.count(F.lit(1))).scalar()
    ids = F.col("LocationID")
    return lookup.agg(
        trip_rows.cast("bigint").alias("trip_rows"),
        F.count(F.lit(1)).cast("bigint").alias("lookup_rows"),
        F.count_distinct(ids).cast("bigint").alias("distinct_location_ids"),
        F.min(ids).cast("int").alias("min_location_id"),
        F.max(ids).cast("int").alias("max_location_id"),
    )


def null_profile(raw: DataFrame) -> DataFrame:
    """Null count and percent for each column with at least one NULL (NaN already NULL)."""
    cols = [c for c in raw.columns if not c.startswith("_")]
    agg = raw.agg(F.count(F.lit(1)).alias("_rows"), *[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
    rows = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"`{c}`").alias("null_count")) for c in cols])
    return (
        agg.select(F.inline(rows), "_rows")
        .where(F.col("null_count") > 0)
        .select(
            "column_name",
            F.col("null_count").cast("bigint"),
            (F.col("null_count") * F.lit(100.0) / F.col("_rows")).cast("double").alias("null_pct"),
        )
    )


def range_profile(deduped: DataFrame) -> DataFrame:
    """Minimum and maximum distance, fare and passengers after deduplication."""
    fields = ("trip_distance", "fare_amount", "passenger_count")
    agg = deduped.agg(
        *[F.min(F.col(f).cast("double")).alias(f"{f}_min") for f in fields],
        *[F.max(F.col(f).cast("double")).alias(f"{f}_max") for f in fields],
    )
    rows = F.array(
        *[
            F.struct(F.lit(f).alias("field"), F.col(f"{f}_min").alias("min_value"), F.col(f"{f}_max").alias("max_value"))
            for f in fields
        ]
    )
    return agg.select(F.inline(rows))


def imputation_medians(run: CleaningRun) -> DataFrame:
    """The two fill values and how many rows each filled."""
    agg = run.complete.agg(
        F.count_if(F.col("passenger_count").isNull()).alias("_pc_null"),
        F.count_if(F.col("trip_distance").isNull()).alias("_td_null"),
    )
    pc = run.medians.select("passenger_count").scalar()
    td = run.medians.select("trip_distance").scalar()
    rows = F.array(
        F.struct(F.lit("passenger_count").alias("column_name"), pc.alias("median"), F.col("_pc_null").alias("filled_rows")),
        F.struct(F.lit("trip_distance").alias("column_name"), td.alias("median"), F.col("_td_null").alias("filled_rows")),
    )
    return agg.select(F.inline(rows)).select(
        "column_name", F.col("median").cast("double"), F.col("filled_rows").cast("bigint")
    )


def approx_imputation_medians(run: CleaningRun, accuracy: int = 100_000) -> DataFrame:
    """Estimated fill values from mergeable quantile sketches; row counts stay exact."""
    agg = run.complete.agg(
        F.percentile_approx(F.col("passenger_count").cast("double"), 0.5, accuracy).alias("_pc"),
        F.percentile_approx(F.col("trip_distance").cast("double"), 0.5, accuracy).alias("_td"),
        F.count_if(F.col("passenger_count").isNull()).alias("_pc_null"),
        F.count_if(F.col("trip_distance").isNull()).alias("_td_null"),
    )
    rows = F.array(
        F.struct(F.lit("passenger_count").alias("column_name"), F.col("_pc").alias("median"), F.col("_pc_null").alias("filled_rows")),
        F.struct(F.lit("trip_distance").alias("column_name"), F.col("_td").alias("median"), F.col("_td_null").alias("filled_rows")),
    )
    return agg.select(F.inline(rows)).select(
        "column_name", F.col("median").cast("double"), F.col("filled_rows").cast("bigint")
    )


def approx_clean_field_medians(clean: DataFrame, accuracy: int = 100_000) -> DataFrame:
    """Estimated medians of distance, fare and total over the clean rows."""
    fields = ("trip_distance", "fare_amount", "total_amount")
    agg = clean.agg(*[F.percentile_approx(F.col(f).cast("double"), 0.5, accuracy).alias(f) for f in fields])
    rows = F.array(*[F.struct(F.lit(f).alias("field"), F.col(f).alias("median")) for f in fields])
    return agg.select(F.inline(rows)).select("field", F.col("median").cast("double"))


def approx_distinct_trip_keys(raw: DataFrame, key=config.TRIP_KEY, rsd: float = 0.01) -> DataFrame:
    """Exact count of rows with a full trip key and a HyperLogLog++ estimate of distinct keys."""
    present = raw.where(key_present(key))
    return present.agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        F.approx_count_distinct(F.struct(*key), rsd).cast("bigint").alias("distinct_keys_estimate"),
    )


def field_counts(clean: DataFrame) -> DataFrame:
    """How often each value of distance, fare, total and passengers occurs."""
    return value_counts(clean, (*MONEY_FIELDS, "passenger_count"))


def field_statistics(clean: DataFrame, counts: DataFrame | None = None) -> DataFrame:
    """Min, max, mean and exact median of distance, fare and total; min, max, mean and mode of passengers.

    All figures come from the counts of each field's distinct values, which can be
    given if :func:`field_counts` has them stored.
    """
    counts = field_counts(clean) if counts is None else counts
    money = MONEY_FIELDS
    fields = (*money, "passenger_count")
    of = lambda field, value: F.when(F.col("column_name") == field, value)
    figures = []
    for f in fields:
        short = "pc" if f == "passenger_count" else f
        figures += [
            F.min(of(f, F.col("value"))).alias(f"{short}_min"),
            F.max(of(f, F.col("value"))).alias(f"{short}_max"),
            (F.sum(of(f, F.col("value") * F.col("n"))) / F.sum(of(f, F.col("n")))).alias(f"{short}_avg"),
        ]
    # The most frequent passenger count, the lowest of several.
    mode = F.max_by("value", of("passenger_count", F.struct("n", -F.col("value"))))
    medians = medians_of_counts(counts, money).select(F.struct(*money)).scalar()
    agg = counts.agg(*figures, mode.alias("pc_mode")).withColumns({f"{f}_med": medians[f] for f in money})
    null_d = F.lit(None).cast("double")
    null_l = F.lit(None).cast("bigint")
    rows = F.array(
        *[
            F.struct(
                F.lit(f).alias("field"),
                F.col(f"{f}_min").alias("min_value"),
                F.col(f"{f}_max").alias("max_value"),
                F.col(f"{f}_avg").alias("mean_value"),
                F.col(f"{f}_med").alias("median_value"),
                null_l.alias("mode_value"),
            )
            for f in money
        ],
        F.struct(
            F.lit("passenger_count").alias("field"),
            F.col("pc_min").alias("min_value"),
            F.col("pc_max").alias("max_value"),
            F.col("pc_avg").alias("mean_value"),
            null_d.alias("median_value"),
            F.col("pc_mode").cast("bigint").alias("mode_value"),
        ),
    )
    return agg.select(F.inline(rows))


def trips_missing_critical(raw: DataFrame, key=config.TRIP_KEY) -> DataFrame:
    """Every raw row missing a trip-key value, naming the missing key columns."""
    names = F.concat_ws(",", *[F.when(F.col(c).isNull(), F.lit(KEY_FIELD_NAMES.get(c, c))) for c in key])
    return raw.where(~key_present(key)).select(F.col("src_row").cast("bigint"), names.alias("missing_columns"))


def rule_hits(run: CleaningRun) -> DataFrame:
    """Every deduplicated row with its rule flags and whether it is removed."""
    return run.flagged.select(F.col("src_row").cast("bigint"), *RULE_FLAGS, "removed")


def rule_hits_by_pickup_zone(run: CleaningRun, locations: DataFrame) -> DataFrame:
    """Rule hits per pickup zone (NULL for locations without a zone) and rule."""
    locs = locations.select(F.col("loc_id").alias("_loc"), "zone_id", F.col("zone_name").alias("_zn"))
    flagged = run.flagged.where(F.col("removed")).select("PULocationID", *RULE_FLAGS)
    hits = flagged.select(
        "PULocationID",
        F.explode(F.array_compact(F.array(*[F.when(F.col(f), F.lit(f)) for f in RULE_FLAGS]))).alias("rule"),
    )
    per_loc = hits.groupBy("PULocationID", "rule").agg(F.count(F.lit(1)).alias("_n"))
    joined = per_loc.join(locs, per_loc["PULocationID"] == locs["_loc"], "left")
    return joined.groupBy("zone_id", "rule").agg(
        F.first("_zn", ignorenulls=True).alias("zone_name"), F.sum("_n").cast("bigint").alias("hits")
    ).select(F.col("zone_id").cast("int"), "zone_name", "rule", "hits")


def around_first_removals(run: CleaningRun, n: int) -> DataFrame:
    """Complete rows up to a ``src_row`` by which deduplication has removed ``n`` different ones, or all it removes.

    Row numbers are taken in ranges.  One that holds more complete rows than kept ones
    has a removed row, so the first ``n`` of them are enough and no rows are compared.
    """
    numbers = F.shiftright("src_row", 13).alias("range")
    rows = run.complete.select(numbers, F.lit(1).alias("rows")).union(run.flagged.select(numbers, F.lit(-1)))
    with_removals = rows.groupBy("range").agg(F.sum("rows").alias("removed")).where("removed > 0")
    last = with_removals.orderBy("range").limit(n).agg(F.max("range")).scalar()
    return run.complete.where(F.shiftright("src_row", 13) <= last)


def issue_samples(run: CleaningRun, n: int = 3) -> DataFrame:
    """The audit log's issue entries: missing key columns, first removed duplicates,
    and the first offenders of each outlier rule (the future rule has none)."""
    missing_agg = run.raw.agg(*[F.count_if(F.col(c).isNull()).alias(f"_m{i}") for i, c in enumerate(run.key)])
    missing_rows = F.array(
        *[
            F.struct(F.lit(KEY_FIELD_NAMES.get(c, c)).alias("field"), F.col(f"_m{i}").alias("_n"))
            for i, c in enumerate(run.key)
        ]
    )
    missing = missing_agg.select(F.inline(missing_rows)).where(F.col("_n") > 0).select(
        F.lit("missing_values").alias("stage"),
        F.lit(-1).cast("bigint").alias("row_ref"),
        "field",
        F.lit("Missing critical field").alias("reason"),
        F.lit(None).cast("string").alias("value"),
    )
    # Removed are the rows after a trip's first one, and further copies of that one.
    copies = around_first_removals(run, n).groupBy(*run.key, "src_row").agg(F.count(F.lit(1)).alias("_copies"))
    first = F.min("src_row").over(Window.partitionBy(*run.key))
    removed = copies.withColumn("_first", first).where("src_row != _first or _copies > 1")
    dups = removed.select("src_row", F.col(run.key[0]).cast("string").alias("value")).orderBy("src_row").limit(n).select(
        F.lit("duplicates").alias("stage"),
        F.col("src_row").cast("bigint").alias("row_ref"),
        F.lit("All fields").alias("field"),
        F.lit("Exact duplicate found").alias("reason"),
        "value",
    )
    duration = F.timestamp_diff("SECOND", F.col("tpep_pickup_datetime"), F.col("tpep_dropoff_datetime"))
    values = {
        "bad_location": F.format_string("PU=%s, DO=%s", F.col("PULocationID").cast("string"), F.col("DOLocationID").cast("string")),
        "bad_distance": F.col("trip_distance").cast("string"),
        "bad_fare": F.col("fare_amount").cast("string"),
        "bad_passengers": F.col("passenger_count").cast("string"),
        "bad_duration": F.concat(duration.cast("string"), F.lit(" s")),
    }
    offenders = run.flagged.where(F.col("removed")).select(
        "src_row",
        F.explode(
            F.array_compact(
                F.array(
                    *[
                        F.when(
                            F.col(flag),
                            F.struct(F.lit(field).alias("field"), F.lit(reason).alias("reason"), values[flag].alias("value")),
                        )
                        for flag, field, reason in ISSUE_LABELS
                    ]
                )
            )
        ).alias("_i"),
    )
    # row_number() <= n per rule is planned as a group limit: each task keeps n rows per rule.
    order = Window.partitionBy("_i.reason").orderBy("src_row")
    outliers = (
        offenders.withColumn("_rank", F.row_number().over(order))
        .where(F.col("_rank") <= n)
        .select(
            F.lit("outliers").alias("stage"),
            F.col("src_row").cast("bigint").alias("row_ref"),
            F.col("_i.field").alias("field"),
            F.col("_i.reason").alias("reason"),
            F.col("_i.value").alias("value"),
        )
    )
    return missing.unionByName(dups).unionByName(outliers)


def constraint_violations(history: DataFrame, accounts: DataFrame, zones: DataFrame) -> DataFrame:
    """Rows of the stored driver tables breaking key, not-null, range and reference rules."""

    def repeated_rows(df: DataFrame, keys, name: str) -> DataFrame:
        per_key = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
        return per_key.agg(F.sum(F.when(F.col("_n") > 1, F.col("_n")).otherwise(0)).alias("violations")).select(
            F.lit(name).alias("check_name"), "violations"
        )

    simple = history.agg(
        F.count_if(F.col("hour").isNull() | ~F.col("hour").between(0, config.HOURS_PER_DAY - 1)).alias("hour_out_of_range"),
        F.count_if(F.col("avg_risk_in_zone").isNull()).alias("null_risk"),
        F.count_if(~F.col("avg_risk_in_zone").between(F.lit(0), F.lit(1))).alias("risk_out_of_range"),
    )
    simple_rows = simple.select(
        F.inline(
            F.array(
                *[
                    F.struct(F.lit(c).alias("check_name"), F.col(c).alias("violations"))
                    for c in ("hour_out_of_range", "null_risk", "risk_out_of_range")
                ]
            )
        )
    )
    unknown_driver = (
        history.join(accounts.select(F.col("user_id").alias("driver_id")), "driver_id", "left_anti")
        .agg(F.count(F.lit(1)).alias("violations"))
        .select(F.lit("unknown_driver").alias("check_name"), "violations")
    )
    unknown_zone = (
        history.join(zones.select("zone_id"), "zone_id", "left_anti")
        .agg(F.count(F.lit(1)).alias("violations"))
        .select(F.lit("unknown_zone").alias("check_name"), "violations")
    )
    blank = accounts.agg(F.count_if(F.trim(F.col("user_name")) == "").alias("violations")).select(
        F.lit("blank_user_name").alias("check_name"), "violations"
    )
    parts = [
        repeated_rows(history, ["id"], "work_history_id_repeat"),
        repeated_rows(accounts, ["user_id"], "accounts_id_repeat"),
        repeated_rows(history, ["driver_id", "zone_id", "hour"], "operation_key_repeat"),
        simple_rows,
        unknown_driver,
        unknown_zone,
        blank,
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("check_name", F.coalesce(F.col("violations"), F.lit(0)).cast("bigint").alias("violations"))


def audit_document(counts: DataFrame, samples: DataFrame, stats: DataFrame, run_time: str) -> DataFrame:
    """The run's single nested audit document as one row: ``run_time`` and ``document`` (JSON).

    Issue samples and field statistics are a few dozen rows, gathered with
    ``collect_list`` inside one tiny aggregate.
    """
    stage_issues = samples.groupBy("stage").agg(
        F.collect_list(F.struct(F.col("row_ref").alias("row"), "field", "reason", F.coalesce(F.col("value"), F.lit("N/A")).alias("value"))).alias("issues")
    )
    affected = stage_counts(counts).select("stage", "stage_order", F.col("rows_removed").alias("records_affected"))
    stages = (
        affected.join(stage_issues, "stage", "left")
        .select(
            "stage_order",
            F.struct(
                "stage",
                F.coalesce(F.col("issues"), F.array().cast("array<struct<row:bigint,field:string,reason:string,value:string>>")).alias("issues_found"),
                "records_affected",
            ).alias("s"),
        )
        .agg(F.array_sort(F.collect_list(F.struct("stage_order", "s"))).alias("_stages"))
    )
    reasons = exclusion_breakdown(counts).agg(F.map_from_entries(F.collect_list(F.struct("reason", "hits"))).alias("_reasons"))
    field_stats = stats.agg(
        F.map_from_entries(
            F.collect_list(F.struct("field", F.struct("min_value", "max_value", "mean_value", "median_value", "mode_value")))
        ).alias("_fields")
    )
    records = counts.select(
        F.struct(
            "initial_count",
            "final_count",
            (F.col("initial_count") - F.col("final_count")).alias("total_excluded"),
        ).alias("_records")
    )
    combined = (
        stages.select(F.transform("_stages", lambda x: x["s"]).alias("stages"))
        .withColumn("exclusion_reasons", reasons.select("_reasons").scalar())
        .withColumn("records", records.select("_records").scalar())
        .withColumn("field_statistics", field_stats.select("_fields").scalar())
    )
    document = F.struct(
        F.lit(run_time).alias("timestamp"),
        "stages",
        F.struct(
            F.col("records.initial_count").alias("initial_count"),
            F.col("records.final_count").alias("final_count"),
            F.col("records.total_excluded").alias("total_excluded"),
            F.col("exclusion_reasons").alias("exclusion_reasons"),
        ).alias("records"),
        "field_statistics",
    )
    return combined.select(F.lit(run_time).alias("run_time"), F.to_json(document).alias("document"))


def removals_by_pickup_hour(run: CleaningRun) -> DataFrame:
    """Rule hits per pickup hour of day and rule, next to the rows kept in that hour.

    Shows whether the outlier rules remove more trips at some hours, which
    would bias the hour-of-day risk grid.  Rows with an unreadable pickup time
    fall under a NULL hour.
    """
    hour = F.hour("tpep_pickup_datetime").cast("int").alias("hour")
    hits = F.array(*[F.struct(F.lit(f).alias("rule"), F.count_if(f).alias("hits")) for f in RULE_FLAGS])
    per_hour = run.flagged.groupBy(hour).agg(hits.alias("rules"), F.count_if(~F.col("removed")).alias("kept_rows"))
    return per_hour.select("hour", "kept_rows", F.inline("rules")).where(F.col("hits") > 0).select(
        "hour", "rule", F.col("hits").cast("bigint"), F.col("kept_rows").cast("bigint")
    )
