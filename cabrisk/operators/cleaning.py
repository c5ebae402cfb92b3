"""Trip cleaning: missing keys, imputation, deduplication, outlier rules, normalization.

The order matters and is fixed:

1. drop rows with a NULL anywhere in the trip key;
2. fill missing passenger count and distance with the exact median of the
   remaining rows, repeats and outliers included;
3. keep one row per trip key, the one with the lowest ``src_row``;
4. flag every rule a surviving row breaks (all rules see the same input, bounds
   are inclusive, a NULL breaks nothing) and remove flagged rows;
5. normalize the survivors: whole-second times, cents, whole numbers, upper-case
   categories.

:func:`clean` returns a :class:`CleaningRun` whose frames share one lazy plan, so
the audit tables read the same flags as the clean rows.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cabrisk import config
from cabrisk.config import CleaningRules
from cabrisk.functions.parsing import whole_seconds
from cabrisk.functions.quantiles import exact_medians
from cabrisk.functions.rounding import cents_half_even
from cabrisk.operators.dimensions import known_location_ids

RULE_FLAGS = (
    "bad_location",
    "bad_distance",
    "bad_fare",
    "bad_passengers",
    "bad_duration",
    "future_pickup",
)

IMPUTED = ("passenger_count", "trip_distance")

MICROS = 1_000_000


@dataclass
class CleaningRun:
    """All intermediate frames of one cleaning run."""

    raw: DataFrame
    complete: DataFrame
    medians: DataFrame
    imputed: DataFrame
    deduped: DataFrame
    flagged: DataFrame
    clean: DataFrame
    rules: CleaningRules
    key: tuple
    output_columns: tuple


def key_present(key) -> Column:
    cond = F.lit(True)
    for c in key:
        cond = cond & F.col(c).isNotNull()
    return cond


def drop_missing_critical(df: DataFrame, key=config.TRIP_KEY) -> DataFrame:
    """Step 1: rows with every trip-key value present."""
    return df.where(key_present(key))


def imputation_medians(complete: DataFrame) -> DataFrame:
    """One row: exact medians of passenger count and distance (mean of the middle two on even counts)."""
    return exact_medians(complete, IMPUTED)


def impute_median(complete: DataFrame, medians: DataFrame) -> DataFrame:
    """Step 2: fill NULL passengers and distance from the one-row medians frame.

    Both medians enter the plan as one scalar subquery: one small job computes
    them, and the values are inlined into the projection of the big frame.
    """
    both = medians.select(F.struct("passenger_count", "trip_distance")).scalar()
    return complete.withColumns(
        {
            "passenger_count": F.coalesce(F.col("passenger_count").cast("double"), both["passenger_count"]),
            "trip_distance": F.coalesce(F.col("trip_distance").cast("double"), both["trip_distance"]),
        }
    )


def dedup_keep_first(df: DataFrame, key=config.TRIP_KEY, order: str = "src_row") -> DataFrame:
    """Step 3: one row per key, the row with the lowest ``order`` value.

    ``row_number() == 1`` over the key is planned as a group limit in two
    phases: each map task first keeps only its best row per key, and only those
    rows are shuffled.  A key shared by a large share of all rows therefore
    reaches the reducer as one row per map task, never whole.
    """
    first = Window.partitionBy(*key).orderBy(F.col(order))
    return df.withColumn("_rank", F.row_number().over(first)).where(F.col("_rank") == 1).drop("_rank")


def rule_flags(df: DataFrame, lookup: DataFrame, rules: CleaningRules = config.DEFAULT_RULES) -> DataFrame:
    """Step 4 flags, one boolean per rule, plus ``removed`` when any is true.

    Location membership is two left joins against the lookup's ids; the id set
    is bounded by the lookup, so Spark's size-checked auto-broadcast plans both
    as broadcast hash joins.  The range rules are plain expressions.
    """
    ids = known_location_ids(lookup)
    pu = ids.select(F.col("loc_id").alias("_pu_known"))
    do = ids.select(F.col("loc_id").alias("_do_known"))
    df = df.join(pu, df["PULocationID"] == pu["_pu_known"], "left")
    df = df.join(do, df["DOLocationID"] == do["_do_known"], "left")

    def outside(c: str, lo, hi) -> Column:
        return F.coalesce(~F.col(c).between(F.lit(lo), F.lit(hi)), F.lit(False))

    duration = F.timestamp_diff("MICROSECOND", F.col("tpep_pickup_datetime"), F.col("tpep_dropoff_datetime"))
    as_of = F.lit(rules.as_of.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp_ntz")
    flags = {
        "bad_location": (F.col("PULocationID").isNotNull() & F.col("_pu_known").isNull())
        | (F.col("DOLocationID").isNotNull() & F.col("_do_known").isNull()),
        "bad_distance": outside("trip_distance", rules.min_distance, rules.max_distance),
        "bad_fare": outside("fare_amount", rules.min_fare, rules.max_fare),
        "bad_passengers": outside("passenger_count", rules.min_passengers, rules.max_passengers),
        "bad_duration": F.coalesce(
            ~duration.between(
                F.lit(rules.min_duration_seconds * MICROS), F.lit(rules.max_duration_seconds * MICROS)
            ),
            F.lit(False),
        ),
        "future_pickup": F.coalesce(F.col("tpep_pickup_datetime") > as_of, F.lit(False)),
    }
    removed = F.lit(False)
    for f in RULE_FLAGS:
        removed = removed | F.col(f)
    return df.withColumns(flags).withColumn("removed", removed).drop("_pu_known", "_do_known")


def normalize(df: DataFrame, columns) -> DataFrame:
    """Step 5: whole-second times, amounts rounded to cents half-to-even,
    whole-number columns truncated to INT, categories upper-cased.  NULLs stay NULL."""
    out = []
    for c in columns:
        col = F.col(c)
        if c in ("tpep_pickup_datetime", "tpep_dropoff_datetime"):
            col = whole_seconds(col)
        elif c in config.ROUNDED_AMOUNTS:
            col = cents_half_even(col.cast("double"))
        elif c in config.INTEGER_COLUMNS:
            col = col.try_cast("int")
        elif c in config.CATEGORY_COLUMNS:
            col = F.upper(col.cast("string"))
        out.append(col.alias(c))
    return df.select(*out)


def clean(
    raw: DataFrame,
    lookup: DataFrame,
    rules: CleaningRules = config.DEFAULT_RULES,
    key=config.TRIP_KEY,
    output_columns=None,
    medians: DataFrame | None = None,
) -> CleaningRun:
    """Build every stage of a cleaning run over ``raw`` (typed trips with ``src_row``).

    ``key`` names the columns compared in steps 1 and 3; the text export passes
    key columns that hold an unreadable time's text.  Columns whose name starts
    with ``_`` are helpers and never reach the clean output.
    ``medians`` are the fill values, if they are known already.
    """
    if output_columns is None:
        output_columns = tuple(c for c in raw.columns if not c.startswith("_"))
    complete = drop_missing_critical(raw, key)
    medians = imputation_medians(complete) if medians is None else medians
    imputed = impute_median(complete, medians)
    # The fill is a per-row constant outside the key, so filling the kept rows
    # equals keeping the first of the filled rows; filling after the shuffle lets
    # the median job run beside the big scan instead of in front of it.
    deduped = impute_median(dedup_keep_first(complete, key), medians)
    flagged = rule_flags(deduped, lookup, rules)
    survivors = flagged.where(~F.col("removed"))
    cleaned = normalize(survivors, output_columns)
    return CleaningRun(
        raw=raw,
        complete=complete,
        medians=medians,
        imputed=imputed,
        deduped=deduped,
        flagged=flagged,
        clean=cleaned,
        rules=rules,
        key=tuple(key),
        output_columns=tuple(output_columns),
    )


def repeat_rows(df: DataFrame, times: str, chunk: int = 10_000) -> DataFrame:
    """Each row of ``df`` repeated ``times`` times, without building a large array.

    A row asking for many copies is first split into chunk rows, those are
    spread over tasks by a shuffle, and each chunk row then expands to at most
    ``chunk`` rows.  No task produces an unbounded run of copies from one row.
    """
    cols = [c for c in df.columns if c != times]
    n = F.col(times).cast("long")
    chunks = df.where(n > 0).select(
        *cols,
        n.alias("_n"),
        F.explode(F.sequence(F.lit(0).cast("long"), ((n - F.lit(1)) / F.lit(chunk)).cast("long"))).alias("_chunk"),
    )
    spread = chunks.repartition(*[F.col(c) for c in cols[:1]], F.col("_chunk"))
    size = F.least(F.lit(chunk).cast("long"), F.col("_n") - F.col("_chunk") * F.lit(chunk)).cast("int")
    return spread.select(*cols, F.explode(F.array_repeat(F.lit(1), size)).alias("_one")).drop("_one")


def duplicate_removals(complete: DataFrame, key=config.TRIP_KEY) -> DataFrame:
    """Every row step 3 removes, with the ``src_row`` of the row kept for its key.

    The kept ``src_row`` per key is a partially aggregated ``min``, joined back on
    the key (AQE splits the partitions of a key that holds a large share of
    rows).  Rows with another ``src_row`` are removals as they are.  Further
    copies of the kept row itself are identical, so they are counted (again with
    map-side combining) and all but one are emitted by :func:`repeat_rows`.
    """
    rows = complete.select(*key, "src_row")
    kept = rows.groupBy(*key).agg(F.min("src_row").alias("kept_src_row"))
    tagged = rows.join(kept, list(key))
    others = tagged.where(F.col("src_row") != F.col("kept_src_row")).select("src_row", "kept_src_row")
    copies = (
        tagged.where(F.col("src_row") == F.col("kept_src_row"))
        .groupBy("src_row")
        .agg((F.count(F.lit(1)) - F.lit(1)).alias("_extra"))
        .select("src_row", F.col("src_row").alias("kept_src_row"), "_extra")
    )
    return others.unionByName(repeat_rows(copies, "_extra"))
