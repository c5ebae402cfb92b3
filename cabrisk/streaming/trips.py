"""Structured Streaming jobs over arriving trip files.

All jobs read Parquet files as they land, keep their progress in a checkpoint
folder, and write through exactly-once sinks, so a restart after a stop neither
loses nor double-counts rows.  Re-delivered rows (same ``src_row``) are dropped
by streaming deduplication state, or absorbed by idempotent aggregates.  No job
sets a watermark: late rows, even weeks late, still count.

Every micro-batch commits the state of every shuffle partition, so files are taken
by their size: many small ones make one micro-batch.  Keyed state is kept by RocksDB
on local disk instead of on the JVM heap, unless the session names another provider.

Jobs whose answer depends on every row seen so far (the clean trips need exact
medians and the first delivery of each trip) keep both in one keyed state: the first
row of each trip key, and a count for each value of the imputed columns.  One query
updates them together, so a stop leaves both or neither changed.  The answer is read
from the state itself, which holds an entry a key however many files have arrived,
and derived with the batch operators.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from cabrisk import config
from cabrisk.config import CleaningRules
from cabrisk.functions.quantiles import medians_of_counts
from cabrisk.operators import cleaning, text_feed
from cabrisk.session import STATE_STORE_CONF
from cabrisk.sources.trips import TEXT_FEED_SCHEMA, nan_as_null

#: Size of the files that one micro-batch takes at most; it always takes one file.
BATCH_BYTES = 4 << 30


def file_glob(path: str) -> str:
    """A streaming source needs a folder or a glob; a single file becomes a one-file glob."""
    p = path.rstrip("/")
    if p.endswith(".parquet"):
        head, _, name = p.rpartition("/")
        return f"{head}/{{{name}}}"
    return p


def read_trip_stream(spark: SparkSession, path: str, schema: T.StructType, batch_bytes: int = BATCH_BYTES) -> DataFrame:
    """Arriving trip files, oldest first, in micro-batches of a bounded size."""
    return (
        spark.readStream.schema(schema)
        .option("maxBytesPerTrigger", batch_bytes)
        .option("latestFirst", False)
        .parquet(file_glob(path))
    )


def start_until_caught_up(spark: SparkSession, writer: DataStreamWriter, checkpoint: str) -> StreamingQuery:
    """Start a query that ends once it has processed everything that has landed.

    A query keeps the settings that the session has when it starts.
    """
    unset = [name for name in STATE_STORE_CONF if spark.conf.get(name, None) is None]
    for name in unset:
        spark.conf.set(name, STATE_STORE_CONF[name])
    try:
        return writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    finally:
        for name in unset:
            spark.conf.unset(name)


def run_until_caught_up(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query to process everything that has landed."""
    query.awaitTermination()
    err = query.exception()
    if err is not None:
        raise err


# -- live quality feed -------------------------------------------------------------


def quality_flags(df: DataFrame, lookup: DataFrame, rules: CleaningRules = config.DEFAULT_RULES) -> DataFrame:
    """Per-row flags on raw values: a missing key, and each range rule (no imputation)."""
    missing = ~cleaning.key_present(config.TRIP_KEY)
    flagged = cleaning.rule_flags(df.withColumn("missing_key", missing), lookup, rules)
    return flagged.select("src_row", "missing_key", *cleaning.RULE_FLAGS)


def start_trip_quality(
    spark: SparkSession,
    trips_path: str,
    lookup: DataFrame,
    out_path: str,
    checkpoint: str,
    schema: T.StructType,
    rules: CleaningRules = config.DEFAULT_RULES,
) -> StreamingQuery:
    """Flag each distinct arriving row into a Parquet table (file sink: append, exactly once).

    The lookup joins as a static side; it is bounded by the number of locations.
    """
    stream = nan_as_null(read_trip_stream(spark, trips_path, schema)).dropDuplicates(["src_row"])
    flags = quality_flags(stream, lookup, rules)
    writer = flags.writeStream.format("parquet").option("path", out_path).outputMode("append")
    return start_until_caught_up(spark, writer, checkpoint)


# -- text feed parsing with quarantine ------------------------------------------------


def start_text_feed_parse(
    spark: SparkSession, feed_path: str, typed_path: str, quarantine_path: str, checkpoint: str
) -> StreamingQuery:
    """Parse each distinct arriving text row into typed columns.

    Every micro-batch writes its typed rows, and separately the quarantined
    ones (any present value unreadable) with their raw text, each into its own
    epoch folder.
    """
    raw = read_trip_stream(spark, feed_path, TEXT_FEED_SCHEMA).dropDuplicates(["src_row"])

    def write(batch: DataFrame, epoch_id: int) -> None:
        rows = text_feed.parse_trip_feed(batch, with_keys=False, with_bad_fields=True).withColumn(
            "quarantined", F.col("bad_fields") != ""
        )
        rows.write.mode("overwrite").parquet(f"{typed_path}/epoch={epoch_id}")
        raw_text = batch.select("src_row", *[F.col(c).alias(f"raw_{c}") for c in text_feed.FEED_COLUMNS[1:]])
        bad = rows.where("quarantined").select("src_row", "bad_fields").join(raw_text, "src_row")
        bad.write.mode("overwrite").parquet(f"{quarantine_path}/epoch={epoch_id}")

    def write_once_read(batch: DataFrame, epoch_id: int) -> None:
        # Without this, every use of the batch reads the files and looks up the state again.
        batch.persist()
        try:
            write(batch, epoch_id)
        finally:
            batch.unpersist()

    return start_until_caught_up(spark, raw.writeStream.foreachBatch(write_once_read).outputMode("append"), checkpoint)


# -- first deliveries and value counts in one state -------------------------------------

TRIP = "trip"


def clean_state(stream: DataFrame, key=config.TRIP_KEY, order: str = "src_row", columns=cleaning.IMPUTED) -> DataFrame:
    """Streaming aggregate over rows with a full key, with two kinds of entries told apart by ``part``.

    A ``trip`` entry holds the row of its key with the lowest ``order``, which a
    re-delivered row leaves as it is.  An entry of an imputed column counts how often
    a value was delivered, repeats included, as the batch median does.  Both are
    combined before the shuffle, so neither a common value nor an often repeated trip
    reaches one task whole.
    """
    types = {f.name: f.dataType for f in stream.schema}
    row = F.struct(order, *[c for c in stream.columns if c not in key and c != order])

    def entry(part: str):
        is_trip = part == TRIP
        keys = [(F.col(c) if is_trip else F.lit(None).cast(types[c])).alias(c) for c in key]
        value = F.lit(None) if is_trip else F.col(part)
        first = row if is_trip else F.when(F.lit(False), row)
        return F.struct(F.lit(part).alias("part"), *keys, value.cast("double").alias("value"), first.alias("first"))

    entries = stream.where(cleaning.key_present(key)).select(F.explode(F.array(*map(entry, (TRIP, *columns)))).alias("_e"))
    entries = entries.select("_e.*").where((F.col("part") == TRIP) | F.col("value").isNotNull())
    return entries.groupBy("part", *key, "value").agg(F.min("first").alias("first"), F.count(F.lit(1)).alias("n"))


def start_clean_state(spark: SparkSession, trips_path: str, checkpoint: str, schema: T.StructType) -> StreamingQuery:
    """Bring the state below ``checkpoint`` up to date with the files that have landed."""
    stream = nan_as_null(read_trip_stream(spark, trips_path, schema))
    return start_until_caught_up(spark, clean_state(stream).writeStream.format("noop").outputMode("update"), checkpoint)


def read_clean_state(spark: SparkSession, checkpoint: str, columns, key=config.TRIP_KEY) -> tuple[DataFrame, DataFrame]:
    """First row of each trip, and one row of exact medians, as of the last finished micro-batch."""
    state = spark.read.format("statestore").load(checkpoint)
    first, n = (F.col("value")[name] for name in state.schema["value"].dataType.names)
    trips = state.where(F.col("key.part") == TRIP).select(
        *[(F.col("key")[c] if c in key else first[c]).alias(c) for c in columns]
    )
    counts = state.where(F.col("key.part") != TRIP).select(
        F.col("key.part").alias("column_name"), F.col("key.value").alias("value"), n.alias("n")
    )
    return trips, medians_of_counts(counts, cleaning.IMPUTED)


def clean_from_state(
    first: DataFrame,
    medians: DataFrame,
    lookup: DataFrame,
    columns,
    rules: CleaningRules = config.DEFAULT_RULES,
) -> DataFrame:
    """Clean trips from the streamed state, with the batch operators.

    Imputing the first row of each key equals imputing before deduplication,
    since the fill is a per-row constant.
    """
    imputed = cleaning.impute_median(first, medians)
    flagged = cleaning.rule_flags(imputed, lookup, rules)
    return cleaning.normalize(flagged.where(~F.col("removed")), columns)
