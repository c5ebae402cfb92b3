"""Typing the all-text trip export.

Every value is parsed with built-in expressions (see :mod:`cabrisk.functions.parsing`).
A value that is present but unreadable becomes NULL, and its column name joins
``bad_fields``.  Pickup and dropoff also keep a comparison key: the parsed time
when readable, else the trimmed text, so that a present-but-unreadable time still
counts as present and still separates trips during deduplication.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabrisk.functions.parsing import (
    double_from_present,
    int_from_present,
    present_text,
    timestamp_from_present,
)

INT_COLUMNS = ("VendorID", "passenger_count", "RatecodeID", "PULocationID", "DOLocationID")
DOUBLE_COLUMNS = ("trip_distance", "fare_amount", "tip_amount", "total_amount")
TIME_COLUMNS = ("tpep_pickup_datetime", "tpep_dropoff_datetime")
TEXT_COLUMNS = ("store_and_fwd_flag", "payment_type")

FEED_COLUMNS = (
    "src_row",
    "VendorID",
    "tpep_pickup_datetime",
    "tpep_dropoff_datetime",
    "passenger_count",
    "trip_distance",
    "RatecodeID",
    "store_and_fwd_flag",
    "PULocationID",
    "DOLocationID",
    "payment_type",
    "fare_amount",
    "tip_amount",
    "total_amount",
)

# Key columns used by cleaning for text input: times compare by value or, when
# unreadable, by their trimmed text.
TEXT_TRIP_KEY = ("_pickup_key", "_dropoff_key", "PULocationID", "DOLocationID", "fare_amount")


def _parser(name: str):
    if name in INT_COLUMNS:
        return int_from_present
    if name in DOUBLE_COLUMNS:
        return double_from_present
    if name in TIME_COLUMNS:
        return timestamp_from_present
    if name in TEXT_COLUMNS:
        return lambda t: t
    raise ValueError(f"no parser for column {name}")


def present_values(text: DataFrame) -> DataFrame:
    """Every text value trimmed, with empty and ``n/a`` as NULL: the one projection
    all parsing reads from."""
    return text.select(
        F.col("src_row").cast("bigint").alias("src_row"),
        *[present_text(F.col(c)).alias(c) for c in FEED_COLUMNS[1:]],
    )


def parse_trip_feed(text: DataFrame, with_keys: bool = True, with_bad_fields: bool = False) -> DataFrame:
    """Typed trips from the text export, in the export's column order."""
    present = present_values(text)
    cols = [F.col("src_row")]
    bad = []
    for name in FEED_COLUMNS[1:]:
        parsed = _parser(name)(F.col(name))
        cols.append(parsed.alias(name))
        if name not in TEXT_COLUMNS:
            bad.append(F.when(F.col(name).isNotNull() & parsed.isNull(), F.lit(name)))
    if with_keys:
        for name, key in zip(TIME_COLUMNS, TEXT_TRIP_KEY[:2]):
            cols.append(F.coalesce(timestamp_from_present(F.col(name)).cast("string"), F.col(name)).alias(key))
    if with_bad_fields:
        cols.append(F.concat_ws(",", *bad).alias("bad_fields"))
    return present.select(*cols)


def unparsable_timestamps(text: DataFrame) -> DataFrame:
    """One row per present but unreadable pickup or dropoff time, with its raw text."""
    present = text.select(
        F.col("src_row").cast("bigint").alias("src_row"),
        *[F.col(c) for c in TIME_COLUMNS],
        *[present_text(F.col(c)).alias(f"_p_{c}") for c in TIME_COLUMNS],
    )
    parts = [
        F.when(
            F.col(f"_p_{name}").isNotNull() & timestamp_from_present(F.col(f"_p_{name}")).isNull(),
            F.struct(F.lit(name).alias("field"), F.col(name).alias("raw_value")),
        )
        for name in TIME_COLUMNS
    ]
    exploded = present.select("src_row", F.explode(F.array_compact(F.array(*parts))).alias("_bad"))
    return exploded.select("src_row", "_bad.field", "_bad.raw_value")
