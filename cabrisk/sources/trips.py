"""Readers for raw trips, the text export and the location lookup."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cabrisk import config
from cabrisk.functions.parsing import nan_to_null
from cabrisk.sources.ordinal import row_ordinal

# The all-text export: a row number, then every value as text.
TEXT_FEED_SCHEMA = T.StructType(
    [T.StructField("src_row", T.LongType(), True)]
    + [
        T.StructField(name, T.StringType(), True)
        for name in (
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
    ]
)

LOOKUP_SCHEMA = T.StructType(
    [
        T.StructField("LocationID", T.IntegerType(), True),
        T.StructField("Borough", T.StringType(), True),
        T.StructField("Zone", T.StringType(), True),
        T.StructField("service_zone", T.StringType(), True),
    ]
)


def require_columns(df: DataFrame, required, what: str) -> None:
    """Fail early, before any job runs, when an input lacks columns cleaning needs."""
    missing = [c for c in required if c not in df.columns]
    if missing:
        raise ValueError(f"{what} lacks required columns: {', '.join(missing)}")


def nan_as_null(df: DataFrame) -> DataFrame:
    """Turn NaN into NULL in every floating-point column, keeping column order."""
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            cols.append(nan_to_null(F.col(f.name)).cast(f.dataType).alias(f.name))
        else:
            cols.append(F.col(f.name))
    return df.select(*cols)


def scan_trips_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Raw typed trips from Parquet, all columns, NaN as NULL."""
    df = spark.read.parquet(path)
    require_columns(df, config.REQUIRED_TRIP_COLUMNS + ("src_row",), path)
    return nan_as_null(df)


def replace_rows(trips: DataFrame, corrections: DataFrame) -> DataFrame:
    """All ``corrections``, and the trips whose ``src_row`` none of them has."""
    replaced = corrections.select("src_row").distinct()
    return trips.join(replaced, "src_row", "left_anti").select(trips.columns).unionByName(corrections)


def scan_unnumbered_trips(
    spark: SparkSession, path: str, schema: T.StructType | None = None, line_breaks: bool = False
) -> DataFrame:
    """Trips of ordinary Parquet or CSV files, numbered in file order as ``src_row``.

    A row number that the files may have is ignored.  CSV files have a header;
    their types are inferred only when no schema is given.  Set ``line_breaks`` if
    quoted texts may hold some: each file is then read by one task.
    """
    if path.rstrip("/").endswith(".parquet"):
        scan = spark.read.parquet(path)
    else:
        reader = spark.read.options(header=True, multiLine=line_breaks)
        scan = (reader.schema(schema) if schema is not None else reader.option("inferSchema", True)).csv(path)
    require_columns(scan, config.REQUIRED_TRIP_COLUMNS, path)
    rows = row_ordinal(scan, "_file_row")
    others = [c for c in scan.columns if c != "src_row"]
    return nan_as_null(rows.select(F.col("_file_row").alias("src_row"), *others))


def scan_trip_feed_text(spark: SparkSession, path: str) -> DataFrame:
    """The all-text export read with its declared schema; nothing is inferred."""
    if path.rstrip("/").endswith(".parquet"):
        df = spark.read.schema(TEXT_FEED_SCHEMA).parquet(path)
    else:
        df = spark.read.schema(TEXT_FEED_SCHEMA).option("header", True).csv(path)
    return df


def scan_zone_lookup(spark: SparkSession, path: str) -> DataFrame:
    """``LocationID, Borough, Zone, service_zone``."""
    if path.rstrip("/").endswith(".parquet"):
        df = spark.read.parquet(path)
    else:
        df = spark.read.schema(LOOKUP_SCHEMA).option("header", True).csv(path)
    require_columns(df, [f.name for f in LOOKUP_SCHEMA.fields], path)
    return df.select(*[F.col(f.name).cast(f.dataType) for f in LOOKUP_SCHEMA.fields])
