"""Reference SQL, in DuckDB's dialect, for the named batch jobs.

Each constant states what one job returns, as plain SQL over the raw tables
registered as views under their own names (``trip_records``, ``trip_feed_text``,
``zone_lookup``, ``driver_accounts``, ``work_history``).  The tests run these
statements in DuckDB and compare the answers with the Spark jobs, which are
written independently with the DataFrame API.

Exact decimal rounding is stated with integer arithmetic in hundredths, since
DuckDB's decimal division yields a double.  Volatility comes from a floating
standard deviation in both engines, so it and the risk built from it may differ
by 0.01 at an exact rounding tie.
"""

from __future__ import annotations

from cabrisk import config
from cabrisk.config import CleaningRules

_DOUBLES = (
    "passenger_count",
    "trip_distance",
    "RatecodeID",
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "improvement_surcharge",
    "total_amount",
    "congestion_surcharge",
    "Airport_fee",
)

# Some stored NaN bit patterns escape DuckDB's isnan, so the text form is checked too.
_RAW = (
    "raw AS (SELECT * REPLACE ("
    + ", ".join(
        f"CASE WHEN isnan({c}) OR CAST({c} AS VARCHAR) ILIKE '%nan%' THEN NULL ELSE {c} END AS {c}" for c in _DOUBLES
    )
    + ") FROM trip_records)"
)

_KEY = "tpep_pickup_datetime, tpep_dropoff_datetime, PULocationID, DOLocationID, fare_amount"
_KEY_PRESENT = " AND ".join(f"{c} IS NOT NULL" for c in _KEY.split(", "))


def _flags(rules: CleaningRules) -> str:
    lo_us = rules.min_duration_seconds * 1_000_000
    hi_us = rules.max_duration_seconds * 1_000_000
    as_of = rules.as_of.strftime("%Y-%m-%d %H:%M:%S")
    return f"""
    (PULocationID NOT IN (SELECT LocationID FROM zone_lookup)
      OR DOLocationID NOT IN (SELECT LocationID FROM zone_lookup)) AS bad_location,
    coalesce(NOT (trip_distance BETWEEN {rules.min_distance} AND {rules.max_distance}), false) AS bad_distance,
    coalesce(NOT (fare_amount BETWEEN {rules.min_fare} AND {rules.max_fare}), false) AS bad_fare,
    coalesce(NOT (passenger_count BETWEEN {rules.min_passengers} AND {rules.max_passengers}), false) AS bad_passengers,
    coalesce(NOT ((epoch_us(tpep_dropoff_datetime) - epoch_us(tpep_pickup_datetime)) BETWEEN {lo_us} AND {hi_us}), false)
      AS bad_duration,
    coalesce(tpep_pickup_datetime > TIMESTAMP '{as_of}', false) AS future_pickup"""


_TEXT_INTS = ("VendorID", "passenger_count", "RatecodeID", "PULocationID", "DOLocationID")
_TEXT_DOUBLES = ("trip_distance", "fare_amount", "tip_amount", "total_amount")
_TEXT_TIMES = ("tpep_pickup_datetime", "tpep_dropoff_datetime")


def _present(c: str) -> str:
    return f"CASE WHEN trim({c}) = '' OR lower(trim({c})) = 'n/a' THEN NULL ELSE trim({c}) END"


_DECIMAL_RE = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)"
_TIME_RE = r"[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?"


def _text_double(c: str) -> str:
    p = _present(c)
    return f"CASE WHEN regexp_full_match({p}, '{_DECIMAL_RE}') THEN TRY_CAST({p} AS DOUBLE) END"


def _text_int(c: str) -> str:
    p = _present(c)
    d = f"(CASE WHEN regexp_full_match({p}, '{_DECIMAL_RE}') THEN TRY_CAST({p} AS DECIMAL(38,10)) END)"
    return f"CASE WHEN {d} = floor({d}) THEN TRY_CAST({d} AS INTEGER) END"


def _text_time(c: str) -> str:
    p = _present(c)
    return f"CASE WHEN regexp_full_match({p}, '{_TIME_RE}') THEN TRY_CAST(replace({p}, 'T', ' ') AS TIMESTAMP) END"


_TEXT_RAW = (
    "raw AS (SELECT src_row, "
    + ", ".join(
        [f"{_text_int(c)} AS {c}" for c in _TEXT_INTS]
        + [f"{_text_double(c)} AS {c}" for c in _TEXT_DOUBLES]
        + [f"{_text_time(c)} AS {c}" for c in _TEXT_TIMES]
        + [f"{_present(c)} AS {c}" for c in ("store_and_fwd_flag", "payment_type")]
        + [
            f"coalesce(CAST({_text_time(c)} AS VARCHAR), {_present(c)}) AS {k}"
            for c, k in zip(_TEXT_TIMES, ("pickup_key", "dropoff_key"))
        ]
    )
    + " FROM trip_feed_text)"
)
_TEXT_KEY = "pickup_key, dropoff_key, PULocationID, DOLocationID, fare_amount"

_TYPED_CLEAN = """src_row,
    CAST(trunc(VendorID) AS INTEGER) AS VendorID,
    date_trunc('second', tpep_pickup_datetime) AS tpep_pickup_datetime,
    date_trunc('second', tpep_dropoff_datetime) AS tpep_dropoff_datetime,
    CAST(trunc(passenger_count) AS INTEGER) AS passenger_count,
    round_even(trip_distance * 100, 0) / 100 AS trip_distance,
    CAST(trunc(RatecodeID) AS INTEGER) AS RatecodeID,
    store_and_fwd_flag,
    CAST(trunc(PULocationID) AS INTEGER) AS PULocationID,
    CAST(trunc(DOLocationID) AS INTEGER) AS DOLocationID,
    upper(payment_type) AS payment_type,
    round_even(fare_amount * 100, 0) / 100 AS fare_amount,
    round_even(extra * 100, 0) / 100 AS extra,
    round_even(mta_tax * 100, 0) / 100 AS mta_tax,
    round_even(tip_amount * 100, 0) / 100 AS tip_amount,
    round_even(tolls_amount * 100, 0) / 100 AS tolls_amount,
    improvement_surcharge,
    round_even(total_amount * 100, 0) / 100 AS total_amount,
    congestion_surcharge,
    Airport_fee"""

_TEXT_CLEAN = """src_row,
    VendorID,
    date_trunc('second', tpep_pickup_datetime) AS tpep_pickup_datetime,
    date_trunc('second', tpep_dropoff_datetime) AS tpep_dropoff_datetime,
    CAST(trunc(passenger_count) AS INTEGER) AS passenger_count,
    round_even(trip_distance * 100, 0) / 100 AS trip_distance,
    RatecodeID,
    store_and_fwd_flag,
    PULocationID,
    DOLocationID,
    upper(payment_type) AS payment_type,
    round_even(fare_amount * 100, 0) / 100 AS fare_amount,
    round_even(tip_amount * 100, 0) / 100 AS tip_amount,
    round_even(total_amount * 100, 0) / 100 AS total_amount"""


def cleaning_ctes(rules: CleaningRules = config.DEFAULT_RULES, text: bool = False) -> str:
    """CTEs raw, complete, med, imputed, deduped (with copies), flagged, clean, counts, reasons and trip.

    With ``text`` the rows come from the text export, parsed value by value; a
    present but unreadable time still counts as present and keys by its text.
    """
    raw, key, clean_cols = (_TEXT_RAW, _TEXT_KEY, _TEXT_CLEAN) if text else (_RAW, _KEY, _TYPED_CLEAN)
    present = " AND ".join(f"{c} IS NOT NULL" for c in key.split(", "))
    return f"""WITH {raw},
complete AS (SELECT * FROM raw WHERE {present}),
med AS (SELECT median(passenger_count) AS pc, median(trip_distance) AS td,
               count(*) FILTER (WHERE passenger_count IS NULL) AS pc_null,
               count(*) FILTER (WHERE trip_distance IS NULL) AS td_null FROM complete),
imputed AS (SELECT * REPLACE (coalesce(CAST(passenger_count AS DOUBLE), (SELECT pc FROM med)) AS passenger_count,
                              coalesce(trip_distance, (SELECT td FROM med)) AS trip_distance) FROM complete),
ranked AS (SELECT *, row_number() OVER (PARTITION BY {key} ORDER BY src_row) AS rn,
                  count(*) OVER (PARTITION BY {key}) AS copies FROM imputed),
deduped AS (SELECT * EXCLUDE (rn) FROM ranked WHERE rn = 1),
flagged AS (SELECT *, {_flags(rules)} FROM deduped),
flagged2 AS (SELECT *, (bad_location OR bad_distance OR bad_fare OR bad_passengers OR bad_duration OR future_pickup)
                       AS removed FROM flagged),
clean AS (
  SELECT {clean_cols}
  FROM flagged2 WHERE NOT removed),
counts AS (
  SELECT (SELECT count(*) FROM raw) AS initial_count,
         (SELECT count(*) FROM complete) AS complete_count,
         (SELECT count(*) FROM deduped) AS deduped_count,
         (SELECT count(*) FROM clean) AS final_count,
         (SELECT count(*) FILTER (WHERE bad_location) FROM flagged2) AS bad_location,
         (SELECT count(*) FILTER (WHERE bad_distance) FROM flagged2) AS bad_distance,
         (SELECT count(*) FILTER (WHERE bad_fare) FROM flagged2) AS bad_fare,
         (SELECT count(*) FILTER (WHERE bad_passengers) FROM flagged2) AS bad_passengers,
         (SELECT count(*) FILTER (WHERE bad_duration) FROM flagged2) AS bad_duration,
         (SELECT count(*) FILTER (WHERE future_pickup) FROM flagged2) AS future_pickup),
reasons AS (
  SELECT * FROM (VALUES
    ('Missing critical field', (SELECT initial_count - complete_count FROM counts)),
    ('Duplicate record', (SELECT complete_count - deduped_count FROM counts)),
    ('Invalid location ID', (SELECT bad_location FROM counts)),
    ('Anomalous trip distance', (SELECT bad_distance FROM counts)),
    ('Anomalous fare amount', (SELECT bad_fare FROM counts)),
    ('Invalid passenger count', (SELECT bad_passengers FROM counts)),
    ('Invalid trip duration', (SELECT bad_duration FROM counts)),
    ('Future timestamp (temporal anomaly)', (SELECT future_pickup FROM counts))) AS t(reason, hits)),
trip AS (
  SELECT src_row + 1 AS trip_id, VendorID AS vendor_id, tpep_pickup_datetime AS pickup_time,
         tpep_dropoff_datetime AS dropoff_time, passenger_count,
         CAST(trip_distance AS DECIMAL(10,2)) AS trip_distance,
         PULocationID AS pickup_location_id, DOLocationID AS dropoff_location_id,
         CAST(fare_amount AS DECIMAL(10,2)) AS fare_amount, CAST(total_amount AS DECIMAL(10,2)) AS total_amount
  FROM clean
  WHERE VendorID IS NOT NULL AND tpep_pickup_datetime IS NOT NULL AND tpep_dropoff_datetime IS NOT NULL
    AND PULocationID IS NOT NULL AND DOLocationID IS NOT NULL)"""


# Zone and location tables from the lookup, and the filled risk grid over the trip table.
_GRID_CTES = """,
zone_first AS (SELECT Zone, arg_min(Borough, LocationID) AS borough, arg_min(service_zone, LocationID) AS service_zone,
                      min(LocationID) AS first_loc FROM zone_lookup WHERE Zone IS NOT NULL GROUP BY Zone),
zones AS (SELECT CAST(row_number() OVER (ORDER BY first_loc) AS INTEGER) AS zone_id, Zone AS zone_name, borough, service_zone
          FROM zone_first),
locations AS (SELECT l.LocationID AS loc_id, l.Borough AS borough, l.Zone AS zone_name, l.service_zone, z.zone_id
              FROM zone_lookup l LEFT JOIN zones z ON l.Zone = z.zone_name),
zoned AS (SELECT t.trip_id, t.pickup_location_id, l.zone_id, l.zone_name, CAST(hour(t.pickup_time) AS INTEGER) AS hour,
                 t.pickup_time, t.dropoff_time, t.fare_amount, t.vendor_id
          FROM trip t JOIN locations l ON t.pickup_location_id = l.loc_id WHERE l.zone_id IS NOT NULL),
zone_vol AS (SELECT zone_id, stddev_pop(CAST(fare_amount AS DOUBLE)) AS vol FROM zoned GROUP BY zone_id),
cells0 AS (SELECT zone_id, hour, count(*) AS cnt,
                  sum(CAST(trunc((epoch(dropoff_time) - epoch(pickup_time)) / 60) AS BIGINT)) AS minutes
           FROM zoned GROUP BY zone_id, hour),
cells1 AS (SELECT c.*, max(cnt) OVER (PARTITION BY hour) AS hmax, v.vol FROM cells0 c JOIN zone_vol v USING (zone_id)),
cells2 AS (SELECT zone_id, hour, cnt,
                  (20000 * cnt + hmax) // (2 * hmax) AS e_h,
                  (200 * minutes + cnt) // (2 * cnt) AS d_h,
                  CAST(round(coalesce(vol, 0) * 100) AS BIGINT) AS v_h FROM cells1),
cells3 AS (SELECT *, (2 * d_h * e_h + 10000) // 20000 AS c_h FROM cells2),
norm AS (SELECT coalesce(nullif(max(c_h), 0), 100) AS cm, coalesce(nullif(max(v_h), 0), 100) AS vm FROM cells3),
cells4 AS (SELECT c.*, (2 * (CAST(2 AS HUGEINT) * e_h * cm * vm + CAST(15000 AS HUGEINT) * c_h * vm
                              + CAST(15000 AS HUGEINT) * v_h * cm) + 5 * cm * vm) // (2 * 5 * cm * vm) AS r_h
           FROM cells3 c, norm),
metrics AS (
  SELECT z.zone_id, h.hour, z.zone_name, coalesce(c.cnt, 0) AS trip_count,
         CAST(coalesce(c.e_h, 0) / 100 AS DECIMAL(10,2)) AS exposure_index,
         CAST(coalesce(c.d_h, 0) / 100 AS DECIMAL(10,2)) AS avg_trip_duration,
         CAST(coalesce(c.c_h, 0) / 100 AS DECIMAL(10,2)) AS congestion_index,
         CAST(coalesce(c.v_h, 0) / 100 AS DECIMAL(10,2)) AS revenue_volatility,
         CAST(coalesce(c.r_h, 0) / 100 AS DECIMAL(10,2)) AS risk_score,
         coalesce(c.r_h, 0) AS r_h
  FROM zones z CROSS JOIN (SELECT CAST(range AS INTEGER) AS hour FROM range(24)) h
  LEFT JOIN cells4 c ON c.zone_id = z.zone_id AND c.hour = h.hour)"""

_DRIVER_CTES = """,
drivers AS (SELECT CAST(row_number() OVER (ORDER BY vendor_id, pickup_location_id) AS BIGINT) AS driver_id,
                   vendor_id, pickup_location_id
            FROM (SELECT DISTINCT vendor_id, pickup_location_id FROM trip
                  WHERE vendor_id IS NOT NULL AND pickup_location_id IS NOT NULL)),
ops AS (SELECT d.driver_id, d.vendor_id, d.pickup_location_id, z.zone_id, z.hour, count(*) AS trips_in_period,
               coalesce(any_value(m.r_h), 0) AS r4
        FROM zoned z JOIN drivers d ON z.vendor_id = d.vendor_id AND z.pickup_location_id = d.pickup_location_id
        LEFT JOIN metrics m ON m.zone_id = z.zone_id AND m.hour = z.hour
        GROUP BY ALL),
parts AS (SELECT driver_id, sum(trips_in_period) AS t, sum(r4 * trips_in_period) AS s4 FROM ops GROUP BY driver_id),
scored AS (SELECT driver_id, t,
             CASE WHEN t = 0 THEN 1000 ELSE
               1000 + ((7 * s4) // (10 * t)) + CASE
                 WHEN 2 * ((7 * s4) % (10 * t)) > 10 * t THEN 1
                 WHEN 2 * ((7 * s4) % (10 * t)) = 10 * t THEN ((7 * s4) // (10 * t)) % 2
                 ELSE 0 END END AS score_h
           FROM parts),
scores AS (
  SELECT d.driver_id, d.vendor_id, d.pickup_location_id, coalesce(s.t, 0) AS trips_scored,
         CAST(CASE WHEN s.driver_id IS NOT NULL THEN least(greatest(s.score_h, 1000), 8000) END / 100
              AS DECIMAL(10,2)) AS score
  FROM drivers d LEFT JOIN scored s USING (driver_id)),
scores_lv AS (SELECT *, CASE WHEN score IS NULL THEN NULL WHEN score < 25 THEN 'Low' WHEN score < 45 THEN 'Medium'
                             WHEN score < 65 THEN 'High' ELSE 'Very High' END AS risk_level FROM scores)"""

_VALID_OPS = """WITH zones AS (
  SELECT CAST(row_number() OVER (ORDER BY first_loc) AS INTEGER) AS zone_id, Zone AS zone_name
  FROM (SELECT Zone, min(LocationID) AS first_loc FROM zone_lookup WHERE Zone IS NOT NULL GROUP BY Zone)),
valid AS (SELECT w.id, w.driver_id, w.zone_id, z.zone_name, w.hour, w.trips_in_period, w.avg_risk_in_zone
          FROM work_history w JOIN zones z ON w.zone_id = z.zone_id WHERE w.hour BETWEEN 0 AND 23)"""

_STORED_SCORES = (
    _VALID_OPS
    + """,
parts AS (SELECT driver_id, count(*) AS n, sum(coalesce(trips_in_period, 0)) AS t,
                 sum(CAST(round(coalesce(avg_risk_in_zone, 0) * 10000) AS HUGEINT) * coalesce(trips_in_period, 0)) AS s4
          FROM valid GROUP BY driver_id),
scored AS (SELECT driver_id, n, t,
             CASE WHEN t = 0 THEN 1000 ELSE
               1000 + ((7 * s4) // (10 * t)) + CASE
                 WHEN 2 * ((7 * s4) % (10 * t)) > 10 * t THEN 1
                 WHEN 2 * ((7 * s4) % (10 * t)) = 10 * t THEN ((7 * s4) // (10 * t)) % 2
                 ELSE 0 END END AS score_h
           FROM parts),
stored AS (
  SELECT a.user_id AS driver_id, a.user_name, coalesce(s.n, 0) AS operations, coalesce(s.t, 0) AS trips_scored,
         CAST(CASE WHEN s.driver_id IS NOT NULL THEN least(greatest(s.score_h, 1000), 8000) END / 100
              AS DECIMAL(10,2)) AS score
  FROM driver_accounts a LEFT JOIN scored s ON s.driver_id = a.user_id),
stored_lv AS (SELECT *, CASE WHEN score IS NULL THEN NULL WHEN score < 25 THEN 'Low' WHEN score < 45 THEN 'Medium'
                             WHEN score < 65 THEN 'High' ELSE 'Very High' END AS risk_level FROM stored)"""
)

_C = cleaning_ctes()
_G = _C + _GRID_CTES
_D = _G + _DRIVER_CTES

CLEAN_TRIPS_SQL = _C + "\nSELECT * FROM clean"

IMPUTATION_MEDIANS_SQL = _C + """
SELECT 'passenger_count' AS column_name, pc AS median, pc_null AS filled_rows FROM med
UNION ALL SELECT 'trip_distance', td, td_null FROM med"""

STAGE_COUNTS_SQL = _C + """
SELECT * FROM (VALUES
  (1, 'integration', 0, (SELECT initial_count FROM counts)),
  (2, 'missing_values', (SELECT initial_count - complete_count FROM counts), (SELECT complete_count FROM counts)),
  (3, 'duplicates', (SELECT complete_count - deduped_count FROM counts), (SELECT deduped_count FROM counts)),
  (4, 'outliers', (SELECT deduped_count - final_count FROM counts), (SELECT final_count FROM counts)),
  (5, 'normalization', 0, (SELECT final_count FROM counts))) AS t(stage_order, stage, rows_removed, rows_remaining)"""

EXCLUSION_BREAKDOWN_SQL = _C + """
SELECT CAST(row_number() OVER (ORDER BY hits DESC, reason) AS INTEGER) AS rank, reason, hits,
       CASE WHEN (SELECT initial_count - final_count FROM counts) > 0
            THEN 100.0 * hits / (SELECT initial_count - final_count FROM counts) ELSE 0.0 END AS pct_of_removed
FROM reasons WHERE hits > 0"""

RETENTION_SUMMARY_SQL = _C + """
SELECT initial_count, final_count, initial_count - final_count AS excluded,
       100.0 * (initial_count - final_count) / initial_count AS excluded_pct,
       100.0 * final_count / initial_count AS retained_pct,
       (SELECT sum(hits) FROM reasons) AS total_hits
FROM counts"""

RULE_HITS_SQL = _C + """
SELECT src_row, bad_location, bad_distance, bad_fare, bad_passengers, bad_duration, future_pickup, removed FROM flagged2"""

DUPLICATE_TRIP_REMOVALS_SQL = _C + f"""
SELECT src_row, min(src_row) OVER (PARTITION BY {_KEY}) AS kept_src_row
FROM (SELECT *, row_number() OVER (PARTITION BY {_KEY} ORDER BY src_row) AS r FROM imputed)
QUALIFY r > 1"""

TRIPS_MISSING_CRITICAL_SQL = _C + """
SELECT src_row, concat_ws(',',
  CASE WHEN tpep_pickup_datetime IS NULL THEN 'tpep_pickup_datetime' END,
  CASE WHEN tpep_dropoff_datetime IS NULL THEN 'tpep_dropoff_datetime' END,
  CASE WHEN PULocationID IS NULL THEN 'PULocationID' END,
  CASE WHEN DOLocationID IS NULL THEN 'DOLocationID' END,
  CASE WHEN fare_amount IS NULL THEN 'fare_amount' END) AS missing_columns
FROM raw WHERE NOT (""" + _KEY_PRESENT + ")"

SOURCE_PROFILE_SQL = """
SELECT (SELECT count(*) FROM trip_records) AS trip_rows, count(*) AS lookup_rows,
       count(DISTINCT LocationID) AS distinct_location_ids, min(LocationID) AS min_location_id,
       max(LocationID) AS max_location_id
FROM zone_lookup"""

RANGE_PROFILE_SQL = _C + """
SELECT 'trip_distance' AS field, min(trip_distance) AS min_value, max(trip_distance) AS max_value FROM deduped
UNION ALL SELECT 'fare_amount', min(fare_amount), max(fare_amount) FROM deduped
UNION ALL SELECT 'passenger_count', min(passenger_count), max(passenger_count) FROM deduped"""

FIELD_STATISTICS_SQL = _C + """
SELECT 'trip_distance' AS field, min(trip_distance) AS min_value, max(trip_distance) AS max_value,
       avg(trip_distance) AS mean_value, median(trip_distance) AS median_value, CAST(NULL AS BIGINT) AS mode_value FROM clean
UNION ALL SELECT 'fare_amount', min(fare_amount), max(fare_amount), avg(fare_amount), median(fare_amount), NULL FROM clean
UNION ALL SELECT 'total_amount', min(total_amount), max(total_amount), avg(total_amount), median(total_amount), NULL FROM clean
UNION ALL SELECT 'passenger_count', min(passenger_count), max(passenger_count), avg(passenger_count), NULL,
       (SELECT passenger_count FROM clean WHERE passenger_count IS NOT NULL GROUP BY passenger_count
        ORDER BY count(*) DESC, passenger_count LIMIT 1) FROM clean"""

NULL_PROFILE_SQL = (
    "WITH "
    + _RAW
    + ",\nnulls AS (\n"
    + "\nUNION ALL ".join(
        f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS null_count, count(*) AS n FROM raw"
        for c in (
            "src_row",
            "VendorID",
            "tpep_pickup_datetime",
            "tpep_dropoff_datetime",
            "store_and_fwd_flag",
            "PULocationID",
            "DOLocationID",
            "payment_type",
        )
        + _DOUBLES
    )
    + ")\nSELECT column_name, null_count, 100.0 * null_count / n AS null_pct FROM nulls WHERE null_count > 0"
)

LOAD_TRIP_TABLE_SQL = _C + "\nSELECT * FROM trip"

ZONE_DIMENSION_SQL = _G + "\nSELECT * FROM zones"
LOCATION_DIMENSION_SQL = _G + "\nSELECT * FROM locations"
TRIPS_WITH_ZONE_SQL = _G + """
SELECT trip_id, pickup_location_id, zone_id, zone_name, hour, pickup_time, dropoff_time, fare_amount FROM zoned"""

ZONE_HOURLY_METRICS_SQL = _G + """
SELECT zone_id, hour, zone_name, trip_count, exposure_index, avg_trip_duration, congestion_index, revenue_volatility,
       risk_score FROM metrics"""

# The grid over all corrections and the trips that none of them replaces.
INCREMENTAL_REFRESH_SQL = ZONE_HOURLY_METRICS_SQL.replace(
    "FROM trip_records)",
    """FROM (
    SELECT * FROM trip_records WHERE src_row NOT IN (SELECT src_row FROM trip_corrections)
    UNION ALL BY NAME SELECT * FROM trip_corrections
))""",
)

ZONE_HOURLY_RISK_SQL = _G + "\nSELECT zone_id, hour, zone_name, risk_score, trip_count FROM metrics"

ZONE_HOURLY_DETAILS_SQL = _G + """
SELECT zone_id, hour, zone_name, trip_count, exposure_index, avg_trip_duration, revenue_volatility, risk_score,
       CAST(100 - risk_score AS DECIMAL(10,2)) AS stability_score FROM metrics"""

NONEMPTY_CELL_COUNT_SQL = _G + """
SELECT (SELECT count(*) FROM (SELECT DISTINCT zone_id, hour FROM zoned)) AS cells,
       (SELECT 24 * count(*) FROM zones) AS grid_cells"""

TRIPS_BY_HOUR_SQL = _C + """
SELECT CAST(hour(pickup_time) AS INTEGER) AS hour, count(*) AS trips FROM trip GROUP BY 1"""

OVERVIEW_KPIS_SQL = _G + """
SELECT (SELECT count(*) FROM trip) AS total_trips,
       (SELECT count(DISTINCT zone_id) FROM metrics WHERE risk_score >= 50) AS high_risk_zones_count,
       coalesce((SELECT hour FROM metrics WHERE trip_count > 0 ORDER BY trip_count DESC, zone_id, hour LIMIT 1), 0)
         AS peak_exposure_hour,
       CAST(coalesce((SELECT (2 * sum(CAST(revenue_volatility * 100 AS BIGINT)) + count(*)) // (2 * count(*))
                      FROM metrics WHERE revenue_volatility > 0), 0) / 100 AS DECIMAL(10,2)) AS revenue_volatility_score"""

HOURLY_DENSITY_SQL = _G + """
SELECT h.hour, coalesce(sum(m.trip_count), 0) AS trips
FROM (SELECT CAST(range AS INTEGER) AS hour FROM range(24)) h LEFT JOIN metrics m USING (hour) GROUP BY h.hour"""

TOP_ZONES_BY_HOUR_SQL = _G + """
SELECT m.hour, CAST(row_number() OVER (PARTITION BY m.hour ORDER BY m.risk_score DESC, m.zone_id) AS INTEGER) AS rank,
       m.zone_id, m.zone_name, coalesce(z.borough, '') AS borough, m.risk_score, m.trip_count,
       m.exposure_index AS exposure_score
FROM metrics m JOIN zones z USING (zone_id)
QUALIFY rank <= 10"""

RISKIEST_ZONES_AT_17_SQL = _G + """
SELECT CAST(row_number() OVER (ORDER BY m.risk_score DESC, m.zone_id) AS INTEGER) AS rank,
       m.zone_id, m.zone_name, coalesce(z.borough, '') AS borough, m.risk_score, m.trip_count,
       m.exposure_index AS exposure_score
FROM metrics m JOIN zones z USING (zone_id) WHERE m.hour = 17
QUALIFY rank <= 10"""

HIGH_RISK_ZONES_SQL = _G + """
SELECT zone_id, zone_name, max(risk_score) AS max_risk, CAST(count(*) AS INTEGER) AS high_risk_hours
FROM metrics WHERE risk_score >= 50 GROUP BY zone_id, zone_name"""

ZONE_DETAIL_SQL = _G + """
SELECT zone_id, hour, zone_name, trip_count, avg_trip_duration, exposure_index, revenue_volatility,
       CAST(100 - risk_score AS DECIMAL(10,2)) AS stability_score, risk_score
FROM metrics WHERE zone_id = (SELECT zone_id FROM locations WHERE loc_id = 132)"""

ZONE_HOUR_EXTREMES_SQL = _G + """
SELECT (SELECT zone_id FROM metrics WHERE trip_count > 0 ORDER BY trip_count DESC, zone_id, hour LIMIT 1)
         AS busiest_cell_zone_id,
       (SELECT hour FROM metrics WHERE trip_count > 0 ORDER BY trip_count DESC, zone_id, hour LIMIT 1)
         AS busiest_cell_hour,
       (SELECT hour FROM metrics GROUP BY hour HAVING sum(trip_count) > 0 ORDER BY sum(trip_count) DESC, hour LIMIT 1)
         AS busiest_hour,
       (SELECT zone_id FROM metrics WHERE trip_count > 0 ORDER BY risk_score DESC, zone_id, hour LIMIT 1)
         AS riskiest_cell_zone_id,
       (SELECT hour FROM metrics WHERE trip_count > 0 ORDER BY risk_score DESC, zone_id, hour LIMIT 1)
         AS riskiest_cell_hour"""

DRIVER_DIMENSION_SQL = _D + """
SELECT driver_id, vendor_id, pickup_location_id, 'Driver ' || driver_id AS driver_name FROM drivers"""

SEED_DRIVER_OPERATIONS_SQL = _D + """
SELECT driver_id, vendor_id, pickup_location_id, zone_id, hour, trips_in_period,
       CAST(r4 / 10000 AS DECIMAL(10,4)) AS avg_risk_in_zone FROM ops"""

DRIVERS_WITHOUT_OPERATIONS_SQL = _D + """
SELECT driver_id, vendor_id, pickup_location_id FROM drivers WHERE driver_id NOT IN (SELECT driver_id FROM ops)"""

DRIVER_RISK_SCORES_SQL = _D + "\nSELECT * FROM scores_lv"

RISK_LEVEL_DISTRIBUTION_SQL = _D + """
SELECT l.risk_level, count(s.driver_id) AS drivers
FROM (VALUES ('Low'), ('Medium'), ('High'), ('Very High'), ('Unscored')) AS l(risk_level)
LEFT JOIN scores_lv s ON coalesce(s.risk_level, 'Unscored') = l.risk_level GROUP BY l.risk_level"""

HIGH_RISK_DRIVER_OPERATIONS_SQL = _D + """
SELECT o.driver_id, o.zone_id, o.hour, o.trips_in_period, m.risk_score, s.score
FROM ops o JOIN scores_lv s USING (driver_id) JOIN metrics m ON m.zone_id = o.zone_id AND m.hour = o.hour
WHERE s.risk_level = 'Very High' AND m.risk_score >= 50"""

VALID_OPERATIONS_SQL = _VALID_OPS + "\nSELECT * FROM valid"

ACCOUNTS_WITHOUT_HISTORY_SQL = """
SELECT user_id, user_name FROM driver_accounts WHERE user_id NOT IN (SELECT driver_id FROM work_history)"""

DRIVER_HISTORY_SQL = """
SELECT CAST(row_number() OVER (ORDER BY w.hour, w.zone_id, w.id) AS INTEGER) AS seq, w.driver_id, a.user_name,
       w.id, w.zone_id, w.hour, w.trips_in_period, w.avg_risk_in_zone
FROM work_history w JOIN driver_accounts a ON a.user_id = w.driver_id WHERE w.driver_id = 1"""

DRIVER_ID_RANGE_SQL = """
SELECT min(user_id) AS min_id, max(user_id) AS max_id, count(*) AS drivers FROM driver_accounts"""

DRIVER_SUMMARY_SQL = """
WITH chosen AS (
  SELECT * FROM (SELECT * FROM driver_accounts ORDER BY user_id LIMIT 10)
  UNION SELECT * FROM (SELECT * FROM driver_accounts ORDER BY user_id DESC LIMIT 5)),
parts AS (SELECT driver_id, count(*) AS n, sum(trips_in_period) AS t,
                 sum(CAST(round(avg_risk_in_zone * 10000) AS HUGEINT)) AS s4, count(avg_risk_in_zone) AS k
          FROM work_history GROUP BY driver_id)
SELECT c.user_id, c.user_name, coalesce(p.n, 0) AS operations, coalesce(p.t, 0) AS trips,
       CAST(coalesce(CASE WHEN p.k > 0 THEN (2 * p.s4 + p.k) // (2 * p.k) END, 0) / 10000 AS DECIMAL(10,4)) AS mean_risk
FROM chosen c LEFT JOIN parts p ON p.driver_id = c.user_id"""

OPERATION_RISK_BAND_SQL = _VALID_OPS + """
SELECT id, driver_id, zone_id, hour, avg_risk_in_zone,
       CASE WHEN avg_risk_in_zone IS NULL THEN NULL WHEN avg_risk_in_zone < 0.33 THEN 'Low'
            WHEN avg_risk_in_zone < 0.67 THEN 'Medium' ELSE 'High' END AS band FROM valid"""

DRIVER_TRIPS_BY_HOUR_SQL = _VALID_OPS + """
SELECT driver_id, hour, sum(coalesce(trips_in_period, 0)) AS trips FROM valid GROUP BY driver_id, hour"""

STORED_HISTORY_DRIVER_SCORES_SQL = _STORED_SCORES + "\nSELECT * FROM stored_lv"

CONSTRAINT_VIOLATIONS_SQL = _VALID_OPS + """
SELECT 'work_history_id_repeat' AS check_name,
       (SELECT coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM work_history GROUP BY id HAVING count(*) > 1))
         AS violations
UNION ALL SELECT 'accounts_id_repeat',
       (SELECT coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM driver_accounts GROUP BY user_id HAVING count(*) > 1))
UNION ALL SELECT 'operation_key_repeat',
       (SELECT coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM work_history GROUP BY driver_id, zone_id, hour
                                         HAVING count(*) > 1))
UNION ALL SELECT 'hour_out_of_range', (SELECT count(*) FROM work_history WHERE hour IS NULL OR hour NOT BETWEEN 0 AND 23)
UNION ALL SELECT 'unknown_driver',
       (SELECT count(*) FROM work_history WHERE driver_id NOT IN (SELECT user_id FROM driver_accounts))
UNION ALL SELECT 'unknown_zone', (SELECT count(*) FROM work_history WHERE zone_id NOT IN (SELECT zone_id FROM zones))
UNION ALL SELECT 'null_risk', (SELECT count(*) FROM work_history WHERE avg_risk_in_zone IS NULL)
UNION ALL SELECT 'risk_out_of_range', (SELECT count(*) FROM work_history WHERE avg_risk_in_zone NOT BETWEEN 0 AND 1)
UNION ALL SELECT 'blank_user_name', (SELECT count(*) FROM driver_accounts WHERE trim(user_name) = '')"""

STORED_VS_CURRENT_CELL_RISK_SQL = _G + """,
valid AS (SELECT w.* FROM work_history w JOIN zones z ON w.zone_id = z.zone_id WHERE w.hour BETWEEN 0 AND 23)
SELECT v.id, v.driver_id, v.zone_id, v.hour, v.avg_risk_in_zone,
       CAST(m.r_h / 10000 AS DECIMAL(10,4)) AS current_risk,
       CAST(v.avg_risk_in_zone - m.r_h / 10000 AS DECIMAL(10,4)) AS drift,
       coalesce(v.avg_risk_in_zone > 1, false) AS scale_suspect
FROM valid v LEFT JOIN metrics m ON m.zone_id = v.zone_id AND m.hour = v.hour"""

ACCOUNT_SCORES_FROM_TRIPS_SQL = _G + """,
driven AS (SELECT d.driver_id, z.zone_id, z.hour, m.r_h AS r4
           FROM zoned z JOIN trip_drivers d ON z.trip_id = d.src_row + 1
           JOIN metrics m ON m.zone_id = z.zone_id AND m.hour = z.hour),
work AS (SELECT driver_id, count(DISTINCT zone_id) AS zones, count(DISTINCT hour) AS hours, count(*) AS t,
                7 * sum(CAST(r4 AS HUGEINT)) AS s, 10 * count(*) AS n
         FROM driven GROUP BY driver_id),
rounded AS (SELECT *, 1000 + s // n + CASE WHEN 2 * (s % n) > n THEN 1 WHEN 2 * (s % n) = n THEN (s // n) % 2 ELSE 0 END AS h
            FROM work),
scored AS (SELECT a.user_id AS driver_id, a.user_name, coalesce(zones, 0) AS zones, coalesce(hours, 0) AS hours,
                  coalesce(t, 0) AS trips_scored, CAST(CASE WHEN h > 8000 THEN 8000 ELSE h END / 100 AS DECIMAL(10,2)) AS score
           FROM driver_accounts a LEFT JOIN rounded r ON r.driver_id = a.user_id)
SELECT *, CASE WHEN score IS NULL THEN NULL WHEN score < 25 THEN 'Low' WHEN score < 45 THEN 'Medium'
               WHEN score < 65 THEN 'High' ELSE 'Very High' END AS risk_level FROM scored"""

REPAIRED_WORK_HISTORY_SQL = _G + """
SELECT w.driver_id, w.zone_id, w.hour, sum(coalesce(trips_in_period, 0)) AS trips_in_period,
       CAST(any_value(m.r_h) / 10000 AS DECIMAL(10,4)) AS avg_risk_in_zone, count(*) AS merged_rows
FROM work_history w JOIN metrics m ON m.zone_id = w.zone_id AND m.hour = w.hour
WHERE driver_id IN (SELECT user_id FROM driver_accounts) GROUP BY ALL"""

RULE_HITS_BY_PICKUP_ZONE_SQL = _G + """,
hits AS (
  SELECT PULocationID, rule FROM flagged2,
    (VALUES ('bad_location'), ('bad_distance'), ('bad_fare'), ('bad_passengers'), ('bad_duration'), ('future_pickup'))
      AS r(rule)
  WHERE CASE rule WHEN 'bad_location' THEN bad_location WHEN 'bad_distance' THEN bad_distance
                  WHEN 'bad_fare' THEN bad_fare WHEN 'bad_passengers' THEN bad_passengers
                  WHEN 'bad_duration' THEN bad_duration ELSE future_pickup END)
SELECT l.zone_id, any_value(z.zone_name) AS zone_name, h.rule, count(*) AS hits
FROM hits h LEFT JOIN locations l ON l.loc_id = h.PULocationID LEFT JOIN zones z ON z.zone_id = l.zone_id
GROUP BY l.zone_id, h.rule"""

WHAT_IF_CLEANING_BOUNDS_SQL = (
    cleaning_ctes(config.STRICT_RULES)
    + """
SELECT initial_count, final_count, initial_count - final_count AS excluded,
       100.0 * (initial_count - final_count) / initial_count AS excluded_pct,
       100.0 * final_count / initial_count AS retained_pct,
       (SELECT sum(hits) FROM reasons) AS total_hits,
       (SELECT count(*) FROM ("""
    + CLEAN_TRIPS_SQL
    + """)) AS default_final_count
FROM counts"""
)

_T = cleaning_ctes(text=True)

CLEAN_TRIPS_FROM_TEXT_SQL = _T + "\nSELECT * FROM clean"

LOAD_REJECTS_SQL = _T + """,
rejected AS (
  SELECT src_row,
         CASE WHEN VendorID IS NULL THEN 'vendor' WHEN PULocationID IS NULL THEN 'pickup_location'
              WHEN DOLocationID IS NULL THEN 'dropoff_location' WHEN tpep_pickup_datetime IS NULL THEN 'pickup_time'
              ELSE 'dropoff_time' END AS cause
  FROM clean
  WHERE VendorID IS NULL OR PULocationID IS NULL OR DOLocationID IS NULL
     OR tpep_pickup_datetime IS NULL OR tpep_dropoff_datetime IS NULL)
SELECT src_row, cause, (SELECT count(*) FROM rejected) AS rejected_total FROM rejected ORDER BY src_row LIMIT 5"""

UNPARSABLE_TIMESTAMPS_SQL = "\nUNION ALL\n".join(
    f"SELECT src_row, '{c}' AS field, {c} AS raw_value FROM trip_feed_text "
    f"WHERE ({_present(c)}) IS NOT NULL AND ({_text_time(c)}) IS NULL"
    for c in _TEXT_TIMES
)

TEXT_FEED_ZONE_HOURLY_METRICS_SQL = _T + _GRID_CTES + """
SELECT zone_id, hour, zone_name, trip_count, exposure_index, avg_trip_duration, congestion_index, revenue_volatility,
       risk_score FROM metrics"""

SHARED_ZONE_NAMES_SQL = _G + """
SELECT l.zone_id, l.zone_name, l.loc_id, l.borough, z.borough AS zone_borough,
       l.borough IS DISTINCT FROM z.borough AS borough_differs, s.n AS locations_in_zone
FROM locations l
JOIN (SELECT zone_id, count(*) AS n FROM locations WHERE zone_id IS NOT NULL GROUP BY zone_id HAVING count(*) > 1) s
  USING (zone_id)
JOIN zones z USING (zone_id)"""

REMOVALS_BY_PICKUP_HOUR_SQL = _C + """,
hits AS (
  SELECT CAST(hour(tpep_pickup_datetime) AS INTEGER) AS hour, rule FROM flagged2,
    (VALUES ('bad_location'), ('bad_distance'), ('bad_fare'), ('bad_passengers'), ('bad_duration'), ('future_pickup'))
      AS r(rule)
  WHERE CASE rule WHEN 'bad_location' THEN bad_location WHEN 'bad_distance' THEN bad_distance
                  WHEN 'bad_fare' THEN bad_fare WHEN 'bad_passengers' THEN bad_passengers
                  WHEN 'bad_duration' THEN bad_duration ELSE future_pickup END),
kept AS (SELECT CAST(hour(tpep_pickup_datetime) AS INTEGER) AS hour, count(*) AS kept_rows FROM flagged2
         WHERE NOT removed GROUP BY 1)
SELECT h.hour, h.rule, count(*) AS hits, coalesce(any_value(k.kept_rows), 0) AS kept_rows
FROM hits h LEFT JOIN kept k ON k.hour IS NOT DISTINCT FROM h.hour GROUP BY h.hour, h.rule"""

ZONE_DAILY_TRIPS_SQL = _G + """
SELECT zone_id, zone_name, CAST(pickup_time AS DATE) AS pickup_date, count(*) AS trips,
       CAST(coalesce(round(stddev_pop(CAST(fare_amount AS DOUBLE)), 2), 0) AS DECIMAL(10,2)) AS fare_volatility
FROM zoned GROUP BY zone_id, zone_name, CAST(pickup_time AS DATE)"""

# Name of each job -> its reference statement.
REFERENCE_SQL = {
    "clean_trips": CLEAN_TRIPS_SQL,
    "imputation_medians": IMPUTATION_MEDIANS_SQL,
    "stage_counts": STAGE_COUNTS_SQL,
    "exclusion_breakdown": EXCLUSION_BREAKDOWN_SQL,
    "retention_summary": RETENTION_SUMMARY_SQL,
    "rule_hits": RULE_HITS_SQL,
    "duplicate_trip_removals": DUPLICATE_TRIP_REMOVALS_SQL,
    "trips_missing_critical": TRIPS_MISSING_CRITICAL_SQL,
    "source_profile": SOURCE_PROFILE_SQL,
    "range_profile": RANGE_PROFILE_SQL,
    "field_statistics": FIELD_STATISTICS_SQL,
    "null_profile": NULL_PROFILE_SQL,
    "load_trip_table": LOAD_TRIP_TABLE_SQL,
    "zone_dimension": ZONE_DIMENSION_SQL,
    "location_dimension": LOCATION_DIMENSION_SQL,
    "trips_with_zone": TRIPS_WITH_ZONE_SQL,
    "zone_hourly_metrics": ZONE_HOURLY_METRICS_SQL,
    "incremental_refresh": INCREMENTAL_REFRESH_SQL,
    "zone_hourly_risk": ZONE_HOURLY_RISK_SQL,
    "zone_hourly_details": ZONE_HOURLY_DETAILS_SQL,
    "nonempty_cell_count": NONEMPTY_CELL_COUNT_SQL,
    "trips_by_hour": TRIPS_BY_HOUR_SQL,
    "overview_kpis": OVERVIEW_KPIS_SQL,
    "hourly_density": HOURLY_DENSITY_SQL,
    "top_zones_by_hour": TOP_ZONES_BY_HOUR_SQL,
    "riskiest_zones_at_17": RISKIEST_ZONES_AT_17_SQL,
    "high_risk_zones": HIGH_RISK_ZONES_SQL,
    "zone_detail": ZONE_DETAIL_SQL,
    "zone_hour_extremes": ZONE_HOUR_EXTREMES_SQL,
    "driver_dimension": DRIVER_DIMENSION_SQL,
    "seed_driver_operations": SEED_DRIVER_OPERATIONS_SQL,
    "drivers_without_operations": DRIVERS_WITHOUT_OPERATIONS_SQL,
    "driver_risk_scores": DRIVER_RISK_SCORES_SQL,
    "risk_level_distribution": RISK_LEVEL_DISTRIBUTION_SQL,
    "high_risk_driver_operations": HIGH_RISK_DRIVER_OPERATIONS_SQL,
    "valid_operations": VALID_OPERATIONS_SQL,
    "accounts_without_history": ACCOUNTS_WITHOUT_HISTORY_SQL,
    "driver_history": DRIVER_HISTORY_SQL,
    "driver_id_range": DRIVER_ID_RANGE_SQL,
    "driver_summary": DRIVER_SUMMARY_SQL,
    "operation_risk_band": OPERATION_RISK_BAND_SQL,
    "driver_trips_by_hour": DRIVER_TRIPS_BY_HOUR_SQL,
    "stored_history_driver_scores": STORED_HISTORY_DRIVER_SCORES_SQL,
    "constraint_violations": CONSTRAINT_VIOLATIONS_SQL,
    "stored_vs_current_cell_risk": STORED_VS_CURRENT_CELL_RISK_SQL,
    "account_scores_from_trips": ACCOUNT_SCORES_FROM_TRIPS_SQL,
    "repaired_work_history": REPAIRED_WORK_HISTORY_SQL,
    "rule_hits_by_pickup_zone": RULE_HITS_BY_PICKUP_ZONE_SQL,
    "what_if_cleaning_bounds": WHAT_IF_CLEANING_BOUNDS_SQL,
    "clean_trips_from_text": CLEAN_TRIPS_FROM_TEXT_SQL,
    "load_rejects": LOAD_REJECTS_SQL,
    "unparsable_timestamps": UNPARSABLE_TIMESTAMPS_SQL,
    "text_feed_zone_hourly_metrics": TEXT_FEED_ZONE_HOURLY_METRICS_SQL,
    "shared_zone_names": SHARED_ZONE_NAMES_SQL,
    "removals_by_pickup_hour": REMOVALS_BY_PICKUP_HOUR_SQL,
    "zone_daily_trips": ZONE_DAILY_TRIPS_SQL,
}
