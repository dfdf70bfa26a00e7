"""Reference SQL (DuckDB dialect) for the canonical and cleaned trip views.

These fragments state, independently of the DataFrame code, what the
canonical mapping and the cleaning rules compute over the raw tables
``yellow_trips``, ``green_trips``, ``fhv_trips`` and ``fhvhv_trips``. The
query-level reference SQL in the other plan modules is built from them and
the tests compare each job with it.
"""

# Whole-valued double to integer, NaN and fractions to NULL.
def _whole(col: str) -> str:
    return (f"CASE WHEN isnan(CAST({col} AS DOUBLE)) THEN NULL "
            f"WHEN CAST({col} AS DOUBLE) = floor(CAST({col} AS DOUBLE)) "
            f"THEN TRY_CAST({col} AS INTEGER) END")


def _num(col: str) -> str:
    return f"CASE WHEN isnan(CAST({col} AS DOUBLE)) THEN NULL ELSE CAST({col} AS DOUBLE) END"


CANONICAL_TRIPS_SQL = f"""
SELECT 'yellow' AS service, tpep_pickup_datetime AS pickup_datetime,
       tpep_dropoff_datetime AS dropoff_datetime,
       {_whole('PULocationID')} AS pulocationid, {_whole('DOLocationID')} AS dolocationid,
       {_whole('passenger_count')} AS passenger_count, {_num('trip_distance')} AS trip_distance,
       {_num('fare_amount')} AS fare_amount, {_num('tip_amount')} AS tip_amount,
       {_num('total_amount')} AS total_amount, CAST(NULL AS VARCHAR) AS hvfhs_license_num,
       source_file, CAST(year(tpep_pickup_datetime) AS INTEGER) AS year
FROM yellow_trips
UNION ALL
SELECT 'green', lpep_pickup_datetime, lpep_dropoff_datetime,
       {_whole('PULocationID')}, {_whole('DOLocationID')}, {_whole('passenger_count')},
       {_num('trip_distance')}, {_num('fare_amount')}, {_num('tip_amount')}, {_num('total_amount')},
       NULL, source_file, CAST(year(lpep_pickup_datetime) AS INTEGER)
FROM green_trips
UNION ALL
SELECT 'fhv', pickup_datetime, dropOff_datetime,
       {_whole('PUlocationID')}, {_whole('DOlocationID')}, NULL, NULL, NULL, NULL, NULL,
       NULL, source_file, CAST(year(pickup_datetime) AS INTEGER)
FROM fhv_trips
UNION ALL
SELECT 'fhvhv', pickup_datetime, dropoff_datetime,
       {_whole('PULocationID')}, {_whole('DOLocationID')}, NULL, NULL,
       {_num('base_passenger_fare')}, NULL, NULL,
       hvfhs_license_num, source_file, CAST(year(pickup_datetime) AS INTEGER)
FROM fhvhv_trips
"""

# Ingest years per service: first and last file year.
INGEST_YEARS_SQL = """
SELECT * FROM (VALUES ('yellow', 2012, 2025, true, true, true, true),
                      ('green', 2016, 2025, true, true, true, true),
                      ('fhv', 2016, 2025, false, false, false, false),
                      ('fhvhv', 2019, 2025, false, true, false, false))
  AS t(service, first_year, last_year, has_distance, has_fare, has_passengers, has_tip)
"""

# Canonical rows of the ingest files, with the cleaning verdict ``kept``.
JUDGED_TRIPS_SQL = f"""
WITH canon AS ({CANONICAL_TRIPS_SQL}),
spec AS ({INGEST_YEARS_SQL}),
picked AS (
  SELECT c.*, s.first_year, s.last_year, s.has_distance, s.has_fare, s.has_passengers, s.has_tip,
         date_diff('microsecond', c.pickup_datetime, c.dropoff_datetime) / 1e6 AS dur
  FROM canon c JOIN spec s USING (service)
  WHERE TRY_CAST(regexp_extract(c.source_file, '([a-z]+)_tripdata_(\\d{{4}})-(\\d{{2}})', 2) AS INTEGER)
        BETWEEN s.first_year AND s.last_year
)
SELECT service, pickup_datetime, dropoff_datetime, pulocationid, dolocationid, passenger_count,
       trip_distance, fare_amount, tip_amount, total_amount, hvfhs_license_num, source_file, year,
       NOT (
         coalesce(dropoff_datetime < pickup_datetime, false)
         OR coalesce(year <= first_year OR year >= last_year, false)
         OR coalesce(pickup_datetime = dropoff_datetime, false)
         OR pickup_datetime IS NULL OR dropoff_datetime IS NULL
         OR coalesce(dur > 86400, false) OR coalesce(dur <= 0, false)
         OR (has_distance AND coalesce(trip_distance = 0, false))
         OR (has_fare AND coalesce(fare_amount < 0, false))
         OR (has_passengers AND coalesce(passenger_count > 6, false))
         OR (has_passengers AND passenger_count IS NULL)
         OR (has_tip AND coalesce(tip_amount < 0, false))
         OR coalesce(pulocationid = dolocationid, false)
       ) AS kept
FROM picked
"""

CLEAN_TRIPS_SQL = f"""
SELECT service, pickup_datetime, dropoff_datetime, pulocationid, dolocationid, passenger_count,
       trip_distance, fare_amount, tip_amount, total_amount, hvfhs_license_num, source_file, year
FROM ({JUDGED_TRIPS_SQL}) WHERE kept
"""

# Yellow rows after the yellow-only preprocessing (file years and pickup years 2016-2025).
def _zero(col: str) -> str:
    return f"CASE WHEN {col} IS NULL OR isnan(CAST({col} AS DOUBLE)) THEN 0 ELSE CAST({col} AS DOUBLE) END"


YELLOW_PREPROCESSED_SQL = f"""
SELECT CAST({_zero('VendorID')} AS INTEGER) AS vendorid, tpep_pickup_datetime, tpep_dropoff_datetime,
       {_zero('passenger_count')} AS passenger_count, {_zero('trip_distance')} AS trip_distance,
       {_zero('RatecodeID')} AS ratecodeid, store_and_fwd_flag,
       CAST({_zero('PULocationID')} AS INTEGER) AS pulocationid,
       CAST({_zero('DOLocationID')} AS INTEGER) AS dolocationid,
       CAST({_zero('payment_type')} AS INTEGER) AS payment_type,
       {_zero('fare_amount')} AS fare_amount, {_zero('extra')} AS extra, {_zero('mta_tax')} AS mta_tax,
       {_zero('tip_amount')} AS tip_amount, {_zero('tolls_amount')} AS tolls_amount,
       {_zero('improvement_surcharge')} AS improvement_surcharge, {_zero('total_amount')} AS total_amount,
       {_zero('congestion_surcharge')} AS congestion_surcharge, {_zero('Airport_fee')} AS airport_fee,
       source_file, CAST(year(tpep_pickup_datetime) AS INTEGER) AS year
FROM yellow_trips
WHERE TRY_CAST(regexp_extract(source_file, '([a-z]+)_tripdata_(\\d{{4}})-(\\d{{2}})', 2) AS INTEGER)
      BETWEEN 2016 AND 2025
  AND year(tpep_pickup_datetime) BETWEEN 2016 AND 2025
"""
