-- taxi_data_history: DuckDB statement of the rows the job returns.
WITH clean AS (
    SELECT VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count, trip_distance, fare_amount, tip_amount, total_amount, CAST(tpep_pickup_datetime AS DATE) AS pickup_date
    FROM trip_records
    WHERE coalesce(passenger_count > 0, false) AND coalesce(trip_distance > 0, false)
),
taxi AS (
    SELECT
        CAST(VendorID AS INTEGER) AS VendorID,
        tpep_pickup_datetime, tpep_dropoff_datetime,
        CAST(CASE WHEN passenger_count IS NULL OR isnan(passenger_count) THEN 0 ELSE trunc(passenger_count) END AS INTEGER) AS passenger_count,
        trip_distance, fare_amount, tip_amount, total_amount, pickup_date
    FROM (
        SELECT *, row_number() OVER (PARTITION BY VendorID, tpep_pickup_datetime, tpep_dropoff_datetime ORDER BY total_amount DESC NULLS LAST, tip_amount DESC NULLS LAST, fare_amount DESC NULLS LAST, trip_distance DESC NULLS LAST, passenger_count DESC NULLS LAST) AS rn FROM clean
    ) WHERE rn = 1
),
late_clean AS (
    SELECT VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count, trip_distance, fare_amount, tip_amount, total_amount, CAST(tpep_pickup_datetime AS DATE) AS pickup_date
    FROM trip_resends
    WHERE coalesce(passenger_count > 0, false) AND coalesce(trip_distance > 0, false)
),
late AS (
    SELECT
        CAST(VendorID AS INTEGER) AS VendorID,
        tpep_pickup_datetime, tpep_dropoff_datetime,
        CAST(CASE WHEN passenger_count IS NULL OR isnan(passenger_count) THEN 0 ELSE trunc(passenger_count) END AS INTEGER) AS passenger_count,
        trip_distance, fare_amount, tip_amount, total_amount, pickup_date
    FROM (
        SELECT *, row_number() OVER (PARTITION BY VendorID, tpep_pickup_datetime, tpep_dropoff_datetime ORDER BY total_amount DESC NULLS LAST, tip_amount DESC NULLS LAST, fare_amount DESC NULLS LAST, trip_distance DESC NULLS LAST, passenger_count DESC NULLS LAST) AS rn FROM late_clean
    ) WHERE rn = 1
),
changed AS (
    SELECT l.* FROM late l JOIN taxi t USING (VendorID, tpep_pickup_datetime, tpep_dropoff_datetime)
    WHERE l.passenger_count IS DISTINCT FROM t.passenger_count OR l.trip_distance IS DISTINCT FROM t.trip_distance OR l.fare_amount IS DISTINCT FROM t.fare_amount OR l.tip_amount IS DISTINCT FROM t.tip_amount OR l.total_amount IS DISTINCT FROM t.total_amount
)
SELECT taxi.*, 1 AS valid_from, CASE WHEN changed.VendorID IS NOT NULL THEN 2 END AS valid_to
FROM taxi LEFT JOIN changed USING (VendorID, tpep_pickup_datetime, tpep_dropoff_datetime)
UNION ALL SELECT *, 2, NULL FROM changed
UNION ALL SELECT *, 2, NULL FROM late ANTI JOIN taxi USING (VendorID, tpep_pickup_datetime, tpep_dropoff_datetime)
