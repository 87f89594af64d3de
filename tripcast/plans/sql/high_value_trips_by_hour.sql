-- high_value_trips_by_hour: DuckDB statement of the rows the job returns.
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
)
SELECT CAST(hour(tpep_pickup_datetime) AS INTEGER) AS pickup_hour, count(*) FILTER (WHERE total_amount > 50) AS high_value_trips,
    avg(total_amount) AS avg_total_amount
FROM taxi GROUP BY 1 ORDER BY high_value_trips DESC, pickup_hour
