-- clean_trips: DuckDB statement of the rows the job returns.
WITH clean AS (
    SELECT VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count, trip_distance, fare_amount, tip_amount, total_amount, CAST(tpep_pickup_datetime AS DATE) AS pickup_date
    FROM trip_records
    WHERE coalesce(passenger_count > 0, false) AND coalesce(trip_distance > 0, false)
)
SELECT * FROM clean
