-- busiest_pickup_hours: DuckDB statement of the rows the job returns.
WITH survivors AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY VendorID, tpep_pickup_datetime, tpep_dropoff_datetime ORDER BY total_amount DESC NULLS LAST, tip_amount DESC NULLS LAST, fare_amount DESC NULLS LAST, trip_distance DESC NULLS LAST, payment_type DESC NULLS LAST, PULocationID DESC NULLS LAST, DOLocationID DESC NULLS LAST) AS rn
        FROM trip_records
    ) WHERE rn = 1
),
fact AS (
    SELECT
        CAST(VendorID AS INTEGER) AS VendorID,
        tpep_pickup_datetime AS pickup_time,
        tpep_dropoff_datetime AS dropoff_time,
        (epoch(tpep_dropoff_datetime) - epoch(tpep_pickup_datetime)) / 60.0 AS trip_duration,
        CASE WHEN trip_distance <= 2 THEN '0-2 km' WHEN trip_distance <= 5 THEN '2-5 km' ELSE '>5 km' END AS distance_bin,
        CASE payment_type WHEN 1 THEN 'Credit card' WHEN 2 THEN 'Cash' WHEN 3 THEN 'No charge'
            WHEN 4 THEN 'Dispute' WHEN 5 THEN 'Unknown' WHEN 6 THEN 'Voided trip' END AS payment_type,
        round(CAST(CAST(tip_amount / nullif(fare_amount, 0) * 100 AS VARCHAR) AS DECIMAL(38, 18)), 2)::DOUBLE AS tip_percent,
        CAST(hour(tpep_pickup_datetime) AS INTEGER) AS pickup_hour,
        CAST(dayofweek(tpep_pickup_datetime) + 1 AS INTEGER) AS pickup_day_of_week,
        CAST(PULocationID AS VARCHAR) AS pickup_zone,
        CAST(DOLocationID AS VARCHAR) AS dropoff_zone
    FROM survivors
)
SELECT pickup_hour, count(*) AS trip_count, CAST(row_number() OVER (ORDER BY count(*) DESC, pickup_hour) AS INTEGER) AS position
FROM fact GROUP BY pickup_hour ORDER BY position LIMIT 24
