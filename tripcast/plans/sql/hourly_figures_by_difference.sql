-- hourly_figures_by_difference: DuckDB statement of the rows the job returns.
WITH delivered AS (
    SELECT * FROM trip_records UNION ALL SELECT * FROM trip_resends
),
trips AS (
    SELECT
        date_trunc('hour', tpep_pickup_datetime) AS pickup_hour,
        (epoch(tpep_dropoff_datetime) - epoch(tpep_pickup_datetime)) / 60.0 AS trip_duration,
        round(CAST(CAST(tip_amount / nullif(fare_amount, 0) * 100 AS VARCHAR) AS DECIMAL(38, 18)), 2) AS tip_percent
    FROM delivered
    QUALIFY row_number() OVER (PARTITION BY VendorID, tpep_pickup_datetime, tpep_dropoff_datetime ORDER BY total_amount DESC NULLS LAST, tip_amount DESC NULLS LAST, fare_amount DESC NULLS LAST, trip_distance DESC NULLS LAST, payment_type DESC NULLS LAST, PULocationID DESC NULLS LAST, DOLocationID DESC NULLS LAST) = 1
),
objects AS (
    SELECT file_name, landed_at, body FROM weather_files
    WHERE coalesce(json_type(CASE WHEN json_valid(body) THEN body END) = 'OBJECT', false)
),
observations AS (
    SELECT file_name, landed_at, make_timestamp(CAST(json_extract_string(body, '$.dt') AS BIGINT) * 1000000) AS seen,
        CASE WHEN json_type(body, '$.weather') = 'ARRAY' AND json_type(body, '$.weather[0].main') = 'VARCHAR'
            THEN json_extract_string(body, '$.weather[0].main') END AS condition
    FROM objects WHERE json_type(body, '$.dt') IN ('BIGINT', 'UBIGINT')
),
latest AS (
    SELECT date_trunc('hour', seen) AS pickup_hour,
        CASE WHEN condition = 'Clear' THEN 'Clair'
            WHEN condition IN ('Rain', 'Drizzle', 'Thunderstorm') THEN 'Pluvieux/Orageux'
            ELSE 'Autre' END AS weather_category
    FROM observations
    QUALIFY row_number() OVER (PARTITION BY date_trunc('hour', seen) ORDER BY seen DESC, landed_at DESC, file_name DESC) = 1
)
SELECT pickup_hour, weather_category, count(*) AS trip_count, avg(trip_duration) AS avg_trip_duration,
    CAST(avg(CAST(tip_percent AS DECIMAL(18, 2))) AS DOUBLE) AS avg_tip_percent
FROM trips LEFT JOIN latest USING (pickup_hour) GROUP BY 1, 2
