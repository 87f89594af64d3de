-- resend_corrections: DuckDB statement of the rows the job returns.
WITH dates AS (SELECT DISTINCT CAST(tpep_pickup_datetime AS DATE) AS d FROM trip_resends),
tagged AS (
    SELECT VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, 0 AS src, CAST(CASE WHEN passenger_count = 0 THEN 0.0 ELSE passenger_count END AS VARCHAR) AS passenger_count, CAST(CASE WHEN trip_distance = 0 THEN 0.0 ELSE trip_distance END AS VARCHAR) AS trip_distance, CAST(CASE WHEN RatecodeID = 0 THEN 0.0 ELSE RatecodeID END AS VARCHAR) AS RatecodeID, CAST(store_and_fwd_flag AS VARCHAR) AS store_and_fwd_flag, CAST(PULocationID AS VARCHAR) AS PULocationID, CAST(DOLocationID AS VARCHAR) AS DOLocationID, CAST(payment_type AS VARCHAR) AS payment_type, CAST(CASE WHEN fare_amount = 0 THEN 0.0 ELSE fare_amount END AS VARCHAR) AS fare_amount, CAST(CASE WHEN extra = 0 THEN 0.0 ELSE extra END AS VARCHAR) AS extra, CAST(CASE WHEN mta_tax = 0 THEN 0.0 ELSE mta_tax END AS VARCHAR) AS mta_tax, CAST(CASE WHEN tip_amount = 0 THEN 0.0 ELSE tip_amount END AS VARCHAR) AS tip_amount, CAST(CASE WHEN tolls_amount = 0 THEN 0.0 ELSE tolls_amount END AS VARCHAR) AS tolls_amount, CAST(CASE WHEN improvement_surcharge = 0 THEN 0.0 ELSE improvement_surcharge END AS VARCHAR) AS improvement_surcharge, CAST(CASE WHEN total_amount = 0 THEN 0.0 ELSE total_amount END AS VARCHAR) AS total_amount, CAST(CASE WHEN congestion_surcharge = 0 THEN 0.0 ELSE congestion_surcharge END AS VARCHAR) AS congestion_surcharge, CAST(CASE WHEN airport_fee = 0 THEN 0.0 ELSE airport_fee END AS VARCHAR) AS airport_fee FROM trip_records WHERE CAST(tpep_pickup_datetime AS DATE) IN (SELECT d FROM dates)
    UNION ALL
    SELECT VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, 1 AS src, CAST(CASE WHEN passenger_count = 0 THEN 0.0 ELSE passenger_count END AS VARCHAR) AS passenger_count, CAST(CASE WHEN trip_distance = 0 THEN 0.0 ELSE trip_distance END AS VARCHAR) AS trip_distance, CAST(CASE WHEN RatecodeID = 0 THEN 0.0 ELSE RatecodeID END AS VARCHAR) AS RatecodeID, CAST(store_and_fwd_flag AS VARCHAR) AS store_and_fwd_flag, CAST(PULocationID AS VARCHAR) AS PULocationID, CAST(DOLocationID AS VARCHAR) AS DOLocationID, CAST(payment_type AS VARCHAR) AS payment_type, CAST(CASE WHEN fare_amount = 0 THEN 0.0 ELSE fare_amount END AS VARCHAR) AS fare_amount, CAST(CASE WHEN extra = 0 THEN 0.0 ELSE extra END AS VARCHAR) AS extra, CAST(CASE WHEN mta_tax = 0 THEN 0.0 ELSE mta_tax END AS VARCHAR) AS mta_tax, CAST(CASE WHEN tip_amount = 0 THEN 0.0 ELSE tip_amount END AS VARCHAR) AS tip_amount, CAST(CASE WHEN tolls_amount = 0 THEN 0.0 ELSE tolls_amount END AS VARCHAR) AS tolls_amount, CAST(CASE WHEN improvement_surcharge = 0 THEN 0.0 ELSE improvement_surcharge END AS VARCHAR) AS improvement_surcharge, CAST(CASE WHEN total_amount = 0 THEN 0.0 ELSE total_amount END AS VARCHAR) AS total_amount, CAST(CASE WHEN congestion_surcharge = 0 THEN 0.0 ELSE congestion_surcharge END AS VARCHAR) AS congestion_surcharge, CAST(CASE WHEN airport_fee = 0 THEN 0.0 ELSE airport_fee END AS VARCHAR) AS airport_fee FROM trip_resends
),
cells AS (
    SELECT * FROM tagged UNPIVOT INCLUDE NULLS (val FOR col IN (passenger_count, trip_distance, RatecodeID, store_and_fwd_flag, PULocationID, DOLocationID, payment_type, fare_amount, extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge, total_amount, congestion_surcharge, airport_fee))
),
per_value AS (
    SELECT VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, col, val, max(src) AS in_resend, max(1 - src) AS in_records FROM cells GROUP BY ALL
),
per_key AS (
    SELECT VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, max(in_records) AS key_in_records, max(in_resend) AS key_in_resend,
        list_sort(list_distinct(list(col) FILTER (WHERE in_resend = 1 AND in_records = 0))) AS amended
    FROM per_value GROUP BY VendorID, tpep_pickup_datetime, tpep_dropoff_datetime
)
SELECT VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, coalesce(array_to_string(amended, ','), '') AS changed_columns
FROM per_key
WHERE key_in_records = 1 AND (VendorID, tpep_pickup_datetime, tpep_dropoff_datetime) IN (
    SELECT (VendorID, tpep_pickup_datetime, tpep_dropoff_datetime)
    FROM (SELECT * EXCLUDE (src) FROM tagged WHERE src = 1 EXCEPT SELECT * EXCLUDE (src) FROM tagged WHERE src = 0)
)
