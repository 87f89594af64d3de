-- trips_by_pickup_month: DuckDB statement of the rows the job returns.
SELECT CAST(date_trunc('month', tpep_pickup_datetime) AS DATE) AS pickup_month, count(*) AS trip_count,
    CAST(date_trunc('month', tpep_pickup_datetime) AS DATE) = DATE '2031-01-01' AS in_file_month
FROM trip_records GROUP BY 1
