-- trip_key_violations: DuckDB statement of the rows the job returns.
WITH per_key AS (
    SELECT VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, count(*) AS row_count FROM trip_records GROUP BY VendorID, tpep_pickup_datetime, tpep_dropoff_datetime
),
versions AS (
    SELECT VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, count(*) AS distinct_versions FROM (SELECT DISTINCT * FROM trip_records) GROUP BY VendorID, tpep_pickup_datetime, tpep_dropoff_datetime
)
SELECT p.VendorID, p.tpep_pickup_datetime, p.tpep_dropoff_datetime, p.row_count, v.distinct_versions
FROM per_key p JOIN versions v
    ON p.VendorID IS NOT DISTINCT FROM v.VendorID
    AND p.tpep_pickup_datetime IS NOT DISTINCT FROM v.tpep_pickup_datetime
    AND p.tpep_dropoff_datetime IS NOT DISTINCT FROM v.tpep_dropoff_datetime
WHERE p.row_count > 1 OR p.VendorID IS NULL OR p.tpep_pickup_datetime IS NULL OR p.tpep_dropoff_datetime IS NULL
