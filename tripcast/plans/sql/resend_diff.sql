-- resend_diff: DuckDB statement of the rows the job returns.
WITH keys AS (
    SELECT VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, count(*) AS resend_rows FROM trip_resends GROUP BY VendorID, tpep_pickup_datetime, tpep_dropoff_datetime
),
rec_keys AS (SELECT DISTINCT VendorID, tpep_pickup_datetime, tpep_dropoff_datetime FROM trip_records),
unmatched AS (
    SELECT DISTINCT VendorID, tpep_pickup_datetime, tpep_dropoff_datetime FROM (SELECT * FROM trip_resends EXCEPT SELECT * FROM trip_records)
)
SELECT k.VendorID, k.tpep_pickup_datetime, k.tpep_dropoff_datetime, k.resend_rows,
    CASE WHEN r.VendorID IS NULL THEN 'new' WHEN u.VendorID IS NULL THEN 'repeat' ELSE 'changed' END AS status
FROM keys k
LEFT JOIN rec_keys r USING (VendorID, tpep_pickup_datetime, tpep_dropoff_datetime)
LEFT JOIN unmatched u USING (VendorID, tpep_pickup_datetime, tpep_dropoff_datetime)
