-- distance_tip_correlation: DuckDB statement of the rows the job returns.
WITH survivors AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY VendorID, tpep_pickup_datetime, tpep_dropoff_datetime ORDER BY total_amount DESC NULLS LAST, tip_amount DESC NULLS LAST, fare_amount DESC NULLS LAST, trip_distance DESC NULLS LAST, payment_type DESC NULLS LAST, PULocationID DESC NULLS LAST, DOLocationID DESC NULLS LAST) AS rn
        FROM trip_records
    ) WHERE rn = 1
),
pairs AS (
    SELECT trip_distance AS x, round(CAST(CAST(tip_amount / nullif(fare_amount, 0) * 100 AS VARCHAR) AS DECIMAL(38, 18)), 2)::DOUBLE AS y FROM survivors
)
SELECT count(*) AS pair_count, CASE WHEN count(*) >= 2 THEN corr(x, y) END AS correlation
FROM pairs WHERE x IS NOT NULL AND y IS NOT NULL AND NOT isnan(x) AND NOT isnan(y)
