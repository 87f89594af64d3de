-- unusual_fares: DuckDB statement of the rows the job returns.
WITH survivors AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY VendorID, tpep_pickup_datetime, tpep_dropoff_datetime ORDER BY total_amount DESC NULLS LAST, tip_amount DESC NULLS LAST, fare_amount DESC NULLS LAST, trip_distance DESC NULLS LAST, payment_type DESC NULLS LAST, PULocationID DESC NULLS LAST, DOLocationID DESC NULLS LAST, RatecodeID DESC NULLS LAST) AS rn
        FROM trip_records
    ) WHERE rn = 1
),
priced AS (
    SELECT *, floor(trip_distance) AS units, CAST(round(fare_amount * 100) AS BIGINT) AS cents
    FROM survivors WHERE isfinite(fare_amount) AND isfinite(trip_distance)
),
peers AS (
    SELECT RatecodeID, units, count(*) AS peer_trips, quantile_disc(cents, 0.25) AS q1, quantile_disc(cents, 0.5) AS q2, quantile_disc(cents, 0.75) AS q3
    FROM priced GROUP BY 1, 2
)
SELECT CAST(p.VendorID AS INTEGER) AS VendorID, p.tpep_pickup_datetime AS pickup_time, p.tpep_dropoff_datetime AS dropoff_time,
    p.RatecodeID, p.trip_distance, p.fare_amount, q2 / 100 AS usual_fare, peer_trips
FROM priced p JOIN peers q ON p.RatecodeID IS NOT DISTINCT FROM q.RatecodeID AND p.units = q.units
WHERE cents < q1 - 3 * (q3 - q1) OR cents > q3 + 3 * (q3 - q1)
