-- rejected_trips: DuckDB statement of the rows the job returns.
SELECT *,
    CASE WHEN NOT coalesce(passenger_count > 0, false) AND NOT coalesce(trip_distance > 0, false) THEN 'passenger_count,trip_distance'
        WHEN NOT coalesce(passenger_count > 0, false) THEN 'passenger_count'
        ELSE 'trip_distance' END AS reject_reason
FROM trip_records
WHERE NOT (coalesce(passenger_count > 0, false) AND coalesce(trip_distance > 0, false))
