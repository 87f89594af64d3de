-- weather_bad_documents: DuckDB statement of the rows the job returns.
WITH checked AS (
    SELECT file_name, landed_at, body,
        regexp_matches(body, '^\s*$') AS blank,
        coalesce(json_type(CASE WHEN json_valid(body) THEN body END) = 'OBJECT', false) AS is_object
    FROM weather_files
),
typed AS (
    SELECT *, json_type(CASE WHEN is_object THEN body END, '$.dt') AS dt_type FROM checked
)
SELECT file_name, landed_at,
    CASE WHEN blank THEN 'empty' WHEN NOT is_object THEN 'unparseable' ELSE 'no_dt' END AS problem
FROM typed
WHERE blank OR NOT is_object OR coalesce(dt_type, 'NULL') NOT IN ('BIGINT', 'UBIGINT')
