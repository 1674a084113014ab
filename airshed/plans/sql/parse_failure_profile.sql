WITH cells AS (
    SELECT 'live' AS origin,
        unnest(['latitude', 'longitude', 'min_value', 'max_value', 'avg_value', 'last_update']) AS field,
        unnest([latitude, longitude, min_value, max_value, avg_value, last_update]) AS cell, weight
    FROM (SELECT *, 1 AS weight FROM raw_records UNION ALL BY NAME SELECT 0 AS weight)
    UNION ALL
    SELECT 'archive', unnest(['pm25', 'pm10', 'no2', 'co', 'ozone', 'from_date']),
        unnest([pm25, pm10, no2, co, ozone, from_date]), weight
    FROM (SELECT *, 1 AS weight FROM archive_rows UNION ALL BY NAME SELECT 0 AS weight)
), texts AS (
    SELECT origin, field, cell, sum(weight) AS copies,
        CASE field
            WHEN 'last_update' THEN coalesce(as_day_first(cell), as_year_first(cell)) IS NOT NULL
            WHEN 'from_date' THEN as_year_first(cell) IS NOT NULL
            ELSE as_number(cell) IS NOT NULL
        END AS readable
    FROM cells
    GROUP BY origin, field, cell
)
SELECT origin, field, CAST(sum(if(cell IS NULL, copies, 0)) AS BIGINT) AS null_count,
    CAST(sum(if(readable, copies, 0)) AS BIGINT) AS readable_count,
    CAST(sum(if(cell IS NULL OR readable, 0, copies)) AS BIGINT) AS unreadable_count,
    first(cell ORDER BY copies DESC, cell) FILTER (cell IS NOT NULL AND NOT readable) AS top_unreadable
FROM texts
GROUP BY ALL
