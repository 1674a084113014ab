WITH entries AS (
    SELECT 'old' AS build, file_name, state, city, station_location
    FROM station_registry
    WHERE as_utc(listed_at) < '2024-02-25'
    UNION ALL
    SELECT 'new', file_name, state, city, station_location
    FROM station_registry
    QUALIFY row_number() OVER (
        PARTITION BY file_name
        ORDER BY listed_at DESC, station_location DESC NULLS LAST, city DESC NULLS LAST, state DESC NULLS LAST
    ) = 1
), cells AS (
    SELECT replace(file_name, '.csv', '') AS file_name, from_date, unnest([pm25, pm10, no2, co, ozone]) AS cell,
        unnest(['PM2.5 (ug/m3)', 'PM10 (ug/m3)', 'NO2 (ug/m3)', 'CO (mg/m3)', 'Ozone (ug/m3)']) AS pollutant_id
    FROM archive_rows
), days AS (
    SELECT build, state, city, station_location AS station, pollutant_id, date,
        count(*) AS n, rounded_mean(level) AS mean, max(rounded(level)) AS peak
    FROM (SELECT *, as_number(cell) AS level, CAST(as_year_first(from_date) AS DATE) AS date FROM cells)
    JOIN entries USING (file_name)
    WHERE level IS NOT NULL
    GROUP BY ALL
), builds AS (
    SELECT state, city, station, pollutant_id, date,
        any_value({n: n, mean: mean, peak: peak}) FILTER (build = 'old') AS a,
        any_value({n: n, mean: mean, peak: peak}) FILTER (build = 'new') AS b
    FROM days
    GROUP BY ALL
)
SELECT state, city, station, pollutant_id, date,
    CASE WHEN a IS NULL THEN 'added' WHEN b IS NULL THEN 'removed' ELSE 'changed' END AS change,
    a.n AS old_count, a.mean AS old_avg, a.peak AS old_max, b.n AS new_count, b.mean AS new_avg, b.peak AS new_max
FROM builds
WHERE a IS DISTINCT FROM b
