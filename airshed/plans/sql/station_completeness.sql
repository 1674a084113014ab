SELECT state, city, station, pollutant_id, year, CAST(count(*) AS INTEGER) AS hours_covered,
    CAST(count(DISTINCT date) AS INTEGER) AS days_covered,
    100 * count(*) / (24 * dayofyear(make_date(year, 12, 31))) AS coverage_pct,
    CAST(coalesce(max(gap), 0) AS INTEGER) AS longest_gap_hours
FROM (
    SELECT *, date_diff('hour', lag(hour_start) OVER series_year, hour_start) - 1 AS gap
    FROM (
        SELECT DISTINCT state, city, station, pollutant_id, CAST(year(date) AS INTEGER) AS year, date, hour_start
        FROM usable_archive
    )
    WINDOW series_year AS (PARTITION BY state, city, station, pollutant_id, year ORDER BY hour_start)
)
GROUP BY state, city, station, pollutant_id, year
