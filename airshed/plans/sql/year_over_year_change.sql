WITH annual AS (
    SELECT state, city, pollutant_id, CAST(year(date) AS INTEGER) AS year, avg(level) AS annual_avg,
        CAST(count(*) AS INTEGER) AS day_count
    FROM (SELECT state, city, pollutant_id, date, avg(pollutant_avg) AS level FROM usable_archive GROUP BY ALL)
    GROUP BY ALL
)
SELECT later.*, earlier.annual_avg AS previous_avg, later.annual_avg / nullif(earlier.annual_avg, 0) AS change_ratio
FROM annual AS later
LEFT JOIN annual AS earlier
    ON earlier.year = later.year - 1 AND earlier.pollutant_id = later.pollutant_id
    AND earlier.state IS NOT DISTINCT FROM later.state AND earlier.city IS NOT DISTINCT FROM later.city
