SELECT *, avg_level / nullif(avg(avg_level) OVER (PARTITION BY state, pollutant_id), 0) AS seasonal_index
FROM (
    SELECT state, pollutant_id, CAST(month(date) AS INTEGER) AS month_of_year, avg(pollutant_avg) AS avg_level,
        count(*) AS reading_count, CAST(count(DISTINCT year(date)) AS INTEGER) AS year_count
    FROM usable_archive
    GROUP BY ALL
)
