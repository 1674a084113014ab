SELECT *, weekend_avg / nullif(weekday_avg, 0) AS weekend_ratio
FROM (
    SELECT state, city, pollutant_id, CAST(hour(observation_time) AS INTEGER) AS hour_of_day,
        avg(pollutant_avg) FILTER (isodow(date) <= 5) AS weekday_avg,
        count(*) FILTER (isodow(date) <= 5) AS weekday_count,
        avg(pollutant_avg) FILTER (isodow(date) > 5) AS weekend_avg,
        count(*) FILTER (isodow(date) > 5) AS weekend_count
    FROM usable_readings
    GROUP BY ALL
)
