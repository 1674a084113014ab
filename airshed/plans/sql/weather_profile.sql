SELECT state, pollutant_id,
    CASE WHEN wind_speed < 0 THEN NULL WHEN wind_speed <= 0.2 THEN 'calm' WHEN wind_speed <= 1.5 THEN 'light air'
        WHEN wind_speed <= 3.3 THEN 'light breeze' WHEN wind_speed <= 120 THEN 'windy' END AS wind_class,
    CASE WHEN humidity < 0 THEN NULL WHEN humidity <= 40 THEN 'dry' WHEN humidity <= 70 THEN 'moderate'
        WHEN humidity <= 100 THEN 'humid' END AS humidity_class,
    count(*) AS reading_count, avg(pollutant_avg) AS avg_level,
    avg(pollutant_avg) / nullif(any_value(overall), 0) AS weather_ratio
FROM (SELECT *, avg(pollutant_avg) OVER (PARTITION BY state, pollutant_id) AS overall FROM usable_archive)
GROUP BY ALL
