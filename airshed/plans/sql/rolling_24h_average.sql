SELECT state, city, station, pollutant_id, hour_start, level AS hourly_avg,
    CAST(count(*) OVER last_day AS INTEGER) AS hours_present,
    avg(level) OVER last_day AS rolling_avg, max(level) OVER last_day AS rolling_max
FROM hourly_levels
WINDOW last_day AS (
    PARTITION BY state, city, station, pollutant_id ORDER BY hour_start RANGE INTERVAL 23 HOURS PRECEDING
)
