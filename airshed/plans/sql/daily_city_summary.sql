SELECT state, city, date, city_daily_avg, rounded(peak) AS city_daily_max, active_stations_count
FROM (
    SELECT state, city, date, rounded_mean(pollutant_avg) AS city_daily_avg, max(pollutant_max) AS peak,
        count(*) AS active_stations_count
    FROM live_readings
    GROUP BY ALL
)
