SELECT * EXCLUDE (peak), rounded(peak) AS daily_max
FROM (
    SELECT state, city, station, latitude, longitude, pollutant_id, date,
        rounded_mean(pollutant_avg) AS daily_avg, max(pollutant_avg) AS peak
    FROM all_readings
    GROUP BY ALL
)
