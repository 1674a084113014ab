SELECT state, city, date, city_daily_avg, rounded(peak) AS city_daily_max, active_stations_count, load_count,
    last_load_date
FROM (
    SELECT state, city, date, rounded_mean(pollutant_avg) AS city_daily_avg, max(pollutant_max) AS peak,
        count(*) AS active_stations_count, CAST(max(bronze_ingested_at) AS DATE) AS last_load_date,
        CAST(count(DISTINCT CAST(bronze_ingested_at AS DATE)) AS INTEGER) AS load_count
    FROM live_readings
    GROUP BY ALL
)
