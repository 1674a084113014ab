WITH centred AS (
    SELECT state, city, station, pollutant_id, observation_time, pollutant_avg,
        median(pollutant_avg) OVER (PARTITION BY state, city, station, pollutant_id) AS series_median
    FROM all_readings
    WHERE isfinite(pollutant_avg)
), scaled AS (
    SELECT *,
        median(abs(pollutant_avg - series_median)) OVER (PARTITION BY state, city, station, pollutant_id) AS series_mad
    FROM centred
)
SELECT *, (pollutant_avg - series_median) / nullif(1.4826 * series_mad, 0) AS score
FROM scaled
WHERE abs(score) > 5
