SELECT state, city, station, pollutant_id, observation_time, pollutant_avg, baseline_avg, baseline_stddev,
    (pollutant_avg - baseline_avg) / nullif(baseline_stddev, 0) AS z_score
FROM usable_live
JOIN (
    SELECT state, city, station, short_label AS pollutant_id, avg(pollutant_avg) AS baseline_avg,
        stddev_samp(pollutant_avg) AS baseline_stddev
    FROM usable_archive
    GROUP BY ALL
    HAVING count(*) >= 30 AND min(pollutant_avg) < max(pollutant_avg)
) USING (state, city, station, pollutant_id)
WHERE z_score > 3
