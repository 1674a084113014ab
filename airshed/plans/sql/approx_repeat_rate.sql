-- open: observation_estimate, repeat_share
SELECT state, date, count(*) AS reading_count FROM live_readings WHERE date IS NOT NULL GROUP BY ALL
