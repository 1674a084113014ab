SELECT *, 'live' AS origin FROM live_readings
UNION ALL BY NAME
SELECT *, 'archive' AS origin FROM archive_readings
