SELECT state, city, station, pollutant_id, observation_time, date, hour_start, pollutant_avg, 'live' AS origin
FROM usable_live
UNION ALL
SELECT state, city, station, short_label, observation_time, date, hour_start, pollutant_avg, 'archive'
FROM usable_archive
