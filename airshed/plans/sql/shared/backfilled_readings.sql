SELECT state, city, station, pollutant_id, observation_time, pollutant_avg,
    if(backfilled, known_latitude, latitude) AS latitude, if(backfilled, known_longitude, longitude) AS longitude,
    origin, backfilled
FROM (
    SELECT r.*, k.latitude AS known_latitude, k.longitude AS known_longitude,
        r.latitude IS NULL AND r.longitude IS NULL AND k.station IS NOT NULL AS backfilled
    FROM all_readings AS r
    LEFT JOIN known_positions AS k ON r.state = k.state AND r.city = k.city AND r.station = k.station
)
