SELECT state, city, station, latitude, longitude, observation_time AS observed_at
FROM live_readings
WHERE latitude IS NOT NULL AND longitude IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY state, city, station ORDER BY observation_time DESC NULLS LAST, latitude DESC, longitude DESC
) = 1
