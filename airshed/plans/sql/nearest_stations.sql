WITH stations AS (
    SELECT state, city, station, latitude, longitude
    FROM located_readings
    WHERE state IS NOT NULL AND city IS NOT NULL AND observation_time IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY state, city, station ORDER BY observation_time DESC, latitude DESC, longitude DESC
    ) = 1
), pairs AS (
    SELECT a.state, a.city, a.station,
        b.state AS neighbour_state, b.city AS neighbour_city, b.station AS neighbour_station,
        2 * 6371 * asin(sqrt(least(1,
            sin(radians(b.latitude - a.latitude) / 2) ** 2
            + cos(radians(a.latitude)) * cos(radians(b.latitude)) * sin(radians(b.longitude - a.longitude) / 2) ** 2
        ))) AS distance_km
    FROM stations AS a
    JOIN stations AS b ON b.latitude BETWEEN a.latitude - 0.5 AND a.latitude + 0.5
    WHERE a.latitude != b.latitude OR a.longitude != b.longitude
)
SELECT state, city, station,
    CAST(row_number() OVER (
        PARTITION BY state, city, station ORDER BY distance_km, neighbour_state, neighbour_city, neighbour_station
    ) AS INTEGER) AS ranking,
    neighbour_state, neighbour_city, neighbour_station, distance_km
FROM pairs
WHERE distance_km <= 50
QUALIFY ranking <= 3
