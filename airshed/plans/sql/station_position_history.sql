WITH points AS (
    SELECT state, city, station, observation_time, max([latitude, longitude]) AS place
    FROM located_readings
    WHERE observation_time IS NOT NULL
    GROUP BY ALL
), moves AS (
    SELECT * FROM points
    QUALIFY place IS DISTINCT FROM lag(place) OVER (PARTITION BY state, city, station ORDER BY observation_time)
)
SELECT state, city, station, CAST(row_number() OVER in_order AS INTEGER) AS version,
    place[1] AS latitude, place[2] AS longitude,
    observation_time AS valid_from, lead(observation_time) OVER in_order AS valid_to
FROM moves
WINDOW in_order AS (PARTITION BY state, city, station ORDER BY observation_time)
