WITH judged AS (
    SELECT state, city, pollutant_id, CAST(year(date) AS INTEGER) AS year, date,
        exact_sum(pollutant_avg) > 80 * count(*) AS above
    FROM usable_readings
    GROUP BY ALL
), spells AS (
    SELECT state, city, pollutant_id, year, above, spell, min(date) AS since, count(*) AS length
    FROM (
        SELECT *, date - CAST(row_number() OVER alike AS INTEGER) AS spell
        FROM judged
        WINDOW alike AS (PARTITION BY state, city, pollutant_id, above ORDER BY date)
    )
    GROUP BY ALL
)
SELECT state, city, pollutant_id, year, CAST(sum(length) AS INTEGER) AS days_observed,
    CAST(sum(if(above, length, 0)) AS INTEGER) AS days_above,
    CAST(max(if(above, length, 0)) AS INTEGER) AS longest_spell_days,
    first(since ORDER BY length DESC, since) FILTER (above) AS spell_start
FROM spells
GROUP BY ALL
