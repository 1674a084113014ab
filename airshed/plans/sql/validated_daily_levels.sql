WITH points AS (
    SELECT {state: state, city: city, station: station, pollutant_id: pollutant_id} AS series, observation_time, date,
        max(pollutant_avg) AS level, count(*) AS copies
    FROM usable_readings
    GROUP BY ALL
), marked AS (
    SELECT *, level = lag(level) OVER in_order
        AND observation_time <= lag(observation_time) OVER in_order + INTERVAL 1 HOUR AS continues
    FROM points
    WINDOW in_order AS (PARTITION BY series ORDER BY observation_time)
), runs AS (
    SELECT *, count(*) OVER (PARTITION BY series, run) >= 6 AS stuck
    FROM (SELECT *, sum(if(continues, 0, 1)) OVER (PARTITION BY series ORDER BY observation_time) AS run FROM marked)
), scored AS (
    SELECT *, NOT stuck AND (gap / nullif(1.4826 * median(gap) OVER (PARTITION BY series, stuck), 0) > 5) IS TRUE AS spike
    FROM (SELECT *, abs(level - median(level) OVER (PARTITION BY series, stuck)) AS gap FROM runs)
), screened AS (
    SELECT series, date, sum(copies) AS usable, sum(copies - 1) AS repeats, count_if(stuck) AS n_stuck,
        count_if(spike) AS spikes, count_if(NOT stuck AND NOT spike) AS valid,
        avg(level) FILTER (NOT stuck AND NOT spike) AS valid_avg
    FROM scored
    GROUP BY ALL
), raw AS (
    SELECT {state: state, city: city, station: station, pollutant_id: coalesce(short_label, pollutant_id)} AS series,
        date, count(*) AS total, avg(pollutant_avg) FILTER (isfinite(pollutant_avg)) AS raw_avg
    FROM all_readings
    GROUP BY ALL
)
SELECT unnest(raw.series), raw.date, CAST(total - coalesce(usable, 0) AS BIGINT) AS unusable_count,
    CAST(coalesce(repeats, 0) AS BIGINT) AS repeat_count, CAST(coalesce(n_stuck, 0) AS BIGINT) AS stuck_count,
    CAST(coalesce(spikes, 0) AS BIGINT) AS spike_count, CAST(coalesce(valid, 0) AS BIGINT) AS valid_count,
    raw_avg, valid_avg
FROM raw
LEFT JOIN screened ON raw.series IS NOT DISTINCT FROM screened.series AND raw.date IS NOT DISTINCT FROM screened.date
