SELECT CAST(fetched_at AS DATE) AS poll_date, outcome, count(*) AS poll_count,
    CAST(sum(if(outcome = 'landed', record_count, 0)) AS BIGINT) AS record_count, max(fetched_at) AS last_fetched_at
FROM judged_polls
GROUP BY ALL
