SELECT poll_id, strftime(fetched_at, 'year=%Y/month=%m/day=%d') AS folder,
    strftime(fetched_at, '%Y%m%d_%H%M%S') AS file_label, document ->> '$.title' AS title, record_count
FROM judged_polls
WHERE outcome = 'landed'
