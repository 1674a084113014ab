SELECT *,
    CASE
        WHEN http_status IS NULL THEN 'no_response'
        WHEN http_status BETWEEN 400 AND 599 THEN 'http_error'
        WHEN document IS NULL THEN 'unreadable'
        WHEN record_count > 0 THEN 'landed'
        ELSE 'empty'
    END AS outcome
FROM (
    SELECT poll_id, as_utc(fetched_at) AS fetched_at, http_status, as_object(body) AS document,
        CAST(json_array_length(document, '$.records') AS INTEGER) AS record_count
    FROM api_polls
)
