SELECT area, coalesce(array_to_string(string_split(file_path, '/')[:-2], '/'), '') AS folder, count(*) AS file_count,
    CAST(sum(bytes) AS BIGINT) AS total_bytes, min(bytes) AS smallest_bytes, max(bytes) AS largest_bytes
FROM (
    SELECT 'landing' AS area, file_path, strlen(file_text) AS bytes FROM landing_files
    UNION ALL
    SELECT 'archive', file_path, strlen(file_text) FROM archive_files
)
WHERE bytes > 0
GROUP BY ALL
