SELECT file_path, as_utc(modified_at) AS modified_at, as_object(file_text) AS document,
    NOT regexp_matches(file_text, '\S') AS blank,
    CASE WHEN json_type(document, '$.records') = 'ARRAY'
        THEN CAST(json_array_length(document, '$.records') AS INTEGER) END AS record_count
FROM landing_files
WHERE len(string_split(file_path, '/')) = 4 AND ends_with(file_path, '.json')
