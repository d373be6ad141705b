SELECT
    file_path,
    string_split(file_path, '/')[-1] AS file_name,
    lower(string_split(file_path, '.')[-1]) AS kind,
    octet_length(content) AS size_bytes,
    modified_at
FROM landing_files
WHERE regexp_matches(lower(file_path), '\.(csv|xlsx|zip|rar)$')
