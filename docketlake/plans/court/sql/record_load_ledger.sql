-- uses: court_files
SELECT file_name,
       coalesce(l.load_id, (SELECT coalesce(max(load_id), 0) FROM file_load_metadata)
                           + row_number() OVER (PARTITION BY l.load_id IS NULL ORDER BY file_name)) AS load_id,
       CASE WHEN l.load_id IS NULL THEN f.file_size_bytes ELSE l.file_size_bytes END AS file_size_bytes,
       CASE WHEN is_good THEN records ELSE rows_loaded END AS rows_loaded,
       CASE WHEN is_good IS NULL THEN load_started_at ELSE TIMESTAMP '2024-02-01' END AS load_started_at,
       CASE WHEN is_good THEN TIMESTAMP '2024-02-01' ELSE load_completed_at END AS load_completed_at,
       CASE WHEN is_good THEN 'completed' WHEN NOT is_good THEN 'failed' ELSE load_status END AS load_status,
       CASE WHEN NOT is_good THEN 'Copy command failed' ELSE error_message END AS error_message
FROM file_load_metadata l FULL JOIN court_files f USING (file_name)
