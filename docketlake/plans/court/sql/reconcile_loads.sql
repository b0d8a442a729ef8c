SELECT load_id, load_status, rows_loaded::BIGINT AS rows_loaded, coalesce(landed, 0) AS landed_rows,
       CASE WHEN file_name IS NULL THEN 'untracked'
            WHEN load_status IS DISTINCT FROM 'completed' THEN CASE WHEN landed > 0 THEN 'partial' ELSE 'not_loaded' END
            WHEN rows_loaded = landed_rows THEN 'ok'
            ELSE 'mismatch' END AS verdict
FROM file_load_metadata FULL JOIN (SELECT load_id, count(*) AS landed FROM source_data GROUP BY load_id) USING (load_id)
