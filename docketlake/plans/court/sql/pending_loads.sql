-- uses: process_loads_all
WITH wins AS (SELECT load_id, min(run) AS first_win FROM process_loads_all JOIN source_data USING (source_id) GROUP BY load_id)
SELECT l.load_id, file_name, (SELECT count(*) FROM source_data s WHERE s.load_id = l.load_id) AS source_rows,
       first_win IS NULL AS still_pending
FROM file_load_metadata l LEFT JOIN wins USING (load_id)
WHERE load_status = 'completed' AND first_win IS DISTINCT FROM 1
