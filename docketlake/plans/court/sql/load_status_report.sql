SELECT load_id, row_number() OVER (ORDER BY load_started_at DESC NULLS FIRST, load_id DESC) AS position,
       file_name, rows_loaded::BIGINT AS rows_loaded, load_status,
       (epoch_us(load_completed_at) - epoch_us(load_started_at)) / 1e6 AS duration_seconds, error_message
FROM file_load_metadata
