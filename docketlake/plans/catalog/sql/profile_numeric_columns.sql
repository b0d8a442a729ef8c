-- uses: distribution_rows
WITH numbers(table_name, column_name, v) AS (
    SELECT 'file_load_metadata', unnest(['file_size_bytes', 'rows_loaded']), unnest([file_size_bytes, rows_loaded])
    FROM file_load_metadata
    UNION ALL SELECT 'case_types', 'case_count', case_count FROM case_types
    UNION ALL SELECT 'query_log', unnest(['duration_ms', 'rows_returned']), unnest([duration_ms, rows_returned]) FROM query_log
    UNION ALL SELECT 'distribution', 'size_bytes', size_bytes FROM distribution_rows
)
SELECT table_name, column_name, count(*) AS row_count, count(*) - count(v) AS null_count, count(DISTINCT v) AS distinct_count,
       min(v) AS min_value, max(v) AS max_value, avg(v) AS mean, stddev_samp(v) AS stddev,
       quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median, quantile_cont(v, 0.75) AS q3
FROM numbers
GROUP BY ALL
