-- One row per distinct log entry and asset that it reads or writes.
SELECT query_id, executed_at, user_name, duration_ms, table_written, asset,
       bool_or(is_read) AS is_read, bool_or(NOT is_read) AS is_write,
       coalesce(executed_at >= '2024-01-02' AND executed_at < '2024-02-01', false) AS in_last_30_days
FROM (SELECT *, unnest(tables_read) AS asset, true AS is_read FROM query_log
      UNION ALL SELECT *, table_written, false FROM query_log)
WHERE asset IS NOT NULL
GROUP BY query_id, executed_at, user_name, duration_ms, table_written, asset
