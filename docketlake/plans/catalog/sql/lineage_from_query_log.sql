-- uses: log_touches
SELECT asset AS source, table_written AS target, count(*) AS queries, min(executed_at) AS first_seen, max(executed_at) AS last_seen
FROM log_touches
WHERE in_last_30_days AND asset <> table_written
GROUP BY ALL
