-- uses: log_touches
SELECT executed_at::DATE AS day, asset, count(*) FILTER (is_read) AS read_queries, count(*) FILTER (is_write) AS write_queries,
       sum(coalesce(duration_ms, 0))::BIGINT AS total_duration_ms
FROM log_touches
WHERE executed_at IS NOT NULL
GROUP BY ALL
