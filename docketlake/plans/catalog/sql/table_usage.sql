-- uses: log_touches
SELECT asset, count(*) AS queries, count(*) FILTER (is_read) AS read_queries, count(*) FILTER (is_write) AS write_queries,
       count(DISTINCT user_name) AS users, rank() OVER (ORDER BY count(*) DESC) AS usage_rank
FROM log_touches
WHERE in_last_30_days AND executed_at >= '2024-01-25'
GROUP BY asset
