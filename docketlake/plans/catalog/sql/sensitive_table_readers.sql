-- uses: log_touches, classify_sensitive_columns
SELECT user_name, asset, count(DISTINCT query_id) AS queries, max(executed_at) AS last_read, list(DISTINCT tag ORDER BY tag) AS tags
FROM log_touches JOIN classify_sensitive_columns USING (asset)
WHERE in_last_30_days AND is_read AND tag <> 'none'
GROUP BY ALL
