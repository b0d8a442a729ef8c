-- uses: latest_crawl, view_edges, log_touches
SELECT asset,
       (SELECT count(*) FROM log_touches t WHERE t.asset = a.asset AND is_write AND in_last_30_days) AS recent_writes,
       (SELECT max(executed_at) FROM log_touches t WHERE t.asset = a.asset AND is_read) AS last_read,
       (SELECT count(*) FROM view_edges WHERE source = a.asset AND target <> a.asset) AS dependents
FROM (SELECT asset FROM latest_crawl EXCEPT SELECT asset FROM log_touches WHERE is_read AND in_last_30_days) a
