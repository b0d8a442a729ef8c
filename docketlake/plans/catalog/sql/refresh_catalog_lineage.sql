-- uses: crawled_columns
WITH chosen AS (
    SELECT 'court' AS job, asset FROM crawled_columns WHERE schema_name = 'court'
    UNION SELECT 'central', asset FROM crawled_columns WHERE schema_name = 'court' AND database_name = 'central'
), seen AS (
    SELECT unnest(derived_from).asset AS source, asset AS target, 'view' AS origin, crawled_on AS seen_on FROM crawled_columns
    UNION ALL
    SELECT unnest(tables_read), table_written, if(statement_kind = 'call', 'procedure', 'query'), executed_at::DATE
    FROM query_log WHERE executed_at >= '2024-01-02' AND executed_at < '2024-02-01'
)
SELECT job, source, target, origin,
       CASE WHEN count(DISTINCT asset) = 2 THEN 'internal' WHEN min(asset) = target THEN 'inbound' ELSE 'outbound' END AS scope,
       min(seen_on) AS first_seen, max(seen_on) AS last_seen
FROM (SELECT *, unnest([source, target]) AS asset FROM seen WHERE source <> target) JOIN chosen USING (asset)
GROUP BY job, source, target, origin
