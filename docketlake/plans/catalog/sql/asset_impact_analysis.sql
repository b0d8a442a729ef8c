-- uses: latest_crawl, view_edges, lineage_from_query_log
WITH RECURSIVE edges AS (
    SELECT * FROM (FROM view_edges UNION SELECT source, target FROM lineage_from_query_log)
), paths(source, target, depth) USING KEY (source, target) AS (
    SELECT asset, asset, 0 FROM (SELECT asset FROM latest_crawl UNION SELECT unnest([source, target]) FROM edges)
    UNION ALL
    SELECT DISTINCT p.source, e.target, p.depth + 1
    FROM paths p JOIN edges e ON e.source = p.target
    WHERE NOT EXISTS (FROM recurring.paths k WHERE k.source = p.source AND k.target = e.target)
)
SELECT asset, asset IN (SELECT asset FROM latest_crawl) AS in_catalog, upstream_assets, downstream_assets, max_depth
FROM (SELECT source AS asset, count(*) - 1 AS downstream_assets, max(depth) AS max_depth FROM paths GROUP BY source)
JOIN (SELECT target AS asset, count(*) - 1 AS upstream_assets FROM paths GROUP BY target) USING (asset)
