-- uses: latest_crawl
WITH RECURSIVE edges AS (
    SELECT DISTINCT [asset, column_name] AS derived, [s.asset, s.column_name] AS origin
    FROM (SELECT asset, column_name, unnest(derived_from) AS s FROM latest_crawl)
    WHERE s.asset IS NOT NULL AND s.column_name IS NOT NULL
), paths(derived, origin, depth) USING KEY (derived, origin) AS (
    SELECT derived, origin, 1 FROM edges
    UNION ALL
    SELECT DISTINCT p.derived, e.origin, p.depth + 1
    FROM paths p JOIN edges e ON e.derived = p.origin
    WHERE NOT EXISTS (FROM recurring.paths k WHERE k.derived = p.derived AND k.origin = e.origin)
)
SELECT derived[1] AS asset, derived[2] AS column_name, origin[1] AS origin_asset, origin[2] AS origin_column, depth,
       origin IN (SELECT [asset, column_name] FROM latest_crawl) AS origin_exists
FROM paths
WHERE origin NOT IN (SELECT derived FROM edges)
