-- uses: latest_crawl, view_edges
WITH RECURSIVE edges AS (
    FROM view_edges WHERE source IN (SELECT asset FROM latest_crawl)
), reach AS (
    FROM edges UNION SELECT r.source, e.target FROM reach r JOIN edges e ON e.source = r.target
), blocked AS (
    SELECT target FROM reach WHERE source IN (SELECT source FROM reach WHERE source = target)
), walks AS (
    SELECT asset, 0 AS steps FROM latest_crawl
    UNION
    SELECT target, steps + 1 FROM walks JOIN edges ON source = asset WHERE target NOT IN (FROM blocked)
)
SELECT asset, CASE WHEN asset NOT IN (FROM blocked) THEN max(steps) END AS level,
       (SELECT count(*) FROM (FROM view_edges EXCEPT FROM edges) WHERE target = asset)::INTEGER AS missing_inputs
FROM walks
GROUP BY asset
