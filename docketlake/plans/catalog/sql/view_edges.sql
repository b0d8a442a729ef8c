-- uses: latest_crawl
SELECT DISTINCT * FROM (SELECT unnest(derived_from).asset AS source, asset AS target FROM latest_crawl) WHERE source IS NOT NULL
