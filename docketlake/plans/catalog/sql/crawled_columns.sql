SELECT *, database_name || '.' || schema_name || '.' || table_name AS asset, crawled_on = max(crawled_on) OVER () AS is_latest
FROM catalog_inventory
