-- uses: distribution_rows
WITH stale AS (SELECT dataset_id FROM dataset WHERE harvest_timestamp < '2023-02-01')
SELECT 'dataset' AS table_name, dataset_id AS row_key FROM stale
UNION ALL SELECT 'distribution', distribution_id FROM distribution_rows WHERE dataset_id IN (FROM stale)
UNION ALL SELECT 'dataset_link', link_id FROM dataset_link WHERE dataset_id IN (FROM stale)
UNION ALL SELECT 'access_audit', record_id FROM access_audit WHERE kind = 'request' AND dataset_id IN (FROM stale)
UNION ALL SELECT 'dataset_lineage', dataset_lineage_id FROM dataset_lineage
          WHERE upstream_dataset_id IN (FROM stale) OR downstream_dataset_id IN (FROM stale)
