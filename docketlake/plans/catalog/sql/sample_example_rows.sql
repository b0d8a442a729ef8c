WITH keys(table_name, row_key) AS (
    SELECT 'source_data', source_id::VARCHAR FROM source_data
    UNION ALL SELECT 'file_load_metadata', load_id::VARCHAR FROM file_load_metadata
    UNION ALL SELECT 'governance_entity', entity_id FROM governance_entity
    UNION ALL SELECT 'dataset', dataset_id FROM dataset
    UNION ALL SELECT 'dataset_link', link_id FROM dataset_link
    UNION ALL SELECT 'access_audit', record_id FROM access_audit
    UNION ALL SELECT 'dataset_lineage', dataset_lineage_id FROM dataset_lineage
)
SELECT table_name, (row_number() OVER (PARTITION BY table_name ORDER BY md5(row_key), row_key))::INTEGER AS position, row_key
FROM keys
QUALIFY position <= 50
