WITH parents(target, id) AS (
    SELECT 'load', load_id::VARCHAR FROM file_load_metadata
    UNION ALL SELECT 'dataset', dataset_id FROM dataset
    UNION ALL SELECT 'entity ' || kind, entity_id FROM governance_entity
    UNION ALL SELECT 'audit ' || kind, record_id FROM access_audit
), pointers(table_name, row_key, column_name, id, target) AS (
    SELECT 'source_data', source_id::VARCHAR, 'load_id', load_id::VARCHAR, 'load' FROM source_data
    UNION ALL SELECT 'dataset', dataset_id, 'agency_id', agency_id, 'entity agency' FROM dataset
    UNION ALL SELECT 'governance_entity', entity_id, 'parent_id', parent_id,
                     if(kind = 'glossary_term', 'entity governance_role', 'entity policy')
              FROM governance_entity WHERE kind IN ('policy_clause', 'permissible_use', 'glossary_term')
    UNION ALL SELECT 'dataset_link', link_id, unnest(['entity_id', 'person_id', 'dataset_id']),
                     unnest([entity_id, person_id, dataset_id]), unnest(['entity ' || kind, 'entity person', 'dataset'])
              FROM dataset_link
    UNION ALL SELECT 'access_audit', record_id, 'dataset_id', dataset_id, 'dataset' FROM access_audit
    UNION ALL SELECT 'access_audit', record_id, 'linked_id', linked_id, if(kind = 'request', 'audit decision', 'audit request')
              FROM access_audit WHERE kind IN ('request', 'decision')
    UNION ALL SELECT 'dataset_lineage', dataset_lineage_id, unnest(['upstream_dataset_id', 'downstream_dataset_id']),
                     unnest([upstream_dataset_id, downstream_dataset_id]), 'dataset'
              FROM dataset_lineage
)
SELECT table_name, row_key, column_name, id AS missing_value FROM pointers ANTI JOIN parents USING (target, id) WHERE id IS NOT NULL
