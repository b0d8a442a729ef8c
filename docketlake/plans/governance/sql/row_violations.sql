-- uses: typed_rows
WITH unfilled(table_name, row_key, column_name) AS (
    SELECT 'governance_entity', entity_id, unnest([
        CASE WHEN name IS NULL AND kind <> 'policy_clause' THEN 'name' END,
        CASE WHEN description IS NULL AND kind = 'policy_clause' THEN 'description' END,
        CASE WHEN parent_id IS NULL AND kind IN ('policy_clause', 'permissible_use') THEN 'parent_id' END,
        CASE WHEN tag_type IS NULL AND kind = 'tag' THEN 'tag_type' END,
        CASE WHEN policy_type IS NULL AND kind = 'policy' THEN 'policy_type' END,
        CASE WHEN created_at IS NULL AND kind IN ('policy', 'agency') THEN 'created_at' END,
        CASE WHEN updated_at IS NULL AND kind = 'agency' THEN 'updated_at' END,
        CASE WHEN requires_approval IS NULL AND kind = 'permissible_use' THEN 'requires_approval' END,
        CASE WHEN classification_level IS NULL AND kind = 'security_marking' THEN 'classification_level' END])
    FROM governance_entity
    UNION ALL
    SELECT 'dataset_link', link_id, unnest([
        CASE WHEN dataset_id IS NULL AND kind IN ('tag', 'policy', 'security_marking') THEN 'dataset_id' END,
        CASE WHEN assigned_on IS NULL AND kind IN ('tag', 'policy', 'security_marking') THEN 'assigned_on' END,
        CASE WHEN tag_source IS NULL AND kind = 'tag' THEN 'tag_source' END,
        CASE WHEN condition_type IS NULL AND kind = 'permissible_use' THEN 'condition_type' END,
        CASE WHEN condition_text IS NULL AND kind = 'permissible_use' THEN 'condition_text' END,
        CASE WHEN person_id IS NULL AND kind = 'governance_role' THEN 'person_id' END,
        CASE WHEN scope IS NULL AND kind = 'governance_role' THEN 'scope' END,
        CASE WHEN start_date IS NULL AND kind = 'governance_role' THEN 'start_date' END])
    FROM dataset_link
    UNION ALL
    SELECT 'access_audit', record_id, unnest([
        CASE WHEN dataset_id IS NULL AND kind = 'request' THEN 'dataset_id' END,
        CASE WHEN actor IS NULL AND kind = 'request' THEN 'actor' END,
        CASE WHEN detail IS NULL AND kind = 'decision' THEN 'detail' END])
    FROM access_audit
)
SELECT table_name, row_key, 'null_' || column_name AS rule FROM unfilled WHERE column_name IS NOT NULL
UNION ALL SELECT 'source_data', source_id::VARCHAR, 'id_not_integer' FROM typed_rows WHERE id IS NOT NULL AND row_id IS NULL
UNION ALL SELECT 'file_load_metadata', load_id::VARCHAR, 'bad_status' FROM file_load_metadata
          WHERE load_status NOT IN ('started', 'completed', 'failed')
