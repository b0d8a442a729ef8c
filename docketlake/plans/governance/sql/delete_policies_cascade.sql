WITH withdrawn AS (
    SELECT entity_id FROM governance_entity WHERE kind = 'policy' AND policy_type = 'retention'
), gone AS (
    SELECT entity_id, 'policy' AS kind, entity_id AS policy_id FROM withdrawn
    UNION ALL
    SELECT entity_id, kind, parent_id FROM governance_entity
    WHERE kind IN ('policy_clause', 'permissible_use') AND parent_id IN (FROM withdrawn)
)
SELECT 'governance_entity' AS table_name, entity_id AS row_key, kind, policy_id FROM gone
UNION ALL
SELECT 'dataset_link', link_id, kind, policy_id FROM dataset_link JOIN gone USING (entity_id, kind) WHERE kind <> 'policy_clause'
