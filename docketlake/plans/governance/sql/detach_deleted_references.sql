WITH stale AS (
    SELECT dataset_id FROM dataset WHERE harvest_timestamp < '2023-02-01'
), gone(kind, id) AS (
    SELECT kind, entity_id FROM governance_entity
    WHERE kind = 'agency' AND email IS NULL OR kind = 'governance_role' AND authority_level = 'staff'
    UNION ALL SELECT 'dataset', dataset_id FROM stale
    UNION ALL SELECT kind, record_id FROM access_audit
              WHERE kind = 'request' AND dataset_id IN (FROM stale) OR kind = 'decision' AND recorded_on < '2022-08-01'
), pointers(relation, row_key, old_value, target_kind) AS (
    SELECT 'dataset.agency', dataset_id, agency_id, 'agency' FROM dataset
    UNION ALL SELECT 'glossary_term.role', entity_id, parent_id, 'governance_role' FROM governance_entity WHERE kind = 'glossary_term'
    UNION ALL SELECT 'decision.dataset', record_id, dataset_id, 'dataset' FROM access_audit WHERE kind = 'decision'
    UNION ALL SELECT 'decision.request', record_id, linked_id, 'request' FROM access_audit WHERE kind = 'decision'
    UNION ALL SELECT 'request.decision', record_id, linked_id, 'decision' FROM access_audit WHERE kind = 'request'
)
SELECT relation, row_key, old_value
FROM pointers
WHERE EXISTS (FROM gone WHERE kind = target_kind AND id = old_value)
  AND NOT EXISTS (FROM gone WHERE kind = split_part(relation, '.', 1) AND id = row_key)
