SELECT d.dataset_id, coalesce(max(list_position(['low', 'moderate', 'high'], classification_level)), 0) AS own_level
FROM dataset d
LEFT JOIN (FROM dataset_link JOIN governance_entity USING (entity_id, kind) WHERE kind = 'security_marking') USING (dataset_id)
GROUP BY d.dataset_id
