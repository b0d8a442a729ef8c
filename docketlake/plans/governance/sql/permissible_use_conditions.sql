SELECT u.entity_id AS permissible_use_id, u.parent_id AS policy_id, p.name AS policy_name, u.name AS use_case, u.description,
       u.requires_approval, u.approval_authority, dataset_id, condition_type, condition_value, condition_text, enforced_by
FROM governance_entity u
LEFT JOIN governance_entity p ON p.kind = 'policy' AND p.entity_id = u.parent_id
LEFT JOIN dataset_link l ON l.kind = u.kind AND l.entity_id = u.entity_id
WHERE u.kind = 'permissible_use'
