SELECT entity_id AS permissible_use_id, parent_id AS policy_id,
       (SELECT p.name FROM governance_entity p WHERE p.kind = 'policy' AND p.entity_id = u.parent_id) AS policy_name,
       name AS use_case, description, requires_approval, approval_authority,
       (SELECT list(struct_pack(dataset_id, condition_type, condition_value, condition_text, enforced_by)
                    ORDER BY dataset_id NULLS FIRST, condition_type NULLS FIRST, condition_value NULLS FIRST,
                             condition_text NULLS FIRST, enforced_by NULLS FIRST)
        FROM dataset_link l WHERE l.kind = u.kind AND l.entity_id = u.entity_id) AS conditions
FROM governance_entity u
WHERE kind = 'permissible_use'
