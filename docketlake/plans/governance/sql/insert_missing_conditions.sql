-- uses: accepted_submissions
WITH offered AS (
    SELECT submission_id, position, u.entity_id AS permissible_use_id, source_identifier, offer.condition_type,
           offer.condition_value, offer.condition_text, offer.enforced_by, turn
    FROM (SELECT *, generate_subscripts(conditions, 1)::INTEGER AS position, unnest(conditions) AS offer FROM accepted_submissions)
    JOIN governance_entity u ON u.kind = 'permissible_use' AND u.name = offer.use_case
    JOIN governance_entity p ON p.kind = 'policy' AND p.entity_id = u.parent_id AND p.name = offer.policy_name
    WHERE offer.condition_type IS NOT NULL AND offer.condition_text IS NOT NULL
), seen AS (
    SELECT entity_id, source_identifier, condition_type, condition_value, 0 AS turn
    FROM dataset_link JOIN dataset USING (dataset_id) WHERE kind = 'permissible_use'
    UNION ALL
    SELECT permissible_use_id, source_identifier, condition_type, condition_value, turn FROM offered
)
SELECT * EXCLUDE (turn)
FROM offered o
ANTI JOIN seen s ON s.entity_id = o.permissible_use_id AND s.source_identifier = o.source_identifier
                AND s.condition_type = o.condition_type AND s.condition_value = o.condition_value AND s.turn < o.turn
