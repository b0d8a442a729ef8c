-- The glossary without the added seeds, whose wording SQL cannot know.
SELECT e.kind, e.name, e.entity_id AS stored_id, p.name AS parent_name, e.description AS definition, e.responsibilities,
       (SELECT count(DISTINCT dataset_id) FROM dataset_link l JOIN dataset USING (dataset_id)
        WHERE l.entity_id = e.entity_id AND l.kind = e.kind) AS datasets
FROM governance_entity e
LEFT JOIN governance_entity p ON p.entity_id = e.parent_id
     AND p.kind = CASE e.kind WHEN 'glossary_term' THEN 'governance_role' WHEN 'permissible_use' THEN 'policy' END
WHERE e.kind IN ('glossary_term', 'governance_role', 'policy', 'permissible_use')
