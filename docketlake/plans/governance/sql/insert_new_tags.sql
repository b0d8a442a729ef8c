-- uses: submitted_tags
SELECT entity_id AS stored_id, name, tag_type, description FROM governance_entity WHERE kind = 'tag'
UNION ALL
SELECT NULL, name, tag_type, description
FROM submitted_tags o
WHERE NOT EXISTS (FROM governance_entity e WHERE kind = 'tag' AND lower(e.name) = lower(o.name) AND e.tag_type = o.tag_type)
QUALIFY row_number() OVER (PARTITION BY lower(name), tag_type ORDER BY turn, position) = 1
