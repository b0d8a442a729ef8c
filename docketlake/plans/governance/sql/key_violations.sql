WITH keyed(table_name, kind, id, parts) AS (
    SELECT 'governance_entity', kind, entity_id,
           CASE WHEN kind IN ('agency', 'policy', 'security_marking', 'governance_role', 'glossary_term') THEN [lower(name)]
                WHEN kind = 'tag' THEN [lower(name), tag_type]
                WHEN kind = 'permissible_use' THEN [parent_id, lower(name)]
                WHEN kind = 'person' THEN [lower(email)] END
    FROM governance_entity
    UNION ALL
    SELECT 'dataset_link', kind, link_id,
           CASE WHEN kind = 'tag' THEN [dataset_id, entity_id, tag_source]
                WHEN kind IN ('policy', 'security_marking') THEN [dataset_id, entity_id] END
    FROM dataset_link
)
SELECT table_name, kind, list_aggregate(parts, 'string_agg', '|') AS key_value, count(*) AS row_count, min(id) AS first_id
FROM keyed
WHERE list_count(parts) = len(parts)
GROUP BY table_name, kind, parts
HAVING count(*) > 1
