-- uses: submitted_tags, insert_new_tags
SELECT DISTINCT source_identifier, stored_id AS stored_tag_id, t.name AS tag_name, t.tag_type,
       'governance' AS tag_source, TIMESTAMP '2024-02-01' AS assigned_on
FROM submitted_tags o
JOIN insert_new_tags t ON t.name = o.name
ANTI JOIN (FROM dataset_link WHERE kind = 'tag' AND tag_source = 'governance') l
    ON l.dataset_id = o.dataset_id AND l.entity_id = t.stored_id
