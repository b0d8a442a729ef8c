WITH names AS (
    SELECT dataset_id, kind, list(DISTINCT name ORDER BY name) AS names
    FROM dataset_link JOIN governance_entity USING (entity_id, kind) WHERE name IS NOT NULL GROUP BY ALL
)
SELECT dataset_id, title, d.description, source_identifier, name AS agency_name, acronym AS agency_acronym, landing_page,
       license, public_access_level, is_sensitive, source_modified, harvest_timestamp,
       (SELECT n.names FROM names n WHERE n.dataset_id = d.dataset_id AND n.kind = 'tag') AS tags,
       (SELECT n.names FROM names n WHERE n.dataset_id = d.dataset_id AND n.kind = 'security_marking') AS security_markings,
       (SELECT n.names FROM names n WHERE n.dataset_id = d.dataset_id AND n.kind = 'policy') AS policies
FROM dataset d LEFT JOIN governance_entity ON kind = 'agency' AND entity_id = agency_id
