-- uses: accepted_submissions, upsert_agencies
WITH offered AS (
    SELECT source_identifier, arg_min(s, turn) AS earliest, arg_max(s, turn) AS latest FROM accepted_submissions s GROUP BY ALL
)
SELECT source_identifier, dataset_id AS stored_id, title, description,
       (SELECT name FROM governance_entity WHERE kind = 'agency' AND entity_id = agency_id) AS agency_name,
       landing_page, license, public_access_level, is_sensitive, source_modified, harvest_timestamp, created_at,
       updated_at, 'untouched' AS action
FROM dataset ANTI JOIN offered USING (source_identifier)
UNION ALL
SELECT source_identifier, dataset_id, latest.title, latest.description,
       (SELECT name FROM upsert_agencies a WHERE a.action <> 'untouched' AND lower(a.name) = lower(latest.agency.name)),
       latest.landing_page, latest.license, latest.public_access_level,
       coalesce(is_sensitive, earliest.is_sensitive, false), if(dataset_id IS NULL, earliest.source_modified, source_modified),
       coalesce(harvest_timestamp, TIMESTAMP '2024-02-01'), coalesce(created_at, TIMESTAMP '2024-02-01'),
       TIMESTAMP '2024-02-01', if(dataset_id IS NULL, 'inserted', 'updated')
FROM offered LEFT JOIN dataset USING (source_identifier)
