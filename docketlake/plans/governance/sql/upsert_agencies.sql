-- uses: accepted_submissions
WITH offered AS (
    SELECT lower(agency.name) AS key, arg_min(agency.name, turn) AS spelling, arg_max(agency, turn) AS latest
    FROM accepted_submissions GROUP BY ALL
), stored AS (
    SELECT *, CASE WHEN entity_id = min(entity_id) OVER (PARTITION BY lower(name)) THEN lower(name) END AS key
    FROM governance_entity WHERE kind = 'agency'
)
SELECT entity_id AS stored_id, name, acronym, description, email, created_at, updated_at, 'untouched' AS action
FROM stored ANTI JOIN offered USING (key)
UNION ALL
SELECT entity_id, coalesce(name, spelling), latest.acronym, latest.description, latest.email,
       if(entity_id IS NULL, TIMESTAMP '2024-02-01', created_at), TIMESTAMP '2024-02-01',
       if(entity_id IS NULL, 'inserted', 'updated')
FROM offered LEFT JOIN stored USING (key)
