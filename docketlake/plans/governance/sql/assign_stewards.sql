-- uses: accepted_submissions, upsert_people
SELECT source_identifier, r.entity_id AS role_id, p.stored_id AS stored_person_id, lower(p.email) AS email,
       'dataset' AS scope, DATE '2024-02-01' AS start_date, steward.assigned_by, steward.notes
FROM accepted_submissions s
JOIN governance_entity r ON r.kind = 'governance_role' AND r.name = steward.role_name
JOIN upsert_people p ON lower(p.email) = lower(steward.email)
ANTI JOIN dataset_link l ON l.kind = r.kind AND l.entity_id = r.entity_id AND l.person_id = p.stored_id AND l.dataset_id = s.dataset_id
QUALIFY row_number() OVER (PARTITION BY source_identifier, r.entity_id, p.stored_id, p.added_by ORDER BY turn) = 1
