WITH roles AS (
    SELECT entity_id, kind, name AS role_name, description AS role_description, responsibilities
    FROM governance_entity WHERE kind = 'governance_role'
), people AS (
    SELECT entity_id AS person_id, name AS full_name, email, organization FROM governance_entity WHERE kind = 'person'
)
SELECT link_id AS role_assignment_id, role_name, role_description, responsibilities, scope, start_date, end_date,
       assigned_by, notes, full_name, email, organization, dataset.dataset_id, title AS dataset_title
FROM dataset_link JOIN roles USING (entity_id, kind) JOIN people USING (person_id) LEFT JOIN dataset USING (dataset_id)
