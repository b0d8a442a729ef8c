WITH used AS (
    SELECT submission_id, 'policy' AS kind, unnest(policies).name AS name FROM metadata_submission
    UNION SELECT submission_id, 'security_marking', unnest(markings).name FROM metadata_submission
    UNION SELECT submission_id, 'governance_role', steward.role_name FROM metadata_submission
)
SELECT u.kind, u.name, count(DISTINCT submission_id) AS submissions, min(e.entity_id) FILTER (e.name = u.name) AS entity_id,
       CASE WHEN NOT bool_or(e.name = u.name) THEN min(e.entity_id) END AS suggested_id
FROM used u LEFT JOIN governance_entity e ON e.kind = u.kind AND lower(trim(e.name, ' ')) = lower(trim(u.name, ' '))
WHERE u.name IS NOT NULL
GROUP BY u.kind, u.name
