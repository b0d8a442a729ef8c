-- uses: accepted_submissions
WITH offered AS (
    SELECT lower(steward.email) AS key, arg_min(submission_id, turn) AS first_id, arg_min(steward.email, turn) AS spelling,
           arg_max(steward, turn) AS latest
    FROM accepted_submissions WHERE steward.full_name IS NOT NULL AND steward.email IS NOT NULL GROUP BY ALL
), stored AS (
    SELECT *, lower(email) AS key FROM governance_entity WHERE kind = 'person'
)
SELECT entity_id AS stored_id, NULL::BIGINT AS added_by, name AS full_name, email, organization, 'untouched' AS action
FROM stored ANTI JOIN offered USING (key)
UNION ALL
SELECT entity_id, NULL, latest.full_name, email, latest.organization, 'updated' FROM stored JOIN offered USING (key)
UNION ALL
SELECT NULL, first_id, latest.full_name, spelling, latest.organization, 'inserted' FROM offered ANTI JOIN stored USING (key)
UNION ALL
SELECT NULL, submission_id, steward.full_name, NULL, steward.organization, 'inserted'
FROM accepted_submissions WHERE steward.full_name IS NOT NULL AND steward.email IS NULL
