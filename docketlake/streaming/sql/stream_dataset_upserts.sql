-- uses: accepted_submissions, upsert_datasets
SELECT source_identifier, stored_id, title, description, landing_page, license, public_access_level, last_submission_id
FROM upsert_datasets
LEFT JOIN (SELECT source_identifier, arg_max(submission_id, turn) AS last_submission_id FROM accepted_submissions GROUP BY ALL)
    USING (source_identifier)
