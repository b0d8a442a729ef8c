-- Each accepted submission once, with its turn and the id of its dataset if that is stored.
SELECT s.*, dataset_id, row_number() OVER (ORDER BY submitted_at, submission_id) AS turn
FROM (SELECT DISTINCT ON (submission_id) * FROM metadata_submission) s LEFT JOIN dataset USING (source_identifier)
WHERE s.source_identifier IS NOT NULL AND s.title IS NOT NULL AND s.agency.name IS NOT NULL
