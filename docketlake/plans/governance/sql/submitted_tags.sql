-- uses: accepted_submissions
SELECT source_identifier, dataset_id, turn, position, tag.name, coalesce(tag.tag_type, 'keyword') AS tag_type, tag.description
FROM (SELECT *, generate_subscripts(tags, 1) AS position, unnest(tags) AS tag FROM accepted_submissions)
WHERE tag.name IS NOT NULL
