-- uses: accepted_submissions
WITH offered AS (
    SELECT source_identifier, dataset_id, turn, kind, generate_subscripts(named, 1) AS position, unnest(named) AS offer
    FROM (SELECT *, unnest(['policy', 'security_marking']) AS kind, unnest([policies, markings]) AS named
          FROM accepted_submissions)
)
SELECT source_identifier, e.entity_id, e.kind, e.name, offer.assigned_by, offer.notes, TIMESTAMP '2024-02-01' AS assigned_on
FROM offered o
JOIN governance_entity e ON e.kind = o.kind AND e.name = offer.name
ANTI JOIN dataset_link l ON l.kind = e.kind AND l.entity_id = e.entity_id AND l.dataset_id = o.dataset_id
QUALIFY row_number() OVER (PARTITION BY source_identifier, e.entity_id ORDER BY turn, position) = 1
