-- uses: access_requests
WITH restricted AS (
    SELECT dataset_id, list_sort(list(DISTINCT approval_authority)) AS named
    FROM dataset_link l
    JOIN governance_entity u ON (l.kind = 'permissible_use' AND l.entity_id = u.entity_id)
                             OR (l.kind = 'policy' AND l.entity_id = u.parent_id)
    WHERE u.kind = 'permissible_use' AND requires_approval AND approval_authority IS NOT NULL
    GROUP BY dataset_id
)
SELECT request_id, dataset_id, decided_by, coalesce(named, []) AS authorities,
       CASE WHEN dataset_id IS NULL THEN 'no_dataset'
            WHEN decision_type IS NULL THEN 'no_decision'
            WHEN lower(trim(decision_type, ' ')) = 'denial' THEN 'contradicted'
            WHEN named IS NULL THEN 'unrestricted'
            WHEN list_contains(named, decided_by) THEN 'authorized'
            ELSE 'wrong_authority' END AS finding
FROM access_requests LEFT JOIN restricted USING (dataset_id)
WHERE lower(trim(status, ' ')) = 'approved'
