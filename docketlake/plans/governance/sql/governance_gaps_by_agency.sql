-- uses: catalog_datasets, governance_assignments, marking_levels
WITH stewarded AS (
    SELECT DISTINCT dataset_id, true AS has_steward FROM governance_assignments
    WHERE start_date <= '2024-02-01' AND (end_date IS NULL OR end_date >= '2024-02-01')
)
SELECT a.entity_id AS agency_id, a.name AS agency_name, count(*) AS datasets,
       count(*) - count(has_steward) AS without_steward, count(*) - count(policies) AS without_policy,
       count(*) FILTER (d.is_sensitive) AS sensitive, count(*) FILTER (d.is_sensitive AND own_level < 2) AS sensitive_unmarked
FROM dataset d
JOIN catalog_datasets USING (dataset_id)
JOIN marking_levels USING (dataset_id)
LEFT JOIN stewarded USING (dataset_id)
LEFT JOIN governance_entity a ON a.kind = 'agency' AND a.entity_id = d.agency_id
GROUP BY a.entity_id, a.name
