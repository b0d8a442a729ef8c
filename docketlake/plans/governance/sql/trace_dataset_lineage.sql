-- uses: dataset_lineage_closure
SELECT request_id, start_dataset_id, p.direction, p.dataset_id, depth
FROM (SELECT upstream_dataset_id AS start_dataset_id, 'downstream' AS direction, downstream_dataset_id AS dataset_id, depth
      FROM dataset_lineage_closure
      UNION ALL SELECT downstream_dataset_id, 'upstream', upstream_dataset_id, depth FROM dataset_lineage_closure) p
JOIN lineage_request r ON r.dataset_id = start_dataset_id
WHERE r.direction IN (p.direction, 'both') AND (max_depth IS NULL OR depth <= max_depth)
