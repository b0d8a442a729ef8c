-- uses: marking_levels
WITH RECURSIVE reached(dataset_id, origin, level) AS (
    SELECT dataset_id, dataset_id, own_level FROM marking_levels
    UNION
    SELECT d.dataset_id, origin, level
    FROM reached r JOIN dataset_lineage ON upstream_dataset_id = r.dataset_id JOIN dataset d ON d.dataset_id = downstream_dataset_id
)
SELECT dataset_id, own_level, level AS effective_level, level > own_level AS under_marked,
       CASE WHEN under_marked THEN origin END AS inherited_from
FROM marking_levels JOIN reached USING (dataset_id)
QUALIFY row_number() OVER (PARTITION BY dataset_id ORDER BY level DESC, origin) = 1
