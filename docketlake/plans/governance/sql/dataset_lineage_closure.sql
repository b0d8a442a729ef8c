WITH RECURSIVE paths(source, target, depth) USING KEY (source, target) AS (
    SELECT DISTINCT upstream_dataset_id, downstream_dataset_id, 1 FROM dataset_lineage WHERE upstream_dataset_id <> downstream_dataset_id
    UNION ALL
    SELECT DISTINCT p.source, downstream_dataset_id, p.depth + 1
    FROM paths p JOIN dataset_lineage ON upstream_dataset_id = p.target AND downstream_dataset_id <> p.source
    WHERE NOT EXISTS (FROM recurring.paths k WHERE k.source = p.source AND k.target = downstream_dataset_id)
)
SELECT source AS upstream_dataset_id, target AS downstream_dataset_id, depth FROM paths
