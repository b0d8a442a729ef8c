-- uses: distribution_rows
WITH all_rows(table_name, kind, body) AS (
    SELECT 'governance_entity', kind, to_json(t) FROM governance_entity t
    UNION ALL SELECT 'dataset_link', kind, to_json(t) FROM dataset_link t
    UNION ALL SELECT 'access_audit', kind, to_json(t) FROM access_audit t
    UNION ALL SELECT 'dataset_lineage', NULL, to_json(t) FROM dataset_lineage t
    UNION ALL SELECT 'dataset', NULL, to_json(t) FROM (SELECT * EXCLUDE (distributions) FROM dataset) t
    UNION ALL SELECT 'distribution', NULL, to_json(t) FROM (SELECT * EXCLUDE (dataset_id) FROM distribution_rows) t
), cells AS (
    SELECT *, CASE WHEN NOT regexp_matches(column_name, '_(at|on|date|days|bytes|modified|timestamp)$|^(is|requires|temporal)_')
                   THEN length(v)::INTEGER END AS text_length
    FROM (SELECT table_name, kind, unnest(json_keys(body)) AS column_name, unnest(body ->> '$.*') AS v FROM all_rows)
    WHERE column_name <> 'kind'
)
SELECT table_name, kind, column_name, count(*) AS row_count, count(*) - count(v) AS null_count,
       count(DISTINCT v) AS distinct_count, min(text_length) AS min_length, max(text_length) AS max_length
FROM cells
GROUP BY ALL
