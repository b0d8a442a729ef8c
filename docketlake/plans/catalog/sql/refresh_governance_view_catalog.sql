-- uses: catalog_datasets, permissible_uses, governance_assignments, access_requests
WITH all_rows(view_name, body) AS (
    SELECT 'vw_catalog_dataset', to_json(t) FROM catalog_datasets t
    UNION ALL SELECT 'vw_permissible_use', to_json(t) FROM permissible_uses t
    UNION ALL SELECT 'vw_governance_assignments', to_json(t) FROM governance_assignments t
    UNION ALL SELECT 'vw_data_access_request', to_json(t) FROM access_requests t
)
SELECT view_name, column_name, position, count(*) AS row_count, count(*) - count(v) AS null_count, count(DISTINCT v) AS distinct_count
FROM (SELECT view_name, unnest(json_keys(body)) AS column_name, generate_subscripts(json_keys(body), 1)::INTEGER AS position,
             unnest(body ->> '$.*') AS v
      FROM all_rows)
GROUP BY ALL
